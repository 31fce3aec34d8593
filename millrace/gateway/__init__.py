"""Monthly archiving, tiered storage and reports for the SMS gateway log."""
