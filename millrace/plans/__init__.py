"""Query plan utilities: lineage truncation, caching and bounded collects to the driver."""
