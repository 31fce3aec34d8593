"""Sources and sinks: topics, Parquet tables, CSV files and relational databases."""
