"""DataFrame operators that Spark lacks, or whose built-in versions run each group in one task."""
