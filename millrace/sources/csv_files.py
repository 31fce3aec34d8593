"""Read and write CSV files with headers, preserving free text losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import files

# Standard CSV dialect: quotes are escaped by doubling, backslashes are literal, whitespace is kept.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default format truncates timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, only: str = "*"
) -> DataFrame:
    """Read a CSV file, or the files in a folder that match the glob `only`.

    Without a schema, all columns are strings. Multiline values make files unsplittable, so large
    inputs should be supplied as many files. A mismatched header raises an error instead of
    silently misaligning columns.
    """
    reader = spark.read.options(**_DIALECT, multiLine="true", enforceSchema="false")
    if schema is not None:
        reader = reader.schema(schema)
    reader = reader.options(recursiveFileLookup="true", pathGlobFilter=only)
    return reader.csv(files.require_exists(spark, path, "CSV file"))


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write `df` as table `name` in `folder`, overwriting any old version, and return its path."""
    path = files.claim_table_path(df.sparkSession, folder, name)
    writer = df.write.options(**_DIALECT, quoteAll="true", timestampFormat=_TIME_FORMAT)
    writer.mode("overwrite").csv(path)
    return path
