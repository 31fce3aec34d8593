"""Batch and streaming readers for Parquet inputs with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.session import apply_default_settings
from millrace.sources import files

# Input limit per core per micro-batch, so a backlog is processed in batches that fit the cluster.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a folder including any files that arrive later."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert the file path to a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = apply_default_settings(spark).readStream.schema(schema)
    if files_per_batch is None:
        cores = spark.sparkContext.defaultParallelism
        return reader.option(
            "maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE
        ).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """An input table with an explicit schema. Columns missing from the files are read as null."""

    name: str
    columns: Mapping[str, str]

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at `path`, failing fast if it does not exist."""
        files.require_exists(spark, path, self.name)
        return (
            apply_default_settings(spark)
            .read.schema(to_ddl(self.columns))
            .parquet(path)
        )

    def stream_path(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table at `path`, failing fast if it does not exist."""
        files.require_exists(spark, path, self.name)
        return stream_parquet(spark, path, to_ddl(self.columns), files_per_batch)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path in `data_dir`."""
        return self.read_path(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table from its default path in `data_dir`."""
        return self.stream_path(spark, self.path_in(data_dir))
