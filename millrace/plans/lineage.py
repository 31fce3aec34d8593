"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local
from millrace.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Local mode defaults to the temp folder."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark,
        f"{get_shared_folder(spark).rstrip('/')}/millrace-{purpose}-{uuid.uuid4().hex}",
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to shared storage and read it back.

    Unlike a cache, the files survive executor loss and give the planner accurate size
    statistics.
    """
    return _stored(rows, make_scratch_folder(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_scratch_folder(spark, "loop")
        self._newest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete the previous checkpoint, invalidating its DataFrame."""
        folder = files.make_working_folder(self._spark, f"{self._folder}/state-")
        state_df = _stored(rows, folder)
        if self._newest:
            files.remove_working_folder(self._spark, self._newest)
        self._newest = folder
        return state_df


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
