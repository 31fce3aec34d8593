"""Apply Python transforms inside Spark tasks, streaming rows in bounded Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import apply_default_settings

_ROWS_PER_BATCH = 1024
# Keep batches small: the executor and its Python worker hold several off-heap copies of each.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

RowTransform = Callable[[Iterator[tuple]], Iterable[tuple]]


def map_rows(df: DataFrame, transform: RowTransform, schema_ddl: str) -> DataFrame:
    """Apply `transform` to each partition, passing its rows as a single iterator of tuples."""
    apply_default_settings(df.sparkSession, _SMALL_BATCH_SETTINGS)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(transform(iter_rows(batches)), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_schema.types)),
                schema=arrow_schema,
            )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def filter_rows(
    df: DataFrame,
    value: Column,
    predicate_factory: Callable[[], Callable[[object], bool]],
) -> DataFrame:
    """Keep the rows whose `value` satisfies a predicate that is created once per task.

    Only `value` is sent to Python, so the other columns may be of any type.
    """
    apply_default_settings(df.sparkSession, _SMALL_BATCH_SETTINGS)

    @F.arrow_udf("boolean")
    def apply_predicate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predicate = predicate_factory()
        for batch in batches:
            yield pa.array(map(predicate, batch.to_pylist()), pa.bool_())
        _release_unused_memory()

    return df.where(apply_predicate(value))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: RowTransform,
    schema_ddl: str,
) -> DataFrame:
    """Apply `transform` to each group's non-key columns and prepend `keys` to every output row.

    Rows within a group are sorted by `order_by`. Unlike `applyInArrow`, this avoids loading a
    whole group into memory and the overhead of one JVM-to-Python call per group.
    """
    n_keys = len(keys)

    def transform_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            for result in transform(row[n_keys:] for row in group):
                yield key + result

    keys_first_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    sorted_df = keys_first_df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_rows(
        sorted_df, transform_groups, f"{df.select(*keys).schema.toDDL()}, {schema_ddl}"
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so a reused worker does not retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
