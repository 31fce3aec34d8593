"""Builders for small test inputs. All records, reviews and log lines built here are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.small import create_local_dataframe
from millrace.sources.datasets import Dataset, to_ddl
from millrace.sources.topics import MESSAGE_COLUMNS

NOON = datetime(2025, 3, 14, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from partial rows, filling missing columns with null."""
    return create_local_dataframe(
        spark, ([row.get(name) for name in columns] for row in rows), to_ddl(columns)
    )


def make_message_rows(payloads: Iterable[object]) -> list[dict]:
    """Build messages one second apart, serializing payloads other than str and None as JSON."""
    return [
        {
            "shard": 0,
            "log_offset": offset,
            "received_at": at(seconds=offset),
            "payload": (
                payload
                if payload is None or isinstance(payload, str)
                else json.dumps(payload)
            ),
        }
        for offset, payload in enumerate(payloads)
    ]


def messages(spark: SparkSession, payloads: Iterable[object]) -> DataFrame:
    return make_df(spark, MESSAGE_COLUMNS, make_message_rows(payloads))


def write_dataset(data_dir: Path, dataset: Dataset, rows: Iterable[Mapping]) -> str:
    """Write rows to the dataset's Parquet file in `data_dir` and return the directory path."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(dataset.columns)))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), dataset.path_in(str(data_dir))
    )
    return str(data_dir)


def make_shuffled_batches(
    data_dir: str, dataset: Dataset, n_batches: int
) -> list[pa.Table]:
    """Split a table into shuffled batches, duplicating every tenth row to simulate redelivery."""
    table = pq.read_table(dataset.path_in(data_dir))
    indices = [*range(table.num_rows), *range(0, table.num_rows, 10)]
    random.Random(7).shuffle(indices)
    return [table.take(indices[i::n_batches]) for i in range(n_batches)]


def write_stream_files(source_dir: Path, *batches: pa.Table) -> str:
    """Add one Parquet file per batch to a streaming source directory and return its path."""
    source_dir.mkdir(exist_ok=True)
    for batch in batches:
        pq.write_table(
            batch, source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet"
        )
    return str(source_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps as timezone-aware datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_parquet_mtimes(path: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet part file under `path`, by relative path."""
    root = Path(str(path).removeprefix("file:"))
    return {
        str(f.relative_to(root)): f.stat().st_mtime_ns
        for f in root.rglob("part-*.parquet")
    }
