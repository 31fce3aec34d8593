"""Aggregate tables that are updated incrementally with each load."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import PartitionSpec, Table

LOADS_PER_FOLD = 32

_COMPACTED = "folded"


@dataclass(frozen=True)
class RunningTotals:
    """A table of `sums` and `maxima` per `key`, each a mapping of column names to types.

    Each load is written to its own partition, so its cost is proportional to its size and no
    existing data is rewritten. Loads are periodically compacted into one partition. The emptied
    partitions are kept for idempotency: a replayed load is never counted twice, however late.
    """

    path: str
    key: Mapping[str, str]
    sums: Mapping[str, str]
    maxima: Mapping[str, str]

    @property
    def table(self) -> Table:
        columns = {**self.key, **self.sums, **self.maxima, "load": "string"}
        key = tuple(self.key)
        return Table(
            self.path,
            columns,
            key,
            PartitionSpec("part", "string", "load", F.col),
            order=key,
        )

    def add(self, load: str, totals: DataFrame) -> None:
        """Merge one load's totals, given as one row per key. Other keys are unchanged."""
        spark = totals.sparkSession
        partition = f"load-{hashlib.sha256(load.encode()).hexdigest()[:32]}"
        if partition in self.table.settle(spark):
            return
        self.table.replace_partitions(totals.withColumn("load", F.lit(partition)))
        load_partitions = set(self.table.partitions(spark)) - {_COMPACTED}
        if partition in load_partitions and len(load_partitions) % LOADS_PER_FOLD == 0:
            self.fold(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per key, aggregated across all loads."""
        self.table.create(spark)
        return (
            self.table.read(spark)
            .groupBy(*self.key)
            .agg(
                *(F.sum(name).alias(name) for name in self.sums),
                *(F.max(name).alias(name) for name in self.maxima),
            )
        )

    def fold(self, spark: SparkSession) -> None:
        """Compact the table to one row per key in a single rewrite."""
        compacted_df = self.read(spark).withColumn("load", F.lit(_COMPACTED))
        self.table.rewrite(
            compacted_df, self.table.locate(spark, F.lit(True)).partitions
        )
