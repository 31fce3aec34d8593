"""Output tables of the scoring job and their maintenance operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fraud.records import parse_id_timestamp
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import materialize
from millrace.plans.small import create_local_dataframe
from millrace.sources import files
from millrace.sources.tables import Table, partition_by_day, partition_by_month
from millrace.sources.topics import MESSAGE_COLUMNS, MESSAGE_KEY

MAIN_TABLES = ("raw", "predictions", "features", "rules_log", "alerts")

# Deletes from the raw table cascade to these tables.
DEPENDENT_TABLES = ("predictions", "rules_log")

ALL_TABLES = (*MAIN_TABLES, "dead_letters", "displaced")

_GENERATION_PREFIX = "generation-"
_SOURCE_COLUMNS = {"source_id": "string", "event_time": "timestamp"}
_SCORING_COLUMNS = {
    "prediction": "int",
    "fraud_score": "double",
    "model_version": "string",
    "violated_rules": "string",
    "violated_rule_count": "int",
}
_PREDICTION_COLUMNS = {**_SCORING_COLUMNS, "top_features": "string", **_SOURCE_COLUMNS}
_RULE_HIT_COLUMNS = {
    "rule_id": "string",
    "feature": "string",
    "value": "double",
    "value_text": "string",
    "note": "string",
}
_ALERT_COLUMNS = {"fraud_score": "double", "alert_level": "string", "reason": "string"}


def _transaction_table(
    path: str, columns: Mapping[str, str], *extra_keys: str
) -> Table:
    timestamp_columns = {"received_at": "timestamp", "processed_at": "timestamp"}
    return Table(
        path,
        {"transaction_id": "string", **columns, **timestamp_columns},
        ("transaction_id", *extra_keys),
        partition_by_day("received_at"),
        order=("received_at",),
    )


@dataclass(frozen=True)
class FraudStore:
    """The scoring job's tables and checkpoint, kept in one folder because they must stay in sync.

    Transaction tables are partitioned by received date, so a transaction has the same partition
    in each. Its ID encodes the event date, which usually matches. `displaced` indexes the
    exceptions by ID timestamp, so any ID can be looked up without a full scan.
    """

    checkpoint: str
    raw: Table
    predictions: Table
    features: Table
    rules_log: Table
    alerts: Table
    dead_letters: Table
    displaced: Table

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> FraudStore:
        """Open the latest generation under `root`, creating any missing tables."""
        store = cls.in_folder(
            _generation_folder(root, max(_list_generations(spark, root), default=0))
        )
        for name in ALL_TABLES:
            store.table(name).create(spark)
        return store

    @classmethod
    def reset(cls, spark: SparkSession, root: str) -> FraudStore:
        """Atomically discard the tables and checkpoint, then recreate the tables.

        The store switches to a new generation folder, so a crash cannot leave the checkpoint and
        data out of sync. Tables from older generations are then truncated. Their checkpoints
        contain no rows and are never read again.
        """
        old_generations = _list_generations(spark, root)
        if old_generations:
            files.make_folder(spark, _generation_folder(root, max(old_generations) + 1))
        for generation in old_generations:
            tables = map(
                cls.in_folder(_generation_folder(root, generation)).table, ALL_TABLES
            )
            run_concurrently(
                spark, *(partial(t.delete_where, spark, F.lit(True)) for t in tables)
            )
        return cls.open(spark, root)

    @classmethod
    def in_folder(cls, folder: str) -> FraudStore:
        return cls(
            checkpoint=f"{folder}/checkpoint",
            raw=_transaction_table(
                f"{folder}/raw",
                {**_SOURCE_COLUMNS, "raw_payload": "string", "load_no": "int"},
            ),
            predictions=_transaction_table(
                f"{folder}/predictions", _PREDICTION_COLUMNS
            ),
            features=_transaction_table(
                f"{folder}/features",
                {
                    "features": "string",
                    "inputs": "array<double>",
                    "scaled": "array<double>",
                },
            ),
            rules_log=_transaction_table(
                f"{folder}/rules_log", _RULE_HIT_COLUMNS, "rule_id"
            ),
            alerts=_transaction_table(f"{folder}/alerts", _ALERT_COLUMNS),
            dead_letters=Table(
                f"{folder}/dead_letters",
                {**MESSAGE_COLUMNS, "reason": "string"},
                MESSAGE_KEY,
                partition_by_day("received_at"),
            ),
            displaced=Table(
                f"{folder}/displaced",
                {
                    "transaction_id": "string",
                    "id_time": "timestamp",
                    "received_at": "timestamp",
                },
                ("transaction_id",),
                partition_by_month("id_time"),
                order=("id_time",),
            ),
        )

    def table(self, name: str) -> Table:
        return getattr(self, name)

    def row_counts(self, spark: SparkSession) -> dict[str, int]:
        """Return the current row count of each main table."""
        counts = self._ids_in(spark, MAIN_TABLES).groupBy("table_name").count()
        return dict.fromkeys(MAIN_TABLES, 0) | dict(counts.collect())

    def census(self, spark: SparkSession) -> DataFrame:
        """Count rows and distinct messages in each main table and the dead-letter table."""

        def count_table(name: str, *key_columns: str) -> DataFrame:
            aggs = F.count("*").alias("n_rows"), F.count_distinct(*key_columns).alias(
                "n_messages"
            )
            return (
                self.table(name).read(spark).agg(F.lit(name).alias("table_name"), *aggs)
            )

        counts = [count_table(name, "transaction_id") for name in MAIN_TABLES]
        return reduce(
            DataFrame.union, counts, count_table("dead_letters", *MESSAGE_KEY)
        )

    def days_of(self, spark: SparkSession, transaction_id: str | None) -> list[str]:
        """Return the only partition that can contain the transaction, or [] for a malformed ID."""
        if (id_time := parse_id_timestamp(transaction_id)) is None:
            return []
        candidates = self.displaced.read(spark, [f"{id_time:%Y%m}"]).filter(
            F.col("id_time") == F.lit(id_time)
        )
        matches = candidates.filter(F.col("transaction_id") == F.lit(transaction_id))
        return [*self.raw.extent(matches).partitions] or [f"{id_time:%Y-%m-%d}"]

    def orphans(self, spark: SparkSession) -> DataFrame:
        """Count rows per dependent table for each transaction ID that is missing from `raw`."""
        return (
            self._ids_in(spark, DEPENDENT_TABLES)
            .join(self.raw.read(spark), "transaction_id", "left_anti")
            .groupBy("table_name", "transaction_id")
            .agg(F.count("*").alias("n_rows"))
        )

    def purge(self, spark: SparkSession, cutoff: datetime) -> DataFrame:
        """Delete transactions with an event time before `cutoff` and return per-table row counts.

        Dependent rows are deleted before raw rows, so an interrupted purge leaves no orphans
        and a retry finds the same transactions.
        """
        for name in (*DEPENDENT_TABLES, "raw"):
            self.table(name).settle(spark)
        n_before = self.row_counts(spark)
        expired = self.raw.read(spark).filter(F.col("event_time") < F.lit(cutoff))
        expired_keys = materialize(expired.select("transaction_id", "received_at"))
        days = self.raw.extent(expired_keys).partitions

        def delete_from(table: Table) -> None:
            table.rewrite(
                table.read(spark, days).join(
                    expired_keys, "transaction_id", "left_anti"
                ),
                days,
            )

        if days:
            dependents = map(self.table, DEPENDENT_TABLES)
            run_concurrently(
                spark, *(partial(delete_from, table) for table in dependents)
            )
            delete_from(self.raw)
        n_after = self.row_counts(spark)
        return create_local_dataframe(
            spark,
            [
                (name, n, n - n_after[name], n_after[name])
                for name, n in n_before.items()
            ],
            "table_name string, n_before bigint, n_deleted bigint, n_after bigint",
        )

    def _ids_in(self, spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
        id_dfs = (
            self.table(name)
            .read(spark)
            .select(F.lit(name).alias("table_name"), "transaction_id")
            for name in table_names
        )
        return reduce(DataFrame.union, id_dfs)


def mirror_tables(folder: str, *table_names: str) -> dict[str, Table]:
    """Return the named analytics mirrors (all by default), laid out for time-range scans."""

    def build_mirror(
        name: str, columns: Mapping[str, str], secondary_sort: str, *extra_keys: str
    ) -> Table:
        columns = {"transaction_id": "string", **columns, "processed_at": "timestamp"}
        partitioning = partition_by_month("processed_at")
        order = ("processed_at", secondary_sort)
        return Table(
            f"{folder}/{name}",
            columns,
            ("transaction_id", *extra_keys),
            partitioning,
            order,
        )

    mirrors = {
        "predictions": build_mirror(
            "predictions", _PREDICTION_COLUMNS, "transaction_id"
        ),
        "rules_log": build_mirror(
            "rules_log", _RULE_HIT_COLUMNS, "transaction_id", "rule_id"
        ),
        "alerts": build_mirror("alerts", _ALERT_COLUMNS, "fraud_score"),
    }
    return {name: mirrors[name] for name in table_names or mirrors}


def history_table(path: str) -> Table:
    """Return the table of predictions for exported transactions."""
    return Table(
        path,
        {"txn_id": "bigint", "received_at": "timestamp", **_SCORING_COLUMNS},
        ("txn_id",),
        partition_by_month("received_at"),
        order=("txn_id",),
    )


def _generation_folder(root: str, generation: int) -> str:
    return f"{root}/{_GENERATION_PREFIX}{generation:04d}"


def _list_generations(spark: SparkSession, root: str) -> list[int]:
    parts = (
        name.partition(_GENERATION_PREFIX) for name in files.list_names(spark, root)
    )
    return [int(suffix) for head, _, suffix in parts if not head and suffix.isdigit()]
