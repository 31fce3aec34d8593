"""Score topic messages into the fraud store, and backfill exported history with the same logic."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.fraud import records
from millrace.fraud.model import (
    FraudModel,
    alert_columns,
    is_alert,
    is_flagged,
    prediction,
    score_records,
)
from millrace.fraud.rules import RuleSet
from millrace.fraud.store import MAIN_TABLES, FraudStore
from millrace.functions.times import (
    floor_time,
    month_start,
    round_to_millisecond,
    utc_date,
)
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import cached
from millrace.sources.databases import Database, DatabaseTable, Sink
from millrace.sources.tables import Table
from millrace.streaming.batches import append_stream, for_each_batch

log = logging.getLogger(__name__)

# Leading columns shared by all stored rows.
_COMMON_COLUMNS = ("transaction_id", "received_at", "processed_at")


def add_processing_metadata(parsed_df: DataFrame) -> DataFrame:
    """Add the transaction ID and a single processing timestamp shared by all output tables."""
    now = F.lit(datetime.now(UTC)).alias("processed_at")
    return parsed_df.select("*", records.transaction_id(), now)


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse readable messages and add the processing metadata needed to build store rows."""
    return add_processing_metadata(records.readable(messages))


def _source_columns() -> list[Column]:
    return [
        records.source(),
        round_to_millisecond(records.happened_at()).alias("event_time"),
    ]


def _prediction_columns(model: FraudModel, rules: RuleSet) -> list[Column | str]:
    version = F.lit(model.version).alias("model_version")
    return [prediction(), "fraud_score", version, *rules.summary()]


def build_raw_rows(events: DataFrame, load_no: int) -> DataFrame:
    """Build raw table rows containing each event's original payload."""
    payload = F.col("payload").alias("raw_payload")
    return events.select(
        *_COMMON_COLUMNS, *_source_columns(), payload, F.lit(load_no).alias("load_no")
    )


def build_feature_rows(events: DataFrame, model: FraudModel) -> DataFrame:
    """Build rows with each event's fields as JSON and its unscaled and scaled feature vectors."""
    vectors = model.inputs().alias("inputs"), model.scaled().alias("scaled")
    return model.encoded(events).select(
        *_COMMON_COLUMNS, records.as_json().alias("features"), *vectors
    )


def build_rule_log_rows(events: DataFrame, rules: RuleSet) -> DataFrame:
    """Build one log row per matched rule in each event's `hits`."""
    return rules.log_rows(events, *_COMMON_COLUMNS)


def build_prediction_rows(
    events: DataFrame, model: FraudModel, rules: RuleSet
) -> DataFrame:
    """Build prediction rows from the output of `judge`, with top features for flagged events."""
    top_features = F.when(
        is_flagged(), F.to_json(model.top_features()["feature"])
    ).otherwise("[]")
    prediction_cols = *_prediction_columns(model, rules), top_features.alias(
        "top_features"
    )
    return events.select(*_COMMON_COLUMNS, *_source_columns(), *prediction_cols)


def build_displaced_rows(events: DataFrame) -> DataFrame:
    """Return events received on a different UTC date from the one in their transaction ID."""
    id_times_df = events.select(
        *_COMMON_COLUMNS, floor_time(records.happened_at(), 1).alias("id_time")
    )
    return id_times_df.filter(utc_date("id_time") != utc_date("received_at"))


def build_alert_rows(events: DataFrame) -> DataFrame:
    """Build alert rows for scored events whose `fraud_score` exceeds the alert threshold."""
    return events.filter(is_alert()).select(
        *_COMMON_COLUMNS, "fraud_score", *alert_columns()
    )


def judge(events: DataFrame, model: FraudModel, rules: RuleSet) -> DataFrame:
    """Apply the model and the rules, adding the `fraud_score` and `hits` columns."""
    return model.encoded(events).select(
        "*", model.score().alias("fraud_score"), rules.hits
    )


def alerts_in(messages: DataFrame, model: FraudModel) -> DataFrame:
    """Score messages and return deduplicated alerts. Only alert rows are shuffled."""
    events = model.encoded(parse_events(messages)).withColumn(
        "fraud_score", model.score()
    )
    return build_alert_rows(events).distinct()


def append_raw(messages: DataFrame, raw_table: Table, load_no: int) -> None:
    """Insert a load's readable messages into the raw table, skipping those already present."""
    raw_table.insert_new(
        build_raw_rows(parse_events(messages.distinct()), load_no),
        raw_table.extent(messages),
    )


def write_mirror(df: DataFrame, mirror: Table) -> None:
    """Insert a main table's deduplicated rows into its analytics mirror, skipping existing rows.

    The mirror derives `processed_at` from the topic timestamp, so a replayed row is written to the
    same monthly partition.
    """
    mirror.insert_new(df.withColumn("processed_at", floor_time("received_at", 1)))


def repair_mirrors(
    spark: SparkSession,
    store: FraudStore,
    mirrors: Mapping[str, Table],
    since: datetime | None = None,
) -> None:
    """Backfill missing rows in the analytics mirrors from the store, without modifying it."""
    for name, mirror in mirrors.items():
        write_mirror(store.table(name).read_since(spark, since), mirror)


@dataclass(frozen=True)
class ScoringJob:
    """Scores messages, applies the rules and writes to every table in the store."""

    store: FraudStore
    model: FraudModel
    rules: RuleSet
    mirrors: Mapping[str, Table] = field(default_factory=dict)
    sink: Sink | None = None

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the store's checkpoint."""
        return for_each_batch(
            messages, self.write, self.store.checkpoint, trigger_interval
        )

    def write(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Parse and score a batch once, then store it. Retries insert only the missing rows."""
        spark, store = messages.sparkSession, self.store
        parsed_df = add_processing_metadata(records.parse(messages.distinct()))
        with cached(judge(parsed_df, self.model, self.rules)) as batch_df:
            extent = store.raw.extent(batch_df)
            if not extent.n_rows:
                return
            events = batch_df.filter("readable")
            outputs = {
                "raw": build_raw_rows(events, batch_id),
                "predictions": build_prediction_rows(events, self.model, self.rules),
                "features": build_feature_rows(events, self.model),
                "rules_log": build_rule_log_rows(events, self.rules),
                "alerts": build_alert_rows(events),
                "dead_letters": records.dead_letters(batch_df),
            }
            raw_write, *other_writes = (
                partial(store.table(n).insert_new, outputs[n], extent) for n in outputs
            )
            mirror_writes = (
                partial(self._try_mirror, n, outputs[n], batch_id) for n in self.mirrors
            )
            # Write raw rows first, so no other table references a transaction missing from raw.
            run_concurrently(
                spark,
                raw_write,
                partial(store.displaced.insert_new, build_displaced_rows(events)),
            )
            run_concurrently(spark, *other_writes, *mirror_writes)
            for name in MAIN_TABLES if self.sink else ():
                self.sink(f"fraud_{name}", store.table(name), outputs[name])
        log.info("batch %d: %d messages", batch_id, extent.n_rows)

    def _try_mirror(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write to a mirror, logging failures so an analytics outage does not block scoring.

        Missing rows are backfilled later.
        """
        mirror = self.mirrors[name]
        try:
            write_mirror(df, mirror)
        except Exception:
            log.exception(
                "batch %d is missing from the mirror at %s", batch_id, mirror.path
            )


def start_alerts(
    messages: DataFrame,
    model: FraudModel,
    alerts: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start an alerts-only stream, so alerts are not delayed by the other store writes."""
    return append_stream(
        messages, partial(alerts_in, model=model), alerts, checkpoint, trigger_interval
    )


def alert_database_table(database: Database) -> DatabaseTable:
    """Return the definition of the alert table read by case management tools."""
    columns = {
        "transaction_id": f"{database.text_type} NOT NULL",
        "fraud_score": "DOUBLE PRECISION",
        "alert_level": "VARCHAR(10)",
        "reason": "VARCHAR(100)",
        "created_at": "TIMESTAMP",
    }
    return DatabaseTable(
        database, "case_alerts", columns, ("transaction_id",), time="created_at"
    )


def export_alerts(alerts: DataFrame, table: DatabaseTable) -> None:
    """Insert new alerts into the database. A failed write raises and leaves the table unchanged."""
    table.export(alerts.withColumnRenamed("received_at", "created_at"))


def filter_by_months(transactions: DataFrame, months: Iterable[int]) -> DataFrame:
    """Filter to the given months, using timestamp ranges to allow predicate pushdown."""
    predicate = F.lit(False)
    for month in months:
        received_at = F.col("received_at")
        start = F.lit(month_start(month))
        end = F.lit(month_start(month, 1))
        predicate |= (received_at >= start) & (received_at < end)
    return transactions.filter(predicate)


def backfill(
    transactions: DataFrame,
    model: FraudModel,
    rules: RuleSet,
    history: Table,
    months: Sequence[int] | None = None,
) -> None:
    """Score exported transactions for all or selected months and overwrite their predictions."""
    if months is not None:
        transactions = filter_by_months(transactions, months)
    scored_df = score_records(transactions, model, "txn_id", "received_at", rules.hits)
    predictions = scored_df.select(
        "txn_id", "received_at", *_prediction_columns(model, rules)
    )
    if history.settle(transactions.sparkSession):
        history.rewrite(predictions, map(str, months or ()))
    else:
        history.append(predictions)
