"""CLI commands for `millrace fraud`. Exports are Parquet, or CSV if the path ends in `.csv`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.fraud import dashboard, evaluation, records, scoring, summaries, training
from millrace.fraud.features import FeatureArtifacts
from millrace.fraud.live import LiveProfiles, MinuteTrend, PayloadDeduplicator
from millrace.fraud.model import FraudModel, score_records
from millrace.fraud.rules import RuleSet
from millrace.fraud.schema import TRANSACTIONS
from millrace.fraud.store import ALL_TABLES, FraudStore, history_table, mirror_tables
from millrace.operators.ranking import top
from millrace.sources.databases import Database, SinkName, open_sink
from millrace.sources.tables import TARGET_FILE_BYTES
from millrace.sources.topics import open_topic, send

Panel = Literal[
    "kpis", "histogram", "per-minute", "risk", "rules", "transactions", "alerts"
]


def publish(
    spark: SparkSession, exports: str, topic: str, per_second: float | None = None
) -> None:
    """Publish exported transactions to a topic as JSON messages."""
    messages = records.to_messages(records.read_exports(spark, exports))
    send(messages, open_topic(topic), "txn_id", per_second)


def score(
    spark: SparkSession,
    topic: str,
    store: str,
    model: str,
    rules: str,
    mirror: str | None = None,
    sink: SinkName | None = None,
    model_version: str = "v1",
    every: str | None = None,
) -> StreamingQuery:
    """Score messages from a topic, apply the rules and write the results to the store.

    --mirror is a directory for copies of the predictions, rule log and alerts, partitioned by
    month. --sink database also writes each batch to the database set by spark.millrace.jdbc.*.
    --every sets a trigger interval, such as '10 seconds'; without it, the job stops once caught up.
    """
    job = scoring.ScoringJob(
        model=FraudModel.load(spark, model, model_version),
        rules=RuleSet.load(spark, rules),
        sink=open_sink(spark, sink),
        mirrors=mirror_tables(mirror) if mirror else {},
        store=FraudStore.open(spark, store),
    )
    return job.start(open_topic(topic).stream(spark), every)


def backfill(
    spark: SparkSession,
    exports: str,
    history: str,
    model: str,
    rules: str,
    months: Sequence[int] | None = None,
) -> None:
    """Score exported transactions and write monthly partitions, e.g. --months 202509 202510."""
    fraud_model = FraudModel.load(spark, model)
    rule_set = RuleSet.load(spark, rules)
    transactions = records.read_exports(spark, exports)
    scoring.backfill(
        transactions, fraud_model, rule_set, history_table(history), months
    )


def trend(
    spark: SparkSession, topic: str, folder: str, model: str, every: str | None = None
) -> StreamingQuery:
    """Maintain total and flagged event counts in one-minute event-time windows."""
    messages = open_topic(topic).stream(spark)
    return MinuteTrend(folder).start(messages, FraudModel.load(spark, model), every)


def drop_resends(
    spark: SparkSession, topic: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events resent by a producer, keeping the first occurrence."""
    return PayloadDeduplicator(folder).start(open_topic(topic).stream(spark), every)


def follow_users(
    spark: SparkSession, exports: str, folder: str, model: str, every: str | None = None
) -> None:
    """Update user profiles incrementally as export files arrive."""
    job = LiveProfiles(folder)
    transactions = TRANSACTIONS.stream_path(spark, exports)
    fraud_model = FraudModel.load(spark, model)
    if every is None:
        job.catch_up(transactions, fraud_model).awaitTermination()
    else:
        job.start_scoring(transactions, fraud_model, every)
        job.start_profiles(spark, every)
        spark.streams.awaitAnyTermination()


def show_live(
    spark: SparkSession,
    folder: str,
    job: Literal["trend", "drop-resends", "follow-users"],
    since: datetime | None = None,
) -> DataFrame:
    """Show the current output of a streaming job; --since filters by event time."""
    if job == "follow-users" and since:
        raise ValueError("user profiles have no time to select by")
    output_tables = {
        "trend": MinuteTrend(folder).trend,
        "drop-resends": PayloadDeduplicator(folder).events,
        "follow-users": LiveProfiles(folder).profiles,
    }
    return output_tables[job].current(spark, since)


def summarise(
    spark: SparkSession, exports: str, folder: str, model: str, load: str
) -> None:
    """Merge a batch of exports into the daily statistics, user profiles and device log.

    --load identifies the batch. Rerunning with the same name is a no-op.
    """
    transactions = records.read_exports(spark, exports)
    fraud_model = FraudModel.load(spark, model)
    summaries.DailyStatistics(f"{folder}/daily_statistics").add(
        load, transactions, fraud_model
    )
    summaries.UserProfiles(f"{folder}/user_profiles").add(
        load, transactions, fraud_model
    )
    summaries.DeviceLog(f"{folder}/device_log").add(transactions, fraud_model)


def train(spark: SparkSession, exports: str, model: str) -> DataFrame:
    """Train a model, save it to a new directory (--model) and evaluate it on a holdout set."""
    train_df, holdout_df = training.split(records.read_exports(spark, exports))
    training.train(train_df).save(spark, model)
    predictions = score_records(
        holdout_df, FraudModel.load(spark, model), "txn_id", "fraud_bool"
    )
    return evaluation.threshold_report(predictions)


def fit_features(spark: SparkSession, exports: str, folder: str) -> None:
    """Fit the category encoder and the scaler, and save them to a new directory."""
    artifacts = FeatureArtifacts(folder)
    transactions = records.read_exports(spark, exports)
    artifacts.fit_codes(transactions)
    artifacts.fit_scaler(transactions)


def refit(
    spark: SparkSession,
    exports: str,
    model: str,
    new_model: str,
    features: str | None = None,
) -> None:
    """Refit a model's weights on all labelled transactions and save it to a new directory.

    --features is a directory written by fit-features. If set, its category encoder and scaler
    replace the model's before refitting.
    """
    base_model = FraudModel.load(spark, model)
    if features:
        base_model = FeatureArtifacts(features).applied_to(spark, base_model)
    fit_result = training.refit_weights(
        records.read_exports(spark, exports), base_model
    )
    if fit_result is None:
        raise ValueError("refitting needs transactions with each of the two labels")
    fit_result.model.save(spark, new_model)


def check_rules(spark: SparkSession, rules: str, topic: str) -> DataFrame:
    """Report invalid rules and count the topic's messages that match each valid rule."""
    events = records.readable(open_topic(topic).read(spark))
    return evaluation.validate_rules(events, RuleSet.load(spark, rules))


def export_alerts(
    spark: SparkSession, store: str, since: datetime | None = None
) -> None:
    """Export stored alerts to case_alerts in the database set by spark.millrace.jdbc.*."""
    table = scoring.alert_database_table(Database.from_settings(spark))
    scoring.export_alerts(
        FraudStore.open(spark, store).alerts.read_since(spark, since), table
    )


def export(
    spark: SparkSession,
    store: str,
    tables: Sequence[Literal["raw", "predictions", "features", "rules_log", "alerts"]],
    since: datetime | None = None,
) -> None:
    """Export store tables to the configured JDBC database, prefixing their names with 'fraud_'."""
    database = Database.from_settings(spark)
    source = FraudStore.open(spark, store)
    for name in tables:
        table = source.table(name)
        database.copy(f"fraud_{name}", table, table.read_since(spark, since))


def repair_mirror(
    spark: SparkSession, store: str, mirror: str, since: datetime | None = None
) -> None:
    """Backfill rows that the analytics mirror missed during an outage."""
    scoring.repair_mirrors(
        spark, FraudStore.open(spark, store), mirror_tables(mirror), since
    )


def show(
    spark: SparkSession, store: str, panel: Panel, since: datetime | None = None
) -> DataFrame:
    """Show a dashboard panel computed from the store."""
    fraud_store = FraudStore.open(spark, store)
    predictions = fraud_store.predictions.read_since(spark, since)
    newest_first = [F.desc("received_at"), F.desc("transaction_id")]
    panels = {
        "kpis": lambda: dashboard.kpis(predictions, datetime.now(UTC)),
        "histogram": lambda: dashboard.score_histogram(predictions),
        "per-minute": lambda: dashboard.per_minute(predictions),
        "risk": lambda: dashboard.risk_tiers(predictions),
        "rules": lambda: dashboard.top_rules(
            fraud_store.rules_log.read_since(spark, since)
        ),
        "transactions": lambda: dashboard.format_transaction_list(
            top(predictions, 30, newest_first), "transaction_id"
        ),
        "alerts": lambda: dashboard.format_alert_list(
            top(fraud_store.alerts.read_since(spark, since), 10, newest_first),
            "transaction_id",
        ),
    }
    return panels[panel]()


def look_up(spark: SparkSession, store: str, transaction_id: str) -> DataFrame:
    """Show a stored transaction, one row per field, with its score and violated rules."""
    return dashboard.read_stored_case(
        spark, FraudStore.open(spark, store), transaction_id
    )


def audit(spark: SparkSession, store: str) -> DataFrame:
    """Find orphaned prediction and rule-log rows that have no matching raw record."""
    return FraudStore.open(spark, store).orphans(spark)


def purge(spark: SparkSession, store: str, before: datetime) -> DataFrame:
    """Delete transactions with an event time before the cutoff, along with their dependent rows."""
    return FraudStore.open(spark, store).purge(spark, before)


def compact(
    spark: SparkSession,
    store: str,
    mirror: str | None = None,
    since: datetime | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact small files in all store and mirror tables. Stop the scoring job first."""
    mirrors = mirror_tables(mirror).values() if mirror else ()
    for table in (*map(FraudStore.open(spark, store).table, ALL_TABLES), *mirrors):
        table.compact(spark, table.partitions(spark, since), target_bytes)


def reset(spark: SparkSession, store: str) -> None:
    """Reset the store to empty tables; the next run replays the topic from the beginning."""
    FraudStore.reset(spark, store)
