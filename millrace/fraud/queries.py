"""Fraud jobs and reports that run on the tables in a data directory.

Jobs that persist tables write them to a scratch directory and read their result back from it.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fraud import (
    dashboard,
    evaluation,
    features,
    records,
    scoring,
    summaries,
    training,
)
from millrace.fraud.live import LiveProfiles, MinuteTrend, PayloadDeduplicator
from millrace.fraud.model import (
    INTERCEPT,
    FraudModel,
    is_alert,
    prediction,
    score_records,
)
from millrace.fraud.rules import RuleSet
from millrace.fraud.schema import FIELDS, MESSAGES, MODEL, RULES, TRANSACTIONS
from millrace.fraud.store import FraudStore, history_table, mirror_tables
from millrace.functions.times import get_max_timestamp
from millrace.operators.ranking import latest
from millrace.plans.lineage import make_scratch_folder
from millrace.plans.small import create_local_dataframe
from millrace.sources.topics import MESSAGE_KEY, FolderTopic

PURGE_AFTER = timedelta(hours=48)


def _load_model(spark: SparkSession, data_dir: str) -> FraudModel:
    return FraudModel.load(spark, MODEL.path_in(data_dir))


def _load_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet.load(spark, RULES.path_in(data_dir))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_exports(spark, TRANSACTIONS.path_in(data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.parse_events(MESSAGES.read(spark, data_dir))


def _score_transactions(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return score_records(
        _read_transactions(spark, data_dir),
        _load_model(spark, data_dir),
        "txn_id",
        *columns,
    )


def _create_store(spark: SparkSession) -> FraudStore:
    return FraudStore.open(spark, make_scratch_folder(spark, "fraud-store"))


def _create_populated_store(spark: SparkSession, data_dir: str) -> FraudStore:
    job = scoring.ScoringJob(
        _create_store(spark), _load_model(spark, data_dir), _load_rules(spark, data_dir)
    )
    job.start(MESSAGES.stream(spark, data_dir)).awaitTermination()
    return job.store


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported transactions to a file-backed topic and return the stored messages."""
    messages = records.to_messages(_read_transactions(spark, data_dir))
    topic = FolderTopic(f"{make_scratch_folder(spark, 'fraud-topic')}/messages")
    topic.send(messages)
    return topic.read_sent(messages)


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all messages, including unreadable ones, into typed columns."""
    parsed = records.parse(MESSAGES.read(spark, data_dir))
    return parsed.select(*MESSAGE_KEY, "received_at", *FIELDS).distinct()


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with no usable fields and return the dead-letter table."""
    table = _create_store(spark).dead_letters
    table.insert_new(
        records.dead_letters(records.parse(MESSAGES.read(spark, data_dir))).distinct()
    )
    return table.read(spark).select(*table.columns)


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, how often each field is missing or invalid and therefore imputed."""
    return evaluation.field_quality(MESSAGES.read(spark, data_dir))


def scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring job on the topic and return the predictions table."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    mirrors = mirror_tables(make_scratch_folder(spark, "fraud-mirror"), "predictions")
    job = scoring.ScoringJob(_create_store(spark), model, rules, mirrors)
    job.start(MESSAGES.stream(spark, data_dir)).awaitTermination()
    return job.store.predictions.read(spark).select(
        "transaction_id",
        "prediction",
        "fraud_score",
        "model_version",
        "violated_rules",
        "violated_rule_count",
    )


def store_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reset and reload the store, returning each table's row count after each phase."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    root = make_scratch_folder(spark, "fraud-store")

    def populate() -> FraudStore:
        job = scoring.ScoringJob(FraudStore.open(spark, root), model, rules)
        job.start(MESSAGES.stream(spark, data_dir)).awaitTermination()
        return job.store

    phases = {
        "loaded": populate,
        "reset": lambda: FraudStore.reset(spark, root),
        "reloaded": populate,
    }
    row_counts = [
        (phase, *entry)
        for phase, run in phases.items()
        for entry in run().row_counts(spark).items()
    ]
    return create_local_dataframe(
        spark, row_counts, "phase string, table_name string, n_rows bigint"
    )


def cascade_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the store, purge events older than 48 hours and return row counts per table."""
    as_of = get_max_timestamp(MESSAGES.read(spark, data_dir), "received_at")
    return _create_populated_store(spark, data_dir).purge(spark, as_of - PURGE_AFTER)


def stored_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the store and look up the last alert, first transaction and a SQL injection ID."""
    store = _create_populated_store(spark, data_dir)
    # The stored timestamp is rounded, so order by the record's event time and its ID suffix.
    event_time = F.from_json("features", "event_time double")["event_time"].alias(
        "event_time"
    )
    message_key = [
        F.split_part("transaction_id", F.lit("_"), F.lit(n)).cast("long")
        for n in (-2, -1)
    ]
    sort_key = F.struct(records.happened_at(), *message_key)
    stored = store.features.read(spark).select(
        "transaction_id", "received_at", event_time
    )
    alerts = stored.join(store.alerts.read(spark), "transaction_id", "left_semi")
    ids = {
        alerts.agg(F.max_by("transaction_id", sort_key)).first()[0],
        stored.agg(F.min_by("transaction_id", sort_key)).first()[0],
        "x' OR '1'='1",
    }
    return reduce(
        DataFrame.union,
        (dashboard.read_stored_case(spark, store, lookup_id) for lookup_id in ids),
    )


def rules_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to every message and return the rule-log table."""
    rules = _load_rules(spark, data_dir)
    table = _create_store(spark).rules_log
    events = _events(spark, data_dir).select("*", rules.hits)
    table.insert_new(scoring.build_rule_log_rows(events, rules).distinct())
    return table.read(spark).select(
        "transaction_id", "rule_id", "feature", "value", "value_text", "note"
    )


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each event's fields and model input vectors, and return the feature table."""
    table = _create_store(spark).features
    deduplicated = (
        _events(spark, data_dir).select(*MESSAGE_KEY, "received_at", *FIELDS).distinct()
    )
    events = scoring.add_processing_metadata(deduplicated)
    table.insert_new(scoring.build_feature_rows(events, _load_model(spark, data_dir)))
    return table.read(spark).select("transaction_id", "features", "inputs", "scaled")


def alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every streamed event that scores above 0.8 and return the alert table."""
    model = _load_model(spark, data_dir)
    store = _create_store(spark)
    messages = MESSAGES.stream(spark, data_dir)
    scoring.start_alerts(
        messages, model, store.alerts, store.checkpoint
    ).awaitTermination()
    return store.alerts.read(spark).select(
        "transaction_id", "fraud_score", "alert_level", "reason"
    )


def analytics_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions to the analytics mirror and return its contents."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    mirror = mirror_tables(make_scratch_folder(spark, "fraud-mirror"))["predictions"]
    scored = scoring.judge(_events(spark, data_dir), model, rules)
    scoring.write_mirror(
        scoring.build_prediction_rows(scored, model, rules).distinct(), mirror
    )
    return mirror.read(spark).drop("model_version", "violated_rules", "top_features")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for the full export history into monthly partitions and return them."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    history = history_table(make_scratch_folder(spark, "fraud-history"))
    scoring.backfill(_read_transactions(spark, data_dir), model, rules, history)
    return history.read(spark).select(
        "txn_id",
        "yyyymm",
        "prediction",
        "fraud_score",
        "violated_rules",
        "violated_rule_count",
    )


def minute_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the per-minute trend by event time, excluding late events."""
    job = MinuteTrend(make_scratch_folder(spark, "fraud-trend"))
    job.start(
        MESSAGES.stream(spark, data_dir), _load_model(spark, data_dir)
    ).awaitTermination()
    return job.trend.current(spark)


def resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each event's first occurrence with its occurrence count."""
    job = PayloadDeduplicator(make_scratch_folder(spark, "fraud-resends"))
    job.start(MESSAGES.stream(spark, data_dir)).awaitTermination()
    return job.events.current(spark).drop("digest", "sent_at")


def user_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions and return the resulting user profiles."""
    job = LiveProfiles(make_scratch_folder(spark, "fraud-profiles"))
    exported = TRANSACTIONS.stream(spark, data_dir)
    job.catch_up(exported, _load_model(spark, data_dir)).awaitTermination()
    return job.profiles.current(spark)


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history into the daily summary table in monthly batches and return the table."""
    model = _load_model(spark, data_dir)
    statistics = summaries.DailyStatistics(make_scratch_folder(spark, "fraud-days"))
    for load_id, transactions in summaries.iter_monthly_batches(
        _read_transactions(spark, data_dir)
    ):
        statistics.add(load_id, transactions, model)
    return statistics.read(spark)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history into the profile table in monthly batches and return the table."""
    model = _load_model(spark, data_dir)
    profiles = summaries.UserProfiles(make_scratch_folder(spark, "fraud-users"))
    for load_id, transactions in summaries.iter_monthly_batches(
        _read_transactions(spark, data_dir)
    ):
        profiles.add(load_id, transactions, model)
    return profiles.read(spark)


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device log and return its summary per device and event type."""
    device_log = summaries.DeviceLog(make_scratch_folder(spark, "fraud-devices"))
    device_log.add(_read_transactions(spark, data_dir), _load_model(spark, data_dir))
    return device_log.activity(spark)


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by shared devices, with their known fraud."""
    return summaries.find_device_rings(_read_transactions(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the dictionary of category codes, in order of first appearance."""
    artifacts = features.FeatureArtifacts(make_scratch_folder(spark, "fraud-features"))
    artifacts.fit_codes(_read_transactions(spark, data_dir))
    return artifacts.codes(spark)


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's numeric features, imputing missing values with the feature mean."""
    return features.impute_means(_read_transactions(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a standard scaler, and return it with the range of the scaled values."""
    artifacts = features.FeatureArtifacts(make_scratch_folder(spark, "fraud-features"))
    artifacts.fit_scaler(_read_transactions(spark, data_dir))
    return artifacts.scaler(spark)


def batch_fitted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's scores with scores from codes and means refitted hourly."""
    return features.score_with_batch_refit(
        _events(spark, data_dir), _load_model(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between the labelled history and the live stream."""
    return features.compute_feature_drift(
        _read_transactions(spark, data_dir), _events(spark, data_dir)
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and save the deployed model's weights, and return them with the objective value."""
    fit = training.refit_weights(
        _read_transactions(spark, data_dir), _load_model(spark, data_dir)
    )
    rows = []
    if fit is not None:
        fit.model.save(spark, f"{make_scratch_folder(spark, 'fraud-model')}/model")
        weights = {feature.name: feature.weight for feature in fit.model.features}
        weights[INTERCEPT] = fit.model.intercept
        rows = [
            (name, weight, fit.objective, fit.n_train)
            for name, weight in weights.items()
        ]
    schema = "feature string, weight double, objective double, n_train bigint"
    return create_local_dataframe(spark, rows, schema)


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new model, then reload it and score the held-out transactions."""
    train_df, test_df = training.split(_read_transactions(spark, data_dir))
    path = f"{make_scratch_folder(spark, 'fraud-model')}/model"
    training.train(train_df).save(spark, path)
    return score_records(
        test_df, FraudModel.load(spark, path), "txn_id", "fraud_bool"
    ).select("*", prediction())


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model against the labels across decision thresholds."""
    labelled = records.filter_labelled(_read_transactions(spark, data_dir))
    model = _load_model(spark, data_dir)
    return evaluation.threshold_report(
        score_records(labelled, model, "txn_id", "fraud_bool")
    )


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rules and how often the valid ones match the live stream."""
    return evaluation.validate_rules(
        _events(spark, data_dir), _load_rules(spark, data_dir)
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule against the labels, including fraud it catches that the model misses."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    return evaluation.rule_precision(_read_transactions(spark, data_dir), model, rules)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs as of the latest transaction."""
    as_of = get_max_timestamp(TRANSACTIONS.read(spark, data_dir), "received_at")
    return dashboard.kpis(_score_transactions(spark, data_dir, "received_at"), as_of)


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs over the 500 latest transactions, so that changes show up immediately."""
    model = _load_model(spark, data_dir)
    transactions = _read_transactions(spark, data_dir)
    ranked = latest(
        transactions,
        "received_at",
        500,
        lambda recent: score_records(recent, model, "txn_id", "received_at"),
        ties=[F.desc("txn_id")],
    )
    return dashboard.kpis(ranked, get_max_timestamp(transactions, "received_at"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of scores, split by prediction."""
    return dashboard.score_histogram(_score_transactions(spark, data_dir))


def per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged transactions per minute of arrival time."""
    return dashboard.per_minute(_score_transactions(spark, data_dir, "received_at"))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each source's transactions into high, medium and low risk."""
    return dashboard.risk_tiers(_score_transactions(spark, data_dir, "source_id"))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per source, for comparison with the thresholds."""
    return dashboard.score_quantiles(_score_transactions(spark, data_dir, "source_id"))


def daily_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user and device counts, per day and overall."""
    return dashboard.daily_distinct_counts(TRANSACTIONS.read(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently violated rules."""
    rules = _load_rules(spark, data_dir)
    hits = evaluation.find_rule_hits(
        _read_transactions(spark, data_dir), ["txn_id"], rules
    )
    return dashboard.top_rules(hits)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest transactions with risk level, status and violated rule count."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    n_rules = F.size(rules.hits).alias("violated_rule_count")
    ranked = latest(
        _read_transactions(spark, data_dir),
        "received_at",
        30,
        lambda recent: score_records(recent, model, "txn_id", "received_at", n_rules),
        ties=[F.desc("txn_id")],
    )
    return dashboard.format_transaction_list(ranked, "txn_id")


def _latest_alerts(transactions: DataFrame, model: FraudModel, n: int) -> DataFrame:
    def find_alerts(recent: DataFrame) -> DataFrame:
        return score_records(recent, model, "txn_id", "received_at").filter(is_alert())

    return latest(transactions, "received_at", n, find_alerts, ties=[F.desc("txn_id")])


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest high-risk alerts."""
    ranked = _latest_alerts(
        _read_transactions(spark, data_dir), _load_model(spark, data_dir), 10
    )
    return dashboard.format_alert_list(ranked, "txn_id")


def transaction_lookup(
    spark: SparkSession, data_dir: str, txn_id: int | None = None
) -> DataFrame:
    """Look up a transaction's fields, defaulting to the transaction of the latest alert."""
    transactions = _read_transactions(spark, data_dir)
    model = _load_model(spark, data_dir)
    if txn_id is None:
        alert = _latest_alerts(transactions, model, 1).first()
        txn_id = alert.txn_id if alert else None
    return dashboard.look_up_transaction(
        transactions, txn_id, model, _load_rules(spark, data_dir)
    )


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case record for each transaction with its fields, prediction and violated rules."""
    model = _load_model(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    return dashboard.build_case_records(
        _read_transactions(spark, data_dir), model, rules
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contributed most to each flagged transaction's score."""
    return dashboard.top_features(
        _read_transactions(spark, data_dir), _load_model(spark, data_dir)
    )
