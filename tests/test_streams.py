"""Test that streaming results are correct regardless of input order, batching and restarts."""

import pytest
from pyspark.sql import SparkSession

from millrace.fraud import scoring
from millrace.fraud import sql as fraud_sql
from millrace.fraud.live import LiveProfiles, MinuteTrend, PayloadDeduplicator
from millrace.fraud.model import FraudModel
from millrace.fraud.rules import RuleSet
from millrace.fraud.schema import MESSAGES, MODEL, RULES, TRANSACTIONS
from millrace.fraud.store import FraudStore, mirror_tables
from millrace.monitoring import sql as monitoring_sql
from millrace.monitoring.alert_rules import default_rules
from millrace.monitoring.logs import LINES, LogStore, Route
from millrace.monitoring.series import SAMPLES
from millrace.monitoring.watch import AlertMonitor
from millrace.streaming.health import (
    read_checkpoint_state,
    track_progress,
    get_offset_backlog,
    get_progress_table,
)
from tests.build import (
    get_parquet_mtimes,
    write_stream_files,
    make_shuffled_batches,
    collect_sorted_rows,
)
from tests.compare import assert_has_sql_rows, run_sql


@pytest.fixture(scope="module")
def model(spark, data_dir) -> FraudModel:
    return FraudModel.load(spark, MODEL.path_in(data_dir))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    """Return a function that runs a job for one micro-batch, then restarts it for two more.

    The last commit is deleted from the job's checkpoints before the restart to simulate a crash
    just before the commit was recorded. This forces that micro-batch to be reprocessed.
    """

    def run_with_restart(dataset, start_query) -> None:
        first_batch, *remaining_batches = make_shuffled_batches(data_dir, dataset, 3)
        start_query(
            dataset.stream_path(
                spark, write_stream_files(tmp_path / "input", first_batch), 1
            )
        ).awaitTermination()
        for commit_file in list(tmp_path.glob("job/**/commits/*")):
            commit_file.unlink()
        start_query(
            dataset.stream_path(
                spark, write_stream_files(tmp_path / "input", *remaining_batches), 1
            )
        ).awaitTermination()

    return run_with_restart


def test_fraud_scoring(spark, data_dir, replay, folder, model, tmp_path):
    rules = RuleSet.load(spark, RULES.path_in(data_dir))
    store = FraudStore.open(spark, folder)
    mirrors = mirror_tables(str(tmp_path / "mirror"))
    replay(MESSAGES, scoring.ScoringJob(store, model, rules, mirrors).start)
    for table_path, expected_sql in {
        store.raw.path: f"{fraud_sql.LIVE} {fraud_sql.RAW_ROWS}",
        store.predictions.path: fraud_sql.PREDICTIONS,
        store.features.path: fraud_sql.FEATURE_STORE,
        store.rules_log.path: fraud_sql.RULES_LOG,
        store.alerts.path: fraud_sql.ALERTS,
        store.dead_letters.path: fraud_sql.DEAD_LETTERS,
        mirrors["predictions"].path: fraud_sql.ANALYTICS_MIRROR,
        mirrors["rules_log"].path: fraud_sql.RULES_LOG,
        mirrors["alerts"].path: fraud_sql.ALERTS,
    }.items():
        assert_has_sql_rows(spark.read.parquet(table_path), data_dir, expected_sql)


def test_scoring_preserves_active_spark_session(spark, small_data_dir, folder, model):
    rules = RuleSet.load(spark, RULES.path_in(small_data_dir))
    job = scoring.ScoringJob(FraudStore.open(spark, folder), model, rules)
    job.start(MESSAGES.stream(spark, small_data_dir)).awaitTermination()
    assert SparkSession.getActiveSession() is spark


def test_fraud_alerts(spark, data_dir, replay, folder, model):
    store = FraudStore.open(spark, folder)
    replay(
        MESSAGES,
        lambda df: scoring.start_alerts(df, model, store.alerts, store.checkpoint),
    )
    assert_has_sql_rows(store.alerts.read(spark), data_dir, fraud_sql.ALERTS)


def test_fraud_trend_routes_late_events_to_separate_table(
    spark, data_dir, replay, folder, model
):
    job = MinuteTrend(folder)
    replay(MESSAGES, lambda df: job.start(df, model))
    assert_has_sql_rows(job.trend.current(spark), data_dir, fraud_sql.MINUTE_TREND)
    on_time_count = sum(
        n for (n,) in collect_sorted_rows(job.trend.current(spark), "n_events")
    )
    valid_count = run_sql(data_dir, fraud_sql.PREDICTIONS).num_rows
    assert job.too_late.read(spark).count() == valid_count - on_time_count > 0


def test_fraud_payload_deduplication(spark, data_dir, replay, folder):
    job = PayloadDeduplicator(folder)
    replay(MESSAGES, job.start)
    assert_has_sql_rows(
        job.events.current(spark), data_dir, fraud_sql.DEDUPLICATED_EVENTS
    )


def test_fraud_profiles_before_and_after_compaction(
    spark, data_dir, replay, folder, model
):
    job = LiveProfiles(folder)
    replay(TRANSACTIONS, lambda df: job.catch_up(df, model))
    # Profiles were committed once for each of the three input batches.
    assert (
        read_checkpoint_state(spark, f"{folder}/checkpoints/profiles").last_committed
        == 2
    )
    assert_has_sql_rows(
        job.profiles.current(spark), data_dir, fraud_sql.LIVE_USER_PROFILES
    )
    job.profiles.compact(spark)
    assert_has_sql_rows(
        job.profiles.table.read(spark), data_dir, fraud_sql.LIVE_USER_PROFILES
    )


def test_fraud_profiles_update_from_new_files_while_both_queries_run(
    spark, data_dir, folder, model, tmp_path
):
    job = LiveProfiles(folder)
    input_dir = tmp_path / "input"
    transactions_df = TRANSACTIONS.stream_path(spark, write_stream_files(input_dir))
    queries = job.start_scoring(transactions_df, model, "1 second"), job.start_profiles(
        spark, "1 second"
    )
    try:
        write_stream_files(
            tmp_path / "waiting", *make_shuffled_batches(data_dir, TRANSACTIONS, 2)
        )
        for file in sorted((tmp_path / "waiting").iterdir()):
            # Add files atomically so a running query never reads a partial file.
            (input_dir / file.name).hardlink_to(file)
            for query in (*queries, queries[-1]):
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_has_sql_rows(
        job.profiles.current(spark), data_dir, fraud_sql.LIVE_USER_PROFILES
    )


def test_log_shipping(spark, data_dir, replay, folder):
    store = LogStore(folder)
    replay(LINES, lambda df: store.start(df, Route()))
    assert_has_sql_rows(store.table.read(spark), data_dir, monitoring_sql.SHIPPED_LINES)


def test_default_alert_rules(spark, data_dir, replay, folder):
    monitor = AlertMonitor(folder, default_rules())
    replay(SAMPLES, monitor.start)
    assert_has_sql_rows(
        monitor.alerts.read(spark), data_dir, monitoring_sql.ALERT_HISTORY
    )


def test_restart_without_new_input_writes_nothing(spark, small_data_dir, folder):
    store = LogStore(folder)
    store.start(LINES.stream(spark, small_data_dir), Route()).awaitTermination()
    mtimes_before = get_parquet_mtimes(folder)
    store.start(LINES.stream(spark, small_data_dir), Route()).awaitTermination()
    assert get_parquet_mtimes(folder) == mtimes_before != {}


def test_kafka_source_offset_backlog():
    source = {"latestOffset": {"t": {"0": 50, "1": 7}}, "endOffset": {"t": {"0": 45}}}
    assert get_offset_backlog(source) == 12
    assert (
        get_offset_backlog({"latestOffset": None, "endOffset": {"logOffset": 0}})
        is None
    )
