"""Tests for scoring job failure recovery and fraud store maintenance."""

import logging
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.fraud import dashboard, records, scoring, sql, summaries
from millrace.fraud.model import Feature, FraudModel
from millrace.fraud.rules import RuleSet
from millrace.fraud.schema import MESSAGES, MODEL, RULES, TRANSACTIONS
from millrace.fraud.store import MAIN_TABLES, FraudStore, history_table, mirror_tables
from millrace.functions.times import get_time_range
from millrace.sources.tables import Table
from millrace.streaming.health import read_checkpoint_state
from tests.build import (
    NOON,
    at,
    get_parquet_mtimes,
    make_df,
    make_message_rows,
    messages,
    collect_sorted_rows,
)
from tests.compare import assert_has_sql_rows, run_sql


class FailingWriteTable(Table):
    def _write(self, *args) -> None:
        raise OSError("made-up outage")


def with_outage(store: FraudStore, table_name: str) -> FraudStore:
    return replace(
        store, **{table_name: FailingWriteTable(**vars(store.table(table_name)))}
    )


@pytest.fixture
def job(spark, small_data_dir, tmp_path) -> scoring.ScoringJob:
    return scoring.ScoringJob(
        FraudStore.open(spark, str(tmp_path / "store")),
        FraudModel.load(spark, MODEL.path_in(small_data_dir)),
        RuleSet.load(spark, RULES.path_in(small_data_dir)),
    )


@pytest.fixture(scope="module")
def full_sizes(small_data_dir) -> dict[str, int]:
    row_counts = run_sql(
        small_data_dir, f"{sql.LIVE}, {sql.TABLE_SIZES} FROM sizes"
    ).to_pylist()
    return {row["table_name"]: row["n_rows"] for row in row_counts}


@pytest.mark.parametrize("failing", ["raw", "rules_log"])
def test_write_failure_fails_batch_and_restart_recovers(
    spark, small_data_dir, job, full_sizes, failing
):
    failing_job = replace(job, store=with_outage(job.store, failing))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        failing_job.start(MESSAGES.stream(spark, small_data_dir)).awaitTermination()
    spark.streams.resetTerminated()
    assert read_checkpoint_state(spark, job.store.checkpoint).batch_in_flight
    assert job.store.orphans(spark).isEmpty()
    job.start(MESSAGES.stream(spark, small_data_dir)).awaitTermination()
    assert job.store.row_counts(spark) == full_sizes


def test_mirror_outage_is_logged_and_repairable(
    spark, small_data_dir, job, full_sizes, tmp_path, caplog
):
    mirrors = mirror_tables(str(tmp_path / "mirror"))
    failing_mirrors = {
        name: FailingWriteTable(**vars(mirror)) for name, mirror in mirrors.items()
    }
    with caplog.at_level(logging.ERROR):
        replace(job, mirrors=failing_mirrors).write(
            MESSAGES.read(spark, small_data_dir)
        )
    assert caplog.text.count("missing from the mirror") == 3
    assert job.store.row_counts(spark) == full_sizes
    for _ in range(2):
        scoring.repair_mirrors(spark, job.store, mirrors)
    expected = {"predictions": sql.ANALYTICS_MIRROR, "rules_log": sql.RULES_LOG}
    for name, reference_sql in (expected | {"alerts": sql.ALERTS}).items():
        assert_has_sql_rows(mirrors[name].read(spark), small_data_dir, reference_sql)


def test_sink_receives_raw_rows_first_and_errors_propagate(spark, job):
    received = []

    def failing_sink(name, table, df):
        received.append((name, df.select(*table.columns).count()))
        if name == "fraud_rules_log":
            raise OSError("made-up outage")

    with pytest.raises(OSError):
        replace(job, sink=failing_sink).write(
            messages(spark, [{"velocity_24h": 10.0}, "no JSON"])
        )
    assert received == [
        (f"fraud_{name}", n) for name, n in zip(MAIN_TABLES, (1, 1, 1, 2))
    ]


def test_stores_top_features_only_for_flagged_transactions(spark, job):
    weights = {
        "income": 1.0,
        "customer_age": 2.0,
        "velocity_6h": 1.0,
        "velocity_4w": -1.0,
    }
    model = FraudModel(
        tuple(Feature(name, 0, 0.0, 1.0, w) for name, w in weights.items())
    )
    replace(job, model=model).write(
        messages(spark, [dict.fromkeys(weights, 1), {"income": -1}])
    )
    stored = collect_sorted_rows(job.store.predictions.read(spark), "top_features")
    assert stored == [('["customer_age","income","velocity_6h"]',), ("[]",)]


def test_batch_without_alerts_writes_no_alert_file(spark, job):
    low_risk_df = messages(spark, [{"credit_risk_score": 0.0}])
    job.write(low_risk_df)
    assert job.store.raw.read(spark).count() == 1
    assert get_parquet_mtimes(job.store.alerts.path) == {}


def test_missing_model_or_rules_fails_fast(spark, tmp_path):
    for load, name in (
        (FraudModel.load, "m"),
        (RuleSet.load, "r"),
        (RuleSet.load, "r.json"),
    ):
        with pytest.raises(FileNotFoundError):
            load(spark, str(tmp_path / name))
    with pytest.raises(ValueError, match="names no feature"):
        FraudModel.from_table(make_df(spark, MODEL.columns, []))


def test_reset_clears_store_and_preserves_unrelated_files(
    spark, small_data_dir, job, tmp_path
):
    root = tmp_path / "store"
    (root / "notes.txt").write_text("not the job's")
    job.start(MESSAGES.stream(spark, small_data_dir)).awaitTermination()
    FraudStore.reset(spark, str(root))
    reopened = FraudStore.open(spark, str(root))
    assert reopened.row_counts(spark) == dict.fromkeys(MAIN_TABLES, 0)
    assert job.store.census(spark).filter("n_rows > 0").isEmpty()
    assert spark.read.parquet(job.store.raw.path).isEmpty()
    assert not read_checkpoint_state(spark, reopened.checkpoint).exists
    assert (root / "notes.txt").exists()
    assert Path(FraudStore.reset(spark, str(tmp_path / "absent")).raw.path).is_dir()


def test_interrupted_purge_leaves_no_orphans_and_can_be_retried(
    spark, small_data_dir, job
):
    job.write(MESSAGES.read(spark, small_data_dir))
    store = job.store
    min_time, max_time = get_time_range(store.raw.read(spark), "event_time")
    cutoff = max_time - (max_time - min_time) / 3
    raw_times = collect_sorted_rows(
        store.raw.read(spark), "transaction_id", "event_time"
    )
    retained_ids = [key for key, time in raw_times if time >= cutoff]
    with pytest.raises(OSError):
        with_outage(store, "raw").purge(spark, cutoff)
    assert store.orphans(spark).isEmpty()
    store.purge(spark, cutoff)
    for table in (store.raw, store.predictions):
        assert [
            key for (key,) in collect_sorted_rows(table.read(spark), "transaction_id")
        ] == retained_ids
        assert spark.read.parquet(table.path).count() == len(retained_ids)
    assert store.orphans(spark).isEmpty()
    assert {
        n for (n,) in collect_sorted_rows(store.purge(spark, cutoff), "n_deleted")
    } == {0}


def test_case_lookup_and_orphan_detection(spark, job):
    job.write(
        messages(spark, [{"velocity_24h": 10.0, "source_id": "a"}, {"source_id": "b"}])
    )
    store = job.store
    first_id, _ = (
        key for (key,) in collect_sorted_rows(store.raw.read(spark), "transaction_id")
    )
    case_df = dashboard.read_stored_case(spark, store, first_id)
    assert case_df.count() == 34
    violations = collect_sorted_rows(
        case_df.filter("size(rule_ids) > 0"), "field", "value", "rule_ids"
    )
    assert violations == [("velocity_24h", 10.0, ["R1", "R15"])]
    assert dashboard.read_stored_case(spark, store, "' OR '1' = '1").isEmpty()
    store.raw.delete_where(spark, records.source() == "a")
    assert collect_sorted_rows(store.orphans(spark)) == [
        ("predictions", first_id, 1),
        ("rules_log", first_id, 2),
    ]


def test_late_transaction_lookup_reads_only_arrival_date_partition(spark, job):
    late_row, other_row = make_message_rows(
        [{"event_time": 1_000_000_000.5}, {"income": 1.0}]
    )
    job.write(
        make_df(
            spark, MESSAGES.columns, [late_row, other_row | {"received_at": at(days=3)}]
        )
    )
    case_df = dashboard.read_stored_case(spark, job.store, "1000000000_SRC_0_0")
    assert collect_sorted_rows(case_df.dropna(subset="value"), "field", "value") == [
        ("event_time", 1e9 + 0.5)
    ]
    assert all(f"day={NOON.date()}" in path for path in case_df.inputFiles())
    assert (
        dashboard.read_stored_case(spark, job.store, "1000000000_SRC_0_9").inputFiles()
        == []
    )


def test_export_ids_are_stable_and_unique_across_files(spark, tmp_path):
    def read_ids(name: str) -> list[tuple]:
        return collect_sorted_rows(
            records.read_exports(spark, str(tmp_path / name)), "income", "txn_id"
        )

    for name in ("monday.csv", "tuesday.csv"):
        (tmp_path / name).write_text("income\n1\n2\n3\n")
        os.utime(tmp_path / name, (0, 0))
    assert (
        len({txn_id for _, txn_id in read_ids("monday.csv") + read_ids("tuesday.csv")})
        == 6
    )
    assert read_ids("monday.csv") == sorted(
        read_ids("monday.csv"), key=lambda row: row[1]
    )


def test_backfill_overwrites_only_requested_month(spark, small_data_dir, job, tmp_path):
    transactions = records.from_export(TRANSACTIONS.read(spark, small_data_dir))
    history = history_table(str(tmp_path / "history"))
    scoring.backfill(transactions, job.model, job.rules, history)
    n_rows = history.read(spark).count()
    other_mtimes = {
        name: t
        for name, t in get_parquet_mtimes(history.path).items()
        if "202510" not in name
    }
    scoring.backfill(
        transactions, replace(job.model, version="v2"), job.rules, history, [202510]
    )
    versions = collect_sorted_rows(
        history.read(spark).select("yyyymm", "model_version").distinct()
    )
    assert versions == [(202509, "v1"), (202510, "v2"), (202511, "v1")]
    assert history.read(spark).count() == n_rows
    assert other_mtimes.items() <= get_parquet_mtimes(history.path).items()
    scoring.backfill(transactions.limit(0), job.model, job.rules, history, [202510])
    assert history.read(spark).filter("yyyymm = 202510").isEmpty()


def test_summaries_ignore_replayed_batch(spark, small_data_dir, job, tmp_path):
    transactions = records.from_export(TRANSACTIONS.read(spark, small_data_dir))
    daily_stats = summaries.DailyStatistics(str(tmp_path / "days"))
    user_profiles = summaries.UserProfiles(str(tmp_path / "users"))
    batches = list(summaries.iter_monthly_batches(transactions))
    for name, batch_df in (*reversed(batches), batches[1]):
        daily_stats.add(name, batch_df, job.model)
        user_profiles.add(name, batch_df, job.model)
    assert_has_sql_rows(daily_stats.read(spark), small_data_dir, sql.DAILY_STATISTICS)
    assert_has_sql_rows(user_profiles.read(spark), small_data_dir, sql.USER_PROFILES)


def test_device_rings_are_transitive_and_distinguish_user_and_device_ids(spark):
    edges = [
        ("u3", "d1", 1),
        ("u2", "d1", 0),
        ("u2", "d2", 1),
        ("u1", "d2", None),
        ("d1", "u3", 0),
    ]
    edges += [("u9", None, 1), (None, "d1", 1)]
    rows = [
        {
            "txn_id": i,
            "received_at": NOON,
            "user_id": user,
            "device_id": device,
            "fraud_bool": label,
        }
        for i, (user, device, label) in enumerate(edges)
    ]
    assert collect_sorted_rows(
        summaries.find_device_rings(make_df(spark, TRANSACTIONS.columns, rows * 2))
    ) == [
        ("d1", "d1", 1, 1, 0),
        *((user, "u1", 3, 2, 2) for user in ("u1", "u2", "u3")),
    ]
