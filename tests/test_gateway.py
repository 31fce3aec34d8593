from pathlib import Path

import pytest

from millrace.gateway import reports, sql
from millrace.gateway.archive import (
    Archive,
    TieredStorage,
    monthly_table,
    read_last_months,
)
from millrace.gateway.records import COLUMNS, RECORDS
from millrace.sources.tables import Table
from tests.build import NOON, at, get_parquet_mtimes, make_df, collect_sorted_rows
from tests.compare import assert_matches_sql


def make_duplicated_records(spark, *rows: dict):
    """Build a DataFrame of test records with IDs 'a', 'b', ..., each appearing twice."""
    records = [
        {"id": chr(97 + i), "created_at": NOON, **row} for i, row in enumerate(rows)
    ]
    return make_df(spark, COLUMNS, records * 2)


def test_each_record_is_archived_or_rejected_exactly_once(spark, tmp_path):
    archive = Archive(str(tmp_path))
    for _ in range(2):
        archive.load(
            make_duplicated_records(
                spark, *({"latency_ms": ms} for ms in (None, 2**32 - 1, 2**32, -1))
            )
        )
    columns = "id", "latency_ms", "priority", "partner", "event_time", "send_dt"
    assert collect_sorted_rows(archive.accepted.read(spark), *columns) == [
        ("a", 0, 0, "", NOON, None),
        ("b", 2**32 - 1, 0, "", NOON, None),
    ]
    assert collect_sorted_rows(
        archive.rejected.read(spark), "id", "partner", "reason"
    ) == [
        ("c", None, "latency_ms above 4294967295"),
        ("d", None, "latency_ms below 0"),
    ]


def get_ids_by_tier(spark, tiers: TieredStorage) -> dict[str, str]:
    rows_by_tier = {
        tier: collect_sorted_rows(tiers.table(tier).read(spark), "id")
        for tier in tiers.locations
    }
    return {
        tier: "".join(key for (key,) in keys) for tier, keys in rows_by_tier.items()
    }


def test_tiering_moves_records_by_age_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    tiers = TieredStorage.under(str(tmp_path))
    rows = [
        {"event_time": at(days=-days), "phone": "+000"}
        for days in (-5, 89.99, 90, 364.99, 365)
    ]
    tiers.settle(
        spark,
        NOON,
        make_duplicated_records(
            spark, *rows, {"created_at": at(days=-100), "phone": "+000"}
        ),
    )
    assert get_ids_by_tier(spark, tiers) == {"hot": "ab", "warm": "cdf", "cold": "e"}

    with monkeypatch.context() as patch:
        patch.setattr(Table, "delete_where", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tiers.settle(spark, at(days=1))
    tiers.settle(spark, at(days=1))
    assert get_ids_by_tier(spark, tiers) == {"hot": "a", "warm": "bcf", "cold": "de"}

    tiers.settle(spark, at(days=400), make_duplicated_records(spark, rows[0]))
    assert get_ids_by_tier(spark, tiers) == {"hot": "", "warm": "", "cold": "abcdef"}
    assert tiers.table("cold").read(spark).filter("phone IS NULL").isEmpty()


def test_month_report_reads_only_last_three_monthly_partitions(spark, tmp_path):
    failures = [
        {"status": "failed", "error_code": code} for code in ("E2", "E10", None, None)
    ]
    older_rows = [{"created_at": at(days=-days), "sms_id": "s"} for days in (60, 90)]
    table = monthly_table(str(tmp_path))
    table.append(
        make_duplicated_records(
            spark, *failures, {"status": "FAILED", "error_code": "E2"}, *older_rows
        ).distinct()
    )
    for name in get_parquet_mtimes(tmp_path):
        if "202412" in name:
            Path(tmp_path, name).write_text("deliberately corrupted for the test")
    assert collect_sorted_rows(
        reports.month_report(read_last_months(spark, table, 3))
    ) == [
        (202501, "", 1, 1, 0, None),
        (202503, "", 5, 0, 4, "E10"),
    ]


def test_archive_defaults_are_not_counted_as_sms_or_errors(spark, data_dir, tmp_path):
    archive = Archive(str(tmp_path))
    archive.load(RECORDS.read(spark, data_dir))
    report = reports.month_report(archive.last_months(spark, 3))
    assert assert_matches_sql(report, data_dir, sql.MONTH_REPORT) > 0


def test_flags_duplicates(spark):
    rows = [
        {"sms_id": "s", "event_time": at(seconds=1)},
        {"sms_id": "s"},
        {"sms_id": "s", "event_time": NOON},
        {"sms_id": "s", "stage": "send"},
        {},
        {},
    ]
    actual = collect_sorted_rows(
        reports.flag_duplicates(make_duplicated_records(spark, *rows)),
        "id",
        "is_duplicate",
        "first_id",
    )
    assert actual == [
        ("a", 1, "b"),
        ("b", 0, "b"),
        ("c", 1, "b"),
        ("d", 0, "d"),
        ("e", 0, "e"),
        ("f", 0, "f"),
    ]
