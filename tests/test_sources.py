import re
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.operators import matching
from millrace.plans import lineage
from millrace.plans.concurrent import run_concurrently
from millrace.plans.small import create_local_dataframe
from millrace.sources import files, tables, topics
from millrace.sources.csv_files import read_csv, write_csv
from millrace.sources.databases import URL_SETTING, Database, DatabaseTable
from millrace.sources.datasets import to_ddl
from millrace.sources.tables import Table, partition_by_day
from tests.build import NOON, at, get_parquet_mtimes, collect_sorted_rows

COLUMNS = {"id": "int", "at": "timestamp", "text": "string"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    empty_table = Table(
        str(tmp_path / "table"),
        COLUMNS,
        ("id",),
        partition_by_day("at"),
        order=("at", "id"),
    )
    empty_table.create(spark)
    return empty_table


def rows(spark, *entries: tuple[int, int, str]):
    """Build a DataFrame from (id, hours after noon, text) tuples."""
    timestamped_rows = [(key, at(hours=hours), text) for key, hours, text in entries]
    return create_local_dataframe(
        spark, timestamped_rows, "id int, at timestamp, text string"
    )


def test_new_table_is_empty_and_create_is_idempotent(spark, table):
    assert table.read(spark).dtypes == [*COLUMNS.items(), ("day", "date")]
    assert table.read(spark).isEmpty()
    table.append(rows(spark, (1, 0, "a")))
    table.create(spark)
    assert table.read(spark).count() == 1


def test_insert_new_adds_new_keys_without_updating_existing_rows(spark, table):
    table.insert_new(rows(spark, (1, 0, "first"), (2, 24, "first")))
    for _ in range(2):
        table.insert_new(rows(spark, (2, 24, "again"), (3, 24, "new"), (4, 48, "new")))
    expected = [(1, "first"), (2, "first"), (3, "new"), (4, "new")]
    assert collect_sorted_rows(table.read(spark), "id", "text") == expected


def test_files_from_interrupted_write_are_not_committed(spark, table):
    batch_df = rows(spark, (1, 0, "a"))
    task_output_dir = f"{table.path}/_temporary/0/task_20250314_0001_m_000000"
    batch_df.write.parquet(f"{task_output_dir}/day={NOON.date()}")
    table.insert_new(batch_df)
    assert collect_sorted_rows(table.read(spark), "id") == [(1,)]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise ConnectionError("a made-up loss of the executor")

    batch_df = rows(spark, *((key, 0, "a") for key in range(40)))
    table.insert_new(
        batch_df.mapInArrow(fail_first_attempt, batch_df.schema), table.extent(batch_df)
    )
    assert collect_sorted_rows(table.read(spark), "id") == [(key,) for key in range(40)]


def test_directory_with_unmanaged_files_is_not_overwritten(spark, table, tmp_path):
    batch_df = rows(spark, (1, 0, "a"))
    batch_df.write.parquet(str(tmp_path / "theirs" / f"day={NOON.date()}"))
    mtimes_before = get_parquet_mtimes(tmp_path)
    misconfigured_table = replace(table, path=str(tmp_path / "theirs"))
    for operation in (
        lambda: misconfigured_table.replace_partitions(batch_df),
        lambda: misconfigured_table.delete_where(spark, F.lit(True)),
        lambda: write_csv(batch_df, str(tmp_path), "theirs"),
    ):
        with pytest.raises(FileExistsError):
            operation()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_small_insert_into_large_table_skips_existing_keys(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "SEARCH_FROM_BYTES", 1)
    table.insert_new(rows(spark, (1, 0, "first"), (2, 1, "first"), (3, 2, "first")))
    table.insert_new(rows(spark, (1, 0, "again"), (4, 2, "new")))
    expected = [(1, "first"), (2, "first"), (3, "first"), (4, "new")]
    assert collect_sorted_rows(table.read(spark), "id", "text") == expected


@pytest.mark.parametrize("load_size", [3, matching.MAX_BROADCAST_KEYS + 1])
def test_filter_by_keys_returns_each_match_once_for_any_batch_size(spark, load_size):
    stored_df = rows(spark, (1, 0, "a"), (2, 0, "b"), (3, 0, None))
    batch_df = rows(spark, (7, 0, "a"), (8, 0, "a"), (9, 0, None))
    assert collect_sorted_rows(
        matching.filter_by_keys(stored_df, batch_df, ["text"], load_size), "id"
    ) == [(1,), (3,)]


def test_compaction_merges_only_requested_partitions(spark, table):
    for key in range(3):
        table.insert_new(rows(spark, (key, 0, "a"), (key + 10, 24, "b")))
    rows_before = collect_sorted_rows(table.read(spark))
    table.compact(spark, [str(NOON.date()), "1999-01-01"])
    assert collect_sorted_rows(table.read(spark)) == rows_before
    assert len(get_parquet_mtimes(table.path)) == 1 + 3


def test_insert_and_upsert_prune_unaffected_partitions(spark, table):
    table.append(rows(spark, (1, 0, "a"), (2, 24, "b")))
    for name in get_parquet_mtimes(table.path):
        if "03-14" in name:
            Path(table.path, name).write_text("deliberately corrupted for the test")
    table.insert_new(rows(spark, (2, 24, "b"), (3, 25, "c")))
    table.upsert(rows(spark, (3, 25, "changed")))
    assert collect_sorted_rows(table.read_since(spark, at(hours=24)), "id", "text") == [
        (2, "b"),
        (3, "changed"),
    ]


def test_delete_rewrites_only_affected_partitions(spark, table):
    table.append(rows(spark, (1, 0, "x"), (2, 24, "x"), (3, 24, None), (4, 48, "kept")))
    unaffected_mtimes = {
        name: mtime
        for name, mtime in get_parquet_mtimes(table.path).items()
        if "03-16" in name
    }
    assert table.delete_where(spark, F.col("text") == "x") == 2
    assert table.delete_where(spark, F.col("text") == "x") == 0
    assert collect_sorted_rows(table.read(spark), "id") == [(3,), (4,)]
    assert unaffected_mtimes.items() <= get_parquet_mtimes(table.path).items()


class MidCommitFailureTable(Table):
    """Table that fails an overwrite after deleting old files but before committing new ones."""

    def _write(self, df, mode, path=None) -> None:
        for name in get_parquet_mtimes(self.path):
            if name.startswith(f"day={NOON.date()}"):
                Path(self.path, name).unlink()
        raise OSError("made-up kill")


@pytest.mark.parametrize("same_run", [True, False])
def test_rewrite_recovers_from_mid_commit_failure_without_data_loss(
    spark, table, monkeypatch, same_run
):
    table.append(
        rows(spark, (1, 0, "x"), (2, 1, "kept"), (3, 24, "x"), (4, 48, "kept"))
    )
    with pytest.raises(OSError, match="made-up kill"):
        MidCommitFailureTable(**vars(table)).delete_where(spark, F.col("text") == "x")
    if not same_run:
        monkeypatch.setattr(files, "_working_folders", set())
    assert collect_sorted_rows(table.read(spark), "id") == [(2,), (4,)]
    assert table.delete_where(spark, F.col("text") == "x") == 0
    table.insert_new(rows(spark, (2, 1, "again"), (5, 1, "new")))
    expected = [(2, "kept"), (4, "kept"), (5, "new")]
    assert collect_sorted_rows(table.read(spark), "id", "text") == expected
    assert collect_sorted_rows(spark.read.parquet(table.path), "id", "text") == expected


def test_compaction_is_retryable_and_idempotent(spark, table):
    for start_key in range(0, 1200, 100):
        table.append(
            rows(
                spark,
                *((key, 0, f"text {key}") for key in range(start_key, start_key + 100)),
            )
        )
    with pytest.raises(OSError, match="made-up kill"):
        MidCommitFailureTable(**vars(table)).compact(spark, target_bytes=9000)
    table.compact(spark, target_bytes=9000)
    (sizes,), compacted_mtimes = table.file_sizes(spark).values(), get_parquet_mtimes(
        table.path
    )
    assert 1 < len(sizes) < 12 and sorted(sizes)[1] >= 9000 / 4
    assert collect_sorted_rows(table.read(spark), "id") == [
        (key,) for key in range(1200)
    ]
    table.compact(spark, target_bytes=9000)
    assert get_parquet_mtimes(table.path) == compacted_mtimes


class PlanPrintingTable(Table):
    def _write(self, df, mode, path=None) -> None:
        df.explain()
        super()._write(df, mode, path)


def test_compaction_sorts_merged_files_without_shuffle(spark, table, capsys):
    for key in (2, 0, 1):
        table.append(rows(spark, (key, key, "a"), (key + 10, key + 24, "b")))
    PlanPrintingTable(**vars(table)).compact(spark)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Exchange" not in plans
    merged_files = (
        pq.read_table(Path(table.path, name))
        for name in sorted(get_parquet_mtimes(table.path))
    )
    assert [file["id"].to_pylist() for file in merged_files] == [
        [0, 1, 2],
        [10, 11, 12],
    ]


@pytest.mark.parametrize(
    "keys", [[0, 1, 2], [3, 4], [0, 1, 2, 3, None], [2, 3, 4, None]]
)
def test_large_insert_compares_only_key_columns(
    spark, table, monkeypatch, capsys, keys
):
    monkeypatch.setattr(tables, "KEYS_FIRST_FROM_ROWS", 1, raising=False)
    table.append(rows(spark, *((key, 0, "first") for key in range(3))))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        PlanPrintingTable(**vars(table)).insert_new(
            rows(spark, *((key, 0, "later") for key in keys))
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search("SortMergeJoin.*Left(Anti|Semi)", capsys.readouterr().out)
    expected = dict.fromkeys(keys, "later") | dict.fromkeys(range(3), "first")
    stored_rows = collect_sorted_rows(table.read(spark), "id", "text")
    assert len(stored_rows) == len(expected) and dict(stored_rows) == expected


def test_files_scanned_per_batch_stay_bounded_as_table_grows(spark, table):
    def make_batch(*seconds: int):
        return create_local_dataframe(
            spark, [(n, at(seconds=n), "") for n in seconds], to_ddl(COLUMNS)
        )

    input_file_counts = []
    for batch_index in range(8):
        # Each batch repeats the last row of the previous batch.
        batch_df = make_batch(10 * batch_index, 10 * batch_index + 10)
        input_file_counts.append(
            len(table.read_extent(spark, table.extent(batch_df)).inputFiles())
        )
        table.insert_new(batch_df.coalesce(1))
    assert input_file_counts[-1] == input_file_counts[2] <= 3
    table.insert_new(make_batch(30, 35, 3600, 7200, 10_800))
    table.insert_new(make_batch(35, 7200))
    assert table.read(spark).count() == 13


def test_extent_caps_range_count_and_excludes_largest_gaps(spark, table):
    extent = table.extent(rows(spark, *((n, 24 * n * n, "") for n in range(100))))
    ranges = extent.ranges()
    assert len(ranges) == tables.MAX_TIME_RANGES and ranges[-1][0] == ranges[-1][1]


def test_removes_only_working_folders_from_current_run(spark, tmp_path):
    working_dir = files.make_working_folder(spark, f"{tmp_path}/work-")
    assert (
        not files.remove_working_folder(spark, str(tmp_path))
        and Path(working_dir).exists()
    )
    assert (
        files.remove_working_folder(spark, working_dir)
        and not Path(working_dir).exists()
    )


def test_rows_are_sorted_within_files(spark, table):
    table.append(
        rows(spark, *((key, (key * 7) % 10, "") for key in range(50))).repartition(4)
    )
    for name in get_parquet_mtimes(table.path):
        stored_rows = pq.read_table(
            Path(table.path, name), columns=["at", "id"]
        ).to_pylist()
        assert stored_rows == sorted(
            stored_rows, key=lambda row: (row["at"], row["id"])
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        'a "b", c',
        " padded\t",
        "two\nlines\n",
        "cr\r\nlf",
        "back\\slash\\",
        '\\"',
        "#x",
        "null",
    ]
    input_df = create_local_dataframe(spark, enumerate(texts), "no int, text string")
    write_csv(input_df.limit(1), str(tmp_path), "texts")
    path = write_csv(input_df, str(tmp_path), "texts")
    assert collect_sorted_rows(read_csv(spark, path, "no int, text string")) == list(
        enumerate(texts)
    )


def test_folder_topic_assigns_unique_contiguous_offsets(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.send(spark.range(10, numPartitions=2).selectExpr("string(id) AS payload"))
    expected = [(shard, offset) for shard in range(4) for offset in range(5)]
    assert collect_sorted_rows(topic.read(spark), "shard", "log_offset") == expected


def test_rate_limited_send_respects_order_and_rate(spark):
    class RecordingTopic:
        def __init__(self):
            self.waves = []

        def send(self, batch_df, after):
            self.waves.append(
                (time.monotonic(), sorted(row.id for row in batch_df.collect()))
            )

    topic = RecordingTopic()
    topics.send_rate_limited(spark.range(5).repartition(3), topic, "id", per_second=2)
    assert [ids for _, ids in topic.waves] == [[0, 1], [2, 3], [4]]
    assert topic.waves[-1][0] - topic.waves[0][0] >= 1.9


def test_rate_limited_send_scans_topic_once(spark, tmp_path):
    scans = []

    class ScanCountingTopic(topics.FolderTopic):
        def read(self, spark):
            scans.append(self.path)
            return super().read(spark)

    topic = ScanCountingTopic(str(tmp_path / "topic"))
    payloads_df = spark.range(300).selectExpr("id", "string(id) AS payload")
    topic.send(payloads_df)
    topics.send_rate_limited(payloads_df, topic, "id", per_second=100)
    assert len(scans) == 1
    assert topic.read(spark).select("shard", "log_offset").distinct().count() == 600


def test_parses_kafka_urls_and_records(spark):
    topic = topics.open_topic("kafka://a:9092,b:9092/orders?startingOffsets=latest")
    options = topic.reader_options(spark)
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a:9092,b:9092",
        "orders",
    )
    assert options["startingOffsets"] == "latest"
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = create_local_dataframe(spark, [(3, 9, NOON, "ổn".encode())], schema)
    assert collect_sorted_rows(topics.from_kafka_records(records_df)) == [
        (3, 9, NOON, "ổn")
    ]
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:9092")


@pytest.fixture
def database_table(database) -> DatabaseTable:
    columns = {"id": "INTEGER NOT NULL", "at": "TIMESTAMP", "text": "VARCHAR(5)"}
    return DatabaseTable(database, "notes", columns, key=("id",), time="at")


def test_database_insert_deduplicates_by_key(spark, database_table):
    initial_df = rows(spark, (1, 0, "tốt"), (1, 0, "tốt"), (2, 30, "a'b"))
    for batch_df in (
        initial_df,
        initial_df,
        rows(spark, (2, 30, "other"), (3, 60, "new")),
    ):
        database_table.create(spark)
        database_table.insert_new(batch_df)
    expected = [(1, at(), "tốt"), (2, at(hours=30), "a'b"), (3, at(hours=60), "new")]
    assert collect_sorted_rows(database_table.read(spark)) == expected


def test_failed_database_write_raises_and_inserts_no_rows(spark, database_table):
    database_table.create(spark)
    with pytest.raises(Exception, match="truncation"):
        database_table.insert_new(rows(spark, (1, 0, "fits"), (2, 0, "far too long")))
    assert database_table.read(spark).isEmpty()
    with pytest.raises(Exception, match="(?i)does not exist"):
        replace(database_table, name="absent").insert_new(rows(spark, (1, 0, "fits")))


def test_database_export_preserves_composite_key_and_nulls(spark, table, database):
    target = DatabaseTable.like(replace(table, key=("id", "at")), database, "copy")
    batch_df = rows(spark, (1, 0, "dài " * 50_000), (1, 30, None))
    for _ in range(2):
        target.export(batch_df)
    assert collect_sorted_rows(target.read(spark)) == collect_sorted_rows(batch_df)


def test_database_requires_url_setting(spark):
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.from_settings(spark)


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    assert lineage.get_shared_folder(spark).removeprefix(
        "file:"
    ) in lineage.make_scratch_folder(spark, "x")
    monkeypatch.setattr(lineage, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        lineage.make_scratch_folder(spark, "x")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: (time.sleep(0.2), completed.append(True))
        )
    assert completed
