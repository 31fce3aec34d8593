import json
import math
import random
from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from millrace.monitoring import alerts, buckets, logs, queries, sql
from millrace.monitoring.alert_rules import default_rules, load_rules, parse_rules
from millrace.monitoring.logs import LINES, LogRouter, LogStore, Route
from millrace.monitoring.offsets import audit_offsets
from millrace.monitoring.series import SAMPLES
from millrace.monitoring.watch import AlertMonitor
from millrace.plans.small import create_local_dataframe
from millrace.sources.topics import MESSAGE_COLUMNS
from tests.build import (
    NOON,
    at,
    get_parquet_mtimes,
    write_stream_files,
    make_df,
    collect_sorted_rows,
    write_dataset,
)
from tests.compare import assert_has_sql_rows, assert_matches_sql


def generate_scrape_times(rng: random.Random) -> list[int]:
    """Generate nine hours of scrape times in seconds, with gaps at, just over and hours over the limit."""
    times = [-7200]
    while times[-1] < 25_000:
        (gap,) = rng.choices([15, 30, 60, 300, 301, 7500], [200, 200, 80, 6, 4, 1])
        times.append(times[-1] + gap)
    return times


def generate_incident_flags(rng: random.Random, n: int) -> list[bool]:
    """Generate alternating incident and healthy periods, from one sample to over an hour long."""
    flags = []
    while len(flags) < n:
        flags += [not flags[-1] if flags else True] * rng.choice([1, 2, 5, 12, 200])
    return flags[:n]


def generate_random_samples(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []

    def add_sample(
        metric: str, instance: str, second: int, value: float, **labels: str
    ) -> None:
        if rng.random() > 0.02:
            value = math.nan if rng.random() < 0.01 else float(value)
            row = {
                "metric": metric,
                "job": "job",
                "instance": instance,
                "value": value,
                **labels,
            }
            rows.extend([{"ts": at(seconds=second), **row}] * rng.choice([1, 1, 1, 2]))

    counters = [
        ("redis_errors_total", {}, 400),
        ("sms_published_total", {"topic": "t"}, 0),
        ("sms_errors_total", {"topic": None}, 400),
        ("node_cpu_seconds_total", {"mode": None}, 64),
        ("node_cpu_seconds_total", {"mode": "idle"}, 64),
        ("http_requests_total", {"status": "503"}, 90),
        ("http_requests_total", {"status": "5030"}, 90),
        *(
            (metric, {"le": le, "topic": "t"}, increment)
            for metric in (
                "sms_duration_seconds_bucket",
                "sms_send_duration_seconds_bucket",
            )
            for le, increment in (
                ("0.5", 1),
                ("2", 20),
                ("10", 30),
                ("+Inf", 30),
                ("soon", 99),
            )
        ),
    ]
    for instance in ("a", "b"):
        times = generate_scrape_times(rng)
        totals = [0] * len(counters)
        for second, is_incident in zip(times, generate_incident_flags(rng, len(times))):
            add_sample("up", instance, second, not is_incident)
            add_sample(
                "kafka_consumergroup_lag",
                instance,
                second,
                1000 + is_incident,
                topic="t",
            )
            add_sample(
                "node_filesystem_size_bytes",
                instance,
                second,
                rng.choice([100] * 40 + [0]),
            )
            add_sample("node_filesystem_free_bytes", instance, second, 10 - is_incident)
            restarted = rng.random() < 0.01
            for i, (metric, labels, increment) in enumerate(counters):
                totals[i] = (0 if restarted else totals[i]) + (
                    increment if is_incident else 3
                )
                add_sample(metric, instance, second, totals[i], **labels)
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def wild_data_dir(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("metrics"), SAMPLES, generate_random_samples(11)
    )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.rules_evaluation, sql.ALERT_HISTORY),
        (queries.throughput_by_topic, sql.THROUGHPUT_BY_TOPIC),
        (queries.latency_p95, sql.LATENCY_P95),
        (queries.duration_heatmap, sql.DURATION_HEATMAP),
        (queries.current_totals, sql.CURRENT_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_hourly_slicing_matches_reference_sql(
    spark, wild_data_dir, uncoalesced, query, definition
):
    assert (
        assert_matches_sql(query(spark, wild_data_dir), wild_data_dir, definition) > 0
    )


def test_out_of_order_batches_update_adjacent_alerts(spark, wild_data_dir, tmp_path):
    samples = pq.read_table(SAMPLES.path_in(wild_data_dir)).sort_by("ts")
    chunk_size = samples.num_rows // 5 + 1
    monitor = AlertMonitor(str(tmp_path / "job"), default_rules())
    for chunk_indices in ((4, 0), (2,), (3, 1)):
        input_dir = write_stream_files(
            tmp_path / "input",
            *(samples.slice(i * chunk_size, chunk_size) for i in chunk_indices),
        )
        monitor.start(SAMPLES.stream_path(spark, input_dir)).awaitTermination()
    assert_has_sql_rows(monitor.alerts.read(spark), wild_data_dir, sql.ALERT_HISTORY)


def up(values: dict[int, int]) -> list[dict]:
    series = {"metric": "up", "job": "job", "instance": "a"}
    return [
        {**series, "ts": at(seconds=second), "value": float(v)}
        for second, v in values.items()
    ]


def test_late_sample_retracts_alert(spark, tmp_path):
    monitor = AlertMonitor(str(tmp_path / "job"), default_rules("InstanceDown"))
    for values, expected in (
        ({-30: 0, 30: 0}, [(at(seconds=-30), at(seconds=30))]),
        ({0: 1}, []),
    ):
        input_dir = write_stream_files(
            tmp_path / "input", make_df(spark, SAMPLES.columns, up(values)).toArrow()
        )
        monitor.start(SAMPLES.stream_path(spark, input_dir)).awaitTermination()
        assert (
            collect_sorted_rows(monitor.alerts.read(spark), "started_at", "fired_at")
            == expected
        )


def test_batch_extends_multi_day_alert_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    monitor = AlertMonitor(str(tmp_path / "job"), default_rules("InstanceDown"))

    def process_batch(down_times: Iterable[int]) -> list[tuple]:
        samples_df = make_df(spark, SAMPLES.columns, up(dict.fromkeys(down_times, 0)))
        input_dir = write_stream_files(tmp_path / "input", samples_df.toArrow())
        monitor.start(SAMPLES.stream_path(spark, input_dir)).awaitTermination()
        return collect_sorted_rows(monitor.alerts.read(spark), "started_at", "last_at")

    day_seconds = 86_400
    resolved_alert = at(days=-9), at(days=-9, seconds=60)
    process_batch(
        [-9 * day_seconds, 60 - 9 * day_seconds, *range(-2 * day_seconds, 0, 300)]
    )
    mtimes_before = get_parquet_mtimes(
        f"{monitor.alerts.path}/day={resolved_alert[0].date()}"
    )
    assert process_batch([0, day_seconds // 2 - 30]) == [
        resolved_alert,
        (at(days=-2), NOON),
    ]
    midnight_alert = at(hours=12, seconds=-30), at(hours=12, seconds=30)
    assert process_batch([day_seconds // 2 + 30]) == [
        resolved_alert,
        (at(days=-2), NOON),
        midnight_alert,
    ]
    assert (
        mtimes_before
        and get_parquet_mtimes(f"{monitor.alerts.path}/day={resolved_alert[0].date()}")
        == mtimes_before
    )


def test_late_counter_sample_updates_next_delta_across_multi_day_gap(spark, tmp_path):
    rule = replace(default_rules("RedisErrorRate")[0], window_seconds=100, threshold=5)
    monitor = AlertMonitor(str(tmp_path / "job"), [replace(rule, hold_seconds=60)])

    def process_batch(*samples: tuple) -> list[tuple]:
        series = {"metric": rule.metric, "job": "job", "instance": "a"}
        rows = [
            {**series, "ts": time, "value": float(value)} for time, value in samples
        ]
        input_dir = write_stream_files(
            tmp_path / "input", make_df(spark, SAMPLES.columns, rows).toArrow()
        )
        monitor.start(SAMPLES.stream_path(spark, input_dir)).awaitTermination()
        return collect_sorted_rows(
            monitor.alerts.read(spark), "started_at", "fired_at", "last_at"
        )

    # The first sample has no delta. A late predecessor makes it 1000, or 10/s for 100 seconds.
    assert (
        process_batch(*((at(seconds=second), 1000) for second in (-30, 30, 60, 90)))
        == []
    )
    assert process_batch((at(days=-9), 0)) == [
        (at(seconds=-30), at(seconds=30), at(seconds=60))
    ]
    assert process_batch((at(seconds=65), 1000)) == [
        (at(seconds=-30), at(seconds=30), at(seconds=65))
    ]
    assert process_batch((at(days=-4), 990)) == []


def test_alert_evaluation_balances_samples_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        "millrace.monitoring.series.SAMPLES_PER_TASK", 1000, raising=False
    )
    scrapes_df = spark.range(40_000).selectExpr(
        "'up' AS metric",
        "string(id div 100) AS instance",
        "timestamp_seconds(id % 100) AS ts",
        "0D AS value",
    )
    samples_df = scrapes_df.unionByName(
        make_df(spark, SAMPLES.columns, []), allowMissingColumns=True
    )
    fragments_df = alerts.find_fragments(samples_df, default_rules("InstanceDown"))
    fragments_per_task = Counter(
        collect_sorted_rows(fragments_df.selectExpr("spark_partition_id()"))
    )
    assert (
        fragments_per_task.total() == 400
        and 100 * max(fragments_per_task.values()) <= 2500
    )


def test_monitor_stores_one_row_per_slice_and_deduplicates_samples(spark, tmp_path):
    monitor = AlertMonitor(str(tmp_path / "job"), default_rules("RedisErrorRate"))
    counter = {"metric": "redis_errors_total", "job": "job", "instance": "a"}
    rows = [
        {**counter, "ts": at(seconds=s), "value": 6.0 * s} for s in range(0, 1200, 5)
    ]
    for expected_count, batch in ((2, rows[::2]), (4, rows), (4, rows)):
        input_dir = write_stream_files(
            tmp_path / "input", make_df(spark, SAMPLES.columns, batch).toArrow()
        )
        monitor.start(SAMPLES.stream_path(spark, input_dir)).awaitTermination()
        assert monitor.samples.read(spark).count() == expected_count
    actual = collect_sorted_rows(
        monitor.alerts.read(spark), "started_at", "fired_at", "last_at"
    )
    assert actual == [(at(seconds=55), at(seconds=115), at(seconds=1195))]


def test_monitor_rejects_directory_with_unpacked_samples(spark, tmp_path):
    (tmp_path / "samples").mkdir()
    with pytest.raises(FileExistsError, match="new folder"):
        AlertMonitor(str(tmp_path), default_rules()).start(
            make_df(spark, SAMPLES.columns, [])
        )


def test_availability_counts_each_scrape_once(spark, tmp_path):
    write_dataset(tmp_path, SAMPLES, up({0: 1, 15: 0, 30: 1, 45: 1}) * 2)
    (row,) = collect_sorted_rows(queries.availability(spark, str(tmp_path)))
    assert row[:5] == ("job", "a", 4, 1, 0.75)


def test_extreme_outlier_causes_no_precision_loss_in_later_deltas(spark):
    counter = {"metric": "sms_published_total", "job": "job", "instance": "a"}
    values = {
        second: 1e300 if second == 15 else min(second, 900)
        for second in range(0, 1500, 15)
    }
    rows = [
        {**counter, "ts": at(seconds=s), "value": float(value)}
        for s, value in values.items()
    ]
    samples_df = make_df(spark, SAMPLES.columns, rows)
    alerts_df = alerts.evaluate(samples_df, default_rules("NoMessagePublished"))
    assert collect_sorted_rows(alerts_df, "started_at") == [(at(seconds=900 + 180),)]


def test_rules_load_from_file_and_reruns_keep_one_row_per_episode(spark, tmp_path):
    (tmp_path / "rules.toml").write_text(
        '[[rule]]\nalert = "Flat"\nsignal = "value"\nmetric = "up"\ncomparison = "<"\n'
        'threshold = 0.5\nhold_seconds = 10\nseverity = "page"\nsummary = "{instance}/{topic}!"\n'
    )
    rules = load_rules(spark, str(tmp_path / "rules.toml"))
    history = alerts.history_table(str(tmp_path / "history"))
    for values in (
        {0: 0, 10: 0},
        {0: 0, 10: 0, 20: 0},
        {-5: 0, 0: 0, 10: 0, 20: 0},
        {999: 1},
    ):
        alerts.record(make_df(spark, SAMPLES.columns, up(values)), rules, history)
    actual = collect_sorted_rows(
        history.read(spark), "alert", "last_at", "severity", "summary"
    )
    assert actual == [("Flat", at(seconds=20), "page", "a/!")]


def test_incremental_evaluation_extends_ongoing_alert_and_skips_older_ones(
    spark, tmp_path
):
    rules = default_rules("InstanceDown")
    history = alerts.history_table(str(tmp_path))
    outage = dict.fromkeys(range(-200_100, 1, 300), 0)
    old_outage = {-900_000: 0, -899_940: 0}
    alerts.record(make_df(spark, SAMPLES.columns, up(outage)), rules, history)
    alerts.record(
        make_df(spark, SAMPLES.columns, up(old_outage | outage | {60: 0})),
        rules,
        history,
        NOON,
    )
    actual = collect_sorted_rows(history.read(spark), "started_at", "last_at")
    assert actual == [(at(seconds=-200_100), at(seconds=60))]


@pytest.mark.parametrize(
    "change",
    [
        {"signal": "mean"},
        {"comparison": "!="},
        {"window_seconds": 60},
        {"summary": "{host}"},
    ],
)
def test_rejects_invalid_rule(change):
    with pytest.raises(ValueError, match="InstanceDown"):
        replace(default_rules("InstanceDown")[0], **change)


def test_rejects_empty_rule_set():
    with pytest.raises(ValueError):
        parse_rules("")


def test_histogram_quantiles(spark):
    histograms = {
        "inside": ({"2": 50, "10": 100, "+Inf": 100}, 9.2),
        "first bucket": ({"0.5": 100, "+Inf": 100}, 0.475),
        "overflow": ({"1": 10, "+Inf": 100}, 1.0),
        "raised": ({"1": 100, "2": 20, "+Inf": 50}, 0.95),
        "no events": ({"1": 0, "+Inf": 0}, None),
        "no overflow bucket": ({"1": 5}, None),
        "no finite bound": ({"+Inf": 5}, None),
    }
    rows = [
        (name, le, n)
        for name, (counts, _) in histograms.items()
        for le, n in counts.items()
    ]
    counts_df = create_local_dataframe(
        spark, rows, "name string, le string, count double"
    )
    result_df = buckets.quantile(counts_df, ["name"], 0.95)
    expected = {name: p95 for name, (_, p95) in histograms.items()}
    assert dict(collect_sorted_rows(result_df, "name", "quantile")) == pytest.approx(
        expected
    )


def test_offset_gaps_across_bitmap_word_boundaries(spark):
    offsets_by_shard = {
        0: [*range(60, 130), 130, 130],
        1: [63, 65, 127, 128, 2**40],
        2: [-65, -64, -1, 0],
        3: [63],
    }
    rows = [
        {"shard": shard, "log_offset": offset, "received_at": NOON}
        for shard, offsets in offsets_by_shard.items()
        for offset in offsets
    ]
    result_df = audit_offsets({"t": make_df(spark, MESSAGE_COLUMNS, rows)})
    assert collect_sorted_rows(
        result_df, "shard", "n_messages", "n_redelivered", "n_lost", "n_gaps"
    ) == [
        (0, 71, 1, 0, 0),
        (1, 5, 0, 2**40 - 63 + 1 - 5, 3),
        (2, 4, 0, 62, 1),
        (3, 1, 0, 0, 0),
    ]


def make_log_lines_df(spark, *entries: tuple[str, object]):
    rows = [
        (i, NOON, name, line if isinstance(line, str) else json.dumps({"record": line}))
        for i, (name, line) in enumerate(entries)
    ]
    return make_df(
        spark, LINES.columns, [dict(zip(LINES.columns, row)) for row in rows] * 2
    )


def timed(text: object) -> tuple[str, dict]:
    return "app", {"time": {"repr": text}}


def test_log_timestamp_parsing(spark):
    expected = {
        "2025-03-14 19:00:01.123456789+07:00": at(seconds=1, microseconds=123_456),
        "2025-03-14 08:30:02-03:30": at(seconds=2),
        "2025-03-14 13:00:00": NOON,
        "2025-03-14T13:00:00+00:00": NOON,
        "2025-02-30 13:00:00+00:00": NOON,
        "2025-03-14 24:00:00+00:00": NOON,
        "2025-03-14 13:00:00+00:00\n": NOON,
        1741953600: NOON,
    }
    parsed_df = logs.parse(make_log_lines_df(spark, *map(timed, expected)).distinct())
    assert [
        time for _, time in collect_sorted_rows(parsed_df, "line_id", "log_time")
    ] == list(expected.values())


def test_malformed_log_field_does_not_affect_other_fields(spark):
    lines_df = make_log_lines_df(
        spark,
        ("/a/b", {"time": "now", "level": {"name": 3}, "message": [1]}),
        ("c", "{"),
    )
    actual = collect_sorted_rows(
        logs.parse(lines_df.distinct()), "container", "level", "message"
    )
    assert actual == [("b", "3", "[1]"), ("c", None, None)]


def test_each_log_line_is_routed_exactly_once(spark, tmp_path):
    router = LogRouter(str(tmp_path), Route("web", r"web_\d"))
    for _ in range(2):
        router.add(
            make_log_lines_df(
                spark, ("/s/web_1", "é"), ("old_web_1", "x"), ("web_1/", "")
            )
        )
    assert collect_sorted_rows(router.volumes(spark)) == [
        ("", "catch_all", 1, 0),
        ("old_web_1", "catch_all", 1, 1),
        ("web_1", "web", 1, 2),
    ]


def test_retention_keeps_line_exactly_at_cutoff(spark, tmp_path):
    times = [
        "03-01 00:00:00",
        "03-07 11:59:59.999999",
        "03-07 12:00:00",
        "03-20 00:00:00",
    ]
    store = LogStore(str(tmp_path))
    store.add(
        make_log_lines_df(spark, *(timed(f"2025-{time}+00:00") for time in times)),
        Route(pattern=".*"),
    )
    retention = timedelta(hours=168)
    assert [
        row[1:] for row in collect_sorted_rows(store.expire(spark, NOON, retention))
    ] == [(1, 0), (1, 1), (0, 1)]
    assert [
        row[1:] for row in collect_sorted_rows(store.expire(spark, NOON, retention))
    ] == [(0, 1), (0, 1)]
    assert collect_sorted_rows(store.table.read(spark), "line_id") == [(2,), (3,)]
