"""DuckDB reference SQL for the monitoring queries, used by tests to verify the Spark results."""

from millrace.monitoring.panels import (
    DURATION_METRIC,
    ERROR_METRICS,
    LATENCY_METRICS,
    THROUGHPUT_METRICS,
    TOTAL_METRICS,
)
from millrace.monitoring.series import LABELS
from millrace.sources.sql import five_minute_window


def _format_labels_sql(label_names) -> str:
    return (
        "concat_ws(',', "
        + ", ".join(f"'{name}=' || \"{name}\"" for name in label_names)
        + ")"
    )


_SAMPLES_CTE = f"""
    WITH samples AS (
        SELECT DISTINCT *, {_format_labels_sql(LABELS)} AS labels FROM metric_samples WHERE isfinite(value)
    ),
    steps AS (
        SELECT *, {five_minute_window("ts")} AS window_start,
            lag(value) OVER (PARTITION BY metric, job, instance, labels ORDER BY ts) AS previous,
            CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value
                ELSE value - previous END AS step
        FROM samples
    ),
    buckets AS (FROM steps WHERE regexp_full_match(le, '-?[0-9]+([.][0-9]+)?|[+]Inf'))"""


def _p95_sql(counts_sql: str, group_cols: str) -> str:
    """Build SQL for `n_events` and `p95` per group. `counts_sql` must return `le` and `n`."""
    return f"""
        SELECT {group_cols}, coalesce(max(n) FILTER (le = '+Inf'), 0) AS n_events,
            first(
                IF(le = '+Inf', last_finite,
                    lower + (bound - lower) * (goal - below) / (raised - below))
                ORDER BY bound, le
            ) FILTER (goal > 0 AND raised >= goal) AS p95
        FROM (
            SELECT *, lag(raised, 1, 0) OVER up AS below, lag(bound, 1, 0) OVER up AS lower,
                0.95::DOUBLE * max(raised) FILTER (le = '+Inf') OVER (PARTITION BY {group_cols}) AS goal,
                max(bound) FILTER (le != '+Inf') OVER (PARTITION BY {group_cols}) AS last_finite
            FROM (
                SELECT *, max(n) OVER (PARTITION BY {group_cols} ORDER BY bound, le) AS raised
                FROM (SELECT *, IF(le = '+Inf', 'inf', le)::DOUBLE AS bound FROM ({counts_sql}))
            )
            WINDOW up AS (PARTITION BY {group_cols} ORDER BY bound, le)
        )
        GROUP BY {group_cols}"""


THROUGHPUT_BY_TOPIC = f"""{_SAMPLES_CTE}
    SELECT metric, coalesce(topic, '') AS topic, window_start, sum(step) AS increase,
        count(DISTINCT (job, instance, labels)) AS n_series
    FROM steps WHERE metric IN {THROUGHPUT_METRICS} GROUP BY ALL"""

ERRORS_BY_TYPE = f"""{_SAMPLES_CTE}
    SELECT metric, coalesce(topic, '') AS topic, coalesce(error_type, '') AS error_type,
        window_start, sum(step) AS increase
    FROM steps WHERE metric IN {ERROR_METRICS} GROUP BY ALL"""

_LATENCY_COUNTS = f"""
    SELECT metric, coalesce(topic, '') AS topic, window_start, le, sum(step) AS n
    FROM buckets WHERE metric IN {LATENCY_METRICS} GROUP BY ALL"""

LATENCY_P95 = f"""{_SAMPLES_CTE}
    SELECT metric, topic, window_start, n_events, p95 AS p95_seconds
    FROM ({_p95_sql(_LATENCY_COUNTS, "metric, topic, window_start")})"""

_BUCKET_WINDOW = """
    PARTITION BY stage, topic, window_start ORDER BY IF(le = '+Inf', 'inf', le)::DOUBLE, le"""

DURATION_HEATMAP = f"""{_SAMPLES_CTE}
    SELECT *, cumulative - lag(cumulative, 1, 0) OVER ({_BUCKET_WINDOW}) AS n_events
    FROM (
        SELECT stage, topic, window_start, le, max(n) OVER ({_BUCKET_WINDOW}) AS cumulative
        FROM (
            SELECT coalesce(stage, '') AS stage, coalesce(topic, '') AS topic, window_start, le,
                sum(step) AS n
            FROM buckets WHERE metric = '{DURATION_METRIC}' GROUP BY ALL
        )
    )"""

CURRENT_TOTALS = f"""{_SAMPLES_CTE}
    SELECT metric, coalesce(topic, '') AS topic, sum(value) AS total, count(*) AS n_series,
        max(ts) AS last_ts
    FROM (
        FROM samples WHERE metric IN {TOTAL_METRICS}
        QUALIFY ts = max(ts) OVER (PARTITION BY metric, job, instance, labels)
    )
    GROUP BY ALL"""

AVAILABILITY = f"""{_SAMPLES_CTE}
    SELECT job, instance, count(*) AS n_scrapes, count(*) FILTER (value = 0) AS n_failed,
        1 - n_failed / n_scrapes AS availability, max(ts) FILTER (value = 0) AS last_failed_at
    FROM samples WHERE metric = 'up' GROUP BY ALL"""

# Each alert condition query below returns (alert, hold, job, instance, labels, ts, met).
_GAUGE_CONDITIONS = """
    SELECT 'InstanceDown', 60, job, instance, labels, ts, value = 0 FROM samples WHERE metric = 'up'
    UNION ALL
    SELECT 'KafkaConsumerLagHigh', 60, job, instance, labels, ts, value > 1000
    FROM samples WHERE metric = 'kafka_consumergroup_lag'"""


def _windowed_increase_sql(window_seconds: int) -> str:
    return f"""sum(step) OVER (
        PARTITION BY job, instance, labels ORDER BY epoch_us(ts)
        RANGE BETWEEN {window_seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW)"""


_RATE_CONDITIONS = f"""
    SELECT 'HighCPUUsage', 120, job, instance, labels, ts, {_windowed_increase_sql(60)} / 60 > 0.9
    FROM steps WHERE metric = 'node_cpu_seconds_total' AND mode IS DISTINCT FROM 'idle'
    UNION ALL
    SELECT 'RedisErrorRate', 60, job, instance, labels, ts, {_windowed_increase_sql(60)} / 60 > 5
    FROM steps WHERE metric = 'redis_errors_total'
    UNION ALL
    SELECT 'HighHttpErrorRate', 60, job, instance, labels, ts, {_windowed_increase_sql(60)} / 60 > 1
    FROM steps WHERE metric = 'http_requests_total' AND status LIKE '5__'
    UNION ALL
    SELECT 'TooManyKafkaErrors', 60, job, instance, labels, ts, {_windowed_increase_sql(60)} / 60 > 5
    FROM steps WHERE metric = 'sms_errors_total'"""

_RESOURCE_CONDITIONS = """
    SELECT IF(total.metric LIKE 'node_memory%', 'HighMemoryUsage', 'DiskSpaceLow'), 120, job,
        instance, labels, ts, total.value != 0 AND (total.value - free.value) / total.value > 0.9
    FROM samples total JOIN samples free USING (job, instance, labels, ts)
    WHERE (total.metric, free.metric) IN (
        ('node_memory_MemTotal_bytes', 'node_memory_MemAvailable_bytes'),
        ('node_filesystem_size_bytes', 'node_filesystem_free_bytes'))"""

_RECENT_DURATIONS = f"""
    WITH durations AS (
        SELECT job, instance, {_format_labels_sql(name for name in LABELS if name != "le")} AS labels,
            ts, le, step
        FROM buckets WHERE metric = '{DURATION_METRIC}'
    )
    SELECT job, instance, labels, reading.ts, bucket.le, sum(bucket.step) AS n
    FROM durations reading JOIN durations bucket USING (job, instance, labels)
    WHERE reading.le = '+Inf' AND bucket.ts > reading.ts - INTERVAL 60 SECONDS
        AND bucket.ts <= reading.ts
    GROUP BY ALL"""

_SLOW_REQUEST_CONDITION = f"""
    SELECT 'SlowRequestDuration', 120, job, instance, labels, ts, coalesce(p95 > 1, false)
    FROM ({_p95_sql(_RECENT_DURATIONS, "job, instance, labels, ts")})"""

_SILENCE_CONDITION = f"""
    SELECT 'NoMessagePublished', 120, job, instance, labels, ts, {_windowed_increase_sql(180)} = 0
    FROM steps WHERE metric = 'sms_published_total'"""


def _episodes_sql(*condition_queries: str) -> str:
    return f"""{_SAMPLES_CTE},
        verdicts(alert, hold, job, instance, labels, ts, met) AS ({" UNION ALL ".join(condition_queries)}),
        marked AS (
            SELECT *,
                coalesce(lag(met) OVER up AND ts - lag(ts) OVER up <= INTERVAL 5 MINUTES, false)
                AS goes_on
            FROM verdicts WINDOW up AS (PARTITION BY alert, job, instance, labels ORDER BY ts)
        ),
        runs AS (
            SELECT *, max(ts) FILTER (NOT goes_on)
                OVER (PARTITION BY alert, job, instance, labels ORDER BY ts) AS started_at
            FROM marked WHERE met
        )
        SELECT alert, job, instance, labels, started_at,
            min(ts) FILTER (ts >= started_at + to_seconds(hold)) AS fired_at, max(ts) AS last_at
        FROM runs GROUP BY ALL HAVING fired_at IS NOT NULL"""


GAUGE_ALERTS = _episodes_sql(_GAUGE_CONDITIONS)
RATE_ALERTS = _episodes_sql(_RATE_CONDITIONS)
RESOURCE_ALERTS = _episodes_sql(_RESOURCE_CONDITIONS)
SLOW_REQUEST_ALERTS = _episodes_sql(_SLOW_REQUEST_CONDITION)
SILENCE_ALERTS = _episodes_sql(_SILENCE_CONDITION)
COUNTER_ALERTS = (
    f"({RATE_ALERTS}) UNION ALL ({SLOW_REQUEST_ALERTS}) UNION ALL ({SILENCE_ALERTS})"
)

ALERT_HISTORY = f"""
    SELECT *,
        IF(alert IN ('InstanceDown', 'KafkaConsumerLagHigh', 'RedisErrorRate'),
            'critical', 'warning')
            AS severity,
        CASE alert
            WHEN 'InstanceDown' THEN 'Instance ' || instance || ' is down'
            WHEN 'HighCPUUsage' THEN 'High CPU usage on ' || instance
            WHEN 'HighMemoryUsage' THEN 'High Memory usage on ' || instance
            WHEN 'DiskSpaceLow' THEN 'Low disk space on ' || instance
            WHEN 'KafkaConsumerLagHigh' THEN 'Kafka consumer lag high'
            WHEN 'RedisErrorRate' THEN 'High Redis error rate'
            WHEN 'HighHttpErrorRate' THEN 'High HTTP 5xx error rate on ' || job
            WHEN 'SlowRequestDuration'
                THEN 'High request latency on ' || regexp_extract(labels, '(?:^|,)topic=(.*)$', 1)
            WHEN 'TooManyKafkaErrors' THEN 'High error rate on Kafka producer'
            WHEN 'NoMessagePublished' THEN 'No messages published to Kafka'
        END AS summary
    FROM ({_episodes_sql(_GAUGE_CONDITIONS, _RATE_CONDITIONS, _RESOURCE_CONDITIONS, _SLOW_REQUEST_CONDITION, _SILENCE_CONDITION)})"""

_LINES_CTE = r"""
    WITH lines AS (
        SELECT *, regexp_extract(container_name, '([^/]*)$', 1) AS container,
            CASE WHEN json_valid(line) THEN line::JSON END AS doc,
            doc ->> '$.record.time.repr' AS written,
            doc ->> '$.record.level.name' AS level,
            doc ->> '$.record.message' AS message,
            coalesce(
                CASE WHEN regexp_full_match(
                    written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?[+-]\d\d:\d\d')
                THEN try_cast(regexp_replace(written, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END,
                collected_at
            ) AS log_time
        FROM (SELECT DISTINCT * FROM container_logs)
    )"""

SHIPPED_LINES = f"""{_LINES_CTE}
    SELECT line_id, container, log_time, level, message, line, 'fraud-logs' AS job,
        'fraud' AS service
    FROM lines WHERE starts_with(container, 'fraud_app')"""

ROUTED_VOLUMES = f"""{_LINES_CTE}
    SELECT container, IF(starts_with(container, 'fraud_app'), 'fraud', 'catch_all') AS route,
        count(*) AS n_lines, sum(strlen(line))::BIGINT AS n_bytes
    FROM lines GROUP BY ALL"""

LEVEL_COUNTS = f"""{_LINES_CTE}
    SELECT {five_minute_window("log_time")} AS window_start, coalesce(level, 'unknown') AS level,
        count(*) AS n_lines, count(DISTINCT container) AS n_containers
    FROM lines GROUP BY ALL"""

EXPIRED_LINES = f"""{_LINES_CTE}
    SELECT log_time::DATE AS log_date, count(*) FILTER (log_time < cutoff) AS n_deleted,
        count(*) FILTER (log_time >= cutoff) AS n_kept
    FROM (SELECT *, max(collected_at) OVER () - INTERVAL 168 HOURS AS cutoff FROM lines)
    GROUP BY ALL"""

OFFSET_AUDIT = """
    WITH offsets AS (
        SELECT topic, shard, log_offset, count(*) AS copies, max(received_at) AS received_at,
            log_offset - lag(log_offset) OVER (PARTITION BY topic, shard ORDER BY log_offset) - 1
                AS skipped
        FROM (
            SELECT 'fraud' AS topic, shard, log_offset, received_at FROM fraud_messages
            UNION ALL SELECT 'review', shard, log_offset, received_at FROM review_messages
            UNION ALL SELECT 'frame', shard, log_offset, received_at FROM frame_messages
        )
        GROUP BY topic, shard, log_offset
    )
    SELECT topic, shard, count(*) AS n_messages, sum(copies - 1)::BIGINT AS n_redelivered,
        min(log_offset) AS first_offset, max(log_offset) AS last_offset,
        coalesce(sum(skipped), 0)::BIGINT AS n_lost, count(*) FILTER (skipped > 0) AS n_gaps,
        max(received_at) AS last_received_at
    FROM offsets GROUP BY ALL"""
