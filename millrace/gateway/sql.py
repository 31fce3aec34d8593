"""DuckDB reference SQL for the gateway queries, used by tests to validate the Spark jobs."""

from millrace.gateway.records import STAGES
from millrace.sources.sql import year_month

_RECORDS_CTE = f"""
    WITH records AS (
        SELECT *, {year_month("created_at")} AS yyyymm,
            coalesce(event_time, created_at) AS happened_at,
            max(created_at) OVER () AS newest
        FROM (SELECT DISTINCT * FROM sms_messages)
    )"""

ARCHIVED_RECORDS = f"""{_RECORDS_CTE}
    SELECT id, yyyymm, coalesce(sms_id, '') AS sms_id, coalesce(partner, '') AS partner,
        coalesce(stage, '') AS stage, coalesce(status, '') AS status,
        coalesce(error_code, '') AS error_code, coalesce(priority, 0)::SMALLINT AS priority,
        coalesce(latency_ms, 0) AS latency_ms, send_dt, received_dt, happened_at AS event_time
    FROM records WHERE coalesce(latency_ms, 0) BETWEEN 0 AND 4294967295"""

TIER_SIZES = f"""{_RECORDS_CTE}
    SELECT
        CASE WHEN happened_at <= newest - to_hours(365 * 24) THEN 'cold'
            WHEN happened_at <= newest - to_hours(90 * 24) THEN 'warm' ELSE 'hot' END AS tier,
        yyyymm, count(*) AS n_records, min(happened_at) AS oldest_event,
        max(happened_at) AS newest_event
    FROM records GROUP BY ALL"""

MONTH_REPORT = f"""{_RECORDS_CTE}
    SELECT yyyymm, partner, count(*) AS n_records, count(DISTINCT sms_id) AS n_texts,
        count(*) FILTER (status = 'failed') AS n_failed,
        first(error_code ORDER BY alike DESC, error_code)
            FILTER (status = 'failed' AND error_code IS NOT NULL) AS top_error
    FROM (
        SELECT * REPLACE (coalesce(partner, '') AS partner),
            count(*) OVER (PARTITION BY yyyymm, coalesce(partner, ''), status, error_code) AS alike
        FROM records WHERE created_at >= date_trunc('month', newest) - INTERVAL 2 MONTHS
    )
    GROUP BY ALL"""

LATENCY_PERCENTILES = f"""{_RECORDS_CTE}
    SELECT coalesce(kafka_topic, '') AS kafka_topic, coalesce(stage, '') AS stage, count(*) AS n,
        avg(latency_ms) AS mean_ms, quantile_cont(latency_ms::DOUBLE, 0.95) AS p95_ms,
        avg((epoch_us(received_dt) - epoch_us(send_dt)) / 1e6) AS mean_round_trip_s
    FROM records WHERE latency_ms BETWEEN 0 AND 4294967295 GROUP BY ALL"""

DUPLICATE_FLAGS = f"""{_RECORDS_CTE}
    SELECT id, sms_id, stage, (id != first_id)::SMALLINT AS is_duplicate, first_id
    FROM (
        SELECT *, IF(sms_id IS NULL, id,
            first(id) OVER (PARTITION BY sms_id, stage ORDER BY happened_at, id)) AS first_id
        FROM records
    )"""

STAGE_FUNNEL = f"""
    WITH trails AS (
        SELECT coalesce(partner, '') AS partner, sms_id,
            list(list_position({list(STAGES)}, stage)) AS places
        FROM sms_messages WHERE sms_id IS NOT NULL AND stage IN {STAGES} GROUP BY ALL
    )
    SELECT partner, {list(STAGES)}[place] AS stage, count(*) AS n_texts,
        count(*) FILTER (place IN places) AS n_reached,
        count(*) FILTER (place = list_max(places)) AS n_ended,
        count(*) FILTER (place < list_max(places) AND place NOT IN places) AS n_skipped
    FROM (SELECT *, unnest(range(1, {len(STAGES) + 1})) AS place FROM trails)
    GROUP BY partner, place"""
