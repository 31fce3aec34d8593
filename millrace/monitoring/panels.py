"""Dashboard panels for the SMS gateway: throughput, errors, latency and current totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import or_empty
from millrace.functions.times import floor_micros
from millrace.monitoring import buckets, series

# Must divide the slice length evenly, so that no window spans two slices.
WINDOW_SECONDS = 300

# Gateway metrics, grouped by panel.
THROUGHPUT_METRICS = (
    "sms_sends_total",
    "sms_callbacks_total",
    "sms_published_total",
    "sms_consumer_messages_total",
    "sms_dlq_total",
)
ERROR_METRICS = tuple(
    f"sms_{stage}_errors_total"
    for stage in ("sends", "callback", "publish", "consumer")
)
LATENCY_METRICS = tuple(
    f"sms_{stage}_duration_seconds_bucket"
    for stage in ("send", "callback", "publish", "consumer")
)
DURATION_METRIC = "sms_duration_seconds_bucket"
TOTAL_METRICS = (
    "sms_requests_total",
    "sms_published_total",
    "sms_errors_total",
    "sms_pending_messages",
)


def increase(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counter `increase` and `n_series` per five-minute window and `group_cols`.

    `group_cols` are fields of the `series` struct. Each delta is assigned entirely to its sample's
    window, with no extrapolation to the window boundaries.
    """
    window_start = F.timestamp_micros(floor_micros(F.col("t"), WINDOW_SECONDS)).alias(
        "window_start"
    )
    # Including the slice in the grouping key lets this aggregation reuse the chunks' partitioning.
    per_series_df = (
        series.steps(series.samples(df))
        .groupBy(*series.CHUNK, window_start)
        .agg(F.sum("step").alias("increase"))
    )
    return per_series_df.groupBy(
        *(or_empty(f"series.{name}") for name in group_cols), "window_start"
    ).agg(F.sum("increase").alias("increase"), F.count("*").alias("n_series"))


def throughput_by_topic(df: DataFrame) -> DataFrame:
    """Count sends, callbacks, and published, consumed and dead-lettered messages per topic."""
    return increase(
        series.filter_by_metrics(df, THROUGHPUT_METRICS), ["metric", "topic"]
    )


def errors_by_type(df: DataFrame) -> DataFrame:
    """Count errors per stage, topic and error type."""
    group_cols = ["metric", "topic", "error_type"]
    return increase(series.filter_by_metrics(df, ERROR_METRICS), group_cols).drop(
        "n_series"
    )


def _bucket_counts(
    df: DataFrame, metrics: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    counts_df = increase(
        buckets.filter_valid_buckets(series.filter_by_metrics(df, metrics)),
        [*group_cols, "le"],
    )
    return counts_df.withColumnRenamed("increase", "count")


def latency_p95(df: DataFrame) -> DataFrame:
    """Compute p95 latency per stage and topic."""
    group_cols = ["metric", "topic"]
    p95_df = buckets.quantile(
        _bucket_counts(df, LATENCY_METRICS, group_cols),
        [*group_cols, "window_start"],
        0.95,
    )
    return p95_df.withColumnRenamed("quantile", "p95_seconds")


def duration_heatmap(df: DataFrame) -> DataFrame:
    """Count events per duration bucket, stage and topic."""
    group_cols = ["stage", "topic"]
    cumulative_df = buckets.with_cumulative_counts(
        _bucket_counts(df, [DURATION_METRIC], group_cols), [*group_cols, "window_start"]
    )
    return cumulative_df.selectExpr(
        *group_cols,
        "window_start",
        "le",
        "cumulative",
        "cumulative - nvl(below, 0D) AS n_events",
    )


def current_totals(df: DataFrame) -> DataFrame:
    """Sum the latest value of each series per metric and topic."""
    latest_df = (
        series.samples(series.filter_by_metrics(df, TOTAL_METRICS))
        .groupBy("series")
        .agg(F.max_by("value", "t").alias("value"), F.max("t").alias("t"))
    )
    return latest_df.groupBy("series.metric", or_empty("series.topic")).agg(
        F.sum("value").alias("total"),
        F.count("*").alias("n_series"),
        F.timestamp_micros(F.max("t")).alias("last_ts"),
    )


def availability(df: DataFrame) -> DataFrame:
    """Compute scrape and failure counts, success rate and last failure per job and instance."""
    scrapes_df = (
        series.filter_by_metrics(df, ["up"]).transform(series.samples).distinct()
    )
    is_failed = F.col("value") == 0
    return scrapes_df.groupBy("series.job", "series.instance").agg(
        F.count("*").alias("n_scrapes"),
        F.count_if(is_failed).alias("n_failed"),
        F.avg((~is_failed).cast("double")).alias("availability"),
        F.timestamp_micros(F.max(F.when(is_failed, F.col("t")))).alias(
            "last_failed_at"
        ),
    )
