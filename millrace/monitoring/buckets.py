"""Cumulative histogram buckets, each counting the events that took at most `le` seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import is_full_match

OVERFLOW_BOUND = "+Inf"


def filter_valid_buckets(df: DataFrame, le_column: str = "le") -> DataFrame:
    """Keep the rows whose `le_column` is a valid bucket bound: a decimal number or '+Inf'."""
    return df.filter(is_full_match(F.col(le_column), r"-?[0-9]+(?:\.[0-9]+)?|\+Inf"))


def with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a numeric `bound` and monotonic counts to each histogram's buckets (`le`, `count`).

    Buckets are scraped individually and can be inconsistent, so `cumulative` is the running
    maximum of `count`. `below` and `lower_bound` are the previous bucket's cumulative count and
    bound (null for the first bucket), and `total` is the last bucket's cumulative count.
    """
    bound_window = Window.partitionBy(*keys).orderBy("bound", "le")
    preceding_window = bound_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "below": F.max("count").over(preceding_window),
        "lower_bound": F.max("bound").over(preceding_window),
        "total": F.max("count").over(full_window),
    }
    buckets_df = counts_df.withColumn("bound", F.col("le").cast("double")).withColumns(
        window_columns
    )
    return buckets_df.withColumn("cumulative", F.greatest("count", "below"))


def quantile(
    counts_df: DataFrame, keys: Sequence[str], probability: float
) -> DataFrame:
    """Compute `n_events` and `quantile` per histogram, interpolating linearly within a bucket.

    A quantile in the overflow bucket is clamped to the largest finite bound. The quantile is null
    if the histogram has no events or no finite bound.
    """
    is_overflow = F.col("le") == OVERFLOW_BOUND
    rank = F.col("total") * probability
    count = F.col("cumulative")
    prev_count = F.coalesce("below", F.lit(0.0))
    lower = F.coalesce("lower_bound", F.lit(0.0))
    interpolated = lower + (F.col("bound") - lower) * F.try_divide(
        rank - prev_count, count - prev_count
    )
    value = F.when(is_overflow, F.col("lower_bound")).otherwise(interpolated)
    quantile_value = F.max(
        F.when((rank > 0) & (prev_count < rank) & (rank <= count), value)
    )
    histograms = with_cumulative_counts(counts_df, keys).groupBy(*keys)
    return histograms.agg(
        F.coalesce(F.max(F.when(is_overflow, F.col("count"))), F.lit(0.0)).alias(
            "n_events"
        ),
        F.when(F.bool_or(is_overflow), quantile_value).alias("quantile"),
    )
