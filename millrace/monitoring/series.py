"""Metric time series: samples and counter deltas.

To avoid sorting a whole series in one task, samples are packed into one chunk per series and
hour. Packing happens before the shuffle, deduplicates rows, and shuffles a series' labels once per
chunk instead of once per sample. Timestamps `t` are epoch microseconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import MICROS_PER_SECOND, floor_micros
from millrace.functions.values import finite_or_null
from millrace.sources.datasets import Dataset

# In alphabetical order. A null value means the series does not have that label.
LABELS = (
    "consumergroup",
    "cpu",
    "error_type",
    "le",
    "mode",
    "mountpoint",
    "stage",
    "status",
    "topic",
)
SERIES_FIELDS = ("metric", "job", "instance", *LABELS)
SERIES_TYPE = f"struct<{', '.join(f'{name}: string' for name in SERIES_FIELDS)}>"

SAMPLES = Dataset(
    "metric_samples",
    {"ts": "timestamp", **dict.fromkeys(SERIES_FIELDS, "string"), "value": "double"},
)

SLICE_SECONDS = 3600

# Grouping and sort keys. The hash comes first so that most comparisons check one integer instead
# of twelve strings.
KEY = ("series_hash", "series")
CHUNK = (*KEY, "slice")

# Target number of samples for each task to unpack and sort.
SAMPLES_PER_TASK = 100_000

# Deltas this large are summed separately, so an outlier cannot cause precision loss in later sums.
_LARGE_DELTA_THRESHOLD = 2.0**32


def filter_by_metrics(rows: DataFrame, metrics: Iterable[str]) -> DataFrame:
    return rows.filter(F.col("metric").isin(*metrics))


def samples(rows: DataFrame) -> DataFrame:
    """Select `series`, `t` and `value` from rows with a timestamp and a finite value.

    Duplicates are not removed.
    """
    valid_df = rows.filter(
        finite_or_null("value").isNotNull() & F.col("ts").isNotNull()
    )
    series = F.struct(*SERIES_FIELDS).alias("series")
    return valid_df.select(series, F.unix_micros("ts").alias("t"), "value")


def without_field(field: str) -> Column:
    """Return `series` with `field` set to null, so series differing only in it group together."""
    return F.col("series").withField(field, F.lit(None).cast("string")).alias("series")


def with_series_key(rows: DataFrame) -> DataFrame:
    """Add `series_hash`, which together with `series` forms `KEY`."""
    return rows.withColumn("series_hash", F.xxhash64("series"))


def format_labels() -> Column:
    """Format the labels of `series` as comma-separated name=value pairs."""
    pairs = ", ".join(f"concat('{name}=', series.{name})" for name in LABELS)
    return F.expr(f"concat_ws(',', {pairs}) AS labels")


def pack_chunks(samples_df: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Return one row per series and `slice`, with its distinct `points` sorted by time."""
    slice_start = floor_micros(F.col("t"), slice_seconds)
    point = F.struct("t", "value")
    chunks_df = (
        samples_df.select("series", slice_start.alias("slice"), point.alias("point"))
        # Filter explicitly. Otherwise a join on the slice would add this null check to only one
        # side, preventing the two sides from sharing a scan.
        .filter("slice IS NOT NULL")
        .groupBy(F.xxhash64("series", "slice"), "slice", "series")
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
    )
    return with_series_key(chunks_df).select(*CHUNK, "points")


def with_lookback(
    partial_chunks_df: DataFrame, lookback_seconds: int, slice_seconds: int
) -> DataFrame:
    """Merge partial chunks and add the points from the `lookback_seconds` before each slice.

    A chunk may span several input rows. Points that appear in more than one are deduplicated.
    """
    last_slice = floor_micros(
        F.array_max("points.t") + lookback_seconds * MICROS_PER_SECOND, slice_seconds
    )
    target_slice = F.explode(
        F.sequence("slice", last_slice, F.lit(slice_seconds * MICROS_PER_SECOND))
    )
    points_in_range = F.expr(
        f"filter(points, p -> p.t >= slice - {lookback_seconds * MICROS_PER_SECOND})"
    )
    return (
        partial_chunks_df.select(*KEY, target_slice.alias("slice"), "points")
        .groupBy(*CHUNK)
        .agg(F.sort_array(F.flatten(F.collect_list(points_in_range))).alias("points"))
        .selectExpr(
            *CHUNK, "filter(points, (p, i) -> i = 0 OR p != points[i - 1]) AS points"
        )
    )


def compute_counter_deltas(
    chunks_df: DataFrame, lookback_seconds: int = 0, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return chunks whose `points` hold `t` and `step`, the delta from the previous sample.

    A decrease is treated as a counter reset, so the delta is the new value. The first sample of a
    series has a delta of 0. The previous sample may be any number of slices back, so each chunk's
    last value is carried forward; only those values, one per slice, are sorted per series. Chunks
    from `with_lookback` also include the deltas in the lookback period, where `t < slice`.
    """
    next_chunk_start = (
        f"slice + {(slice_seconds - lookback_seconds) * MICROS_PER_SECOND}"
    )
    last_value = F.expr(
        f"try_element_at(filter(points, p -> p.t < {next_chunk_start}), -1).value"
    )
    preceding_window = (
        Window.partitionBy(*KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = chunks_df.select(*CHUNK, last_value.alias("last")).select(
        *CHUNK, F.last("last", ignorenulls=True).over(preceding_window).alias("carried")
    )

    def compute_delta(point: Column, previous_value: Column) -> Column:
        value = point["value"]
        delta = F.when(value < previous_value, value).otherwise(
            F.nvl(value - previous_value, F.lit(0.0))
        )
        return F.struct(point["t"].alias("t"), delta.alias("step"))

    previous_values = F.expr(
        "slice(concat(array(carried), points.value), 1, size(points))"
    )
    return chunks_df.join(carry_forward_df, list(CHUNK)).select(
        *CHUNK, F.zip_with("points", previous_values, compute_delta).alias("points")
    )


def steps(samples_df: DataFrame) -> DataFrame:
    """Return `CHUNK`, `t` and `step` per distinct counter sample. See `compute_counter_deltas`."""
    return compute_counter_deltas(pack_chunks(samples_df)).select(
        *CHUNK, F.inline_outer("points")
    )


def unpack_chunks(chunks_df: DataFrame, n_samples: int) -> DataFrame:
    """Explode chunks into one row per point, partitioned by `CHUNK` for window functions.

    Spark would size tasks by shuffle bytes, but a packed sample takes a few bytes while its row
    takes hundreds in a sort. Tasks are sized by the approximate sample count `n_samples` instead.
    """
    parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = with_series_key(chunks_df).repartition(
        max(math.ceil(n_samples / SAMPLES_PER_TASK), parallelism), *CHUNK
    )
    return repartitioned_df.select("*", F.inline_outer("points")).drop("points")


def windowed_increase(window_seconds: int, *extra_partition_cols: str) -> Column:
    """Sum a chunk's deltas over each row's trailing `window_seconds`; null if there are none.

    Computed as the difference of two running sums. A sliding frame would re-aggregate the whole
    window for every row, which is quadratic in the sampling rate.
    """
    ordered_window = Window.partitionBy(*CHUNK, *extra_partition_cols).orderBy("t")
    cumulative_window = ordered_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = ordered_window.rangeBetween(
        Window.unboundedPreceding, -window_seconds * MICROS_PER_SECOND
    )

    def rolling_sum(column: Column) -> Column:
        return F.sum(column).over(cumulative_window) - F.coalesce(
            F.sum(column).over(expired_window), F.lit(0)
        )

    delta = F.col("step")
    large_delta = F.when(F.abs(delta) >= _LARGE_DELTA_THRESHOLD, delta).otherwise(0.0)
    has_deltas = rolling_sum(delta.isNotNull().cast("int")) > 0
    return F.when(
        has_deltas, rolling_sum(large_delta) + rolling_sum(delta - large_delta)
    )
