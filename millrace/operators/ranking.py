"""Row numbers, running totals and exact quantiles over data too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import get_time_range
from millrace.plans.lineage import materialize

SortOrder = Sequence[Column | str]


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add `before`, the exclusive running sum of `weight` per group, and `total`, the group sum.

    `order_by` must have no ties within a group. Rows are split into range partitions of similar
    size, each summed independently and then offset by the preceding partitions. The partitioned
    data is materialized because range boundaries are sampled and must be the same for both steps.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_weight": weight,
                "_range": F.struct(*group_cols, F.spark_partition_id().alias("_no")),
            }
        )
    )
    group_window = Window.partitionBy(*(F.col("_range")[name] for name in group_cols))
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            "_range",
            (
                F.sum("_sum").over(group_window.orderBy("_range._no")) - F.col("_sum")
            ).alias("_offset"),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = (
        F.col("_offset") + F.sum("_weight").over(running_window) - F.col("_weight")
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, preceding_sum.alias("before"), "total"
    )


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group."""
    indexed_df = with_running_total(df, group_cols, order_by, F.lit(1))
    return indexed_df.withColumnRenamed("before", index_col).drop("total")


def exact_quantile(value_col: str, count_col: str, quantile: float) -> Column:
    """Build an aggregate for a group's quantile, interpolated between the two nearest values.

    Expects distinct values and their counts, with `with_running_total` applied to the counts.
    """
    position = (F.col("total") - 1) * quantile

    def value_at(index: Column) -> Column:
        contains_index = (F.col("before") <= index) & (
            index < F.col("before") + F.col(count_col)
        )
        return F.max(F.when(contains_index, F.col(value_col)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def top(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top `n` rows with a one-based `rank`. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def latest(
    df: DataFrame,
    time_col: str,
    n: int,
    transform: Callable[[DataFrame], DataFrame],
    ties: SortOrder,
) -> DataFrame:
    """Return the latest `n` rows of `transform(df)`, ranked, transforming only as much as needed.

    `transform` may parse, score, filter or deduplicate, but must preserve `time_col`. It is applied
    to the latest hour, then to exponentially longer lookbacks until one yields `n` rows or the
    full history is covered.
    """
    min_time, max_time = get_time_range(df, time_col)
    lookback = timedelta(hours=1)
    order_by = [F.desc(time_col), *ties]
    while lookback < max_time - min_time:
        recent_df = transform(df.filter(F.col(time_col) >= F.lit(max_time - lookback)))
        if recent_df.count() >= n:
            return top(recent_df, n, order_by)
        lookback *= 32
    return top(transform(df), n, order_by)
