"""Add group-level aggregates to each row, with handling for skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKEW_THRESHOLD_ROWS = 100_000
MAX_HEAVY_GROUPS = 10_000

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[Column | str],
    salt_col: str,
    totals: dict[str, AggregateSpec],
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add a group aggregate column for each entry in `totals`, e.g. `{"first": (F.min, "id")}`.

    A plain window would give the same result but send each group to a single task. To avoid
    skew, the largest groups use partial aggregation and a broadcast join, and their rows are
    distributed by `salt_col`, which should vary within a group. At most `MAX_HEAVY_GROUPS` rows
    are broadcast, and the remaining groups, no larger than any broadcast group, use the window.
    Null keys are treated as equal.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    aggregates = {name: agg_func(column) for name, (agg_func, column) in totals.items()}
    skewed_groups_df = (
        keyed_df.groupBy("_group")
        .agg(
            F.count("*").alias("_size"),
            F.struct(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            ).alias("_heavy"),
        )
        .filter(F.col("_size") > heavy_rows)
        .orderBy(F.desc("_size"))
        .limit(MAX_HEAVY_GROUPS)
    )
    is_skewed = F.col("_heavy").isNotNull()
    window = Window.partitionBy("_group", F.when(is_skewed, F.col(salt_col)))
    return keyed_df.join(F.broadcast(skewed_groups_df), "_group", "left").select(
        *df.columns,
        *(
            F.when(is_skewed, F.col("_heavy")[name])
            .otherwise(agg_expr.over(window))
            .alias(name)
            for name, agg_expr in aggregates.items()
        ),
    )
