"""Detect episodes: intervals of a time series in which a condition held for a minimum duration.

To avoid sorting a whole series, consecutive runs (gaps and islands) are detected per time slice.
Only their summaries, a few per slice, are merged across slices. Times are epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FRAGMENT_COLUMNS = {
    "slice": "bigint",
    "hold": "bigint",
    "started": "bigint",
    "ended": "bigint",
    "opens_slice": "boolean",
    "closes_slice": "boolean",
    "early_times": "array<bigint>",
}


def fragments(
    evaluations_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return the runs within each slice that form an episode or could be merged into one.

    `evaluations_df` has one row per series and time `t`, with its `slice`, whether the condition
    is `met`, and the minimum duration `hold`. Each run keeps its timestamps in `early_times`, up
    to the first one at least `hold` after its start. Its episode cannot fire later than that,
    regardless of when the episode began.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy("t")
    met_df = evaluations_df.withColumns(
        {
            "previous": F.lag("t").over(slice_window),
            "was_met": F.lag("met", default=False).over(slice_window),
            "is_last": F.lead("t").over(slice_window).isNull(),
        }
    ).filter("met")
    run_start = F.expr(f"IF(was_met AND t - previous <= {max_gap}, NULL, t)")
    runs_df = met_df.withColumn("started", F.max(run_start).over(slice_window))
    return (
        runs_df.groupBy(*keys, "slice", "hold", "started")
        .agg(
            F.max("t").alias("ended"),
            F.expr("any(previous IS NULL) AS opens_slice"),
            F.expr("any(is_last) AS closes_slice"),
            F.expr(
                "collect_list(IF(t = started OR previous < started + hold, t, NULL)) AS early_times"
            ),
        )
        .filter("opens_slice OR closes_slice OR ended - started >= hold")
    )


def merge_fragments(
    fragments_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge fragments into episodes with `started_at`, `fired_at` and `last_at`.

    Slices must be at least `max_gap` long. Episodes that ended before firing are dropped.
    """
    series_window = Window.partitionBy(*keys).orderBy("started")
    is_continuation = (
        F.col("opens_slice")
        & F.lag("closes_slice").over(series_window)
        & (F.col("started") - F.lag("ended").over(series_window) <= max_gap)
    )
    sessionized_df = fragments_df.withColumn("carries_on", is_continuation).withColumn(
        "began", F.max(F.expr("IF(carries_on, NULL, started)")).over(series_window)
    )
    fire_time = F.expr("min(array_min(filter(early_times, t -> t >= began + hold)))")
    return (
        sessionized_df.groupBy(*keys, "began")
        .agg(fire_time.alias("fired"), F.max("ended").alias("ended"))
        .filter("fired IS NOT NULL")
        .select(
            *keys,
            F.timestamp_micros("began").alias("started_at"),
            F.timestamp_micros("fired").alias("fired_at"),
            F.timestamp_micros("ended").alias("last_at"),
        )
    )
