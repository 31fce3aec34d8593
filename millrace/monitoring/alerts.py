"""Evaluate alert rules over metric samples.

A rule's signal produces one value per sample. An episode is a run of consecutive values in a series
that meet the rule's condition. It fires at the first sample at which the hold time has elapsed.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import EPOCH, MICROS_PER_SECOND, get_time_range
from millrace.functions.values import safe_divide
from millrace.monitoring import buckets, series
from millrace.monitoring.alert_rules import AlertRule
from millrace.operators.episodes import merge_fragments, fragments
from millrace.sources.tables import Table, partition_by_day

# An episode ends when its series has no samples for longer than this.
MAX_GAP = 300 * MICROS_PER_SECOND

MAX_SILENCE = timedelta(days=1)

EPISODE_COLUMNS = {
    "alert": "string",
    "job": "string",
    "instance": "string",
    "labels": "string",
    "started_at": "timestamp",
    "fired_at": "timestamp",
    "last_at": "timestamp",
}
_TEXT_COLUMNS = {"severity": "string", "summary": "string", "description": "string"}
_KEYS = (*series.KEY, "alert")
_READING_KEYS = (*series.CHUNK, "t")


def _build_rule_result(rule: AlertRule, has_value: Column, value: Column) -> Column:
    return F.struct(
        (has_value & rule.fits_labels("series.")).alias("applies"),
        F.lit(rule.alert).alias("alert"),
        F.lit(rule.hold_seconds * MICROS_PER_SECOND).cast("bigint").alias("hold"),
        rule.is_met(value).alias("met"),
    )


def _evaluate_gauges(
    parts: DataFrame, rules: Sequence[AlertRule], slice_seconds: int, n_samples: int
) -> DataFrame:
    """Evaluate gauge rules, treating metrics with equal labels as one series to avoid a join."""

    def get_metric_value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    def evaluate_rule(rule: AlertRule) -> Column:
        value = get_metric_value(rule.metric)
        if rule.signal == "value":
            return _build_rule_result(rule, value.isNotNull(), value)
        used = value - get_metric_value(rule.free_metric)
        return _build_rule_result(rule, used.isNotNull(), safe_divide(used, value))

    merged_df = parts.select(
        series.without_field("metric"), "slice", "series.metric", "points"
    )
    scrapes = series.unpack_chunks(merged_df, n_samples).groupBy(*_READING_KEYS)
    return scrapes.agg(F.array(*map(evaluate_rule, rules)).alias("verdicts"))


def _compute_counter_deltas(
    parts: DataFrame, lookback: int, slice_seconds: int
) -> DataFrame:
    chunks_df = series.with_lookback(parts, lookback, slice_seconds)
    return series.compute_counter_deltas(chunks_df, lookback, slice_seconds)


def _evaluate_rates(
    parts: DataFrame, rules: Sequence[AlertRule], slice_seconds: int, n_samples: int
) -> DataFrame:
    windows = sorted({rule.window_seconds for rule in rules})
    rates = {
        f"rate_{seconds}": series.windowed_increase(seconds) / seconds
        for seconds in windows
    }
    rule_results = [
        _build_rule_result(
            rule,
            F.col("series.metric") == rule.metric,
            F.col(f"rate_{rule.window_seconds}"),
        )
        for rule in rules
    ]
    deltas_df = series.unpack_chunks(
        _compute_counter_deltas(parts, max(windows), slice_seconds), n_samples
    )
    return (
        deltas_df.withColumns(rates)
        .filter("t >= slice")
        .withColumn("verdicts", F.array(*rule_results))
    )


def _evaluate_histograms(
    parts: DataFrame, rules: Sequence[AlertRule], slice_seconds: int, n_samples: int
) -> DataFrame:
    """Evaluate p95 rules at each overflow bucket sample, treating a histogram as one series."""
    (seconds,) = {rule.window_seconds for rule in rules}
    deltas_df = _compute_counter_deltas(
        buckets.filter_valid_buckets(parts, "series.le"), seconds, slice_seconds
    )
    histograms_df = deltas_df.select(
        series.without_field("le"), "slice", "series.le", "points"
    )
    merged_df = series.unpack_chunks(histograms_df, n_samples)
    # At each evaluation time, add a null-step row to every bucket to get its count at that time.
    is_eval_time = (F.col("le") == buckets.OVERFLOW_BOUND) & (
        F.col("t") >= F.col("slice")
    )
    all_bounds = F.collect_set("le").over(Window.partitionBy(*series.CHUNK))
    counts_df = (
        merged_df.withColumn(
            "asked", F.when(is_eval_time, all_bounds).otherwise(F.array())
        )
        .withColumn("asked", F.explode_outer(F.array_append("asked", None)))
        .selectExpr(
            *_READING_KEYS,
            "nvl(asked, le) AS le",
            "IF(asked IS NULL, step, NULL) AS step",
        )
        .withColumn("count", series.windowed_increase(seconds, "le"))
        .filter("step IS NULL AND count IS NOT NULL")
    )
    rule_results = [
        _build_rule_result(
            rule, F.col("series.metric") == rule.metric, F.col("quantile")
        )
        for rule in rules
    ]
    return buckets.quantile(counts_df, _READING_KEYS, 0.95).withColumn(
        "verdicts", F.array(*rule_results)
    )


_EVALUATORS = {
    "value": _evaluate_gauges,
    "used_share": _evaluate_gauges,
    "rate": _evaluate_rates,
    "p95": _evaluate_histograms,
}


def _get_required_metrics(rules: Sequence[AlertRule]) -> list[str]:
    return sorted({metric for rule in rules for metric in rule.metrics})


def filter_by_rules(
    df: DataFrame, rules: Sequence[AlertRule], prefix: str = ""
) -> DataFrame:
    """Keep the rows that match at least one rule. Series column names start with `prefix`."""
    return df.filter(reduce(operator.or_, (rule.selects(prefix) for rule in rules)))


def find_fragments(
    samples_df: DataFrame,
    rules: Sequence[AlertRule],
    slice_seconds: int = series.SLICE_SECONDS,
) -> DataFrame:
    """Find the runs of consecutive samples that meet a rule's condition within each time slice."""
    filtered_df = series.filter_by_metrics(samples_df, _get_required_metrics(rules))
    sample_counts = dict(filtered_df.groupBy("metric").count().collect())
    chunks_df = series.pack_chunks(series.samples(filtered_df), slice_seconds)
    return evaluate_chunks(chunks_df, rules, slice_seconds, sample_counts)


def evaluate_chunks(
    parts: DataFrame,
    rules: Sequence[AlertRule],
    slice_seconds: int,
    sample_counts: Mapping[str, int],
) -> DataFrame:
    """Like `find_fragments`, but for packed chunks that may be split into overlapping `parts`.

    `sample_counts` holds the approximate number of samples per metric. It affects the query plan,
    not the result. All gauge rules share one pass over their samples, as do all rate rules, and
    all histogram rules with the same window.
    """
    rule_groups = defaultdict(list)
    for rule in rules:
        window = rule.window_seconds if rule.signal == "p95" else None
        rule_groups[_EVALUATORS[rule.signal], window].append(rule)
    fragment_dfs = []
    for (evaluator, _), rule_group in rule_groups.items():
        n_samples = sum(
            sample_counts.get(metric, 0) for metric in _get_required_metrics(rule_group)
        )
        evaluated_df = evaluator(
            filter_by_rules(parts, rule_group, "series."),
            rule_group,
            slice_seconds,
            n_samples,
        )
        results_df = evaluated_df.select(*_READING_KEYS, F.inline_outer("verdicts"))
        fragment_dfs.append(fragments(results_df.filter("applies"), _KEYS, MAX_GAP))
    return reduce(DataFrame.unionByName, fragment_dfs)


def build_alerts(fragments_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per fired episode, with its labels, severity, summary and description."""
    texts = F.coalesce(
        *(F.when(F.col("alert") == rule.alert, rule.texts()) for rule in rules)
    )
    alerts_df = merge_fragments(
        series.with_series_key(fragments_df), _KEYS, MAX_GAP
    ).select(
        "*",
        "series.job",
        "series.instance",
        series.format_labels(),
        texts.alias("texts"),
    )
    return alerts_df.select(*EPISODE_COLUMNS, "texts.*")


def evaluate(samples_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Evaluate `rules` over metric samples and return the fired alerts, including ongoing ones."""
    return build_alerts(find_fragments(samples_df, rules), rules)


def history_table(path: str) -> Table:
    """Define the alert history table.

    It is partitioned by the day of `last_at` to colocate the alerts that may still change.
    """
    key_columns = "alert", "job", "instance", "labels", "started_at"
    return Table(
        path,
        {**EPISODE_COLUMNS, **_TEXT_COLUMNS},
        key_columns,
        partition_by_day("last_at"),
    )


def record(
    samples_df: DataFrame,
    rules: Sequence[AlertRule],
    history: Table,
    since: datetime | None = None,
) -> None:
    """Evaluate `rules` and overwrite their alerts in `history` for the samples' time range.

    A late sample that shifts an episode's start therefore creates no duplicate, and one that
    invalidates the episode removes its row. With `since`, alerts that ended earlier are unchanged
    and their samples are not read; a counter with no samples in the `MAX_SILENCE` lookback is then
    treated as new.
    """
    spark = samples_df.sparkSession
    matches_rules = F.col("alert").isin([rule.alert for rule in rules])
    is_new_table = not history.settle(spark)
    if since is not None:
        cutoff = since - timedelta(microseconds=MAX_GAP)
        max_window = timedelta(seconds=max(rule.window_seconds for rule in rules))
        scan_start = (
            find_earliest_start(spark, history, rules, cutoff)
            - max_window
            - MAX_SILENCE
        )
        alerts_df = evaluate(samples_df.filter(F.col("ts") >= F.lit(scan_start)), rules)
        replace_since(history, alerts_df, cutoff, matches_rules)
    elif is_new_table:
        history.append(evaluate(samples_df, rules))
    else:
        min_ts, max_ts = get_time_range(samples_df, "ts")
        in_range = F.col("started_at").between(F.lit(min_ts), F.lit(max_ts))
        replace_since(
            history, evaluate(samples_df, rules), min_ts, in_range & matches_rules
        )


def find_earliest_start(
    spark: SparkSession, history: Table, rules: Sequence[AlertRule], cutoff: datetime
) -> datetime:
    """Return the earliest possible start of an episode that is firing or pending at `cutoff`."""
    pending_start = cutoff - timedelta(seconds=max(rule.hold_seconds for rule in rules))
    start_micros = (
        history.read_since(spark, cutoff)
        .agg(F.min(F.unix_micros("started_at")))
        .first()[0]
    )
    return (
        pending_start
        if start_micros is None
        else min(pending_start, EPOCH + timedelta(microseconds=start_micros))
    )


def replace_since(
    history: Table,
    alerts_df: DataFrame,
    since: datetime,
    condition: Column | bool = True,
) -> None:
    """Replace the alerts matching `last_at >= since` and `condition` with those in `alerts_df`."""
    spark = alerts_df.sparkSession
    in_scope = (F.col("last_at") >= F.lit(since)) & condition
    partitions = history.partitions(spark, since)
    unchanged_df = (
        history.read(spark, partitions).filter(~in_scope).select(*history.columns)
    )
    history.rewrite(unchanged_df.unionByName(alerts_df.filter(in_scope)), partitions)
