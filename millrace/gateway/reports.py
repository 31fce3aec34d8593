"""Reports over gateway records. Each tolerates duplicate rows unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import or_empty
from millrace.functions.times import MICROS_PER_SECOND
from millrace.gateway.records import STAGES, happened_at, latency_in_range
from millrace.operators.groups import with_group_aggregates
from millrace.operators.ranking import exact_quantile, with_running_total

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def month_report(monthly_records: DataFrame) -> DataFrame:
    """Report traffic, failures and the top error per month and partner from a monthly table."""
    records = monthly_records.select(
        "yyyymm", or_empty("partner"), "sms_id", "status", "error_code"
    )
    traffic = records.groupBy("yyyymm", "partner").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("sms_id").alias("n_texts"),
        F.expr("count_if(status = 'failed') AS n_failed"),
    )
    top_errors = (
        records.filter("status = 'failed' AND error_code IS NOT NULL")
        .groupBy("yyyymm", "partner", "error_code")
        .count()
        .groupBy("yyyymm", "partner")
        .agg(F.expr("min(struct(-count, error_code)).error_code AS top_error"))
    )
    return traffic.join(top_errors, ["yyyymm", "partner"], "left")


def latency_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact mean and p95 latency, and mean round-trip time, per topic and stage.

    Spark's built-in exact percentile collects each group in one task. Instead, this pre-aggregates
    each group to counts per latency value and derives the percentile from their running total.
    """
    group_cols = ["kafka_topic", "stage"]
    round_trip_s = (
        F.unix_micros("received_dt") - F.unix_micros("send_dt")
    ) / MICROS_PER_SECOND
    deduped = (
        records.filter(latency_in_range())
        .select(
            "id", *map(or_empty, group_cols), "latency_ms", round_trip_s.alias("trip")
        )
        .distinct()
    )
    counts = deduped.groupBy(*group_cols, "latency_ms").agg(
        F.count("*").alias("n"),
        F.sum("trip").alias("trips"),
        F.count("trip").alias("n_trips"),
    )
    return (
        with_running_total(counts, group_cols, ["latency_ms"], F.col("n"))
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(double(latency_ms) * n) / sum(n) AS mean_ms"),
            exact_quantile("latency_ms", "n", 0.95).alias("p95_ms"),
            F.expr("try_divide(sum(trips), sum(n_trips)) AS mean_round_trip_s"),
        )
    )


def latency_percentiles_approx(records: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per partner and stage using a quantile sketch."""
    group_cols = ["partner", "stage"]
    latencies = records.filter(latency_in_range()).select(
        "id", *map(or_empty, group_cols), "latency_ms"
    )
    latency = F.col("latency_ms").cast("double")
    quantiles = F.percentile_approx(latency, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        latencies.distinct()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .selectExpr(
            *group_cols, "n", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
        )
    )


def flag_duplicates(records: DataFrame) -> DataFrame:
    """Flag duplicate records per SMS and stage, and attach the id of the earliest record."""
    deduped = records.select(
        "id", "sms_id", "stage", happened_at().alias("at")
    ).distinct()
    # Give each record with a null sms_id its own group, so null keys cannot cause skew.
    null_salt = F.when(F.col("sms_id").isNull(), F.col("id")).alias("unnamed")
    earliest = {"first": (F.min, F.struct("at", "id"))}
    return with_group_aggregates(
        deduped, ["sms_id", "stage", null_salt], "id", earliest
    ).selectExpr(
        "id",
        "sms_id",
        "stage",
        "smallint(id != first.id) AS is_duplicate",
        "first.id AS first_id",
    )


def stage_funnel(records: DataFrame) -> DataFrame:
    """Count the messages that reached, ended at and skipped each stage, per partner.

    A skipped stage suggests a lost log record, while a message that ends at an early stage
    suggests a lost SMS. Each message's stages are stored as a bitmask, so duplicates add no state.
    """
    stage_index = F.array_position(F.lit(list(STAGES)), F.col("stage")).cast("int") - 1
    stage_masks = (
        records.filter(F.col("sms_id").isNotNull() & F.col("stage").isin(*STAGES))
        .select(or_empty("partner"), "sms_id", stage_index.alias("place"))
        .groupBy("partner", "sms_id")
        .agg(F.expr("bit_or(shiftleft(1, place)) AS seen"))
    )
    mask_counts = stage_masks.groupBy("partner", "seen").count()
    per_stage = mask_counts.select(
        "*", F.posexplode(F.lit(list(STAGES))).alias("place", "stage")
    )
    reached = F.getbit("seen", "place") == 1
    has_later_stage = F.expr("shiftright(seen, place) > 1")

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return per_stage.groupBy("partner", "stage").agg(
        F.sum("count").alias("n_texts"),
        count_messages_if(reached).alias("n_reached"),
        count_messages_if(reached & ~has_later_stage).alias("n_ended"),
        count_messages_if(~reached & has_later_stage).alias("n_skipped"),
    )
