"""Queries for the fraud dashboard panels.

Most take predictions: one row per transaction with `received_at` and `fraud_score`, either from
the store or from newly scored historical data. The case views take transaction records.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.fraud import records
from millrace.fraud.model import (
    FraudModel,
    alert_columns,
    is_flagged,
    prediction,
    risk_level,
)
from millrace.fraud.rules import RuleSet, value_columns_sql
from millrace.fraud.schema import FIELDS
from millrace.fraud.scoring import judge
from millrace.fraud.store import FraudStore
from millrace.functions.times import floor_time, utc_date, format_utc
from millrace.operators.ranking import top
from millrace.sources.datasets import to_ddl
from millrace.sources.tables import Table

# Sketch precision: about 0.4% error for distinct counts and 0.01% rank error for quantiles.
_SKETCH_BITS = 16
_QUANTILE_ACCURACY = 10_000


def kpis(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the transaction count, flagged count, flag rate and mean score.

    Also counts flagged transactions received after `as_of` minus five minutes.
    """
    is_recent = F.col("received_at") > F.lit(as_of - timedelta(minutes=5))
    total_count = F.count("*")
    flagged_count = F.count_if(is_flagged())
    return predictions.agg(
        total_count.alias("n_transactions"),
        flagged_count.alias("n_fraud"),
        (100 * flagged_count / F.greatest(total_count, F.lit(1))).alias(
            "fraud_rate_pct"
        ),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.max("received_at").alias("as_of"),
        F.count_if(is_flagged() & is_recent).alias("fraud_last_5min"),
    )


def score_histogram(predictions: DataFrame, bins: int = 30) -> DataFrame:
    """Count transactions by score bin and prediction."""
    bin_index = F.least(F.floor(F.col("fraud_score") * bins), F.lit(bins - 1)).cast(
        "int"
    )
    counts = predictions.groupBy(bin_index.alias("bin"), prediction()).count()
    return counts.select(
        "bin",
        "prediction",
        (F.col("bin") / bins).alias("bin_low"),
        ((F.col("bin") + 1) / bins).alias("bin_high"),
        F.col("count").alias("n_transactions"),
    )


def per_minute(predictions: DataFrame) -> DataFrame:
    """Count total and flagged transactions per minute of arrival time."""
    return predictions.groupBy(floor_time("received_at", 60).alias("minute")).agg(
        F.count("*").alias("n_transactions"), F.count_if(is_flagged()).alias("n_fraud")
    )


def risk_tiers(predictions: DataFrame) -> DataFrame:
    """Compute each source's transaction count, mean score and share by risk level."""
    tiers = predictions.groupBy(records.source(), risk_level()).agg(
        F.count("*").alias("n_transactions"),
        F.avg("fraud_score").alias("avg_fraud_score"),
    )
    source_total = F.sum("n_transactions").over(Window.partitionBy("source_id"))
    return tiers.withColumn("share", F.col("n_transactions") / source_total)


def score_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 scores per source using a mergeable sketch."""
    quantiles = F.percentile_approx("fraud_score", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    per_source = predictions.groupBy(records.source()).agg(
        F.count("*").alias("n"), quantiles.alias("q")
    )
    return per_source.selectExpr(
        "source_id", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def daily_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct users and devices, per day and overall ('ALL').

    Overall estimates merge the daily HyperLogLog sketches, so the input is scanned only once.
    """

    def hash_column(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)

    day = utc_date("received_at").cast("string").alias("day")
    deduped = transactions.select(
        "txn_id", day, hash_column("user_id"), hash_column("device_id")
    ).distinct()
    daily_sketches = deduped.groupBy("day").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices"),
    )
    periods = daily_sketches.withColumn(
        "period", F.explode(F.array("day", F.lit("ALL")))
    )
    # Emit an 'ALL' row even when the input is empty.
    default_total = transactions.sparkSession.sql("SELECT 'ALL' AS period, 0L AS n")
    return (
        periods.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n").alias("n_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
        )
    )


def top_rules(hits: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most violated rules; `hits` needs `rule_id`, `feature` and `note` columns."""
    counts = hits.groupBy("rule_id", "feature", "note").agg(
        F.count("*").alias("n_hits")
    )
    ranked = top(counts, n, [F.desc("n_hits"), "rule_id"])
    return ranked.select("rule_id", "rank", "feature", "note", "n_hits")


def format_transaction_list(ranked: DataFrame, key_col: str) -> DataFrame:
    """Format ranked predictions for the latest-transactions panel."""
    return ranked.select(
        key_col,
        "rank",
        format_utc("received_at").alias("processed_text"),
        "fraud_score",
        risk_level(),
        F.when(is_flagged(), "FRAUD").otherwise("SAFE").alias("status"),
        "violated_rule_count",
    )


def format_alert_list(ranked: DataFrame, key_col: str) -> DataFrame:
    """Format ranked alerts for the latest-alerts panel."""
    created_at = F.col("received_at").alias("created_at")
    return ranked.select(key_col, "rank", created_at, "fraud_score", *alert_columns())


def build_case_records(
    transactions: DataFrame, model: FraudModel, rules: RuleSet
) -> DataFrame:
    """Return each transaction's fields, prediction and violated rules, computed without a join."""
    return judge(
        transactions.select("txn_id", *FIELDS).distinct(), model, rules
    ).select(
        "txn_id",
        "fraud_score",
        prediction(),
        risk_level(),
        rules.ids().alias("rule_ids"),
        rules.notes().alias("rule_notes"),
        records.as_json().alias("features"),
    )


def look_up_transaction(
    transactions: DataFrame, txn_id: int | None, model: FraudModel, rules: RuleSet
) -> DataFrame:
    """Return one row per transaction field with its violated rules; empty if the ID is unknown."""
    matched = transactions.filter(F.col("txn_id") == F.lit(txn_id)).select(
        "txn_id", *FIELDS
    )
    structs = ", ".join(
        f"struct('{name}' AS field, {value_columns_sql(name)})" for name in FIELDS
    )
    per_field = judge(matched.distinct(), model, rules).selectExpr(
        "txn_id", "fraud_score", "hits", f"inline(array({structs}))"
    )
    return per_field.withColumn("hits", rules.hits_on("field")).select(
        "txn_id",
        "field",
        "value",
        "value_text",
        rules.ids().alias("rule_ids"),
        "fraud_score",
    )


def top_features(transactions: DataFrame, model: FraudModel, n: int = 3) -> DataFrame:
    """Return the `n` features that increased each flagged transaction's score the most."""
    scored = model.encoded(transactions).withColumn("fraud_score", model.score())
    contributions = scored.filter(is_flagged()).select(
        "txn_id", "fraud_score", model.top_features(n).alias("strongest")
    )
    # Exploding the column directly would make the optimizer infer a filter over all features.
    exploded_features = F.posexplode(F.slice("strongest", 1, n))
    ranked = contributions.distinct().select("txn_id", "fraud_score", exploded_features)
    return ranked.select(
        "txn_id", (F.col("pos") + 1).alias("rank"), "col.*", "fraud_score"
    )


def read_stored_case(
    spark: SparkSession, store: FraudStore, transaction_id: str | None
) -> DataFrame:
    """Read a stored transaction and its original scoring results, one row per field.

    The result is empty if the ID is unknown. Only one daily partition of each table is read, and
    the ID filter is pushed down to the scans.
    """
    partitions = store.days_of(spark, transaction_id)

    def read_matching_rows(table: Table) -> DataFrame:
        return table.read(spark, partitions).filter(
            F.col("transaction_id") == F.lit(transaction_id)
        )

    structs = ", ".join(
        f"struct('{name}' AS field, {value_columns_sql(name)})" for name in FIELDS
    )
    fields = (
        read_matching_rows(store.features)
        .select(
            "transaction_id", F.inline(F.array(F.from_json("features", to_ddl(FIELDS))))
        )
        .selectExpr("transaction_id", f"inline(array({structs}))")
    )
    hits = F.sort_array(F.collect_list(F.struct("rule_id", "note"))).alias("hits")
    violations = (
        read_matching_rows(store.rules_log)
        .groupBy(F.col("feature").alias("field"))
        .agg(hits)
    )
    return (
        fields.join(read_matching_rows(store.predictions), "transaction_id")
        .join(violations, "field", "left")
        .select(
            *fields.columns,
            F.coalesce("hits.rule_id", F.array()).alias("rule_ids"),
            F.coalesce("hits.note", F.array()).alias("rule_notes"),
            *("fraud_score", "prediction", risk_level(), "violated_rule_count"),
        )
    )
