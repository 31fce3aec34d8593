"""Evaluation metrics for the model and rules, and data quality metrics for the input feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.fraud import records
from millrace.fraud.model import FraudModel, is_flagged, score_records
from millrace.fraud.rules import RuleSet
from millrace.fraud.schema import FIELDS
from millrace.functions.payloads import with_pushdown_barrier, json_object
from millrace.functions.values import safe_divide
from millrace.operators.ranking import with_running_total
from millrace.sources.topics import MESSAGE_KEY

THRESHOLDS_PCT = range(5, 100, 5)


def threshold_report(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix and classification metrics per threshold, and exact ROC AUC.

    `predictions` has one row per labelled transaction. AUC uses a running total of the negatives
    scored below each positive, which avoids pairwise comparisons.
    """
    per_score = predictions.groupBy("fraud_score").agg(
        F.expr("count_if(fraud_bool = 1) AS frauds"),
        F.expr("count_if(fraud_bool = 0) AS honest"),
    )
    cumulative_counts = with_running_total(
        per_score, [], ["fraud_score"], F.col("honest")
    )
    threshold_structs = ", ".join(
        f"struct({pct} AS threshold_pct, "
        f"nvl(sum(IF(fraud_score > {pct / 100}D, frauds, 0)), 0) AS tp, "
        f"nvl(sum(IF(fraud_score > {pct / 100}D, honest, 0)), 0) AS fp)"
        for pct in THRESHOLDS_PCT
    )
    totals = cumulative_counts.selectExpr(
        f"array({threshold_structs}) AS cuts",
        "nvl(sum(frauds), 0) AS frauds",
        "nvl(sum(honest), 0) AS honest",
        "sum(frauds * (before + honest / 2)) AS outranked",
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    confusion_matrix = totals.selectExpr("*", "inline(cuts)").withColumns(
        {"fn": F.col("frauds") - tp, "tn": F.col("honest") - fp}
    )
    return confusion_matrix.select(
        "threshold_pct",
        tp,
        fp,
        fn,
        tn,
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, tp + fn).alias("recall"),
        safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_divide(
            "outranked", F.col("frauds").cast("double") * F.col("honest")
        ).alias("roc_auc"),
    )


def find_rule_hits(df: DataFrame, key_cols: Sequence[str], rules: RuleSet) -> DataFrame:
    """Return one row per distinct key and matching rule, with the rule's ID, feature and note."""
    rule_indices = df.select(*key_cols, F.explode(rules.hits).alias("place")).distinct()
    return rule_indices.join(F.broadcast(rules.table(df.sparkSession)), "place")


def validate_rules(events: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each rule's validation status and the number of events it matches."""
    counts = find_rule_hits(events, MESSAGE_KEY, rules).groupBy("rule_id").count()
    per_rule = rules.table(events.sparkSession).join(
        F.broadcast(counts), "rule_id", "left"
    )
    return per_rule.select(
        "rule_id", "status", F.coalesce("count", F.lit(0)).alias("n_hits")
    )


def rule_precision(
    transactions: DataFrame, model: FraudModel, rules: RuleSet
) -> DataFrame:
    """Compute each rule's precision and recall, and count the model false negatives it catches."""
    spark = transactions.sparkSession
    scored = score_records(
        records.filter_labelled(transactions), model, "txn_id", "fraud_bool", rules.hits
    )
    is_fraud = F.col("fraud_bool") == 1
    # Add a sentinel rule index (-1) to every transaction to count total fraud in the same pass.
    counts = (
        scored.withColumn("place", F.explode(F.array_append("hits", -1)))
        .groupBy("place")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_if(is_fraud).alias("n_fraud"),
            F.count_if(is_fraud & ~is_flagged()).alias("n_beyond_model"),
        )
    )
    total_fraud = counts.filter("place = -1").select("n_fraud")
    per_rule = rules.table(spark).join(F.broadcast(counts), "place", "left").fillna(0)
    return per_rule.select(
        "rule_id",
        "n_hits",
        "n_fraud",
        "n_beyond_model",
        safe_divide("n_fraud", "n_hits").alias("precision"),
        safe_divide("n_fraud", total_fraud.scalar()).alias("recall"),
    )


def field_quality(messages: DataFrame) -> DataFrame:
    """Count absent and invalid values per source and field.

    Each message's null fields are encoded as two bitmasks. Only messages with a null field are
    reparsed, using an all-string schema, to distinguish absent values from invalid ones.
    """

    def build_null_mask_sql(prefix: str) -> str:
        bits = (
            f"IF({prefix}{name} IS NULL, {1 << i}L, 0L)"
            for i, name in enumerate(FIELDS)
        )
        return " + ".join(bits)

    events = records.readable(messages).select(
        *MESSAGE_KEY,
        records.source(),
        "payload",
        F.expr(build_null_mask_sql("")).alias("missing"),
    )
    raw_fields = F.when(
        F.col("missing") != 0, json_object("payload", dict.fromkeys(FIELDS, "string"))
    )
    masks = with_pushdown_barrier(events, "sent", raw_fields).selectExpr(
        *MESSAGE_KEY,
        "source_id",
        "missing",
        f"missing & ({build_null_mask_sql('sent.')}) AS absent",
    )
    mask_counts = masks.distinct().groupBy("source_id", "missing", "absent").count()
    field_names = ", ".join(f"'{name}'" for name in FIELDS)
    per_field = mask_counts.selectExpr(
        "*", f"posexplode(array({field_names})) AS (bit, field)"
    )
    return per_field.groupBy("source_id", "field").agg(
        F.sum("count").alias("n_messages"),
        F.expr("sum(count * getbit(absent, bit)) AS n_absent"),
        F.expr("sum(count * getbit(missing - absent, bit)) AS n_invalid"),
        F.expr("sum(count * getbit(missing, bit)) / sum(count) AS missing_share"),
    )
