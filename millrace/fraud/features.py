"""Category encoding, feature scaling, mean imputation and feature drift metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fraud.model import FraudModel, is_flagged
from millrace.fraud.schema import CATEGORICAL, NUMERIC
from millrace.functions.times import floor_time
from millrace.functions.values import safe_divide, sql_literal
from millrace.operators.ranking import with_row_index
from millrace.plans.lineage import materialize
from millrace.plans.small import collect_small, create_local_dataframe
from millrace.sources.topics import MESSAGE_KEY

NULL_CATEGORY = "None"


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(NULL_CATEGORY)).alias(name)


def profile_numeric_features(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the record count, non-null count, mean, variance, min and max per numeric feature."""
    values = ", ".join(f"double({name})" for name in NUMERIC)
    unpivoted = (
        df.select(*key_cols, *NUMERIC)
        .distinct()
        .selectExpr(f"posexplode(array({values}))")
    )
    profile = unpivoted.groupBy("pos").agg(
        F.count("*").alias("n_records"),
        F.count("col").alias("n_present"),
        F.avg("col").alias("mean"),
        F.var_pop("col").alias("variance"),
        F.min("col").alias("lowest"),
        F.max("col").alias("highest"),
    )
    features = create_local_dataframe(
        df.sparkSession, enumerate(NUMERIC), "pos int, feature string"
    )
    feature_stats = features.join(F.broadcast(profile), "pos", "left")
    return feature_stats.drop("pos").fillna(0, ["n_records", "n_present"])


def fit_scaler(transactions: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each numeric feature after mean imputation.

    Imputed values equal the mean and add nothing to the sum of squared deviations, so the standard
    deviation can be derived from the non-null values without a second pass.
    """
    stddev_sql = "IF(lowest < highest, sqrt(variance * n_present / n_records), 1D)"
    scaler_stats = profile_numeric_features(transactions, ["txn_id"]).withColumns(
        {"center": F.coalesce("mean", F.lit(0.0)), "spread": F.expr(stddev_sql)}
    )
    return scaler_stats.select(
        "feature",
        "n_present",
        "center",
        "spread",
        F.expr("nvl(try_divide(lowest - center, spread), 0D) AS min_scaled"),
        F.expr("nvl(try_divide(highest - center, spread), 0D) AS max_scaled"),
    )


def impute_means(transactions: DataFrame) -> DataFrame:
    """Fill nulls in each numeric feature with its mean, counting them per row in `n_imputed`."""
    scaler = collect_small(fit_scaler(transactions), len(NUMERIC), "features")
    means = {row.feature: row.center for row in scaler}
    imputed = [
        f"coalesce(double({name}), {sql_literal(means[name])}) AS {name}"
        for name in NUMERIC
    ]
    n_imputed = " + ".join(f"int({name} IS NULL)" for name in NUMERIC)
    deduped = transactions.select("txn_id", *NUMERIC).distinct()
    return deduped.selectExpr("txn_id", *imputed, f"{n_imputed} AS n_imputed")


def fit_category_codes(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Assign ordinal codes to categories in order of first appearance, and count their records.

    `df` must already be deduplicated, and `order_by` defines the record order. If `group_by` is
    set, each group is encoded independently.
    """
    # Category combinations have low cardinality, so aggregate before unpivoting.
    categories = (
        df.groupBy(*group_by, *map(_category, CATEGORICAL))
        .agg(F.min(F.struct(*order_by)).alias("first_seen"), F.count("*").alias("n"))
        .unpivot(
            [*group_by, "first_seen", "n"], list(CATEGORICAL), "feature", "category"
        )
        .groupBy(*group_by, "feature", "category")
        .agg(
            F.min("first_seen").alias("first_seen"), F.sum("n").alias("n_transactions")
        )
    )
    codes = with_row_index(categories, [*group_by, "feature"], ["first_seen"], "code")
    return codes.select(
        *group_by, "feature", "category", F.col("code").cast("int"), "n_transactions"
    )


@dataclass(frozen=True)
class FeatureArtifacts:
    """A fitted category encoder and scaler, saved to a new directory for later scoring."""

    folder: str

    def fit_codes(self, transactions: DataFrame) -> None:
        order_by = ["received_at", "txn_id"]
        deduped = transactions.select(*order_by, *CATEGORICAL).distinct()
        fit_category_codes(deduped, order_by).write.parquet(f"{self.folder}/codes")

    def fit_scaler(self, transactions: DataFrame) -> None:
        fit_scaler(transactions).write.parquet(f"{self.folder}/scaler")

    def codes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/codes")

    def scaler(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/scaler")

    def applied_to(self, spark: SparkSession, model: FraudModel) -> FraudModel:
        """Return a copy of the model with this encoder and scaler. Its weights must be refitted."""
        scaler = collect_small(self.scaler(spark), len(NUMERIC), "features")
        scaling = {
            row.feature: {"center": row.center, "spread": row.spread} for row in scaler
        }
        features = (
            replace(feature, **scaling.get(feature.name, {}))
            for feature in model.features
        )
        return replace(model, features=tuple(features)).with_codes(self.codes(spark))


def score_with_batch_refit(
    events: DataFrame, model: FraudModel, seconds: int = 3600
) -> DataFrame:
    """Compare each event's baseline score to its score with codes and means refitted per batch.

    Refitting makes a score depend on the other events in the batch; `flipped` marks events whose
    prediction changes. Batches are tumbling arrival-time windows of length `seconds`.
    """
    batch_start = floor_time("received_at", seconds).alias("batch_start")
    columns = *MESSAGE_KEY, "received_at", batch_start, *NUMERIC, *CATEGORICAL
    deduped = events.select(*columns).distinct()
    events = materialize(
        model.encoded(deduped).withColumn("frozen_score", model.score())
    )
    codes = materialize(
        fit_category_codes(events, ["received_at", *MESSAGE_KEY], ["batch_start"])
    )
    means = materialize(
        events.groupBy("batch_start").agg(
            *(F.expr(f"nvl(avg({name}), 0D) AS mean_{name}") for name in NUMERIC)
        )
    )
    # `codes` and `means` are materialized, so the planner knows their sizes: it broadcasts them
    # if they are small and otherwise splits skewed join partitions caused by large batches.
    imputed = {name: f"coalesce(double({name}), mean_{name})" for name in NUMERIC}
    joined = events.join(means, "batch_start").select(
        *MESSAGE_KEY,
        "batch_start",
        "frozen_score",
        model.evidence(imputed).alias("numeric_evidence"),
        *map(_category, CATEGORICAL),
    )
    for name in CATEGORICAL:
        code_lookup = codes.filter(F.col("feature") == name).selectExpr(
            "batch_start", f"category AS {name}", f"code AS code_{name}"
        )
        joined = joined.join(code_lookup, ["batch_start", name])
    encoded = {name: f"double(code_{name})" for name in CATEGORICAL}
    score = model.score_of(F.col("numeric_evidence") + model.evidence(encoded))
    scores = joined.select(
        *MESSAGE_KEY, "batch_start", score.alias("batch_score"), "frozen_score"
    )
    return scores.withColumn(
        "flipped", is_flagged("batch_score") != is_flagged("frozen_score")
    )


def compute_feature_drift(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the shift in each numeric feature's live mean, in historical standard deviations."""
    null_rate = safe_divide(F.col("n_records") - F.col("n_present"), "n_records")
    history_stats = profile_numeric_features(transactions, ["txn_id"]).select(
        "feature",
        F.col("mean").alias("history_mean"),
        F.expr("IF(lowest = highest, 0D, sqrt(variance)) AS history_std"),
        null_rate.alias("history_missing"),
    )
    live_stats = profile_numeric_features(events, MESSAGE_KEY).select(
        "feature", F.col("mean").alias("live_mean"), null_rate.alias("live_missing")
    )
    return history_stats.join(live_stats, "feature").select(
        "feature",
        "history_mean",
        "history_std",
        "live_mean",
        "history_missing",
        "live_missing",
        safe_divide(F.col("live_mean") - F.col("history_mean"), "history_std").alias(
            "shift"
        ),
    )
