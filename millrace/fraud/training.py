"""Training the fraud model on labelled transactions with Spark ML."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.fraud import records
from millrace.fraud.features import fit_scaler
from millrace.fraud.model import Feature, FraudModel
from millrace.fraud.schema import CATEGORICAL, FEATURES, NUMERIC
from millrace.operators.ranking import with_row_index
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import cached, materialize
from millrace.plans.small import collect_small

# L2 penalty: the objective is the mean logistic loss plus this times the sum of squared weights.
REG_PARAM = 0.0005

# Pseudo-count for smoothing each category's fraud rate towards the overall rate,
# so that a rare category does not get an extreme code by chance.
PRIOR_EXAMPLES = 20

HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class FitResult:
    model: FraudModel
    objective: float
    n_train: int


def split(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the labelled transactions into training and holdout sets."""
    labelled = records.filter_labelled(transactions)
    is_holdout = F.col("txn_id") % HOLD_OUT_EVERY == 0
    return labelled.filter(~is_holdout), labelled.filter(is_holdout)


def refit_weights(transactions: DataFrame, model: FraudModel) -> FitResult | None:
    """Refit the weights, reusing the encoder and scaler. Return None if either class is absent."""
    with cached(_select_training_examples(transactions)) as examples:
        return _fit(examples, model)


def train(transactions: DataFrame) -> FraudModel:
    """Fit the encoder, scaler and weights from scratch on the given labelled transactions."""
    spark = transactions.sparkSession
    with cached(_select_training_examples(transactions)) as examples:
        n_examples, n_fraud = examples.agg(F.count("*"), F.sum("fraud_bool")).first()
        if not n_examples:
            raise ValueError("there are no labelled transactions to train on")
        base_rate = n_fraud / n_examples
        numeric_features, codes = run_concurrently(
            spark,
            lambda: _fit_numeric_features(examples),
            lambda: _fit_target_ordered_codes(examples, base_rate),
        )
        features_by_name = numeric_features | _fit_categorical_features(
            codes, n_examples
        )
        base_model = FraudModel(
            tuple(
                replace(features_by_name[name], number=i)
                for i, name in enumerate(FEATURES, start=1)
            )
        ).with_codes(codes)
        result = _fit(examples, base_model)
    # With only one class, fall back to an intercept-only model that predicts that class.
    return (
        result.model
        if result
        else replace(base_model, intercept=10.0 if n_fraud else -10.0)
    )


def _select_training_examples(transactions: DataFrame) -> DataFrame:
    return (
        records.filter_labelled(transactions)
        .select("txn_id", "fraud_bool", *FEATURES)
        .distinct()
    )


def _fit(examples: DataFrame, model: FraudModel) -> FitResult | None:
    n_train, n_fraud = examples.agg(F.count("*"), F.sum("fraud_bool")).first()
    if not n_train or n_fraud in (0, n_train):
        return None
    train_df = model.encoded(examples).select(
        F.col("fraud_bool").alias("label"),
        array_to_vector(model.scaled()).alias("features"),
    )
    # Spark ML halves the L2 penalty and does not regularize the intercept.
    lr_model = LogisticRegression(
        family="binomial",
        regParam=2 * REG_PARAM,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    ).fit(train_df)
    weighted_features = tuple(
        replace(feature, weight=float(weight))
        for feature, weight in zip(model.features, lr_model.coefficients.toArray())
    )
    fitted_model = replace(
        model, features=weighted_features, intercept=lr_model.intercept
    )
    return FitResult(fitted_model, lr_model.summary.objectiveHistory[-1], n_train)


def _fit_numeric_features(examples: DataFrame) -> dict[str, Feature]:
    scaler_stats = collect_small(fit_scaler(examples), len(NUMERIC), "features")
    return {
        row.feature: Feature(row.feature, 0, row.center, row.spread)
        for row in scaler_stats
    }


def _fit_target_ordered_codes(examples: DataFrame, base_rate: float) -> DataFrame:
    """Ordinal-encode categories by smoothed fraud rate, so each feature needs only one weight."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in CATEGORICAL)
    unpivoted = examples.selectExpr(
        "fraud_bool", f"stack({len(CATEGORICAL)}, {stack_args}) AS (feature, category)"
    )
    smoothed_rate = (F.sum("fraud_bool") + PRIOR_EXAMPLES * base_rate) / (
        F.count("*") + PRIOR_EXAMPLES
    )
    category_rates = (
        unpivoted.filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n"), smoothed_rate.alias("rate"))
    )
    return materialize(
        with_row_index(category_rates, ["feature"], ["rate", "category"], "code")
    )


def _fit_categorical_features(codes: DataFrame, n_examples: int) -> dict[str, Feature]:
    """Compute the mean and stddev of each feature's codes. Nulls are encoded as max code + 1."""
    code = F.col("code").cast("double")
    code_stats = codes.groupBy("feature").agg(
        F.count("*"),
        F.sum("n"),
        F.sum(code * F.col("n")),
        F.sum(code * code * F.col("n")),
    )
    features = {name: Feature(name, 0, 0.0, 1.0, categories=()) for name in CATEGORICAL}
    for name, null_code, n_non_null, total, sum_sq in collect_small(
        code_stats, len(CATEGORICAL), "features"
    ):
        n_null = n_examples - n_non_null
        mean = (total + n_null * null_code) / n_examples
        variance = max((sum_sq + n_null * null_code**2) / n_examples - mean**2, 0.0)
        features[name] = Feature(name, 0, mean, variance**0.5 or 1.0)
    return features
