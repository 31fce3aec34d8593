"""Tests for queries without an exact result: approximation error bounds and model quality on held-out data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.fraud import evaluation, records, training
from millrace.fraud import queries as fraud
from millrace.fraud import sql as fraud_sql
from millrace.fraud.model import FraudModel, score_records
from millrace.fraud.schema import MODEL, TRANSACTIONS
from millrace.gateway import queries as gateway
from millrace.plans.small import create_local_dataframe
from millrace.reviews import queries as reviews
from millrace.reviews import sql as reviews_sql
from millrace.reviews.schema import SENTIMENTS
from tests.build import NOON, make_df, collect_sorted_rows
from tests.compare import run_sql


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = scores[labels == 1][:, np.newaxis] - scores[labels == 0]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def macro_f1(pairs: list[tuple[str, str]]) -> float:
    def f1(label: str) -> float:
        occurrences = sum(pair.count(label) for pair in pairs)
        return 2 * pairs.count((label, label)) / occurrences if occurrences else 0.0

    return sum(map(f1, SENTIMENTS)) / len(SENTIMENTS)


def assert_quantiles(
    actual: list[tuple], keyed_values: list[tuple], quantiles: tuple[float, ...]
) -> None:
    """Assert that each estimate is within one percentage point of its target rank."""
    groups = defaultdict(list)
    for *key, value in keyed_values:
        groups[tuple(key)].append(value)
    assert len(actual) == len(groups)
    for row in actual:
        *key, n = row[: -len(quantiles)]
        sorted_values = sorted(groups[tuple(key)])
        assert n == len(sorted_values)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :]):
            lower_bound = sorted_values[max(1, math.floor((quantile - 0.01) * n)) - 1]
            upper_bound = sorted_values[
                min(n, math.ceil((quantile + 0.01) * n) + 1) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_score_quantiles(spark, data_dir):
    scores_sql = f"{fraud_sql.HISTORY} SELECT coalesce(source_id, 'SRC'), fraud_score FROM scored"
    actual = collect_sorted_rows(fraud.score_quantiles_approx(spark, data_dir))
    assert_quantiles(actual, fetch_sql_rows(data_dir, scores_sql), (0.5, 0.9, 0.99))


def test_latency_quantiles(spark, data_dir):
    latencies_sql = """
        SELECT coalesce(partner, ''), coalesce(stage, ''), latency_ms
        FROM (SELECT DISTINCT * FROM sms_messages) WHERE latency_ms BETWEEN 0 AND 4294967295"""
    actual = collect_sorted_rows(gateway.latency_percentiles_approx(spark, data_dir))
    assert_quantiles(actual, fetch_sql_rows(data_dir, latencies_sql), (0.5, 0.95, 0.99))


def test_distinct_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT coalesce(day::VARCHAR, 'ALL') AS period, count(DISTINCT txn_id),
            count(DISTINCT user_id), count(DISTINCT device_id)
        FROM (SELECT *, received_at::DATE AS day FROM fraud_transactions)
        GROUP BY ROLLUP (day) ORDER BY period"""
    actual = collect_sorted_rows(fraud.daily_distinct_approx(spark, data_dir))
    for approx_row, exact_row in zip(
        actual, fetch_sql_rows(data_dir, exact_counts_sql), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.02, abs=1)


def test_roc_auc_gives_ties_half_credit(spark, uncoalesced):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = rng.integers(0, 21, 400) / 20
    scored_df = create_local_dataframe(
        spark, zip(labels.tolist(), scores), "fraud_bool int, fraud_score double"
    )
    report = evaluation.threshold_report(scored_df).filter("threshold_pct = 50").first()
    assert report.roc_auc == pytest.approx(pairwise_auc(labels, scores))
    assert report.tp == np.sum((labels == 1) & (scores > 0.5))


def test_refitted_weights_match_newtons_method(spark, data_dir):
    vectors_sql = f"""{fraud_sql.HISTORY}
        SELECT any_value(fraud_bool), list(scaled ORDER BY feature_no),
            list(feature ORDER BY feature_no)
        FROM parts JOIN records USING (id) WHERE fraud_bool IN (0, 1) GROUP BY id"""
    labels, vectors, feature_names = zip(*fetch_sql_rows(data_dir, vectors_sql))
    y = np.array(labels)
    x = np.column_stack([np.ones(len(labels)), vectors])
    penalty = np.diag([0.0] + [0.0005] * (x.shape[1] - 1))
    expected_weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ expected_weights))
        gradient = x.T @ (p - y) / len(y) + 2 * penalty @ expected_weights
        expected_weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + 2 * penalty, gradient
        )

    rows_by_feature = {
        row.feature: row for row in fraud.logistic_fit(spark, data_dir).collect()
    }
    weights = np.array(
        [rows_by_feature[name].weight for name in ("intercept", *feature_names[0])]
    )
    assert weights == pytest.approx(expected_weights, abs=0.001)
    loss = np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
    objective = loss + weights @ penalty @ weights
    assert rows_by_feature["intercept"].objective == pytest.approx(objective, rel=1e-9)
    assert (len(rows_by_feature), rows_by_feature["intercept"].n_train) == (32, len(y))


def test_trained_fraud_model_meets_auc_threshold_on_held_out_data(spark, data_dir):
    actual = collect_sorted_rows(fraud.model_training(spark, data_dir))
    held_out_sql = """SELECT DISTINCT txn_id, fraud_bool FROM fraud_transactions
        WHERE fraud_bool IN (0, 1) AND txn_id % 5 = 0 ORDER BY txn_id"""
    assert [row[:2] for row in actual] == fetch_sql_rows(data_dir, held_out_sql)
    _, labels, scores, predictions = map(np.array, zip(*actual))
    assert pairwise_auc(labels, scores) >= 0.85
    assert np.array_equal(predictions, scores > 0.5)


def test_training_handles_edge_cases_and_saved_model_round_trips(
    spark, small_data_dir, tmp_path
):
    rows = [
        {"txn_id": i, "received_at": NOON, "fraud_bool": int(i % 3 == 0), "month": 1}
        | {
            "source": "it's bad" if i % 3 == 0 else None,
            "income": math.nan if i % 2 else 1.0,
        }
        for i in range(30)
    ]
    edge_case_df = records.from_export(make_df(spark, TRANSACTIONS.columns, rows * 2))
    model = training.train(edge_case_df)
    model.save(spark, str(tmp_path / "model"))
    assert FraudModel.load(spark, str(tmp_path / "model")) == model
    scored_df = score_records(edge_case_df, model, "txn_id", "fraud_bool")
    assert scored_df.filter("int(fraud_score > 0.5) != fraud_bool").isEmpty()

    non_fraud_df = edge_case_df.withColumn("fraud_bool", F.lit(0))
    deployed_model = FraudModel.load(spark, MODEL.path_in(small_data_dir))
    assert training.refit_weights(non_fraud_df, deployed_model) is None
    assert (
        score_records(edge_case_df, training.train(non_fraud_df), "txn_id")
        .filter("fraud_score > 0.5")
        .isEmpty()
    )


def test_high_cardinality_feature_is_fully_encoded_and_scored(spark, tmp_path):
    # The 'rare' source covers 1 in 1,000 rows and is always fraud; about 20,000 others have one or two rows each.
    export_df = spark.range(30_000).selectExpr(
        "id AS txn_id",
        "int(id % 1000 = 0 OR id % 20020 < 2000) AS fraud_bool",
        "IF(id % 1000 = 0, 'rare', string(id % 20020)) AS source",
        "IF(id % 1000 = 0, 'rare', 'usual') AS device_os",
    )
    transactions_df = records.from_export(export_df)
    training.train(transactions_df).save(spark, str(tmp_path / "model"))
    model = FraudModel.load(spark, str(tmp_path / "model"))
    features = {feature.name: feature for feature in model.features}
    assert features["device_os"].categories == ("usual", "rare")
    assert (
        features["source"].n_joined
        == export_df.select("source").distinct().count()
        > 20_000
    )
    unseen_df = transactions_df.limit(1).withColumns(
        {"txn_id": F.lit(-1), "source": F.lit("new")}
    )
    scored_df = score_records(
        transactions_df.union(unseen_df), model, "txn_id", "fraud_bool"
    )
    assert scored_df.count() == 30_001
    (_, non_fraud_mean), (_, fraud_mean) = collect_sorted_rows(
        scored_df.groupBy("fraud_bool").avg("fraud_score")
    )
    assert non_fraud_mean < 0.1 < 0.5 < fraud_mean


def test_retrained_review_model_is_evaluated_and_promoted(spark, data_dir):
    actual = reviews.retrain_chain(spark, data_dir).collect()
    ground_truth_sql = f"""SELECT review_id, aspect, label FROM ({reviews_sql.TRAINING_SET})
        WHERE review_id % 5 = 0 AND NOT regexp_full_match(review, '{reviews_sql.WHITESPACE_PATTERN}*')"""
    assert sorted(row[:3] for row in actual) == sorted(
        fetch_sql_rows(data_dir, ground_truth_sql)
    )
    pairs = [(row.label, row.predicted) for row in actual]
    ((accuracy, f1, old_f1, promoted),) = {row[4:] for row in actual}
    assert accuracy == round(
        np.mean([label == predicted for label, predicted in pairs]), 3
    )
    assert f1 == round(macro_f1(pairs), 3) >= 0.9
    assert [(old_f1,)] == fetch_sql_rows(
        data_dir, f"SELECT old_f1 FROM ({reviews_sql.PROMOTION})"
    )
    assert promoted
