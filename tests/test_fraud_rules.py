import json
import math

import pytest

from millrace.fraud import dashboard, queries, records, sql
from millrace.fraud.model import (
    Feature,
    FraudModel,
    alert_columns,
    is_alert,
    prediction,
    risk_level,
)
from millrace.fraud.rules import Rule, RuleSet
from millrace.fraud.schema import MESSAGES, MODEL, RULES, TRANSACTIONS
from millrace.plans.small import create_local_dataframe
from tests.build import (
    NOON,
    make_df,
    make_message_rows,
    collect_sorted_rows,
    write_dataset,
)
from tests.compare import assert_matches_sql

# Expected status by (feature, condition). Some of these synthetic rules are deliberately invalid or malicious.
EXPECTED_RULE_STATUS = {
    ("income", "value>5"): "ok",
    ("income", "  -1.5 <= value < 10 "): "ok",
    ("income", "10 > value >= 7 > 3"): "ok",
    ("income", "1 < 2"): "ok",
    ("month", "value == 7.0"): "ok",
    ("source", "value == \"it's >= 'x'\""): "ok",
    ("source", "'A' <= value < 'a'"): "ok",
    ("source", "value == ''"): "ok",
    ("income", "value == '7'"): "type_mismatch",
    ("source", "'a' < value < 3"): "type_mismatch",
    ("income", "value != 4"): "bad_condition",
    ("income", "value > 1 and value < 9"): "bad_condition",
    ("income", "value * 2 > 1"): "bad_condition",
    ("income", "value > 1e3"): "bad_condition",
    ("income", "value"): "bad_condition",
    ("income", "value > 1\n"): "bad_condition",
    ("income", "__import__('os').getpid() > 0"): "bad_condition",
    ("Income", "value >"): "unknown_feature",
}

EVENTS = [
    {"income": 7, "month": 7, "source": "it's >= 'x'"},
    {
        "income": -1.5,
        "source": "B",
        "source_id": "feed_1",
        "event_time": 1741953600.9996,
    },
    {"income": 10, "source": ""},
    {"income": math.nan, "source": "é", "event_time": -5},
    {"income": math.inf, "month": "7", "fraud_bool": 1},
    {"unknown": 1},
    "not json",
]


@pytest.fixture(scope="module")
def odd_data_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rules")
    rule_rows = [
        {
            "rule_id": f'R"{i}',
            "rule_no": i % 3,
            "feature": feature,
            "condition": condition,
        }
        for i, (feature, condition) in enumerate(EXPECTED_RULE_STATUS)
    ]
    model_rows = [
        ("intercept", 0, 0.0, 1.0, 0.25, None),
        ("income", 2, 5.0, 0.0, 0.5, None),
        ("source", 2, 1.0, 2.0, -0.3, ["B", None, "it's >= 'x'", "B"]),
        ("month", 1, 0.0, 1.0, 0.1, None),
        ("not_a_feature", 3, 0.0, 1.0, 9.0, None),
    ]
    write_dataset(data_dir, RULES, rule_rows)
    write_dataset(
        data_dir, MODEL, (dict(zip(MODEL.columns, row)) for row in model_rows)
    )
    return write_dataset(data_dir, MESSAGES, make_message_rows(EVENTS) * 2)


@pytest.mark.parametrize(("feature", "condition"), EXPECTED_RULE_STATUS)
def test_rule_status(feature, condition):
    assert (
        Rule("R", 1, feature, condition).status
        == EXPECTED_RULE_STATUS[feature, condition]
    )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.rule_validation, sql.RULE_VALIDATION),
        (queries.rules_log, sql.RULES_LOG),
        (queries.scoring_stream, sql.PREDICTIONS),
        (queries.feature_store, sql.FEATURE_STORE),
        (queries.analytics_mirror, sql.ANALYTICS_MIRROR),
        (queries.field_quality, sql.FIELD_QUALITY),
        (queries.batch_fitted_scores, sql.BATCH_FITTED_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_for_edge_case_rules_model_and_events(
    spark, odd_data_dir, query, definition
):
    assert assert_matches_sql(query(spark, odd_data_dir), odd_data_dir, definition) > 0


def make_records_from_export(spark, *rows: dict):
    export_rows = [
        {"txn_id": i, "received_at": NOON, **row} for i, row in enumerate(rows)
    ]
    return records.from_export(make_df(spark, TRANSACTIONS.columns, export_rows))


def test_json_rules_preserve_file_order_and_tolerate_malformed_entries(spark, tmp_path):
    entries = {
        "Z": {"feature": "income", "condition": "0 < value < 10", "note": "small"},
        "broken": ["not", "a", "rule"],
        "A": {"feature": "income", "condition": "value > -1"},
    }
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(entries))
    rules = RuleSet.load(spark, str(path))
    incomes_df = make_records_from_export(
        spark, *({"income": x} for x in (5.0, 50.0, -0.5, math.nan, math.inf, None))
    )
    result_df = incomes_df.select("txn_id", rules.hits).select(
        "txn_id", rules.ids(), rules.notes()
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (["Z", "A"], ["small", ""]),
        (["A"], [""]),
        (["A"], [""]),
        *[([], [])] * 3,
    ]


def test_empty_rule_set_produces_no_hits(spark):
    rules = RuleSet([])
    hits_df = make_records_from_export(spark, {"income": 1.0}).select("*", rules.hits)
    assert collect_sorted_rows(hits_df.select(*rules.summary())) == [("[]", 0)]
    assert rules.log_rows(hits_df, "txn_id").isEmpty()


def test_thresholds_are_exclusive_for_predictions_and_alerts_but_inclusive_for_risk_levels(
    spark,
):
    scores_df = create_local_dataframe(
        spark, [(0.4999,), (0.5,), (0.8,), (0.87,)], "fraud_score double"
    )
    result_df = scores_df.select(
        "fraud_score", prediction(), is_alert(), risk_level(), alert_columns()[1]
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (0, False, "LOW", "Fraud score 0.500"),
        (0, False, "MEDIUM", "Fraud score 0.500"),
        (1, False, "HIGH", "Fraud score 0.800"),
        (1, True, "HIGH", "Fraud score 0.870"),
    ]


def test_extreme_values_produce_finite_vectors_and_bounded_scores(spark):
    features = Feature("income", 1, 0.0, 1e-3, 1.0), Feature(
        "velocity_6h", 2, 0.0, 1e-3, 1.0
    )
    model = FraudModel(features)
    extreme_df = make_records_from_export(
        spark, {"income": 1e308, "velocity_6h": -1e308}, {"income": -1e308}
    )
    for scaled, score in extreme_df.select(model.scaled(), model.score()).collect():
        assert all(map(math.isfinite, scaled)) and 0 <= score <= 0.5


def test_missing_feature_column_is_treated_as_null(spark):
    model = FraudModel(
        (Feature("income", 1, 5.0, 1.0, 1.0), Feature("source", 2, 0.0, 1.0, 0.0))
    )
    records_df = records.from_export(spark.range(1).toDF("txn_id"))
    assert collect_sorted_rows(records_df.select(model.inputs(), model.score())) == [
        ([5.0, 0.0], 0.5)
    ]


def test_csv_exports_are_cast_to_schema_and_assigned_id_and_timestamp(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("income,month,device_os,remark\n0.5,3,linux,x\nNaN,soon,,y\n")
    export_df = records.read_exports(spark, str(path))
    assert dict(export_df.dtypes) == TRANSACTIONS.columns
    actual = collect_sorted_rows(
        export_df, "txn_id", "income", "month", "device_os", "velocity_6h"
    )
    first_id = actual[0][0]
    assert actual == [
        (first_id, 0.5, 3, "linux", None),
        (first_id + 1, None, None, None, None),
    ]
    assert export_df.filter("received_at IS NULL").isEmpty()


def test_transaction_lookup_treats_id_as_literal(spark):
    model = FraudModel(())
    rules = RuleSet([Rule("R1", 1, "income", "value > 1")])
    transactions_df = make_records_from_export(spark, {"income": 2.0}, {"income": 3.0})
    result_df = dashboard.look_up_transaction(
        transactions_df.union(transactions_df), 1, model, rules
    )
    assert result_df.count() == 34
    assert collect_sorted_rows(
        result_df.filter("size(rule_ids) > 0"), "field", "value"
    ) == [("income", 3.0)]
    assert dashboard.look_up_transaction(transactions_df, 99, model, rules).isEmpty()
