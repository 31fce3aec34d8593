"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from millrace.fraud import queries as fraud
from millrace.gateway import queries as gateway
from millrace.monitoring import alerts
from millrace.monitoring import queries as monitoring
from millrace.monitoring.alert_rules import default_rules
from millrace.monitoring.series import SAMPLES


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan without truncated metadata."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        fraud.message_parse,
        fraud.rule_validation,
        monitoring.log_level_counts,
    ],
)
def test_payload_is_parsed_once_and_never_shuffled(spark, small_data_dir, query):
    plan = get_executed_plan(query(spark, small_data_dir))
    # Only one plan node parses JSON. Its fallback for the few malformed payloads also appears once.
    (parse_node,) = (node for node in plan.splitlines() if "from_json(" in node)
    # The parser has one syntax check per declared object; a log line has a root and three nested.
    n_objects = 4 if query.__name__ == "log_level_counts" else 1
    assert parse_node.count("INF|") == n_objects
    assert not re.search(r"EvalPython[^\n]*payload", plan)
    assert not re.search(
        r"(keys=\[|hashpartitioning\()[^\n]*\b(payload|line|review|image)#", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        fraud.kpis,
        fraud.rule_precision,
        fraud.transaction_detail,
        fraud.top_features,
        monitoring.slow_requests,
        gateway.duplicate_flags,
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, small_data_dir, query):
    plan = get_executed_plan(query(spark, small_data_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_scoring_prunes_columns_and_shuffles_only_id_and_score(spark, small_data_dir):
    plan = get_executed_plan(fraud.score_histogram(spark, small_data_dir))
    assert "user_id" not in plan and "Join" not in plan
    assert re.search(r"hashpartitioning\(txn_id#\d+L, fraud_score#\d+, \d+\)", plan)


def test_transaction_id_filter_is_pushed_down(spark, small_data_dir):
    assert "EqualTo(txn_id,7)" in get_executed_plan(
        fraud.transaction_lookup(spark, small_data_dir, 7)
    )


def test_counter_samples_are_scanned_once_with_metric_filter_pushdown(
    spark, small_data_dir
):
    plan = get_executed_plan(monitoring.throughput_by_topic(spark, small_data_dir))
    assert plan.count("FileScan") == 1 and "In(metric" in plan


def test_evaluating_all_default_rules_uses_three_scans(spark, data_dir):
    plan = get_executed_plan(
        alerts.evaluate(SAMPLES.read(spark, data_dir), default_rules())
    )
    assert plan.count("FileScan") == 3
