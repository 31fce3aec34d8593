"""Check reports on small synthetic datasets against hand-calculated results."""

import pytest

from millrace.fraud import queries as fraud
from millrace.fraud.schema import MODEL, TRANSACTIONS
from millrace.gateway import reports
from tests.build import at, collect_sorted_rows, write_dataset
from tests.test_gateway import make_duplicated_records
from tests.test_traffic import encode_pgm

CAR = encode_pgm([[200]])
TWO_BUSES = encode_pgm([[210, 0, 210]])


def test_latest_kpis_cover_last_500_transactions(spark, tmp_path):
    feature = {
        "feature": "income",
        "feature_no": 1,
        "center": 0.0,
        "spread": 1.0,
        "weight": 1.0,
    }
    rows = [
        {
            "txn_id": n,
            "received_at": at(seconds=n),
            "income": 99.0 if n % 5 == 0 else -99.0,
        }
        for n in range(600)
    ]
    write_dataset(tmp_path, MODEL, [feature])
    write_dataset(tmp_path, TRANSACTIONS, rows * 2)
    expected = 500, 100, 20.0, pytest.approx(0.2), at(seconds=599), 60
    assert collect_sorted_rows(fraud.latest_kpis(spark, str(tmp_path))) == [expected]


def test_stage_funnel_counts(spark):
    stages_by_sms = {
        "whole": "send publish consume callback",
        "lost": "send send",
        "gap": "send consume",
    }
    rows = [
        {"sms_id": sms_id, "stage": stage}
        for sms_id in stages_by_sms
        for stage in stages_by_sms[sms_id].split()
    ]
    assert collect_sorted_rows(
        reports.stage_funnel(make_duplicated_records(spark, *rows))
    ) == [
        ("", "callback", 3, 1, 1, 0),
        ("", "consume", 3, 2, 1, 0),
        ("", "publish", 3, 1, 0, 1),
        ("", "send", 3, 3, 1, 0),
    ]
