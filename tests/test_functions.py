import json
import math
import random
from datetime import UTC, date, datetime

import pytest

from millrace.functions import times
from millrace.functions.payloads import json_object, to_json_object, with_payload_fields
from millrace.functions.text import WHITE_SPACE, has_text, strip
from millrace.functions.values import sql_literal
from millrace.plans.small import collect_small, create_local_dataframe
from tests.build import NOON, messages, collect_sorted_rows

JSON_FIELDS = {"x": "double", "n": "int", "s": "string"}
INVALID_RESULT = (False, None, None, None)

# Synthetic payloads, most deliberately malformed, mapped to the expected (is_object, x, n, s).
PAYLOADS = {
    '{"x": 1.5, "n": 2, "s": "é", "extra": [1]}': (True, 1.5, 2, "é"),
    ' { "s" : "" , "x" : 3 } \n': (True, 3.0, None, ""),
    '{"x": "12", "n": 2.0, "s": {"v":3}}': (True, None, None, '{"v":3}'),
    '{"x": NaN, "n": 2147483648, "s": true}': (True, None, None, "true"),
    '{"x": -Infinity, "n": [1], "s": null}': (True, None, None, None),
    '{"x": {"x": 1}, "n": -7}': (True, None, -7, None),
    '{"X": 1, "N": 1}': (True, None, None, None),
    '{"x": 1, "x": 2, "n": 3, "n": null}': (True, 2.0, None, None),
    '{"x": 1.5, "x": "1.5", "n": 3, "n": 3.0, "s": NaN}': (True, None, None, "NaN"),
    '{"x": "a", "x": 1e2, "n": true, "n": 4, "s": "\\"NaN\\""}': (
        True,
        100.0,
        4,
        '"NaN"',
    ),
    '{"s": "+INF", "x": 1}': (True, 1.0, None, "+INF"),
    '{"x": +INF, "n": 1}': INVALID_RESULT,
    '{"x": {"v": tru}, "n": 1}': INVALID_RESULT,
    'null,"object":{"x": 9}': INVALID_RESULT,
    '{"x": 1.5},"y":1': INVALID_RESULT,
    '{"x": 1.5}}] junk': INVALID_RESULT,
    '{"x": 1.5},{}]} junk': INVALID_RESULT,
    "{}": (True, None, None, None),
    '{"x": 1, "s": "cut': INVALID_RESULT,
    '{"x": 1, "n": 2': INVALID_RESULT,
    '{"x": 1} trailing': INVALID_RESULT,
    '{"x": 1}}': INVALID_RESULT,
    '{"x": 1}, {"x": 2}': INVALID_RESULT,
    "{'x': 1}": INVALID_RESULT,
    '[{"x": 1}]': INVALID_RESULT,
    "42": INVALID_RESULT,
    "null": INVALID_RESULT,
    "": INVALID_RESULT,
    None: INVALID_RESULT,
}


def parse_with_python(payload: str) -> tuple:
    try:
        parsed = json.loads(payload)
    except ValueError:
        return INVALID_RESULT
    if not isinstance(parsed, dict):
        return INVALID_RESULT
    x, n, s = map(parsed.get, JSON_FIELDS)
    return (
        True,
        float(x) if type(x) in (int, float) and math.isfinite(x) else None,
        n if type(n) is int and -(2**31) <= n < 2**31 else None,
        s if s is None or isinstance(s, str) else json.dumps(s, separators=(",", ":")),
    )


def test_fuzzed_payload_parsing_matches_python_json(spark):
    values = '1 -7 2.5 true null NaN -Infinity "3" "" "a\\"}" "\\u00e9" [1,"]"] {"x":3} []'.split()
    mutations = [*"{}[],:\"\\' +\n", "INF", "null", "0", "~", ""]
    rng, payloads = random.Random(1), []
    for _ in range(20_000):
        pairs = (f'"{rng.choice("xnsy")}":{rng.choice(values)}' for _ in range(4))
        payload = "{" + ",".join(pairs) + "}"
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos]
                + rng.choice(mutations)
                + payload[pos + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    parsed_df = with_payload_fields(messages(spark, payloads), JSON_FIELDS)
    actual = collect_sorted_rows(parsed_df, "payload", "is_object", *JSON_FIELDS)
    assert [row for row in actual if row[1:] != parse_with_python(row[0])] == []


def test_fields_are_parsed_independently_and_only_from_valid_objects(spark):
    parsed = with_payload_fields(messages(spark, PAYLOADS), JSON_FIELDS).collect()
    assert {
        row.payload: (row.is_object, row.x, row.n, row.s) for row in parsed
    } == PAYLOADS


def test_nested_objects_use_last_value_of_duplicate_key(spark):
    expected = {
        '{"a": {"b": {"s": "x"}, "n": 1}}': ("x", 1),
        '{"a": {"b": {"s": "x"}, "b": 5, "n": 1}}': (None, 1),
        '{"a": {"b": 5, "b": {"s": "x~"}, "n": 1, "n": "1"}}': ("x~", None),
        '{"a": {"b": {"s": "x", "s": "\\"}"}, "n": []}}': ('"}', None),
        '{"a": {"b": "{\\"s\\": 1}", "n": 2}}': (None, 2),
        '{"a": {"n": 1}, "a": [{"n": 2}]}': (None, None),
    }
    parsed = json_object("payload", {"a": {"b": {"s": "string"}, "n": "int"}})["a"]
    result_df = messages(spark, expected).select(
        "payload", parsed["b"]["s"], parsed["n"]
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_json_serialization_preserves_nulls_and_unicode(spark):
    df = create_local_dataframe(
        spark, [(1e-7, None, 'đẹp "😊"')], "x double, n int, s string"
    )
    serialized = df.select(to_json_object(JSON_FIELDS)).first()[0]
    assert json.loads(serialized) == {"x": 1e-7, "n": None, "s": 'đẹp "😊"'}
    assert "đẹp" in serialized


@pytest.mark.parametrize(
    "value", ["plain words", "it's", "a\\", "${env:HOME}", "'); --", "ổn", 0.1]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value


def test_text_functions_handle_unicode_whitespace(spark):
    texts = [WHITE_SPACE, f"{WHITE_SPACE}a\xa0b{WHITE_SPACE}", "\x1f", "", None]
    df = create_local_dataframe(spark, enumerate(texts), "no int, text string")
    actual = collect_sorted_rows(df.select("no", has_text("text"), strip("text")))
    assert [row[1:] for row in actual] == [
        (False, ""),
        (True, texts[1].strip()),
        (True, "\x1f"),
        (False, ""),
        (None, None),
    ]
    assert len(WHITE_SPACE) == 25


def test_time_functions_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_600, UTC)
    result_df = create_local_dataframe(spark, [(before_epoch,)], "t timestamp").select(
        times.utc_date("t"),
        times.year_month("t"),
        times.format_utc("t"),
        times.floor_time("t", 300),
        times.round_to_millisecond("t"),
    )
    window_start = datetime(1969, 12, 31, 23, 55, tzinfo=UTC)
    assert collect_sorted_rows(result_df) == [
        (date(1969, 12, 31), 196912, "1969-12-31 23:59:59", window_start, times.EPOCH)
    ]
    assert times.month_start(202501, -2) == datetime(2024, 11, 1, tzinfo=UTC)


def test_invalid_event_times_fall_back_to_arrival_time(spark):
    sent_times = [0.0, -0.001, 4102444800.0, 1.7e12, float("nan"), None]
    df = create_local_dataframe(
        spark, [(s, NOON) for s in sent_times], "sent double, received_at timestamp"
    )
    assert (
        collect_sorted_rows(df.select(times.event_time("sent")))
        == [(times.EPOCH,)] + [(NOON,)] * 5
    )


def test_collect_small_enforces_row_limit(spark):
    assert len(collect_small(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), 3, "rows")
