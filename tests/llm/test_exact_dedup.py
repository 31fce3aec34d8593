import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, sql
from millrace.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, uses_python_udf

LONG = "the same opening " * 50_000
TEXTS = [
    "a b",
    "a \t\r\n b",
    "a\vb",
    " a b",
    "A b",
    "a\xa0b",
    None,
    "",
    " ",
    "\n\n",
    "é",
]
TEXTS += [
    LONG + "x",
    LONG + "y",
    LONG + "x",
    *["hot"] * 300,
    *["hot  too", "hot too"] * 20,
]
ROWS = [
    *enumerate(TEXTS, start=-3),
    (0, "a b"),
    (-3, "a b"),
    (None, "hot"),
    (None, "alone"),
]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            position == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("sample_fraction", [0.0, 1.0])
def test_edge_cases_with_and_without_skew_handling(spark, uncoalesced, sample_fraction):
    result_df = find_exact_duplicates(documents(spark, ROWS), sample_fraction)
    assert_same_rows(collect_sorted_rows(result_df), brute_force_exact_dedup(ROWS))
    assert not uses_python_udf(result_df)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column) % 2)
    assert_same_rows(
        collect_sorted_rows(find_exact_duplicates(documents(spark, ROWS), 1.0)),
        brute_force_exact_dedup(ROWS),
    )


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a  b"),
        (2, "c"),
        (3, "c"),
        (None, "c"),
        (None, "d"),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (1, "a b"),
        (2, "c"),
    ]
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert assert_matches_sql(
        queries.exact_dedup(spark, data_dir), data_dir, sql.EXACT_DUPLICATES
    )
