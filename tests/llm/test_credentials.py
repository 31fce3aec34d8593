import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.credentials import (
    find_secrets,
    fit_secret_model,
    generate_training_samples,
)
from millrace.llm.schema import DOCUMENTS
from millrace.plans.small import create_local_dataframe
from tests.build import collect_sorted_rows, write_dataset
from tests.llm.corpus import documents, generate_text, uses_python_udf, words

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
# All credentials in this file are fake test values.
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "secret",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "AKIA",
    "ZZ1234Z",
]
TEXT_FRAGMENTS += ["0123abcd", "0123abcd", "x" * 11, "password=", "passwd' = '"]


def fixed_spans(text: str, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, ((n, generate_text(random.Random(n), 600)) for n in range(60))
    )
    return fit_secret_model(generate_training_samples(corpus_df, max_documents=50))


def test_fixed_patterns_match_brute_force(spark, model):
    rng = random.Random(2)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(300)]
    texts += ["token=secret: abcdefghijklm", "".join(texts) * 5, "a" * 200_000, ""]
    result_df = find_secrets(documents(spark, enumerate(texts)), model)
    actual = [
        [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "random"
        ]
        for row in sorted(result_df.collect())
    ]
    assert actual == list(map(fixed_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(PATTERNS)
    assert not uses_python_udf(result_df)


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.hexdigits[:16],
    ]
    rows = [
        ("".join(rng.choices(alphabet, k=32)), True) for alphabet in alphabets * 100
    ]
    for separator, convert_case in [
        ("_", str.lower),
        ("", str.title),
        ("_", str.upper),
    ] * 100:
        rows.append((separator.join(map(convert_case, words(rng, 5))), False))
    samples_df = create_local_dataframe(spark, rows, "sample string, is_secret boolean")
    correct_df = samples_df.filter(
        (model.log_ratio(F.col("sample")) >= 10) == F.col("is_secret")
    )
    assert correct_df.count() >= 0.99 * len(rows)


def test_model_detects_key_missed_by_fixed_patterns(spark, model):
    key = "q8ZxV2hW9cYj4uXw7QzJ0vHc"
    text = f"é {'_'.join(words(random.Random(4), 6))}={key};"
    rows = [(1, text), (1, text), (2, None), (None, "")]
    spans_by_id = dict(find_secrets(documents(spark, rows), model).collect())
    assert [(span.kind, text[span.start : span.end]) for span in spans_by_id[1]] == [
        ("random", key)
    ]
    assert spans_by_id[2] == spans_by_id[None] == []


def test_handles_empty_inputs(spark):
    untrained_model = fit_secret_model(
        generate_training_samples(documents(spark, [(1, None)]))
    )
    assert set(untrained_model.log_ratios) == {0.0}
    assert find_secrets(documents(spark, []), untrained_model).isEmpty()


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    expected_spans = {
        "😀 Token = '0123456789abcdef'": "assign:2:27,hex:11:27",
        "0123456789abcdeapikey:AKIAZZ1234ZZZ1234Z": "hex:0:16,assign:15:40,access:22:40",
        "password = 'elevenchars'": "",
    }
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(expected_spans)
    ]
    actual = sorted(
        queries.secret_scan(spark, write_dataset(tmp_path, DOCUMENTS, rows)).collect()
    )
    for row, spans in zip(actual, expected_spans.values(), strict=True):
        assert (
            ",".join(span for span in row.spans.split(",") if "random" not in span)
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_query_matches_brute_force_and_does_not_flag_prose(spark, data_dir):
    texts = dict(collect_sorted_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text"))
    actual = queries.secret_scan(spark, data_dir).collect()
    assert len(actual) == len(texts) and any("random" in row.spans for row in actual)
    for row in actual:
        spans = fixed_spans(texts[row.doc_id], whole_match=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(serialized.count, PATTERNS)
        )
        assert bool(row.spans) == bool(spans)
