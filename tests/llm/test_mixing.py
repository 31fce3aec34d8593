import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from millrace.plans.small import create_local_dataframe
from tests.build import collect_sorted_rows
from tests.llm.corpus import generate_text, uses_python_udf, with_clashing_columns


def make_corpus_df(spark, rows):
    schema = "doc_id bigint, source string, text string"
    return with_clashing_columns(create_local_dataframe(spark, rows, schema))


def make_weights_df(spark, *rows):
    return create_local_dataframe(spark, rows, "source string, weight double")


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets, capping each at three epochs and iteratively redistributing the excess."""
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_half_a_document(spark, uncoalesced):
    rng = random.Random(1)
    doc_counts = {"B": 3, "a": 300, "b": 60, "z": 40, "é": 9, "\U0001f600": 1, None: 25}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    rows = [
        (n, source, generate_text(rng, rng.randint(1, 40)))
        for n, source in enumerate(sources)
    ]
    rows += [(-1, "a", None), (-2, "a", " \t\n"), (-3, "b", "one\xa0word\x1c")]
    docs_df = make_corpus_df(spark, rows)
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(doc_counts)}
    )

    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df, weights_df)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and not uses_python_udf(plan_df)
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in plan_rows if row.source == source
        ], target // sizes[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
    assert collect_sorted_rows(
        plan_mix(docs_df.repartition(5), weights_df)
    ) == collect_sorted_rows(plan_df)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == Counter(
        {(r.doc_id,): r.copies for r in plan_rows}
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = make_corpus_df(spark, [(n, "a", "word") for n in range(8000)])
    quality = F.when(F.col("doc_id") < 10, float("nan")).otherwise(
        F.col("doc_id") % 2 * 3 + 1
    )
    plan_df = plan_mix(
        docs_df, make_weights_df(spark, ("a", 1.0)), share=0.1, quality=quality
    )
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(plan_df.filter("copies = 1"), "doc_id")
    ]
    assert len(sampled_ids) == 800 and min(sampled_ids) >= 10
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 800 == pytest.approx(
        0.79, abs=0.04
    )


def test_handles_duplicate_rows_long_texts_and_missing_weights(spark):
    long_text = "word " * 200_000
    rows = [
        (1, "a", long_text),
        (1, "a", long_text),
        (None, "a", "x"),
        (2, "unlisted", "x"),
        (3, "c", None),
    ]
    docs_df = make_corpus_df(spark, rows)
    weights_df = make_weights_df(spark, ("a", 1.0), ("a", None), ("c", 9.0))
    plan_df = plan_mix(docs_df, weights_df, share=5.0)
    expected = [(None, 1, 3), (1, 400_000, 3), (2, 1, 0), (3, 0, 0)]
    assert collect_sorted_rows(plan_df, "doc_id", "size", "copies") == expected
    assert (
        collect_sorted_rows(apply_mix(docs_df, plan_df), "doc_id")
        == [(None,)] * 3 + [(1,)] * 6
    )


def test_empty_input_produces_empty_mix(spark):
    docs_df = make_corpus_df(spark, [])
    assert apply_mix(
        docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
    ).isEmpty()
