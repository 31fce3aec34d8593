import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.schema import LABELS
from millrace.llm.segments import ExtremeValueModel, find_maximal_segments
from millrace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from millrace.plans.small import create_local_dataframe
from tests.build import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, words

# Synthetic toxic terms: a whole word and a stem that takes any suffix.
INSULT, STEM = "wuzzock", "zorx"


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best = start + offset, end + offset, sum(scores[start:end])
    return [
        *brute_force_segments(scores[:start], offset),
        best,
        *brute_force_segments(scores[end:], offset + end),
    ]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(400):
        tokens = words(rng, 150)
        if doc_id % 5 == 0:
            tokens += [INSULT, *(STEM + suffix for suffix in words(rng, 2))]
            rng.shuffle(tokens)
        rows.append((doc_id, " ".join(tokens)))
    rows += [(400, None), (405, "ranting " * 500), (None, INSULT), rows[0]]
    label_rows = [(n, int(n % 5 == 0)) for n in range(406)] + [
        (None, 0),
        (7, None),
        (8, 7),
        (0, 0),
    ]
    return fit_toxicity(
        documents(spark, rows), labels(spark, label_rows), max_examples=390
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def test_p_values_are_calibrated_under_null_distribution():
    samples = np.random.default_rng(0).normal(-1, 1, (2000, 300))
    scores = [
        [score for _, _, score in find_maximal_segments(sample)] for sample in samples
    ]
    null_model = ExtremeValueModel.fit(
        [score for doc_scores in scores for score in doc_scores], samples.size
    )
    p_values = np.exp(
        [-null_model.surprise(max(doc_scores), 300) for doc_scores in scores]
    )
    assert np.mean(p_values < 0.05) == pytest.approx(0.05, abs=0.025)


def test_lexicon_learns_insult_and_stem(model):
    assert set(model.lexicon.cues) == {INSULT + " ", STEM}


def test_locates_every_toxic_passage_in_long_text(spark, model):
    rng = random.Random(6)
    toxic_text = f"{INSULT.upper()}, you {STEM}ling! {STEM}est {INSULT}"
    text = f"İ {generate_text(rng, 100_000)} {toxic_text} {generate_text(rng, 5000)} {toxic_text}."
    (scored_row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert scored_row.predicted == 1
    assert [text[passage.start : passage.end] for passage in scored_row.passages] == [
        toxic_text,
        toxic_text,
    ]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    clean_text = generate_text(random.Random(7), 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, "?!"),
        (4, f"{INSULT} {STEM}y"),
    ]
    corpus_df = documents(spark, rows)
    scores = collect_sorted_rows(score_toxicity(corpus_df, model), "doc_id", "score")
    assert [score for _, score in scores[:5]] == [0.0] * 5 and scores[5][1] > 0.9
    non_toxic_df = drop_toxic(corpus_df, model)
    assert non_toxic_df.columns == corpus_df.columns and non_toxic_df.count() == 5


def test_drop_toxic_filters_individual_rows_without_shuffle(spark, model):
    toxic_text = f"{INSULT} {STEM}y"
    corpus_df = documents(
        spark, [(1, toxic_text), (1, "fine"), (None, toxic_text), (None, None)]
    )
    non_toxic_df = drop_toxic(corpus_df, model)
    assert collect_sorted_rows(non_toxic_df, "doc_id", "text") == [
        (None, None),
        (1, "fine"),
    ]
    assert (
        "Exchange" not in non_toxic_df._jdf.queryExecution().executedPlan().toString()
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, INSULT)]), untrained_model)
    ) == [(1, 0.0, 0, [])]
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_held_out_f1_score(spark, data_dir):
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    pairs = collect_sorted_rows(
        held_out_df.join(LABELS.read(spark, data_dir), "doc_id"), "toxic", "predicted"
    )
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.85
