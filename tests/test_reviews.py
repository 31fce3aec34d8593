import csv
import json
import math
import unicodedata
from pathlib import Path

import pytest

from millrace.plans.small import create_local_dataframe
from millrace.reviews import labels, model, registry, retraining
from millrace.reviews.registry import PromotionDecision, ModelStore
from millrace.reviews.schema import ASPECTS, METRICS, REGISTRY
from millrace.sources.topics import FolderTopic
from tests.build import at, get_parquet_mtimes, make_df, collect_sorted_rows

# Synthetic reviews mapped to the keyword classifier's expected sentiment and confidence.
EXPECTED_SENTIMENTS = {
    "TỐT": ("positive", 0.8),
    "a notebook": ("positive", 0.8),
    "giao CHẬM\nquá": ("negative", 0.8),
    "tốt nhưng chậm": ("neutral", 0.55),
    "abc": ("neutral", 0.5),
    unicodedata.normalize("NFD", "tốt"): ("neutral", 0.5),
    "x" * 20_000 + " kém": ("negative", 0.8),
}


def texts(spark, reviews):
    return create_local_dataframe(
        spark, enumerate(reviews), "review_id bigint, review string"
    )


def test_invalid_labels_and_missing_aspects_default_to_neutral(spark):
    duplicate_rows = [(1, "a", "2", -1)] * 2
    rows = [*duplicate_rows, (2, " ", "seven", 3), (3, "", "1", 1), (4, None, "1", 1)]
    wide_df = create_local_dataframe(
        spark, rows, "review_id bigint, review string, Price string, size int"
    )
    long_df = labels.unpivot_labels(wide_df)
    assert long_df.count() == 2 * len(ASPECTS)
    non_neutral_rows = collect_sorted_rows(
        long_df.filter("label != 'neutral'"), "review_id", "aspect", "label"
    )
    assert non_neutral_rows == [(1, "Price", "positive"), (1, "Size", "negative")]


def test_term_extraction_ignores_case_and_accents_and_does_not_truncate(spark):
    spellings = [
        "Đế giày rất TỐT",
        unicodedata.normalize("NFD", "đế giày rất tốt"),
        "de giay rat tot",
    ]
    tokenized_df = model.with_terms(texts(spark, [*spellings, "a " * 9999 + "end"]))
    *variant_terms, long_review_terms = (
        terms for _, terms in collect_sorted_rows(tokenized_df, "review_id", "terms")
    )
    assert (
        variant_terms[0] == variant_terms[1] == variant_terms[2]
        and "giay tot" in variant_terms[0]
    )
    assert "a end" in long_review_terms


def make_labelled_df(spark, num_reviews: int = 60):
    examples = [
        ("giá rẻ", 1, 0),
        ("giá đắt", -1, 0),
        ("giao nhanh", 0, 2),
        ("giao chậm 😊", None, -1),
    ]
    rows = [
        (review_id, *examples[review_id % len(examples)])
        for review_id in range(num_reviews)
    ]
    rows += [(num_reviews, " ", 1, 1), (num_reviews + 5, None, 1, 1)]
    return create_local_dataframe(
        spark, rows, "review_id bigint, review string, price int, shipping int"
    )


def test_model_trained_without_examples_predicts_neutral(spark):
    empty_model = model.train(
        labels.unpivot_labels(make_labelled_df(spark, 0)), "blank"
    )
    predictions_df = empty_model.judge(texts(spark, ["tốt"]), ["review_id"])
    assert set(collect_sorted_rows(predictions_df, "sentiment")) == {("neutral",)}


def test_prediction_uses_highest_confidence_term_and_ignores_rare_terms(spark):
    examples = [("giá rẻ", 1)] * 60 + [("giá không rẻ", -1)] * 9 + [("hiếm", -1)] * 3
    rows = [(review_id, *example) for review_id, example in enumerate(examples)]
    wide_df = create_local_dataframe(
        spark, rows, "review_id bigint, review string, price int"
    )
    trained_model = model.train(labels.unpivot_labels(wide_df), "cues")
    predictions_df = trained_model.judge(
        texts(spark, ["RẺ", "khong re", "hiếm", "123"]), ["review_id"]
    )
    price_predictions = collect_sorted_rows(
        predictions_df.filter("aspect = 'Price'"),
        "review_id",
        "sentiment",
        "confidence",
    )
    assert [row[1] for row in price_predictions] == [
        "positive",
        "negative",
        "neutral",
        "neutral",
    ]
    assert price_predictions[1][2] == pytest.approx(9 / 10)


def test_word_can_predict_different_aspects_alone_and_in_a_sentence(spark):
    examples = [("tốt", 0, 1)] * 9 + [("giá tốt", 1, 0)] * 9
    rows = [(review_id, *example) for review_id, example in enumerate(examples)]
    wide_df = create_local_dataframe(
        spark, rows, "review_id bigint, review string, price int, general int"
    )
    trained_model = model.train(labels.unpivot_labels(wide_df), "cues")
    predictions_df = trained_model.judge(
        texts(spark, ["TỐT", "giá rất tốt"]), ["review_id"]
    )
    positive_aspects = collect_sorted_rows(
        predictions_df.filter("sentiment = 'positive'"), "review_id", "aspect"
    )
    assert positive_aspects == [(0, "General"), (1, "Price")]


@pytest.mark.parametrize("model_id", ["", "..", "a/b", "_hidden"])
def test_rejects_model_ids_that_are_unsafe_in_paths(tmp_path, model_id):
    with pytest.raises(ValueError, match="plain name"):
        retraining.RetrainingPipeline(ModelStore(str(tmp_path)), model_id)


def test_retraining_stops_on_failure_resumes_and_promotes_only_better_models(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(str(tmp_path))
    pipeline = retraining.RetrainingPipeline(store, "cand_1")
    with monkeypatch.context() as patch:
        patch.setattr(model, "train", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.run(make_labelled_df(spark))
    assert store.read_registry(spark).isEmpty()
    with pytest.raises(FileNotFoundError):
        store.current_model(spark)

    first_decision = pipeline.run(make_labelled_df(spark), "train")
    assert first_decision == PromotionDecision(
        "cand_1", 1.0, None, 0.0, True, "cand_1", 1
    )
    mtimes_before = get_parquet_mtimes(store.current)
    second_decision = retraining.RetrainingPipeline(store, "cand_2").run(
        make_labelled_df(spark)
    )
    assert second_decision == PromotionDecision(
        "cand_2", 1.0, "cand_1", 1.0, False, "cand_1", 1
    )
    assert get_parquet_mtimes(store.current) == mtimes_before
    assert store.current_model(spark).model_id == "cand_1"
    registry_rows = collect_sorted_rows(
        store.read_registry(spark), "model_id", "is_active"
    )
    assert registry_rows == [("cand_1", True), ("cand_2", False)]
    file_metrics_df = registry.read_metric_files(spark, store.candidates)
    assert collect_sorted_rows(file_metrics_df) == collect_sorted_rows(
        store.read_metrics(spark)
    )


def make_model_home(spark, tmp_path, candidate_f1: float | None) -> ModelStore:
    models = [
        ("a", at(days=1), True),
        ("b", at(days=1), True),
        ("c", None, True),
        ("d", at(days=2), None),
    ]
    f1_scores = {"a": 0.9, "b": 0.7, "e": candidate_f1}
    store = ModelStore(str(tmp_path))
    entries = (
        {
            "model_id": model_id,
            "path": model_id,
            "created_at": created_at,
            "is_active": is_active,
        }
        for model_id, created_at, is_active in models
    )
    store.add_models(make_df(spark, REGISTRY.columns, entries))
    store.add_metrics(
        make_df(
            spark,
            METRICS.columns,
            (
                {"model_id": model_id, "f1_macro": f1}
                for model_id, f1 in f1_scores.items()
            ),
        )
    )
    return store


@pytest.mark.parametrize("f1", [0.7, 0.1, None, math.nan, math.inf])
def test_promotion_is_noop_when_candidate_is_not_better(spark, tmp_path, f1):
    store = make_model_home(spark, tmp_path, f1)
    mtimes_before = get_parquet_mtimes(tmp_path)
    decision = store.promote(spark)
    assert (decision.promoted, decision.active_id, decision.n_active) == (False, "b", 3)
    assert (
        get_parquet_mtimes(tmp_path) == mtimes_before
        and not Path(store.current).exists()
    )


def test_promotion_leaves_one_active_model_and_updates_view(spark, tmp_path):
    store = make_model_home(spark, tmp_path, 0.71)
    view = registry.create_active_view(spark, store.registry.path, "model_in_use")
    assert collect_sorted_rows(spark.table(view), "model_id", "n_active") == [("b", 3)]
    assert store.promote(spark) == PromotionDecision("e", 0.71, "b", 0.7, True, "e", 1)
    assert collect_sorted_rows(spark.table(view), "model_id", "n_active") == [("e", 1)]
    current_metrics_df = registry.read_metric_files(spark, store.current)
    assert collect_sorted_rows(current_metrics_df, "model_id", "f1_macro") == [
        ("e", 0.71)
    ]
    assert not store.promote(spark).promoted
