"""A trained sentiment model: a decision list of the terms that predict each aspect's label.

Follows Yarowsky, "Decision Lists for Lexical Ambiguity Resolution" (1994): a review is classified
by its single most reliable cue (predictive term). Training is one aggregation by term and
inference is one join, so neither the labels nor the model ever have to fit on one machine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.payloads import with_pushdown_barrier
from millrace.functions.text import has_text
from millrace.operators.joins import salted_join
from millrace.operators.matching import filter_by_keys
from millrace.plans.lineage import materialize
from millrace.plans.small import create_local_dataframe
from millrace.reviews.keywords import MIXED, SILENT
from millrace.reviews.schema import ASPECTS
from millrace.sources import files
from millrace.sources.datasets import Dataset

# A term is a cue for a label if at least this fraction of the reviews containing it have the label.
MIN_RELIABILITY = 0.8

MAX_BROADCAST_CUES = 500_000

_CUES = Dataset(
    "model",
    {
        "model_id": "string",
        "term": "string",
        "verdict": "string",
        "reliability": "double",
    },
)

# The classes a cue can predict. An aspect with no matching cue defaults to neutral.
_CLASS_LABELS = [
    f"{aspect}_{label}" for aspect in ASPECTS for label in ("positive", "negative")
]

# Maps accented lowercase Latin letters to ASCII. The stroke of 'đ' does not decompose.
_UNACCENTED_LETTERS = {"đ": "d"} | {
    letter: bare
    for letter in map(chr, (*range(0xE0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and (bare := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add a `terms` column of distinct unigrams, bigrams and one-token-gap skip-grams.

    Text is lowercased and stripped of accents, since shoppers use both inconsistently. Punctuation
    counts as a token, which keeps most pairs from spanning clauses. A single-token review describes
    the whole purchase rather than one aspect, so it also produces a separate `[token]` term.
    """
    unaccented = F.translate(
        F.lower("review"),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    normalized = F.regexp_replace(unaccented, r"\p{Mn}+", "")
    tokens = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\p{So}|[.,;!?\n]"), 0)

    def build_token_pairs(offset: int) -> Column:
        shifted_tokens = F.slice("_words", offset + 1, F.size("_words"))
        return F.transform(
            shifted_tokens,
            lambda token, i: F.concat(F.col("_words")[i], F.lit(" "), token),
        )

    single_token_term = F.expr(
        "IF(size(_words) = 1, array(concat('[', _words[0], ']')), array())"
    )
    terms = F.array_distinct(
        F.concat(
            "_words", build_token_pairs(1), build_token_pairs(2), single_token_term
        )
    )
    return (
        with_pushdown_barrier(reviews, "_words", tokens)
        .withColumn("terms", terms)
        .drop("_words")
    )


def _explode_terms(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    # With `explode`, the optimizer infers a non-empty filter that evaluates the array twice more.
    return with_terms(reviews).select(
        *keep_cols, F.explode_outer("terms").alias("term")
    )


def _max_per_class(value: Column) -> list[Column]:
    return [
        F.max(F.when(F.col("verdict") == label, value)).alias(label)
        for label in _CLASS_LABELS
    ]


@dataclass(frozen=True)
class TermModel:
    """`cues` has one row per `term` and predicted class (`verdict`), with its `reliability`."""

    model_id: str
    cues: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TermModel:
        """Load and materialize the model in `folder`, so a later promotion cannot invalidate it."""
        model_df = materialize(_CUES.read_path(spark, f"{folder}/{_CUES.name}"))
        metadata_row = model_df.filter("model_id IS NOT NULL").first()
        if metadata_row is None:
            raise ValueError(f"{folder} holds no sentiment model")
        return cls(
            metadata_row.model_id, model_df.filter("term IS NOT NULL").drop("model_id")
        )

    def save(self, folder: str) -> None:
        """Write the cues and a metadata row with the model ID as a table inside `folder`."""
        spark = self.cues.sparkSession
        metadata_df = create_local_dataframe(
            spark, [(self.model_id,)], "model_id string"
        )
        model_df = metadata_df.unionByName(self.cues, allowMissingColumns=True)
        model_df.write.mode("overwrite").parquet(
            files.claim_table_path(spark, folder, _CUES.name)
        )

    def judge(self, reviews: DataFrame, key: Sequence[str]) -> DataFrame:
        """Predict `sentiment` and `confidence`, one row per review and aspect.

        `key` must be unique. Terms are joined by hash, which bounds the size of a cue. If there are
        too many cues to broadcast, unmatched terms are filtered out before the shuffle, and the
        join is salted to handle skew from frequent cues.
        """
        term_hash = F.xxhash64("term")
        terms_df = _explode_terms(reviews, *key).withColumn("term", term_hash)
        cues_df = self.cues.withColumn("term", term_hash)
        if self._n_cues <= MAX_BROADCAST_CUES:
            matched_df = terms_df.join(F.broadcast(cues_df), "term")
        else:
            filtered_terms_df = filter_by_keys(
                terms_df, cues_df, ["term"], self._n_cues
            )
            matched_df = salted_join(filtered_terms_df, cues_df, "term", F.struct(*key))
        max_reliability_df = matched_df.groupBy(*key).agg(
            *_max_per_class(F.col("reliability"))
        )
        scored_df = reviews.join(max_reliability_df, list(key), "left").fillna(
            0.0, _CLASS_LABELS
        )
        return scored_df.select(
            *reviews.columns, F.inline(F.array(*map(_predict_aspect, ASPECTS)))
        )

    @cached_property
    def _n_cues(self) -> int:
        return self.cues.count()


def _predict_aspect(aspect: str) -> Column:
    pos_score = F.col(f"{aspect}_positive")
    neg_score = F.col(f"{aspect}_negative")
    sentiment = (
        F.when(pos_score > neg_score, "positive")
        .when(neg_score > pos_score, "negative")
        .otherwise("neutral")
    )
    confidence = (
        F.when(pos_score != neg_score, F.greatest(pos_score, neg_score))
        .when(pos_score > 0, MIXED)
        .otherwise(SILENT)
    )
    return F.struct(
        F.lit(aspect).alias("aspect"),
        sentiment.alias("sentiment"),
        confidence.alias("confidence"),
    )


def train(labels_df: DataFrame, model_id: str) -> TermModel:
    """Train on rows of `review_id`, `review`, `aspect` and `label`, one per review and aspect."""
    # Pivot to one row per review so that each text is tokenized once, not once per aspect.
    reviews = (
        labels_df.filter(has_text("review"))
        .withColumn("verdict", F.concat_ws("_", "aspect", "label"))
        .groupBy("review_id", "review")
        .agg(*_max_per_class(F.lit(1)))
    )
    cues_df = (
        _explode_terms(reviews, *_CLASS_LABELS)
        .groupBy("term")
        .agg(
            F.count("*").alias("n"),
            *(F.count(label).alias(label) for label in _CLASS_LABELS),
        )
        .unpivot(["term", "n"], _CLASS_LABELS, "verdict", "n_agree")
        .select(
            "term",
            "verdict",
            _wilson_lower_bound(F.col("n_agree"), F.col("n")).alias("reliability"),
        )
        .filter(F.col("term").isNotNull() & (F.col("reliability") >= MIN_RELIABILITY))
    )
    return TermModel(model_id, cues_df)


def _wilson_lower_bound(n_agree: Column, n: Column) -> Column:
    """Return the Wilson score lower bound (z = 1) of `n_agree / n`, which penalizes rare terms."""
    return (n_agree + 0.5 - F.sqrt(n_agree * (1 - n_agree / n) + 0.25)) / (n + 1)
