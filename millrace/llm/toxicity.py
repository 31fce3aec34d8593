"""Passage-level toxicity scoring, based on the word spans with the highest total log-odds.

A short toxic passage in a long text keeps its full score, and scattered cues do not inflate the
score of a long clean text. The log-odds use the informative Dirichlet prior of Monroe et al.,
"Fightin' Words" (2008).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import or_empty
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.sampling import bounded_sample
from millrace.llm.segments import ExtremeValueModel, find_maximal_segments
from millrace.llm.tasks import filter_rows, map_rows
from millrace.operators.matching import filter_by_keys
from millrace.plans.lineage import materialize

THRESHOLD = 0.3

_WORD_PATTERN = regex.compile(r"\w+")
# A cue is either a whole word, marked by a trailing space, or a stem that matches as a prefix.
_STEM_LENGTHS = range(8, 2, -1)
# Prior pseudocount per cue, split between the two classes in proportion to their size.
_PRIOR_COUNT = 5.0
# A cue must exceed the baseline log-odds, which topic or language alone can explain, by this many
# standard errors.
_LEAST_LOG_ODDS, _LEAST_ERRORS = 1.0, 2.5
_NUM_FOLDS = 5
_MAX_BUFFERED_COUNTS = 100_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for each cue, with a slightly negative default for all other words."""

    cues: dict[str, float]
    otherwise: float

    def log_odds(self, word: str) -> float:
        """Return the log-odds of the most specific cue that matches `word`, or the default."""
        word = word.lower()
        for cue in (word + " ", *_stems(word)):
            if cue in self.cues:
                return self.cues[cue]
        return self.otherwise


class _Scanner(dict):
    """Scans texts with a lexicon, keeping a bounded cache of word scores."""

    def __init__(self, lexicon: Lexicon, capacity: int = 300_000):
        self.lexicon, self.capacity = lexicon, capacity

    def __missing__(self, word: str) -> float:
        log_odds = self.lexicon.log_odds(word)
        if len(self) < self.capacity and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = log_odds
        return log_odds

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the word count and all maximal-scoring segments of `text`."""
        scores = np.fromiter(map(self.__getitem__, _WORD_PATTERN.findall(text)), float)
        return len(scores), find_maximal_segments(scores)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model of segment scores in clean text, and Platt scaling coefficients."""

    lexicon: Lexicon
    chance: ExtremeValueModel
    intercept: float
    slope: float

    def probability(self, scores: list[float], n_words: int) -> float:
        """Return the probability that a text is toxic given its segment scores, or 0 if none."""
        if not scores:
            return 0.0
        log_surprisal = math.log1p(self.chance.joint_surprise(scores, n_words))
        return float(_logistic(self.intercept + self.slope * log_surprisal))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_cues: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (doc_id, toxic).

    The lexicon has at most `max_cues` cues. The null model and calibration are fitted on
    out-of-fold scores. Other labels, null ids and blank texts are ignored. Duplicate texts count
    once, as toxic if any of their labels is toxic. If either class has no examples, the lexicon
    is empty and every text scores 0.
    """
    valid_labels_df = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_id = F.col("doc_id").cast("long")
    sample_df = bounded_sample(
        valid_labels_df.select(doc_id, "toxic"), "doc_id", max_examples
    )
    texts_df = filter_by_keys(
        documents.select(doc_id, or_empty("text")), sample_df, ["doc_id"], max_examples
    )
    labelled_df = (
        texts_df.join(sample_df, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    fold = F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold")
    deduplicated_df = _drop_near_duplicates(materialize(labelled_df))
    examples_df = materialize(
        deduplicated_df.select("text", F.col("toxic").cast("int"), fold)
    )
    counts, totals = _count_cues(examples_df, max_cues)
    fold_lexicons = [
        _build_lexicon(counts, totals, np.arange(_NUM_FOLDS) != fold)
        for fold in range(_NUM_FOLDS)
    ]
    oof_results = _scan_out_of_fold(examples_df, fold_lexicons)

    clean_results = [
        (n_words, scores) for toxic, n_words, scores in oof_results if not toxic
    ]
    null_model = ExtremeValueModel.fit(
        [score for _, scores in clean_results for score in scores],
        sum(n_words for n_words, _ in clean_results),
    )
    surprisals = [
        null_model.joint_surprise(scores, n_words) for _, n_words, scores in oof_results
    ]
    calibration = _fit_platt_scaling(
        np.log1p(surprisals), np.array([toxic for toxic, _, _ in oof_results], bool)
    )
    return ToxicityModel(
        _build_lexicon(counts, totals, np.ones(_NUM_FOLDS, bool)),
        null_model,
        *calibration,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    significance: float = 0.01,
) -> DataFrame:
    """Score each row of `documents` (doc_id, text) for toxicity and locate its toxic passages.

    Returns doc_id, score (0 to 1), predicted (1 if score >= `threshold`) and passages. Each passage
    has start, end (in code points, end exclusive), log_odds and p_value. A passage is included if
    its p-value, relative to clean text of the same length, is below `significance`.

    Texts are scanned in full, in linear time. Null or empty texts score 0. Rows are scored
    independently, regardless of id. Other columns are ignored, and empty input gives empty output.
    """

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanner = _Scanner(model.lexicon)
        for doc_id, text in rows:
            n_words, segments = scanner.scan(text)
            with_p_values = [
                (*s, math.exp(-model.chance.surprise(s[2], n_words))) for s in segments
            ]
            passages = _to_char_offsets(
                text,
                [segment for segment in with_p_values if segment[3] < significance],
            )
            yield doc_id, model.probability([s[2] for s in segments], n_words), passages

    scored_df = map_rows(
        documents.select("doc_id", or_empty("text")),
        score_partition,
        "doc_id long, score double,"
        " passages array<struct<start int, end int, log_odds double, p_value double>>",
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "score", predicted, "passages")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the documents that score `threshold` or higher, preserving all columns.

    Each row is scored on its own text, regardless of id, within its input partition. This takes a
    single pass and no shuffle, however many rows are dropped.
    """

    def make_predicate() -> Callable[[str], bool]:
        scanner = _Scanner(model.lexicon)

        def is_clean(text: str) -> bool:
            n_words, segments = scanner.scan(text)
            return (
                model.probability([score for _, _, score in segments], n_words)
                < threshold
            )

        return is_clean

    return filter_rows(documents, or_empty("text"), make_predicate)


def _stems(word: str) -> list[str]:
    return [word[:length] for length in _STEM_LENGTHS if length <= len(word)]


def _to_char_offsets(text: str, segments: list[tuple]) -> list[tuple]:
    """Convert the bounds of `segments` from word indices to character offsets in `text`."""
    word_spans = (
        [match.span() for match in _WORD_PATTERN.finditer(text)] if segments else []
    )
    return [
        (word_spans[start][0], word_spans[end - 1][1], *rest)
        for start, end, *rest in segments
    ]


def _drop_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Keep only the examples that have the smallest text hash in all of their MinHash buckets.

    Otherwise every rare word in a toxic text with near-duplicates would become a cue.
    """
    lsh_config = SimilarityConfig(bands=8, band_hashes=4)

    def compute_band_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for digest, text in rows:
            keys = np.frombuffer(lsh_config.sketch(text.encode())[2] or b"", np.int64)
            yield from ((digest, band, key) for band, key in enumerate(keys.tolist()))

    hashed_df = examples_df.withColumn("digest", F.xxhash64("text"))
    bands_df = map_rows(
        hashed_df.select("digest", "text"),
        compute_band_keys,
        "digest long, band int, key long",
    )
    min_digests_df = bands_df.groupBy("band", "key").agg(
        F.min("digest").alias("digest")
    )
    representatives_df = (
        min_digests_df.groupBy("digest")
        .count()
        .filter(F.col("count") == lsh_config.bands)
    )
    return hashed_df.join(representatives_df, "digest", "left_semi")


def _count_words(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Yield partial document frequencies for each word by fold and class.

    A word counts once per document, so repetition within one text cannot make it a cue.
    """
    counters = [Counter() for _ in range(2 * _NUM_FOLDS)]

    def flush_counts() -> Iterator[tuple]:
        for cell, counter in enumerate(counters):
            yield from ((cell, word, count) for word, count in counter.items())
            counter.clear()

    for text, toxic, fold in examples:
        counters[2 * fold + toxic].update(
            set(map(str.lower, _WORD_PATTERN.findall(text)))
        )
        if sum(map(len, counters)) >= _MAX_BUFFERED_COUNTS:
            yield from flush_counts()
    yield from flush_counts()


def _count_cues(
    examples_df: DataFrame, max_cues: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return counts by fold and class for the cues most associated with toxicity, and all words."""
    word_counts_df = materialize(
        map_rows(examples_df, _count_words, "cell int, word string, n long")
    )
    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col("n")))
        for cell in range(2 * _NUM_FOLDS)
    ]
    counts_by_cell = F.array(
        *(F.coalesce(cell_sum, F.lit(0)) for cell_sum in cell_sums)
    ).alias("counts")
    totals = np.reshape(word_counts_df.agg(counts_by_cell).first()[0], (_NUM_FOLDS, 2))

    stems = [
        F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in _STEM_LENGTHS
    ]
    cues = F.explode(F.array(F.concat("word", F.lit(" ")), *stems))
    toxic_count = F.sum(F.col("n") * (F.col("cell") % 2))
    expected_count = F.sum("n") * float(totals[:, 1].sum() / max(totals.sum(), 1))
    top_cues_df = (
        word_counts_df.select("cell", "n", cues.alias("cue"))
        .filter("cue IS NOT NULL")
        .groupBy("cue")
        .agg(
            counts_by_cell,
            (toxic_count * F.log((toxic_count + 1) / (expected_count + 1))).alias(
                "lean"
            ),
        )
        .filter("lean > 1")
        .orderBy(F.desc("lean"), "cue")
        .limit(max_cues)
    )
    return {
        row.cue: np.reshape(row.counts, (_NUM_FOLDS, 2))
        for row in top_cues_df.collect()
    }, totals


def _build_lexicon(
    counts: dict[str, np.ndarray], totals: np.ndarray, fold_mask: np.ndarray
) -> Lexicon:
    """Build a lexicon from the counts of the folds selected by `fold_mask`."""
    class_totals = totals[fold_mask].sum(axis=0)
    if not counts or not class_totals.all():
        return Lexicon({}, 0.0)
    prior = _PRIOR_COUNT * class_totals / class_totals.sum()

    def log_odds(observed: np.ndarray) -> np.ndarray:
        return np.log((observed + prior) / class_totals) @ [-1, 1]

    def lower_bound(observed: np.ndarray) -> np.ndarray:
        return log_odds(observed) - _LEAST_ERRORS * np.sqrt(
            (1 / (observed + prior)).sum(axis=-1)
        )

    observed = np.array(list(counts.values()))[:, fold_mask].sum(axis=1)
    candidates = dict(
        compress(zip(counts, observed), lower_bound(observed) > _LEAST_LOG_ODDS)
    )
    # A stem is redundant if it is significant only because of a single longer cue.
    redundant_stems = {
        stem
        for cue in candidates
        for stem in _stems(cue[:-1])
        if stem in candidates
        and lower_bound(candidates[stem] - candidates[cue]) <= _LEAST_LOG_ODDS
    }
    # Keep a cue that extends a selected stem only if its log-odds are significantly higher.
    selected: dict[str, np.ndarray] = {}
    for cue in sorted(candidates.keys() - redundant_stems):
        stem = next((stem for stem in _stems(cue) if stem in selected), None)
        if stem is None:
            selected[cue] = candidates[cue]
        elif lower_bound(candidates[cue]) > log_odds(candidates[stem]):
            selected[cue], selected[stem] = (
                candidates[cue],
                selected[stem] - candidates[cue],
            )
    unmatched_counts = class_totals - sum(selected.values())
    return Lexicon(
        {cue: float(log_odds(selected[cue])) for cue in selected},
        float(log_odds(unmatched_counts)),
    )


def _scan_out_of_fold(examples_df: DataFrame, lexicons: list[Lexicon]) -> list[tuple]:
    """Return each example's label, word count and segment scores, using its out-of-fold lexicon."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanners = [_Scanner(lexicon, capacity=100_000) for lexicon in lexicons]
        for text, toxic, fold in rows:
            n_words, segments = scanners[fold].scan(text)
            yield toxic, n_words, [score for _, _, score in segments]

    scores_df = map_rows(
        examples_df, scan_partition, "toxic int, n_words int, scores array<double>"
    )
    return sorted(scores_df.collect())


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope. Label smoothing keeps both finite."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([np.ones(len(scores)), scores])
    weights, ridge = np.zeros(2), 0.01
    for _ in range(50):
        probs = _logistic(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
