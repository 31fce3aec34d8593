"""Naive Bayes language identification over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.sampling import bounded_sample
from millrace.llm.tasks import map_rows
from millrace.plans.small import collect_small

MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 4
# Each character appears in this many n-grams, which naive Bayes treats as independent evidence.
_OVERLAP = sum(range(_MAX_NGRAM_LENGTH + 1))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Matches any run of non-letters except a single space, which is already normalised.
_WORD_SEPARATOR = regex.compile(r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]")


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities ln P(bucket | language), with one column for each of `languages`."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray | None:
        """Return each language's log-likelihood, relative to the most likely language.

        Returns None if the text has no letters or the model has no languages.
        """
        buckets, counts = _count_ngram_buckets(text)
        if not len(buckets) or not self.languages:
            return None
        scores = counts @ self.log_shares[buckets] / _OVERLAP
        return scores - scores.max()


def fit_language_model(
    documents: DataFrame, max_examples: int = 20_000
) -> LanguageModel:
    """Fit a model on at most `max_examples` rows of `documents` (doc_id, text, lang).

    Rows without text or a language label are ignored. Raises an error if the sample has more than
    `MAX_LANGUAGES` languages, which caps the model size at 64 MB.
    """
    labelled = documents.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    examples = bounded_sample(labelled, "doc_id", max_examples)
    language_rows = collect_small(
        examples.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = tuple(sorted(row.lang for row in language_rows))

    def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
        for language, text in rows:
            buckets, counts = _count_ngram_buckets(text or "")
            totals[languages.index(language)][buckets] += counts
        for language_index, counts in totals.items():
            yield language_index, np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_rows(
        examples.drop("doc_id"),
        count_ngrams,
        "lang int, bucket array<long>, n array<long>",
    )
    bucket_counts = partial_counts.select("lang", F.inline(F.arrays_zip("bucket", "n")))
    bucket, language_index, n = (
        bucket_counts.groupBy("bucket", "lang").sum("n").toArrow().columns
    )
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
    counts[bucket.to_numpy(), language_index.to_numpy()] = n.to_numpy()
    # Smooth so that unseen n-grams get the same penalty in every language, whatever its sample size.
    probs = 0.99 * counts / np.maximum(counts.sum(axis=0), 1) + 0.01 / len(counts)
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def _count_ngram_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash a text's character n-grams and return the distinct buckets with their counts."""
    normalised = _WORD_SEPARATOR.sub(" ", text.lower()).strip()
    code_points = np.frombuffer(
        (f" {normalised} " if normalised else "").encode("utf-32-le"), "<u4"
    )
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    return np.unique(np.concatenate(hashes) >> (32 - _BUCKET_BITS), return_counts=True)
