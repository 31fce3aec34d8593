"""Secret detection using regex patterns and a random-string vs. identifier likelihood ratio."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.expressions import folded_literal, or_empty, total
from millrace.llm.sampling import bounded_sample

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Maps each kind to (prefix pattern, secret pattern, minimum secret length).
KINDS = {
    "assign": (_ASSIGNMENT, r"[A-Za-z0-9+/_.=-]+", 12),
    "access": ("", r"AKIA[A-Z0-9]{14,}", 18),
    "hex": ("", r"[0-9a-f]{16,}", 16),
    "random": ("", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}", 16),
}
# Matches of this kind are only candidates and must be confirmed by the model.
_RANDOM_KIND_INDEX = list(KINDS).index("random")

# One Markov state per character from "+" to "z". State 0 is start-of-string or any other character.
_FIRST, _LAST = ord("+"), ord("z")
_NUM_STATES = _LAST - _FIRST + 2


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios, ln P(random string) - ln P(identifier), per character transition."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, string: Column) -> Column:
        """Return the log-likelihood ratio of `string` under the random vs. identifier chains."""
        lookup_table = F.lit(np.array(self.log_ratios))
        return total(
            F.transform(_transition_indices(string), lambda index: lookup_table[index])
        )


def fit_secret_model(samples: DataFrame, smoothing: float = 0.02) -> SecretModel:
    """Fit two first-order Markov chains, one per class, on `samples` (sample, is_secret).

    Each chain is mixed with a uniform distribution of weight `smoothing`, so one unusual character
    cannot dominate the score. Rows with a null are ignored. With no samples, every string scores 0.
    """
    transitions = samples.dropna(subset=["sample", "is_secret"]).select(
        F.col("is_secret").cast("int"),
        F.explode(_transition_indices(F.col("sample"))).alias("step"),
    )
    counts = [[[0] * _NUM_STATES for _ in range(_NUM_STATES)] for _ in range(2)]
    for is_secret, index, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][index // _NUM_STATES][index % _NUM_STATES] = count

    def compute_log_probs(matrix: list[list[int]]) -> list[float]:
        # Transitions from rare characters back off to the overall character frequencies.
        unigram_counts = [sum(column) + 1 for column in zip(*matrix)]
        prior = [_NUM_STATES * count / sum(unigram_counts) for count in unigram_counts]
        probs = (
            (n + pseudocount) / (sum(row) + _NUM_STATES)
            for row in matrix
            for n, pseudocount in zip(row, prior)
        )
        return [
            math.log((1 - smoothing) * prob + smoothing / _NUM_STATES) for prob in probs
        ]

    return SecretModel(
        tuple(
            random_logp - identifier_logp
            for identifier_logp, random_logp in zip(*map(compute_log_probs, counts))
        )
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = 500
) -> DataFrame:
    """Generate synthetic training samples (sample, is_secret) from an unlabelled corpus.

    Negative samples are phrases from at most `max_documents` documents, formatted as identifiers.
    Positive samples are hashes of those phrases in common key encodings.
    """
    sampled_docs = bounded_sample(
        documents.select("doc_id", "text"), "doc_id", max_documents
    )
    matches = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z]{2,20}(?: [A-Za-z]{2,20}){0,2}\b"), 0
    )
    phrases = sampled_docs.select(F.explode(matches).alias("phrase")).distinct()

    phrase_hash = F.pmod(F.xxhash64("phrase"), F.lit(2**31))
    base_name = F.concat_ws(
        " ", F.lower("phrase"), F.when(phrase_hash % 7 == 0, phrase_hash % 2099)
    )
    identifiers = [
        *(F.replace(base_name, F.lit(" "), F.lit(sep)) for sep in ("", "_", "-", "/")),
        F.replace(F.initcap(base_name), F.lit(" ")),
        F.replace(F.upper(base_name), F.lit(" "), F.lit("_")),
    ]
    hex_digest = F.md5("phrase")
    base64_digest = F.base64(F.unhex(hex_digest))
    keys = [
        hex_digest,
        F.upper(hex_digest),
        base64_digest,
        F.translate(base64_digest, "+/=", "-_"),
    ]
    keys += [
        case_fn(F.translate(base64_digest, "+/=", "")) for case_fn in (F.lower, F.upper)
    ]
    sample_pair = [
        F.array(*styles)[phrase_hash % len(styles)] for styles in (identifiers, keys)
    ]
    labelled = phrases.select(
        F.posexplode(F.array(*sample_pair)).alias("label", "sample")
    )
    return labelled.select("sample", (F.col("label") == 1).alias("is_secret"))


def find_secrets(
    documents: DataFrame, model: SecretModel, threshold: float = 10.0
) -> DataFrame:
    """Detect secrets in `documents` (doc_id, text) and return `doc_id` and `spans` for each.

    Spans (kind, start, end, log_ratio, match_start) use zero-based, end-exclusive code point
    offsets and are sorted by start, then by `KINDS` order. Matches of one kind are leftmost and
    non-overlapping. `start` is the offset of the secret, and `match_start` is the offset of the
    full match including its prefix. Fixed-pattern spans are kept regardless of score. Any other
    long run of key characters is a `random` span if its log-likelihood ratio reaches `threshold`.

    Null or empty text has no spans. Rows are deduplicated by id and text, and a null id is treated
    like any other id. Other columns are ignored; empty input gives empty output.
    """
    texts = documents.select("doc_id", or_empty("text"))
    matches = F.concat(
        *(_find_matches(index, *spec[:2]) for index, spec in enumerate(KINDS.values()))
    )
    document_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias(
        "document"
    )
    candidates = texts.select(document_key, "text").select(
        "document", F.inline_outer(matches)
    )
    scored = candidates.withColumns(
        {"size": F.length("secret"), "log_ratio": model.log_ratio(F.col("secret"))}
    )
    match_window = Window.partitionBy("document", "kind").orderBy("number")
    deduped = scored.drop("secret").distinct().repartition("document")
    with_offsets = deduped.withColumn("end", F.sum("advance").over(match_window))

    min_length = folded_literal([spec[2] for spec in KINDS.values()], "array<int>")[
        F.col("kind")
    ]
    is_secret = (F.col("kind") != _RANDOM_KIND_INDEX) | (
        F.col("log_ratio") >= threshold
    )
    start = (F.col("end") - F.col("size")).alias("start")
    match_start = (F.col("end") - F.col("match_size")).alias("match_start")
    span = F.struct(start, "kind", "end", "log_ratio", match_start)
    spans = F.sort_array(
        F.collect_list(F.when(is_secret & (F.col("size") >= min_length), span))
    )
    kind_names = folded_literal(list(KINDS), "array<string>")
    named_spans = F.transform(
        spans, lambda span: span.withField("kind", kind_names[span["kind"]])
    )
    return (
        with_offsets.groupBy("document")
        .agg(named_spans.alias("spans"))
        .select("document.doc_id", "spans")
    )


def _find_matches(kind_index: int, prefix_pattern: str, secret_pattern: str) -> Column:
    """Return matches of one kind, each with `advance`, its end relative to the previous match's end.

    No built-in function returns all match offsets, so they are derived from the gaps between matches.
    """
    pattern = prefix_pattern + secret_pattern
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    pairs = F.arrays_zip(F.split("text", pattern).alias("gap"), matches.alias("match"))

    def build_match_struct(pair: Column, index: Column) -> Column:
        return F.struct(
            F.lit(kind_index).alias("kind"),
            index.alias("number"),
            (F.length(pair["gap"]) + F.length(pair["match"])).alias("advance"),
            F.length(pair["match"]).alias("match_size"),
            F.regexp_replace(pair["match"], f"^{prefix_pattern}", "").alias("secret"),
        )

    match_structs = F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )
    return F.when(F.col("text").rlike(pattern), match_structs).otherwise(F.array())


def _transition_indices(string: Column) -> Column:
    """Return the flattened matrix index of each character transition in `string`, in order."""

    def to_state(character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code.between(_FIRST, _LAST), code - _FIRST + 1).otherwise(0)

    prev_chars = F.split(F.concat(F.lit(" "), string), "")
    chars = F.split(string, "")
    return F.zip_with(
        prev_chars,
        chars,
        lambda prev, curr: to_state(prev) * _NUM_STATES + to_state(curr),
    )
