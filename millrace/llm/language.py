"""Identify the language of web pages by combining text, markup and URL signals.

    P(language | page) ~ P(text | language) x P(declared | language) x P(language | host)

The last two factors are estimated from the input pages: each page contributes its text-only
posterior as a soft vote. Votes are smoothed hierarchically: host towards domain, domain towards
suffix, and suffix towards the global distribution and the language of the suffix's country.
"""

from __future__ import annotations

import html
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import folded_literal, or_empty, total
from millrace.llm.language_model import LanguageModel
from millrace.llm.tasks import map_rows
from millrace.operators.joins import salted_join
from millrace.plans.lineage import materialize

UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "vi": "vn",
    "zh": "cn tw",
}

# Stop at the next tag of the same name so matching stays linear on pages with many unclosed tags.
_MENU_CONTENT = r"[^<]++|<(?!/?\k<menu>[\s/>])"
_MENU_END = r"</\k<menu>(?=[\s/>])[^<>]*+>"
# As in a browser, an unclosed comment, script or style hides the rest of the page. For an unclosed
# nav or footer, only the tag is stripped.
_BOILERPLATE = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(?<code>script|style)(?=[\s/>]).*?(?:</\k<code>(?=[\s/>])[^<>]*+>|\z)"
    r"|(?<menu>nav|footer)(?=[\s/>])"
    rf"(?:{_MENU_CONTENT}|<\k<menu>(?:{_MENU_CONTENT})*+{_MENU_END})*+{_MENU_END}"
    r"|[a-z/!?][^<>]*+>)"
)
_LANGUAGE_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:.\s])"
_DOMAIN = r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_URL_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    smoothing: float = 10.0,
    prior_accuracy: float = 0.8,
) -> DataFrame:
    """Predict the most likely language for each row of `pages` (page_id, url, html).

    Each URL level acts as a prior for the level below it, with a pseudo-count of `smoothing` pages.
    `prior_accuracy` is the prior probability that a language declaration or country suffix is
    correct. A page's own vote is excluded from its host prior.

    Returns page_id, lang, probability, text_lang (text-only prediction), declared_lang and host.

    Null, empty or unknown signals are ignored. If a page has no signals or the model has no
    languages, the result is "und" with probability 0. Ties are broken alphabetically by language.
    Each row is classified and votes separately, regardless of its id. Other columns are ignored,
    and empty input gives an empty result.
    """
    languages = model.languages or (UNDETERMINED,)
    signals = materialize(_extract_page_signals(pages, model, languages))
    declaration_votes = _votes_by_declaration(signals, len(languages))
    global_prior = (declaration_votes.sum(axis=0) + 1) / (
        declaration_votes.sum() + len(languages)
    )

    # Row 0 represents no usable declaration, and row n represents the n-th language.
    declaration_prior = prior_accuracy * np.eye(len(languages)) + (
        1 - prior_accuracy
    ) / len(languages)
    smoothed_votes = declaration_votes[1:] + smoothing * declaration_prior
    confusion_matrix = np.vstack(
        [np.ones(len(languages)), smoothed_votes / smoothed_votes.sum(axis=0)]
    )
    declaration_likelihoods = folded_literal(
        confusion_matrix.tolist(), "array<array<double>>"
    )[F.col("declared")]

    prior = _country_prior(languages, global_prior, prior_accuracy)
    for level in _URL_LEVELS:
        prior = _smoothed_prior(level, prior, smoothing)
    joint = _elementwise_product(
        _elementwise_product(F.col("likelihoods"), declaration_likelihoods), prior
    )
    scored = salted_join(
        signals, _votes_by_host(signals, len(languages)), "host", "page_id"
    )
    scored = scored.withColumn("joint", joint)

    def argmax_language(column: str) -> Column:
        index = F.array_position(column, F.array_max(column)) - 1
        return folded_literal(languages, "array<string>")[index]

    has_text = F.col("voters") > 0
    can_classify = (has_text | (F.col("declared") > 0) | (F.col("host") != "")) & bool(
        model.languages
    )
    probability = F.array_max("joint") / total(F.col("joint"))
    return scored.select(
        "page_id",
        F.when(can_classify, argmax_language("joint"))
        .otherwise(UNDETERMINED)
        .alias("lang"),
        F.when(can_classify, probability).otherwise(0.0).alias("probability"),
        F.when(has_text, argmax_language("likelihoods")).alias("text_lang"),
        "declared_lang",
        F.nullif("host", F.lit("")).alias("host"),
    )


def _extract_page_signals(
    pages: DataFrame, model: LanguageModel, languages: tuple[str, ...]
) -> DataFrame:
    """Extract per-page language signals. Pages without text get uniform likelihoods and no vote."""
    declarations = [
        F.nullif(F.regexp_extract("html", p, 1), F.lit(""))
        for p in _LANGUAGE_DECLARATIONS
    ]
    parsed = pages.select(
        "page_id",
        F.regexp_extract(F.lower(or_empty("url")), _HOST, 1),
        F.lower(F.coalesce(*declarations)),
        F.regexp_replace(or_empty("html"), _BOILERPLATE, " "),
    ).toDF("page_id", "host", "declared_lang", "text")

    def score_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        language_indices = {
            language: index for index, language in enumerate(languages, start=1)
        }
        for page_id, host, declared, text in rows:
            scores = model.log_likelihoods(html.unescape(text))
            likelihoods = np.ones(len(languages)) if scores is None else np.exp(scores)
            metadata = page_id, host, declared, language_indices.get(declared, 0)
            yield *metadata, int(scores is not None), likelihoods / likelihoods.sum()

    base_schema = (
        "page_id long, host string, declared_lang string, declared int, voters long"
    )
    return map_rows(parsed, score_pages, f"{base_schema}, likelihoods array<double>")


def _weighted_vote() -> Column:
    return F.transform("likelihoods", lambda prob: prob * F.col("voters"))


def _tally(df: DataFrame, key: str, n_languages: int) -> DataFrame:
    """Sum `voters` and `votes` per key, using decimals so the sums are independent of row order."""
    votes = (
        F.sum(F.col("votes")[n].cast("decimal(24, 6)")) for n in range(n_languages)
    )
    return df.groupBy(key).agg(
        F.sum("voters").alias("voters"),
        F.array(*votes).cast("array<double>").alias("votes"),
    )


def _votes_by_declaration(signals: DataFrame, n_languages: int) -> np.ndarray:
    vote_matrix = np.zeros((n_languages + 1, n_languages))
    for row in _tally(
        signals.withColumn("votes", _weighted_vote()), "declared", n_languages
    ).collect():
        vote_matrix[row.declared] = row.votes
    return vote_matrix


def _votes_by_host(signals: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per host, with vote totals at the suffix, domain and host levels."""
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 0), F.lit("")), "host"
    )
    hosts = materialize(
        _tally(
            signals.withColumn("votes", _weighted_vote()), "host", n_languages
        ).withColumns({"domain": domain, "suffix": F.substring_index("host", ".", -1)})
    )
    tally = F.struct("voters", "votes")
    host_votes = hosts.select(*_URL_LEVELS, tally.alias("host_tally"))
    for level in ("domain", "suffix"):
        level_votes = _tally(hosts, level, n_languages).select(
            level, tally.alias(f"{level}_tally")
        )
        host_votes = materialize(salted_join(host_votes, level_votes, level, "host"))
    return host_votes


def _country_prior(
    languages: tuple[str, ...], global_prior: np.ndarray, prior_accuracy: float
) -> Column:
    priors_by_suffix = {
        suffix: (
            (1 - prior_accuracy) * global_prior + prior_accuracy * one_hot
        ).tolist()
        for language, one_hot in zip(languages, np.eye(len(languages)))
        for suffix in COUNTRY_SUFFIXES.get(language, "").split()
    }
    prior = F.try_element_at(
        folded_literal(priors_by_suffix, "map<string, array<double>>"), F.col("suffix")
    )
    return F.coalesce(prior, folded_literal(global_prior.tolist(), "array<double>"))


def _smoothed_prior(level: str, parent_prior: Column, smoothing: float) -> Column:
    """Smooth the leave-one-out vote distribution at one URL level towards `parent_prior`.

    Pages without a host fall back to `parent_prior`.
    """
    tally = F.col(f"{level}_tally")
    has_host = (F.col("host") != "").cast("int")
    other_votes = F.zip_with(
        tally["votes"],
        _weighted_vote(),
        lambda all_votes, own_vote: F.abs(all_votes - own_vote),
    )
    total_weight = has_host * (tally["voters"] - F.col("voters")) + smoothing
    return F.zip_with(
        other_votes,
        parent_prior,
        lambda n, prob: (has_host * n + smoothing * prob) / total_weight,
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)
