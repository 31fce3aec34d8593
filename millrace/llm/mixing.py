"""Mix sources to target weights using weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006):
sorting by an exponential random variate divided by the weight is equivalent to sampling documents
one at a time with probability proportional to their weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import folded_literal, or_empty, deterministic_uniform
from millrace.operators.joins import salted_join
from millrace.operators.ranking import with_row_index, with_running_total
from millrace.plans.lineage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_PROSE_PATTERN = r"[^a-z\s\p{L}\p{M}.,']"
_MIN_QUALITY = 1e-9


def prose_quality(text_col: str = "text") -> Column:
    """Return a weight in (0, 1] that halves for every 5% of the text that is digits or symbols."""
    return F.pow(
        0.5,
        F.try_divide(
            F.regexp_count(text_col, F.lit(_NON_PROSE_PATTERN)), F.length(text_col)
        )
        / 0.05,
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling `weights` over sources sorted by code point, nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_row_index(sources, [], [F.asc_nulls_last("source")], "rank")
    weight = folded_literal(list(weights), "array<double>")[
        F.col("rank") % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each of `documents` (doc_id, source, text) the mix includes.

    The budget is `share` of the total word count, allocated by `weights` (source, weight). Each
    source is capped at `max_epochs` times its word count, and any shortfall is redistributed to
    the other sources. A source first contributes as many full epochs as fit. Whole documents are
    then sampled, weighted by `quality`, until the total is closest to the target, so the source
    is off by at most half a document.

    Returns doc_id, size, source_size, target, taken (size x copies), copies and source.

    Null text counts as zero words, and a null source is treated as its own source. A source
    without a positive weight contributes nothing; if it has several weights, the largest is used.
    Documents with missing or non-positive quality are sampled last. Rows with the same doc_id and
    source form one document: their sizes are summed and they are sampled together. Random values
    depend only on `seed` and the id. Other columns are ignored, and empty input produces an empty
    plan.
    """
    quality = _positive(prose_quality() if quality is None else quality, _MIN_QUALITY)
    word_count = F.regexp_count(or_empty("text"), F.lit(_WORD_PATTERN))
    doc_stats = materialize(
        documents.groupBy("doc_id", _null_safe_source_key()).agg(
            F.sum(word_count).alias("size"), F.max(quality).alias("quality")
        )
    )
    with_sort_key = doc_stats.withColumn(
        "key", -F.log(deterministic_uniform(seed, "doc_id")) / F.col("quality")
    )
    with_targets = salted_join(
        with_sort_key,
        _compute_source_targets(doc_stats, weights, share, max_epochs),
        "origin",
        "doc_id",
    )
    with_totals = with_running_total(
        with_targets, ["origin"], ["key", "doc_id"], F.col("size")
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (F.col("before") + F.col("size") / 2 < remainder).cast("int")
    return with_totals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "origin.source",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `documents` as many times as `plan` specifies, preserving all columns."""
    rows = documents.select(
        F.struct("doc_id", "source").alias("key"), F.struct("*").alias("row")
    )
    copy_counts = plan.filter("copies > 0").select(
        F.struct("doc_id", "source").alias("key"), "copies"
    )
    return rows.join(copy_counts, "key").select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to use it as a null-safe join key."""
    return F.struct("source").alias("origin")


def _positive(value: Column, default: float) -> Column:
    value = value.cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(default)


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, min(cap, level x weight), by water-filling the budget.

    Sources reach their caps in order of cap / weight. Assuming that exactly the sources before a
    given one are capped yields a lower bound on the level, and the true level is the largest such
    bound. Two running totals therefore replace iterative redistribution, for any number of sources.
    """
    source_sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max(_positive(F.col("weight"), 0)).alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, ["weight"])
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    saturation_order = F.struct((cap / weight).alias("full_at"), "origin")
    weighted_sources = sources.filter(weight > 0).withColumn("order", saturation_order)
    cumulative_caps = with_running_total(weighted_sources, [], ["order"], cap)
    remaining_budgets = cumulative_caps.select(
        "order", "weight", (budget - F.col("before")).alias("left")
    )
    cumulative_weights = with_running_total(
        remaining_budgets, [], [F.desc("order")], weight
    )
    level = (
        cumulative_weights.agg(
            F.max(F.col("left") / (F.col("before") + weight))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "origin", "source_size", F.least(cap, weight * level).alias("target")
    )
