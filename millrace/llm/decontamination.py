"""Detect benchmark items in a corpus, including variants with different numbers, units and names.

Each text is reduced to an excerpt: the token windows it shares with the benchmark, plus its own
tokens in those windows. Items are aligned once per distinct excerpt, which avoids a many-to-many
join explosion when a passage appears in many documents and many items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import folded_literal, or_empty
from millrace.llm.joins import exclude_documents
from millrace.llm.templates import (
    is_placeholder,
    to_literal_tokens,
    spaced_tokens,
    to_template_tokens,
)
from millrace.operators.joins import salted_join
from millrace.operators.matching import filter_by_keys
from millrace.plans.lineage import materialize

# Value of the `form` column for the template variant of a text.
_TEMPLATE = 1


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Texts are matched in windows of `window` tokens, or `short_window` tokens for shorter items.
    A document contains an item if the matched windows include at least `equal_tokens` of its
    tokens unchanged, or span at least `coverage` of it. Windows count only if their placeholders
    are substituted consistently: at least `consistency` of the substitutions must be one-to-one,
    e.g. every "Ann" is replaced by "Omar".

    A window that is mostly placeholders would match any table of numbers, so it counts only when
    aligned with a matched seed. A seed is an item window that is at most half placeholders or, if
    there is none, one of the windows with the fewest placeholders. An item that consists entirely
    of placeholders is matched literally.
    """

    window: int = 8
    short_window: int = 5
    equal_tokens: int = 13
    coverage: float = 0.8
    consistency: float = 0.75


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag rows of `documents` (doc_id, text) that contain items of `benchmark` (item_id, text).

    Returns doc_id, contaminated and n_items, plus the item_id, coverage and reparameterised flag
    of the item with the highest coverage. Matching ignores case and punctuation.

    Texts that are null or have no tokens match nothing. An item shorter than the short window
    must match the entire document. Rows with the same doc_id, including null, all get the result
    of their highest-coverage text, and duplicate items count once. Coverage ties go to the
    smaller item_id. Other columns are ignored. If the benchmark is empty, no document is flagged.
    """
    doc_excerpts, matches = _match_benchmark(documents, benchmark, config)
    best = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "reparameterised")
    )
    per_excerpt = matches.groupBy("excerpt").agg(
        best.withField("n_items", F.count("*")).alias("best")
    )
    doc_matches = salted_join(doc_excerpts, per_excerpt, "excerpt", "doc_id")
    per_document = doc_matches.groupBy(_null_safe_doc_key()).agg(
        F.min("best").alias("best")
    )
    return (
        documents.select(_null_safe_doc_key())
        .join(per_document, "document", "left")
        .select(
            "document.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("best.n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.rank"), F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    doc_excerpts, matches = _match_benchmark(documents, benchmark, config)
    contaminated = matches.select("excerpt").distinct()
    return exclude_documents(
        documents, salted_join(doc_excerpts, contaminated, "excerpt", "doc_id")
    )


def find_leaked_items(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find benchmark items in the corpus, which are unsafe for evaluating a model trained on it.

    Returns item_id, n_documents, n_reparameterised (documents that contain the item with different
    values), first_doc_id and the maximum coverage. Rows with the same id and text count once.
    Otherwise, the rules of `detect_contamination` apply.
    """
    doc_excerpts, matches = _match_benchmark(documents, benchmark, config)
    doc_counts = doc_excerpts.groupBy("excerpt").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    item_matches = matches.groupBy("excerpt", "item_id").agg(
        F.max("coverage").alias("coverage"),
        F.bool_and("reparameterised").alias("changed"),
    )
    return (
        item_matches.join(doc_counts, "excerpt")
        .groupBy("item_id")
        .agg(
            F.sum("n").alias("n_documents"),
            F.sum(F.col("n") * F.col("changed").cast("int")).alias("n_reparameterised"),
            F.min("first").alias("first_doc_id"),
            F.max("coverage").alias("coverage"),
        )
    )


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, excerpt) pairs and matches (excerpt, item_id, coverage, reparameterised)."""
    item_windows = materialize(_build_item_windows(benchmark, config))
    excerpts = materialize(_extract_excerpts(documents, item_windows))
    matched_positions = (
        _alignments(excerpts, item_windows)
        .filter(_slot_consistency(F.col("tokens")) >= config.consistency)
        .select("excerpt", "item", F.inline("tokens"))
        .groupBy("excerpt", "item", "place")
        .agg(F.bool_or(F.col("word") == F.col("found")).alias("equal"))
    )
    scores = matched_positions.groupBy("excerpt", "item").agg(
        (F.count("*") / F.col("item.size")).alias("coverage"),
        F.count_if("equal").alias("n_equal"),
        (~F.bool_and("equal")).alias("reparameterised"),
    )
    is_match = (F.col("n_equal") >= config.equal_tokens) | (
        F.col("coverage") >= config.coverage
    )
    columns = ["excerpt", "item.item_id", "coverage", "reparameterised"]
    return excerpts.select("doc_id", "excerpt"), scores.filter(is_match).select(columns)


def _null_safe_doc_key() -> Column:
    """Wrap doc_id in a struct to make a null-safe join key."""
    return F.struct("doc_id").alias("document")


def _text_variants(spaced: Column) -> Column:
    """Explode a text into its literal and template token arrays.

    The literal variant catches copies whose casing changes which tokens are detected as names.
    """
    return F.posexplode(
        F.array(to_literal_tokens(spaced), to_template_tokens(spaced))
    ).alias("form", "parts")


def _window_hashes(width: int) -> Column:
    """Hash each sliding window of `parts`. A text shorter than `width` is a single window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("parts") - width, F.lit(0)))
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            "form", *(F.get("parts", start + k) for k in range(width))
        ),
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build the hashed windows of each benchmark item, along with their tokens.

    `seed` marks windows selective enough to search the whole corpus for. All literal windows are
    seeds.
    """
    spaced = F.col("spaced")
    items = benchmark.select(
        "item_id", spaced_tokens(or_empty("text")).alias("spaced")
    ).distinct()
    variants = items.filter(spaced != " ").select("*", _text_variants(spaced))
    is_short = F.size("parts") < config.window
    hashes = F.when(is_short, _window_hashes(config.short_window))
    key_fields = [F.xxhash64(spaced).alias("digest"), F.size("parts").alias("size")]
    hashed_items = variants.select(
        F.struct("item_id", *key_fields).alias("item"),
        F.when(is_short, config.short_window).otherwise(config.window).alias("width"),
        hashes.otherwise(_window_hashes(config.window)).alias("hashes"),
        to_literal_tokens(spaced).alias("words"),
        *("form", "parts"),
    )

    def build_token(position: Column) -> Column:
        word = F.get("words", position)
        is_slot = is_placeholder(F.get("parts", position))
        return F.struct(
            position.alias("place"), word.alias("word"), is_slot.alias("slot")
        )

    def build_window(digest: Column, start: Column) -> Column:
        positions = F.sequence(
            start, F.least(start + F.col("width"), F.size("parts")) - 1
        )
        tokens = F.transform(positions, build_token)
        return F.struct(
            digest.alias("window"), start.alias("start"), tokens.alias("tokens")
        )

    min_slots = F.array_min(
        F.transform("windows", lambda window: F.size(_slot_tokens(window["tokens"])))
    )
    n_slots = F.size(_slot_tokens(F.col("tokens")))
    n_tokens = F.size("tokens")
    is_seed = (n_slots <= F.greatest(n_tokens / 2, "fewest_slots")) & (
        n_slots < n_tokens
    )
    return (
        hashed_items.withColumn("windows", F.transform("hashes", build_window))
        .withColumn("fewest_slots", min_slots)
        .select("item", "form", "width", "fewest_slots", F.inline("windows"))
        .withColumn("seed", is_seed)
        .drop("fewest_slots")
    )


def _build_document_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Compute the same hashes as `_window_hashes`, with one row per window.

    Zips shifted token arrays because that supports codegen, while higher-order functions do not.
    """
    spaced = texts.select("document", spaced_tokens(F.col("text")).alias("spaced"))
    n_windows = F.greatest(F.size("parts") - widths[0] + 1, F.lit(1))
    shifted = (
        F.slice("parts", k + 1, n_windows).alias(f"t{k}") for k in range(widths[-1])
    )
    hashes = (
        F.xxhash64("form", *(f"run.t{k}" for k in range(width))) for width in widths
    )
    return (
        spaced.select("document", _text_variants(F.col("spaced")))
        .select(
            "document",
            "form",
            F.posexplode(F.arrays_zip(*shifted)).alias("place", "run"),
        )
        .select(
            "document",
            "place",
            F.posexplode(F.array(*hashes)).alias("width_no", "window"),
        )
    )


def _find_window_hits(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return sorted `hits` (place, window, width) for each text matching any of `item_windows`."""
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    widths = sorted(counts_by_width) or [1]
    hits = filter_by_keys(
        _build_document_windows(texts, widths),
        item_windows,
        ["window"],
        sum(counts_by_width.values()),
    )
    width = folded_literal(widths, "array<int>")[F.col("width_no")].alias("width")
    sorted_hits = F.sort_array(F.collect_set(F.struct("place", "window", width)))
    return hits.groupBy("document").agg(sorted_hits.alias("hits"))


def _add_nearby_hits(
    seed_hits: DataFrame, non_seed_hits: DataFrame, max_distance: int
) -> DataFrame:
    """Add the non-seed hits that lie between the seed hits or within `max_distance` of them."""
    first, last = (F.element_at("hits", index)["place"] for index in (1, -1))
    nearby = F.filter(
        "others",
        lambda hit: hit["place"].between(first - max_distance, last + max_distance),
    )
    hits = F.coalesce(F.sort_array(F.concat("hits", nearby)), "hits").alias("hits")
    joined = seed_hits.join(
        non_seed_hits.withColumnRenamed("hits", "others"), "document", "left"
    )
    return joined.select("document", hits)


def _extract_excerpts(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return doc_id, matched windows (`quoted`) and their hash (`excerpt`) per text with a seed."""
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document")
    texts = documents.select(doc_key, or_empty("text"))
    doc_hits = materialize(_find_window_hits(texts, item_windows.filter("seed")))

    candidates = filter_by_keys(
        texts, doc_hits, ["document"], doc_hits.count()
    ).distinct()
    non_seed_windows = item_windows.filter("NOT seed")
    if max_distance := non_seed_windows.agg(F.max("item.size")).first()[0]:
        candidates = materialize(candidates)
        doc_hits = materialize(
            _add_nearby_hits(
                doc_hits, _find_window_hits(candidates, non_seed_windows), max_distance
            )
        )
    doc_tokens = candidates.select(
        "document", to_literal_tokens(spaced_tokens(F.col("text"))).alias("words")
    )

    def attach_tokens(hit: Column) -> Column:
        offset = hit["place"] - F.col("hits")[0]["place"]
        tokens = F.slice("words", hit["place"] + 1, hit["width"])
        return F.struct(
            offset.alias("place"), hit["window"].alias("window"), tokens.alias("found")
        )

    matched_windows = F.transform("hits", attach_tokens).alias("quoted")
    excerpts = doc_hits.join(doc_tokens, "document").select(
        "document.doc_id", matched_windows
    )
    return excerpts.withColumn("excerpt", F.unhex(F.sha2(F.to_json("quoted"), 256)))


def _alignments(excerpts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Pair matched item tokens with excerpt tokens (`found`) at each alignment offset (`shift`).

    Seed matches determine the offsets. The rest of an item's template is compared only at those
    offsets.
    """
    excerpt_windows = materialize(
        excerpts.dropDuplicates(["excerpt"]).select("excerpt", F.inline("quoted"))
    )
    shift = (F.col("place") - F.col("start")).alias("shift")
    seed_matches = salted_join(
        excerpt_windows, item_windows.filter("seed"), "window", "excerpt"
    )
    shifts = (
        seed_matches.filter(F.col("form") == _TEMPLATE)
        .select("excerpt", "item", shift)
        .distinct()
    )
    non_seed_matches = (
        salted_join(
            materialize(shifts), item_windows.filter("NOT seed"), "item", "excerpt"
        )
        .withColumn("place", F.col("start") + F.col("shift"))
        .join(excerpt_windows, ["excerpt", "place", "window"])
    )
    columns = ["excerpt", "item", "form", shift, "tokens", "found"]
    tokens = F.transform(
        "tokens", lambda token, k: token.withField("found", F.get("found", k))
    )
    return (
        seed_matches.select(columns)
        .union(non_seed_matches.select(columns))
        .withColumn("token", F.explode(tokens))
        .groupBy("excerpt", "item", "form", "shift")
        .agg(F.collect_set("token").alias("tokens"))
    )


def _slot_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda token: token["slot"])


def _slot_consistency(tokens: Column) -> Column:
    """Return 1 if item and document placeholder values map one-to-one, otherwise a lower score."""
    item_values = _slot_tokens(tokens)["word"]
    doc_values = _slot_tokens(tokens)["found"]
    n_item_values, n_doc_values, n_pairs = (
        F.size(F.array_distinct(values))
        for values in (item_values, doc_values, F.arrays_zip(item_values, doc_values))
    )
    return F.coalesce(
        F.try_divide(F.least(n_item_values, n_doc_values), n_pairs), F.lit(1.0)
    )
