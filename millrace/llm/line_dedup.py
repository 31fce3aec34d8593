"""Line-level deduplication: remove blocks of lines that also occur in an earlier document."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import or_empty
from millrace.llm.patience import find_common_blocks
from millrace.llm.tasks import map_groups, map_rows
from millrace.operators.joins import salted_join
from millrace.plans.lineage import materialize

# Blank lines are attached to the preceding line and are kept or removed with it.
_LINE_BREAK = r"\n(?=[^\S\n]*\S)"
_WHITE_SPACE = " \t\n\v\f\r"
_DOCUMENT_KEYS = ["doc_id", "digest"]
# Documents are aligned in pages of this many lines to bound the cost of each shared hash.
PAGE_LINES = 128


def remove_repeated_lines(
    documents: DataFrame,
    min_block_chars: int = 20,
    rare_count: int = 1000,
    page_lines: int = PAGE_LINES,
    min_boilerplate_docs: int = 5,
) -> DataFrame:
    """Remove blocks from `documents` (doc_id, text) that also occur under a smaller doc_id.

    A block is a run of lines with at least `min_block_chars` characters, excluding each line's
    leading and trailing whitespace. Lines too short to form a block are hashed together with their
    neighbours. A hash is rare if it occurs at most `rare_count` times in the corpus. For each of
    its rare hashes, a document is aligned with the earliest document containing that hash, and
    both the hashed lines and the aligned blocks are removed. Lines with a frequent hash are
    removed without alignment, to avoid replicating one document to all the others. The earliest
    document containing a line always keeps it.

    A few documents can share a shorter line by chance. A line that occurs under at least
    `min_boilerplate_docs` distinct ids is treated as boilerplate and removed from all but the
    earliest, regardless of its length and neighbours.

    Long documents are split into pages of `page_lines` lines, and only pages that share a hash are
    aligned. The cost therefore scales with the number of shared lines, even when one document
    quotes, or is quoted by, many others.

    Returns doc_id, n_lines, n_removed_lines, n_removed_chars and the remaining text.

    Null text stays null, blank text has no lines, and a full duplicate becomes empty. Repeats
    within a document are kept. Rows with the same id do not affect each other, and rows with a
    null id are excluded from matching. Other columns are ignored, and empty input produces an
    empty result.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    trimmed = F.transform(
        _split_lines(or_empty("text")), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    lines = materialize(
        texts.filter("doc_id IS NOT NULL")
        .withColumn("lines", trimmed)
        .select(
            *_DOCUMENT_KEYS,
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("sizes"),
        )
    )
    overlaps = materialize(
        _find_overlaps(
            lines, min_block_chars, rare_count, page_lines, min_boilerplate_docs
        )
    )
    document_rows = overlaps.drop("partners").join(lines, _DOCUMENT_KEYS)
    # Each page overlaps the next by enough to cover the shortest block starting at any of its lines.
    page_reach = page_lines + min_block_chars
    page_starts = F.explode(
        F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(page_lines))
    )
    pages = lines.withColumn("partner_top", page_starts).select(
        F.col("doc_id").alias("partner"),
        "partner_top",
        F.slice("hashes", F.col("partner_top") + 1, page_reach).alias("hashes"),
    )
    page_refs = overlaps.select(*_DOCUMENT_KEYS, F.inline("partners"))
    partner_pages = page_refs.join(pages, ["partner", "partner_top"])
    alignment_rows = document_rows.unionByName(partner_pages, allowMissingColumns=True)
    masks = map_groups(
        alignment_rows.select(*_DOCUMENT_KEYS, "top", "hashes", "sizes", "seeds"),
        _DOCUMENT_KEYS,
        [F.asc_nulls_first("top")],
        partial(_find_duplicate_lines, min_block_chars, page_reach),
        "removed array<boolean>",
    )
    return _remove_masked_lines(texts.join(masks, _DOCUMENT_KEYS, "left"))


def _split_lines(text: Column | str) -> Column:
    return F.split(text, _LINE_BREAK)


def _find_overlaps(
    lines: DataFrame,
    min_block_chars: int,
    rare_count: int,
    page_lines: int,
    min_boilerplate_docs: int,
) -> DataFrame:
    """Return the `seeds` and `partners` of each document that overlaps an earlier one.

    A seed is the line range (start, end) of a hash, rare or not, that occurs under a smaller id.
    A partner is an earlier document to align with, along with the start offsets of the two pages
    that share a hash: `top` and `partner_top`.
    """
    anchors = materialize(
        map_rows(
            lines,
            partial(_compute_anchor_hashes, min_block_chars),
            "doc_id long, digest long, anchor long, start int, end int, first_start int, "
            "is_short boolean",
        )
    )

    def get_page_start(line_index: Column) -> Column:
        return line_index - line_index % page_lines

    blocks = anchors.filter("NOT is_short").groupBy("anchor")
    block_stats = blocks.agg(
        F.min("doc_id").alias("partner"),
        F.min_by(get_page_start(F.col("first_start")), "doc_id").alias("partner_top"),
        F.count("*").alias("n"),
    )
    short_lines = anchors.filter("is_short").groupBy("anchor")
    boilerplate = short_lines.agg(
        F.min("doc_id").alias("partner"), F.count_distinct("doc_id").alias("n")
    ).filter(F.col("n") >= min_boilerplate_docs)
    repeated_anchors = block_stats.filter("n > 1").unionByName(
        boilerplate, allowMissingColumns=True
    )
    partner = F.struct(
        "partner", "partner_top", get_page_start(F.col("start")).alias("top")
    )
    occurrences = salted_join(anchors, repeated_anchors, "anchor", "doc_id")
    is_rare = (F.col("n") <= rare_count) & ~F.col("is_short")
    return (
        occurrences.filter("doc_id > partner")
        .groupBy(_DOCUMENT_KEYS)
        .agg(
            F.collect_set(F.when(is_rare, partner)).alias("partners"),
            F.collect_set(F.array("start", "end")).alias("seeds"),
        )
    )


def _compute_anchor_hashes(
    min_block_chars: int, documents: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield hashes of the shortest block starting at each line and the shortest ending at it.

    Each row includes the block's line range and the start of the hash's first occurrence in the
    document. A line too short to form a block is also hashed on its own and flagged `is_short`.
    """
    for doc_id, digest, hashes, sizes in documents:
        offsets = [0, *accumulate(sizes)]
        hashes = array("q", hashes)
        blocks = set()
        for index, size in enumerate(sizes):
            if size:
                blocks.add((index, index + 1))
            if 0 < size < min_block_chars:
                blocks.add(
                    (index, bisect_left(offsets, offsets[index] + min_block_chars))
                )
                start = bisect_right(offsets, offsets[index + 1] - min_block_chars) - 1
                blocks.add((start, index + 1))
        first_starts = {}
        for start, end in sorted(blocks):
            if start >= 0 and end <= len(sizes):
                anchor = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes()) - 2**63
                is_short = offsets[end] - offsets[start] < min_block_chars
                yield doc_id, digest, anchor, start, end, first_starts.setdefault(
                    anchor, start
                ), is_short


def _find_duplicate_lines(
    min_block_chars: int, page_reach: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a boolean mask of the lines to remove from one document.

    `rows` must start with the document's own row. The partner pages that follow are streamed.
    """
    _, doc_hashes, sizes, seeds = next(rows)
    blocks = set(map(tuple, seeds))
    for offset, partner_hashes, _, _ in rows:
        if offset is not None:
            for start, end in find_common_blocks(
                partner_hashes, doc_hashes[offset : offset + page_reach]
            ):
                if sum(sizes[offset + start : offset + end]) >= min_block_chars:
                    blocks.add((offset + start, offset + end))
    removal_mask = [False] * len(doc_hashes)
    for start, end in blocks:
        removal_mask[start:end] = map(bool, sizes[start:end])
    yield (removal_mask,)


def _remove_masked_lines(masked_texts: DataFrame) -> DataFrame:
    removal_mask = F.col("removed")
    remaining_text = F.array_join(
        F.filter("lines", lambda _, index: ~removal_mask[index]), "\n"
    )
    with_lines = masked_texts.withColumn("lines", _split_lines("text"))
    cleaned = with_lines.withColumn(
        "rest", F.when(removal_mask.isNull(), F.col("text")).otherwise(remaining_text)
    )
    metrics = {
        "n_lines": F.array_size(F.filter("lines", lambda line: line.rlike(r"\S"))),
        "n_removed_lines": F.array_size(
            F.filter(removal_mask, lambda is_removed: is_removed)
        ),
        "n_removed_chars": F.length("text") - F.length("rest"),
    }
    return cleaned.select(
        "doc_id",
        *(
            F.coalesce(metric, F.lit(0)).cast("long").alias(name)
            for name, metric in metrics.items()
        ),
        F.col("rest").alias("text"),
    )
