"""Sort-based exact deduplication that compares full contents instead of relying on hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.expressions import or_empty
from millrace.llm.joins import drop_flagged_duplicates
from millrace.plans.lineage import materialize

# Matches any whitespace run except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_PREFIX_BYTES = 32

# A text that appears this often in the sample has hundreds of duplicates in the full dataset.
_HOT_TEXT_SAMPLE_THRESHOLD = 3
MAX_HOT_TEXTS = 10_000


def find_exact_duplicates(
    documents: DataFrame, sample_fraction: float = 0.01
) -> DataFrame:
    """Map each row of `documents` (doc_id, text) to the canonical row of its duplicate group.

    Texts are duplicates if they are byte-identical after collapsing whitespace runs to one space.
    They are range-partitioned on sampled boundaries and sorted, and each is compared in full with
    the previous row. To handle skew, hot texts found in a `sample_fraction` sample are salted
    across partitions, and the first rows of the salted groups are sorted in a second pass.
    Sampling affects the plan, not the result.

    Returns doc_id, keep_id (the smallest id in the group), group_size, kept and text_sha256.

    Null texts are treated as empty, and null ids sort last. Every row is returned and counted,
    including repeated rows, and exactly one per text is marked as kept. Other columns are ignored,
    and empty input gives an empty result.
    """
    hot_texts = (
        _normalise_with_range_key(documents.sample(sample_fraction, seed=0))
        .groupBy("checksum")
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") >= _HOT_TEXT_SAMPLE_THRESHOLD)
        .orderBy(F.desc("sampled"), "checksum")
        .limit(MAX_HOT_TEXTS)
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(
        F.col("sampled").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions))
    )
    normalised = _normalise_with_range_key(documents).join(
        F.broadcast(hot_texts), "checksum", "left"
    )
    normalised = normalised.withColumns({"piece": salt, "n_rows": F.lit(1)}).drop(
        "sampled"
    )

    is_salted = F.col("piece").isNotNull()
    marked = _mark_duplicate_runs(normalised, ["lead", "checksum", "piece"])
    marked = materialize(
        marked.withColumns(
            {
                name: F.when(is_salted & F.col("kept"), F.col(name))
                for name in ("lead", "content")
            }
        )
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return (
        marked.filter(~is_salted)
        .select(columns)
        .union(_merge_split_groups(marked.filter(is_salted)).select(columns))
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate `documents` to exactly one row per text, preserving all columns.

    Null and repeated ids are supported: if an id has two texts, only the duplicate is dropped.
    """
    duplicate_flags = find_exact_duplicates(documents).select(
        _row_key(F.col("text_sha256")).alias("key"),
        (~F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("is_copy"),
    )
    digest = F.sha2(_normalised_content(), 256)
    return drop_flagged_duplicates(documents, duplicate_flags, _row_key(digest), digest)


def _row_key(sha256: Column) -> Column:
    """Build a composite key of doc_id and a short hash that distinguishes texts sharing an id."""
    return F.struct("doc_id", F.xxhash64(sha256).alias("digest"))


def _normalised_content() -> Column:
    return F.regexp_replace(or_empty("text"), _WHITESPACE_PATTERN, " ").cast("binary")


def _normalise_with_range_key(documents: DataFrame) -> DataFrame:
    """Normalise each text to bytes and add its range partitioning key.

    Partition boundaries are collected on the driver, so the key holds only a prefix of the content.
    A checksum of the full content keeps texts with a common prefix from landing in one partition.
    """
    return documents.select(
        "doc_id", _normalised_content().alias("content")
    ).withColumns(
        {
            "lead": F.substring("content", 1, _PREFIX_BYTES),
            "checksum": F.xxhash64("content"),
        }
    )


def _mark_duplicate_runs(df: DataFrame, range_key: list[str]) -> DataFrame:
    """Sort `df` and annotate each row with the first id and size of its duplicate group.

    The windows reuse the range partitioning and one sort, so contents are shuffled once.
    """
    ordered_window = Window.partitionBy(*range_key).orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A whole-partition frame can spill to disk; a sliding frame would keep all duplicates on heap.
    group_window = Window.partitionBy(*range_key, "content")
    is_group_start = ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
    return (
        df.repartitionByRange(*range_key)
        .withColumn("kept", is_group_start)
        .withColumn(
            "keep_id",
            F.last(F.when(F.col("kept"), F.struct("doc_id")), True).over(
                running_window
            ),
        )
        .withColumns(
            {
                "keep_id": F.col("keep_id.doc_id"),
                "group_size": F.sum("n_rows").over(group_window),
                "text_sha256": F.sha2("content", 256),
            }
        )
    )


def _merge_split_groups(salted: DataFrame) -> DataFrame:
    """Merge salted groups by comparing their first rows, then join the result back to all rows."""
    first_rows = salted.filter("kept").withColumn("n_rows", F.col("group_size"))
    merged_groups = _mark_duplicate_runs(first_rows, ["lead", "checksum"]).select(
        "text_sha256",
        "piece",
        "keep_id",
        "group_size",
        F.col("kept").alias("first_piece"),
    )
    joined = salted.drop("keep_id", "group_size").join(
        merged_groups, ["text_sha256", "piece"]
    )
    return joined.withColumn("kept", F.col("kept") & F.col("first_piece"))
