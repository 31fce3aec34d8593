"""Joins that filter documents based on an operator's results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.matching import MAX_BROADCAST_KEYS
from millrace.plans.lineage import materialize


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose id is in `rejected`, broadcasting small id sets to avoid a shuffle."""
    ids = materialize(rejected.select(F.col("doc_id").alias("key")))
    return _null_safe_join(documents, F.col("doc_id"), ids, "left_anti")


def drop_flagged_duplicates(
    documents: DataFrame, duplicate_flags: DataFrame, key: Column, content: Column
) -> DataFrame:
    """Drop flagged duplicates and deduplicate the remaining rows on `key` and `content`.

    `duplicate_flags` has one row per input row, with its fixed-size `key` and an `is_copy` flag.
    The choice of which repeated row to keep does not depend on the partitioning.
    """
    is_copy = F.bool_or(F.col("is_copy").eqNullSafe(True)).alias("is_copy")
    key_counts = duplicate_flags.groupBy("key").agg(
        is_copy, F.count("*").alias("n_rows")
    )
    affected_keys = materialize(key_counts.filter("is_copy OR n_rows > 1"))
    unique_rows = _null_safe_join(documents, key, affected_keys, "left_anti")
    repeated_keys = affected_keys.filter("NOT is_copy")
    if repeated_keys.isEmpty():
        return unique_rows
    repeated_rows = _null_safe_join(documents, key, repeated_keys, "left_semi").select(
        F.struct(key, content).alias("same"), F.struct("*").alias("row")
    )
    canonical_row = F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    return unique_rows.union(
        repeated_rows.groupBy("same").agg(canonical_row).select("row.*")
    )


def _null_safe_join(
    documents: DataFrame, key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    keys = lookup.select("key")
    keys = F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return documents.join(keys, key.eqNullSafe(keys["key"]), how)
