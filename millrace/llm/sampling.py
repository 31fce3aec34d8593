"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import deterministic_uniform


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows, keeping those whose `key` hashes to the lowest values.

    Only the hash values are sorted, to find the cutoff. The rows themselves are not shuffled.
    """
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    uniform_hash = deterministic_uniform(max_rows, key)
    initial_cutoff = 2 * max_rows / n_rows
    candidates = df.select(uniform_hash.alias("draw")).filter(
        F.col("draw") < initial_cutoff
    )
    n_found, cutoff = (
        candidates.orderBy("draw")
        .limit(max_rows + 1)
        .agg(F.count("*"), F.max("draw"))
        .first()
    )
    return df.filter(uniform_hash < (cutoff if n_found > max_rows else initial_cutoff))
