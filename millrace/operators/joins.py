"""Salted join for skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: Column | str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `df` with a hash of `salt_col`.

    `df` is scanned twice, first to count its keys. Only the `MAX_SALTED_KEYS` most frequent keys
    have their counts broadcast and their `lookup_df` rows replicated.
    """
    hot_keys_df = (
        df.groupBy(F.xxhash64(join_key).alias("_crowded"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_crowded")
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = side_df.withColumn("_crowded", F.xxhash64(join_key))
        with_counts_df = hashed_df.join(F.broadcast(hot_keys_df), "_crowded", "left")
        return with_counts_df.select(*side_df.columns, salt.alias("_salt"))

    salted_df = with_salt(df, F.pmod(F.xxhash64(salt_col), n_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
