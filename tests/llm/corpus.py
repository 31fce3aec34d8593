"""Builders for small test corpora. All words and documents built here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.small import create_local_dataframe

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Names that the operators use for their output and intermediate columns.
_CLASHING_COLUMNS = """
    _salt _crowded _wanted _group before total size key row copies origin digest node label kept
    content lead checksum document spaced parts score spans lines host header turns shard
""".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in _CLASHING_COLUMNS if name not in df.columns]
    return df.withColumns({name: F.lit("not the operator's") for name in extra_columns})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
