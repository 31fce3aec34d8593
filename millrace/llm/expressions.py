"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(name: str) -> Column:
    """Replace nulls in a text column with empty strings, preserving the column name."""
    return F.coalesce(name, F.lit("")).alias(name)


def deterministic_uniform(seed: int, *key: Column | str) -> Column:
    """Hash `seed` and `key` to a uniform value in (0, 1), stable across retries and reruns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 12) + 0.5) / 2.0**52


def folded_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single constant-folded literal.

    Unlike `lit`, this avoids building one expression per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(values: Column) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
