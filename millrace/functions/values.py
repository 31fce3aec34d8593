"""Helpers for non-finite numbers, comparisons, safe division and SQL literals."""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparison operators allowed in rules. Longer ones come first for use in a regex alternation.
COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    "==": operator.eq,
    ">": operator.gt,
    "<": operator.lt,
}


def finite_or_null_sql(expression: str, dtype: str) -> str:
    """Build SQL that replaces NaN and infinite values with null if `dtype` is double.

    Spark orders NaN above every number, so an unguarded NaN would exceed any threshold.
    """
    if dtype != "double":
        return expression
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the double column `name` with null."""
    return F.expr(finite_or_null_sql(name, "double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null on division by zero."""
    return F.try_divide(numerator, denominator)


def sql_literal(value: str | float) -> str:
    """Format `value` as a SQL literal.

    Expressions over dozens of columns are built as SQL strings, which take one JVM call instead
    of one per operator. Strings with special characters are hex-encoded to prevent SQL
    injection.
    """
    if not isinstance(value, str):
        return f"double('{float(value)!r}')"
    if re.fullmatch(r"[A-Za-z0-9_ ]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
