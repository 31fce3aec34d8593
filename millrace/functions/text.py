"""Unicode-aware string helpers. Spark's built-in `trim` removes only ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property: those matching `str.isspace`, except the four
# ASCII separator control characters.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)


def has_text(name: str) -> Column:
    """Return whether the column contains a non-whitespace character, or null for null input."""
    return F.col(name).rlike(r"\P{IsWhite_Space}")


def strip(name: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(name, F.lit(WHITE_SPACE))


def or_empty(name: str) -> Column:
    """Replace null with '' and alias the result to the last segment of the column path."""
    return F.coalesce(name, F.lit("")).alias(name.rpartition(".")[2])


def is_full_match(column: Column, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return column.rlike(rf"(?s)\A(?:{pattern})\z")
