"""Tokenize text literally, or as a template with typed placeholders for numbers, units and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words treated as units when they follow a number, with or without a plural suffix.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch foot feet ft yard mile mph acre hectare
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen rupee usd eur gbp percent degree watt volt joule calorie
""".split()

# Words that often start English sentences and questions, so capitalization does not imply a name.
SENTENCE_STARTERS = """
    A An The This That These Those There Each Every All Some No
    He She It We You They His Her Its Our Your Their
    How What When Where Which Who Whose Why
    Is Are Was Were Do Does Did Can Will
    If And But Or So Then After Before At By For From In Of On To With
    Assume Calculate Compute Determine Find Given Let Solve Suppose
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,8}"
# Applied in order to space-prefixed tokens. Each token always maps to exactly one token.
_PLACEHOLDER_REPLACEMENTS = {
    r" \p{N}[^ ]*": " <NUMBER>",
    rf"<NUMBER> (?i:(?:{'|'.join(UNITS)})(?:e?s)?)(?![^ ])": "<NUMBER> <UNIT>",
    rf" (?=\p{{Lu}}\p{{M}}*\p{{Ll}})(?!(?:{'|'.join(SENTENCE_STARTERS)})(?![^ ]))[^ ]+": " <NAME>",
}


def spaced_tokens(text: Column) -> Column:
    """Extract only the words and numbers of `text`, as a string of space-prefixed tokens."""
    return F.concat(
        F.lit(" "),
        F.array_join(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), " "),
    )


def to_literal_tokens(spaced_text: Column) -> Column:
    """Split into uppercase tokens. Unlike lowercasing, this makes the German sharp s match "ss"."""
    return F.split(F.upper(F.ltrim(spaced_text)), " ")


def to_template_tokens(spaced_text: Column) -> Column:
    """Return tokens aligned with `to_literal_tokens`, with numbers, units and names masked."""
    for pattern, placeholder in _PLACEHOLDER_REPLACEMENTS.items():
        spaced_text = F.regexp_replace(spaced_text, pattern, placeholder)
    return to_literal_tokens(spaced_text)


def is_placeholder(token: Column) -> Column:
    return token.startswith("<")
