"""A chat template that escapes control tokens so message content cannot inject them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as `opening`, role, `divider`, text and `closing`.

    These control tokens and the `reserved` ones are escaped in a role or text by inserting a
    backslash after the first character: </s> becomes <\/s>, and <\/s> becomes <\\/s>. All other
    text is unchanged, and the escaping is reversible.
    """

    opening: str = "<s>"
    divider: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        tokens = self._controls()
        special_chars = {token[:1] for token in tokens} | {"\\"}
        for token in tokens:
            is_prefix = sum(other.startswith(token) for other in tokens) > 1
            if (
                len(token) < 2
                or token[0] == "\\"
                or special_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"control string {token!r} can overlap with one or its escape"
                )

    def escape(self, text: Column) -> Column:
        first_chars = sorted({token[0] for token in self._controls()})
        return _replace_if_contains(
            text, first_chars, self._first_character(""), r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return _replace_if_contains(text, ["\\"], self._first_character(r"\\"), "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.divider))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) turns."""
        segments = F.filter(
            F.split(formatted, re.escape(self.closing)), lambda segment: segment != ""
        )

        def parse_turn(segment: Column) -> Column:
            role = F.substr(
                F.substring_index(segment, self.divider, 1),
                F.lit(len(self.opening) + 1),
            )
            text = F.substring_index(segment, self.divider, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(segments, parse_turn)

    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    def _first_character(self, suffix: str) -> str:
        """Build a regex for a control token's first character plus `suffix`, at any escape depth."""
        patterns = (
            rf"{re.escape(c[0])}\\*+{re.escape(c[1:])}" for c in self._controls()
        )
        return f"(?s)(?={'|'.join(patterns)})(.){suffix}"


def _replace_if_contains(
    text: Column, substrings: list[str], pattern: str, replacement: str
) -> Column:
    """Run the costly regex only if `text` contains one of `substrings`, as every match must."""
    may_match = reduce(or_, map(text.contains, substrings))
    return F.when(may_match, F.regexp_replace(text, pattern, replacement)).otherwise(
        text
    )
