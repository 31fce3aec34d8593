"""Compile analysts' single-field threshold rules, such as `0 < value < 1.5`, to Spark columns.

Conditions are parsed with a regular expression and their operands are converted to literals, so
no part of a condition is ever executed as Python or SQL.
"""

from __future__ import annotations

import json
import logging
import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fraud.schema import FIELDS, RULES
from millrace.functions.values import COMPARISONS, sql_literal
from millrace.plans.small import collect_small, create_local_dataframe
from millrace.sources import files

log = logging.getLogger(__name__)

MAX_RULES = 2_000
_MAX_FILE_BYTES = 16 * 1024 * 1024

_OPERAND = r"""value|-?[0-9]+(?:\.[0-9]+)?|'[^']*'|"[^"]*\""""
_COMPARISON = "|".join(COMPARISONS)
_CONDITION = re.compile(rf" *(?:{_OPERAND})(?: *(?:{_COMPARISON}) *(?:{_OPERAND}))+ *")
_TOKEN = re.compile(f"{_OPERAND}|{_COMPARISON}")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_no: int
    feature: str
    condition: str
    note: str = ""

    @property
    def status(self) -> str:
        """Validation status: 'ok', or the reason the rule can never match."""
        if self.feature not in FIELDS:
            return "unknown_feature"
        if not _CONDITION.fullmatch(self.condition):
            return "bad_condition"
        text_flags = {
            self._is_text(operand) for operand in _TOKEN.findall(self.condition)[::2]
        }
        return "ok" if len(text_flags) == 1 else "type_mismatch"

    def holds(self) -> Column:
        """Return a predicate that the field is non-null and satisfies every chained comparison."""
        tokens = _TOKEN.findall(self.condition)
        field = F.col(self.feature)
        operands = [
            field if token == "value" else F.lit(_parse_literal(token))
            for token in tokens[::2]
        ]
        predicates = [
            COMPARISONS[op](left, right)
            for left, op, right in zip(operands, tokens[1::2], operands[1:])
        ]
        if "value" not in tokens:
            predicates.append(field.isNotNull())
        return reduce(operator.and_, predicates)

    def _is_text(self, operand: str) -> bool:
        return (
            FIELDS[self.feature] == "string"
            if operand == "value"
            else operand[0] in "'\""
        )


def _parse_literal(token: str) -> str | float:
    return token[1:-1] if token[0] in "'\"" else float(token)


def value_columns_sql(field: str) -> str:
    """Return SQL that selects a numeric field as `value` or a string field as `value_text`."""
    numeric_sql, text_sql = (
        ("NULL", field) if FIELDS[field] == "string" else (field, "NULL")
    )
    return f"double({numeric_sql}) AS value, string({text_sql}) AS value_text"


class RuleSet:
    """A collection of rules in file order. Invalid rules are logged and never match."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules, key=lambda rule: (rule.rule_no, rule.rule_id))
        if len(self.rules) > MAX_RULES:
            raise ValueError(f"expected at most {MAX_RULES} rules")
        skipped = [
            f"{rule.rule_id} ({rule.status})"
            for rule in self.rules
            if rule.status != "ok"
        ]
        if skipped:
            log.info("rules that can never hit: %s", ", ".join(skipped))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleSet:
        rows = collect_small(rules_df.select(*RULES.columns), MAX_RULES, "rules")
        return cls(Rule(*row[:4], row.note or "") for row in rows)

    @classmethod
    def from_json(cls, text: str | bytes) -> RuleSet:
        """Parse rules from `{"<id>": {"feature": ..., "condition": ..., "note": ...}, ...}`."""

        def parse_rule(rule_no: int, rule_id: str, entry: object) -> Rule:
            fields = entry if isinstance(entry, dict) else {}
            values = (
                str(fields.get(name) or "") for name in ("feature", "condition", "note")
            )
            return Rule(rule_id, rule_no, *values)

        return cls(
            parse_rule(i, *item)
            for i, item in enumerate(json.loads(text).items(), start=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleSet:
        """Load rules from a `.json` file or a Parquet table."""
        if path.endswith(".json"):
            return cls.from_json(
                files.read_bytes(spark, path, "rules file", _MAX_FILE_BYTES)
            )
        return cls.from_table(RULES.read_path(spark, path))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule, where `place` is the rule index used in `hits`."""
        rows = [
            (index, rule.rule_id, rule.feature, rule.note, rule.status)
            for index, rule in enumerate(self.rules)
        ]
        schema = "place int, rule_id string, feature string, note string, status string"
        return create_local_dataframe(spark, rows, schema)

    @cached_property
    def hits(self) -> Column:
        """Ascending indices of the rules a record matches, which are cheap to cache or shuffle."""
        indices = [
            F.when(rule.holds(), index).otherwise(-1)
            for index, rule in enumerate(self.rules)
            if rule.status == "ok"
        ]
        return F.array_remove(F.array(F.lit(-1), *indices), -1).alias("hits")

    def ids(self) -> Column:
        """Map the indices in the `hits` column to rule IDs."""
        return F.transform("hits", lambda index: self._by_place("rule_id")[index])

    def notes(self) -> Column:
        """Map the indices in the `hits` column to rule notes."""
        return F.transform("hits", lambda index: self._by_place("note")[index])

    def hits_on(self, field_col: str) -> Column:
        """Filter `hits` to the rules that test the field named in the column `field_col`."""
        return F.filter(
            "hits", lambda index: self._by_place("feature")[index] == F.col(field_col)
        )

    def summary(self) -> list[Column]:
        """Summarize `hits` as `violated_rules` (a JSON array) and `violated_rule_count`."""
        return [
            F.to_json(self.ids()).alias("violated_rules"),
            F.size("hits").alias("violated_rule_count"),
        ]

    def log_rows(self, records: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Explode `hits` into one row per matched rule, with the value that triggered it."""
        when_clauses = [
            f"WHEN {index} THEN struct({value_columns_sql(rule.feature)})"
            for index, rule in enumerate(self.rules)
            if rule.status == "ok"
        ]
        fallback_clause = (
            "WHEN -1 THEN struct(double(NULL) AS value, string(NULL) AS value_text)"
        )
        value = F.expr(f"CASE place {' '.join(when_clauses) or fallback_clause} END")
        rule_cols = (
            self._by_place(name)[F.col("place")].alias(name)
            for name in ("rule_id", "feature", "note")
        )
        exploded_df = records.withColumn("place", F.explode("hits")).withColumn(
            "seen", value
        )
        return exploded_df.select(*keep_cols, *rule_cols, "seen.*")

    def _by_place(self, attribute: str) -> Column:
        literals = ", ".join(
            sql_literal(getattr(rule, attribute)) for rule in self.rules
        )
        return F.expr(f"CAST(array({literals}) AS array<string>)")
