"""Alert rule configuration. See `alert_rules.toml` for the default rules and the file format."""

from __future__ import annotations

import string
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import is_full_match, or_empty
from millrace.functions.values import COMPARISONS
from millrace.monitoring.series import SERIES_FIELDS
from millrace.sources import files

WINDOWED_SIGNALS = ("rate", "p95")
SIGNALS = ("value", "used_share", *WINDOWED_SIGNALS)

_MAX_FILE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class AlertRule:
    alert: str
    signal: str
    metric: str
    threshold: float
    hold_seconds: int
    summary: str
    comparison: str = ">"
    window_seconds: int = 0
    free_metric: str | None = None
    only: Mapping[str, str] = field(default_factory=dict)
    unless: Mapping[str, str] = field(default_factory=dict)
    severity: str = "warning"
    description: str = ""

    def __post_init__(self) -> None:
        label_names = {*self.only, *self.unless}
        for template in (self.summary, self.description):
            label_names.update(
                name for _, name in _parse_template(template) if name is not None
            )
        checks = {
            f"signal must be one of {SIGNALS}": self.signal in SIGNALS,
            f"comparison must be one of {tuple(COMPARISONS)}": self.comparison
            in COMPARISONS,
            "window_seconds must be set for rate and p95, and only for them": (
                (self.window_seconds > 0) == (self.signal in WINDOWED_SIGNALS)
            ),
            "free_metric must be set for used_share, and only for it": (
                (self.free_metric is not None) == (self.signal == "used_share")
            ),
            f"unknown labels {sorted(label_names.difference(SERIES_FIELDS))}": label_names
            <= {*SERIES_FIELDS},
        }
        for message, passed in checks.items():
            if not passed:
                raise ValueError(f"alert rule {self.alert}: {message}")

    @property
    def metrics(self) -> list[str]:
        return [name for name in (self.metric, self.free_metric) if name]

    def selects(self, prefix: str = "") -> Column:
        """Check whether a series matches the rule's metrics and labels, using `prefix` columns."""
        return F.col(f"{prefix}metric").isin(*self.metrics) & self.fits_labels(prefix)

    def fits_labels(self, prefix: str = "") -> Column:
        """Check whether a series passes the `only` and `unless` filters, using `prefix` columns."""
        condition = F.lit(True)
        for name, pattern in self.only.items():
            condition &= is_full_match(or_empty(prefix + name), pattern)
        for name, pattern in self.unless.items():
            condition &= ~is_full_match(or_empty(prefix + name), pattern)
        return condition

    def is_met(self, value: Column) -> Column:
        """Check whether `value` meets the threshold condition. Null evaluates to false."""
        condition = COMPARISONS[self.comparison](value, float(self.threshold))
        return F.coalesce(condition, F.lit(False))

    def texts(self) -> Column:
        """Build a struct of `severity`, `summary` and `description`, rendered from `series`."""
        return F.struct(
            F.lit(self.severity).alias("severity"),
            _render_template(self.summary).alias("summary"),
            _render_template(self.description).alias("description"),
        )


def _parse_template(template: str) -> list[tuple[str, str | None]]:
    return [(text, name) for text, name, _, _ in string.Formatter().parse(template)]


def _render_template(template: str) -> Column:
    parts = []
    for text, name in _parse_template(template):
        parts += [F.lit(text), F.col(f"series.{name}")] if name else [F.lit(text)]
    return F.concat_ws("", *parts)


def parse_rules(text: str) -> list[AlertRule]:
    rules = [AlertRule(**entry) for entry in tomllib.loads(text).get("rule", [])]
    if not rules or len({rule.alert for rule in rules}) < len(rules):
        raise ValueError(
            "expected at least one [[rule]], each with an alert name of its own"
        )
    return rules


def default_rules(*alert_names: str) -> list[AlertRule]:
    """Return the named built-in rules, or all of them if no names are given."""
    rules_file = resources.files(__package__).joinpath("alert_rules.toml")
    rules = parse_rules(rules_file.read_text("utf-8"))
    rules_by_name = {rule.alert: rule for rule in rules}
    return [rules_by_name[name] for name in alert_names] or rules


def load_rules(spark: SparkSession, path: str | None) -> list[AlertRule]:
    """Load rules from a TOML file, or return the defaults if `path` is None."""
    if path is None:
        return default_rules()
    return parse_rules(
        files.read_bytes(spark, path, "alert rules", _MAX_FILE_BYTES).decode()
    )
