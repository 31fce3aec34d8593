"""The fraud model: encoder, scaler and weights, applied as one Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fraud.schema import (
    ALERT_THRESHOLD,
    CATEGORICAL,
    FEATURES,
    FLAG_THRESHOLD,
    MODEL,
)
from millrace.functions.values import sql_literal
from millrace.operators.joins import salted_join
from millrace.plans.lineage import materialize
from millrace.plans.small import collect_small, create_local_dataframe
from millrace.sources import files
from millrace.sources.datasets import to_ddl

INTERCEPT = "intercept"

# Category lists up to this size are inlined in the scoring expression. Larger ones use a join.
MAX_INLINE_CATEGORIES = 256
# Relative to a saved model's directory. Skipped when the model table is read.
_DICTIONARY_PATH = "_dictionary/codes"

# Scaled inputs are clamped to this magnitude so that extreme values cannot overflow.
_MAX_MAGNITUDE = 1e300


@dataclass(frozen=True)
class Feature:
    """The encoding, scaling parameters and weight of one model input.

    Categories are either inlined in `categories` or stored in the model's dictionary, in which
    case `n_joined` is their count.
    """

    name: str
    number: int
    center: float
    spread: float
    weight: float = 0.0
    categories: tuple[str, ...] | None = None
    n_joined: int = 0

    @property
    def divisor(self) -> float:
        return self.spread or 1.0

    def input_sql(self) -> str:
        """Return SQL for the numeric value or category index.

        Missing numbers are imputed with `center`. Null or unseen categories map to one past the
        last index.
        """
        if self.name not in CATEGORICAL:
            return f"coalesce(double({self.name}), {sql_literal(self.center)})"
        if self.n_joined:
            return f"coalesce(double({self.name}_code), {self.n_joined}D)"
        categories = self.categories or ()
        codes = {}
        for index, category in enumerate(categories):
            if category is not None:
                codes.setdefault(sql_literal(category), f"{index}D")
        if not codes:
            return f"{len(categories)}D"
        map_sql = f"map_from_arrays(array({', '.join(codes)}), array({', '.join(codes.values())}))"
        return f"coalesce({map_sql}[string({self.name})], {len(categories)}D)"

    def scaled_sql(self) -> str:
        scaled = f"({self.input_sql()} - {sql_literal(self.center)}) / {sql_literal(self.divisor)}"
        return f"greatest(least({scaled}, {_MAX_MAGNITUDE}), -{_MAX_MAGNITUDE})"

    def term_sql(self, input_expr: str) -> str:
        """Return SQL for the input's log-odds contribution, scaled and weighted in one step."""
        centered = f"({input_expr} - {sql_literal(self.center)})"
        return f"{centered} * {sql_literal(self.weight / self.divisor)}"


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression model that scores records prepared by `encoded`.

    Scoring needs no Python UDF, and no join unless there is a `dictionary` lookup table
    (feature, category, code).
    """

    features: tuple[Feature, ...]
    intercept: float = 0.0
    version: str = "v1"
    dictionary: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def from_table(cls, table: DataFrame, version: str = "v1") -> FraudModel:
        """Build a model from a table with one row per feature and an 'intercept' row."""
        model_df = table.filter(F.expr(f"feature IN {(INTERCEPT, *FEATURES)}")).select(
            *MODEL.columns
        )
        rows = collect_small(model_df, len(FEATURES) + 1, "model rows")
        if not rows:
            raise ValueError("the model table names no feature")
        features = [
            Feature(*row[:5], None if row.categories is None else tuple(row.categories))
            for row in rows
            if row.feature != INTERCEPT
        ]
        return cls(
            tuple(sorted(features, key=lambda feature: (feature.number, feature.name))),
            sum(row.weight for row in rows if row.feature == INTERCEPT),
            version,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: str = "v1") -> FraudModel:
        model = cls.from_table(MODEL.read_path(spark, path), version)
        if files.is_file(spark, path) or not files.exists(
            spark, f"{path}/{_DICTIONARY_PATH}"
        ):
            return model
        return model.with_codes(spark.read.parquet(f"{path}/{_DICTIONARY_PATH}"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder, scaler and weights to a new directory."""
        rows = [(INTERCEPT, 0, 0.0, 1.0, self.intercept, None)]
        rows += [astuple(feature)[: len(MODEL.columns)] for feature in self.features]
        if files.exists(spark, path):
            raise FileExistsError(path)
        # Write the dictionary first so that the model can never be loaded without it.
        if self.dictionary is not None:
            self.dictionary.write.parquet(f"{path}/{_DICTIONARY_PATH}")
        create_local_dataframe(spark, rows, to_ddl(MODEL.columns)).coalesce(
            1
        ).write.parquet(path, "append")

    def with_codes(self, codes: DataFrame) -> FraudModel:
        """Return a copy using the stored `codes` (feature, category, code), 0-based per feature."""
        known_codes = codes.filter(F.col("feature").isin(*CATEGORICAL))
        cardinalities = dict(known_codes.groupBy("feature").count().collect())
        joined_features = [
            name
            for name, count in cardinalities.items()
            if count > MAX_INLINE_CATEGORIES
        ]
        is_joined = F.col("feature").isin(joined_features)
        inline_rows = known_codes.filter(~is_joined).orderBy("code").collect()

        def apply_codes(feature: Feature) -> Feature:
            if feature.name in joined_features:
                return replace(
                    feature, categories=None, n_joined=cardinalities[feature.name]
                )
            categories = tuple(
                row.category for row in inline_rows if row.feature == feature.name
            )
            return (
                replace(feature, categories=categories, n_joined=0)
                if categories
                else feature
            )

        dictionary = (
            materialize(known_codes.filter(is_joined)) if joined_features else None
        )
        return replace(
            self, features=tuple(map(apply_codes, self.features)), dictionary=dictionary
        )

    def encoded(self, records: DataFrame) -> DataFrame:
        """Join the dictionary codes that the model's expressions require onto `records`."""
        for name in (feature.name for feature in self.features if feature.n_joined):
            if f"{name}_code" not in records.columns:
                feature_codes = self.dictionary.filter(F.col("feature") == name)
                lookup = feature_codes.selectExpr(
                    "category AS _category", f"code AS {name}_code"
                )
                keyed = records.withColumn("_category", F.col(name).cast("string"))
                joined = salted_join(
                    keyed, lookup, "_category", F.struct(*FEATURES), "left"
                )
                records = joined.drop("_category")
        return records

    def inputs(self) -> Column:
        """Return the encoded and imputed inputs, in the model's feature order."""
        return _double_array(feature.input_sql() for feature in self.features)

    def scaled(self) -> Column:
        """Return the scaled feature vector that the weights apply to."""
        return _double_array(feature.scaled_sql() for feature in self.features)

    def top_features(self, n: int = 3) -> Column:
        """Return the top `n` (feature, contribution) structs, breaking ties by feature order."""
        structs = (
            f"struct(-{sql_literal(f.weight)} * {f.scaled_sql()} AS less, {index} AS place, "
            f"'{f.name}' AS feature)"
            for index, f in enumerate(self.features)
        )
        array_type = "array<struct<less: double, place: int, feature: string>>"
        top_n = f"slice(sort_array(CAST(array({', '.join(structs)}) AS {array_type})), 1, {n})"
        return F.expr(
            f"transform({top_n}, p -> struct(p.feature, -p.less AS contribution))"
        )

    def score(self) -> Column:
        """Return the probability of fraud."""
        inputs = {feature.name: feature.input_sql() for feature in self.features}
        return self.score_of(self.evidence(inputs))

    def evidence(self, inputs: Mapping[str, str]) -> Column:
        """Sum the log-odds contributions of `inputs`, which maps feature names to SQL."""
        terms = [f.term_sql(inputs[f.name]) for f in self.features if f.name in inputs]
        return F.expr(" + ".join(terms) or "0D")

    def score_of(self, weighted_sum: Column) -> Column:
        """Return the probability of fraud, given the weighted sum of all features."""
        # Extreme values that overflow in both directions give NaN; treat that as even odds.
        return 1 / (1 + F.exp(-F.nanvl(weighted_sum + self.intercept, F.lit(0.0))))


def _double_array(elements) -> Column:
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<double>)")


def score_records(
    records: DataFrame, model: FraudModel, *columns: Column | str
) -> DataFrame:
    """Return distinct rows of `columns` and `fraud_score`. `columns` must include the record key."""
    return (
        model.encoded(records)
        .select(*columns, model.score().alias("fraud_score"))
        .distinct()
    )


def is_flagged(score_col: str = "fraud_score") -> Column:
    return F.col(score_col) > FLAG_THRESHOLD


def is_alert() -> Column:
    return F.col("fraud_score") > ALERT_THRESHOLD


def prediction() -> Column:
    return is_flagged().cast("int").alias("prediction")


def risk_level() -> Column:
    """Return the dashboard risk tier. Lower bounds are inclusive, unlike for flags and alerts."""
    score = F.col("fraud_score")
    level = F.when(score >= ALERT_THRESHOLD, "HIGH").when(
        score >= FLAG_THRESHOLD, "MEDIUM"
    )
    return level.otherwise("LOW").alias("risk_level")


def alert_columns() -> list[Column]:
    """Return the `alert_level` and `reason` columns of an alert."""
    reason = F.format_string("Fraud score %.3f", "fraud_score")
    return [F.lit("HIGH").alias("alert_level"), reason.alias("reason")]
