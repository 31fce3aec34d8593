"""Model registry that tracks sentiment models, their metrics and the active model."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.values import finite_or_null
from millrace.operators.ranking import with_row_index
from millrace.plans.small import create_local_dataframe
from millrace.reviews.model import TermModel
from millrace.reviews.schema import METRICS, REGISTRY
from millrace.sources import files
from millrace.sources.csv_files import read_csv, write_csv
from millrace.sources.tables import Table, partition_by_hash

log = logging.getLogger(__name__)

# Null timestamps sort first, so max() picks the latest non-null one, with ties broken by model ID.
_ACTIVE_MODEL_SQL = """
    SELECT newest.model_id, newest.path, newest.created_at, n_active
    FROM (
        SELECT max(struct(created_at, model_id, path)) AS newest, count(*) AS n_active
        FROM {registry}
        WHERE is_active
    )
    WHERE n_active > 0
"""

_DECISION_COLUMNS = (
    "candidate_id string, new_f1 double, previous_id string, old_f1 double, promoted boolean, "
    "active_id string, n_active bigint"
)


def active_model(registry: DataFrame) -> DataFrame:
    """Return the active model, if any. An `n_active` above 1 means the registry is inconsistent."""
    return registry.sparkSession.sql(_ACTIVE_MODEL_SQL, registry=registry)


def create_active_view(
    spark: SparkSession, registry_path: str, name: str = "active_model"
) -> str:
    """Create a temporary view of the active model that rereads the registry files on each query."""
    source = f"parquet.{_quote_identifier(files.require_exists(spark, registry_path, 'model registry'))}"
    definition = _ACTIVE_MODEL_SQL.format(registry=source)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {definition}"
    )
    return name


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def build_overview(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank registered models newest first and join their metrics, defaulting missing ones to 0."""
    order = [F.desc_nulls_first("created_at"), F.desc("model_id")]
    ranked = with_row_index(registry, [], order, "position")
    return ranked.join(metrics.drop("created_at"), "model_id", "left").select(
        "model_id",
        (F.col("position") + 1).cast("int").alias("rank"),
        "path",
        "is_active",
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("f1_macro", F.lit(0.0)).alias("f1_macro"),
        "created_at",
    )


def read_metric_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read metrics from a folder of CSV files with headers, keeping the latest row per model."""
    raw = read_csv(spark, folder, only="*.csv")
    typed = raw.select(
        *(
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in METRICS.columns.items()
        )
    )
    latest_metrics = F.max(F.struct("created_at", "accuracy", "f1_macro")).alias(
        "newest"
    )
    per_model = (
        typed.filter("model_id IS NOT NULL").groupBy("model_id").agg(latest_metrics)
    )
    return per_model.select(
        "model_id", "newest.accuracy", "newest.f1_macro", "newest.created_at"
    )


@dataclass(frozen=True)
class PromotionDecision:
    """Outcome of comparing a candidate with the active model, and the resulting registry state."""

    candidate_id: str
    new_f1: float | None
    previous_id: str | None
    old_f1: float
    promoted: bool
    active_id: str | None
    n_active: int


def decision_to_dataframe(
    spark: SparkSession, decision: PromotionDecision | None
) -> DataFrame:
    return create_local_dataframe(
        spark, [astuple(decision)] if decision else [], _DECISION_COLUMNS
    )


def decide_promotion(
    registry: DataFrame, metrics: DataFrame, candidate_id: str | None = None
) -> PromotionDecision | None:
    """Check if a candidate (default: latest) has strictly higher macro F1 than the active model."""
    active = active_model(registry).first()
    previous_id, n_active = (active.model_id, active.n_active) if active else (None, 0)
    model_id = F.col("model_id")
    f1 = finite_or_null("f1_macro")
    eligible = F.lit(True) if candidate_id is None else model_id == candidate_id
    candidate, old_f1 = metrics.agg(
        F.max(F.when(eligible, F.struct(model_id, f1.alias("f1")))),
        F.coalesce(F.max(F.when(model_id == F.lit(previous_id), f1)), F.lit(0.0)),
    ).first()
    if candidate is None:
        return None
    if candidate.f1 is not None and candidate.f1 > old_f1:
        return PromotionDecision(
            *candidate, previous_id, old_f1, True, candidate.model_id, 1
        )
    return PromotionDecision(
        *candidate, previous_id, old_f1, False, previous_id, n_active
    )


@dataclass(frozen=True)
class ModelStore:
    """File-based store for candidates, the current model, and the registry and metrics tables."""

    root: str

    @property
    def registry(self) -> Table:
        return self._table("registry", REGISTRY.columns)

    @property
    def metrics(self) -> Table:
        return self._table("metrics", METRICS.columns)

    @property
    def candidates(self) -> str:
        return f"{self.root}/candidates"

    @property
    def current(self) -> str:
        return f"{self.root}/current"

    def current_model(self, spark: SparkSession) -> TermModel:
        """Load the most recently promoted model, raising an error if there is none."""
        return TermModel.load(spark, self.current)

    def read_registry(self, spark: SparkSession) -> DataFrame:
        return self.registry.read(spark, self.registry.partitions(spark)).select(
            *REGISTRY.columns
        )

    def read_metrics(self, spark: SparkSession) -> DataFrame:
        return self.metrics.read(spark, self.metrics.partitions(spark)).select(
            *METRICS.columns
        )

    def add_models(self, registry: DataFrame) -> None:
        """Insert registry rows for models that are not already registered."""
        self.registry.insert_new(registry)

    def add_metrics(self, metrics: DataFrame) -> None:
        """Upsert metrics by model ID."""
        self.metrics.upsert(metrics)

    def register(self, metrics: DataFrame) -> None:
        """Register evaluated candidates as inactive and store their metrics."""
        self.add_models(self._entries(metrics))
        self.add_metrics(metrics)

    def promote(
        self, spark: SparkSession, candidate_id: str | None = None
    ) -> PromotionDecision | None:
        """Promote a candidate (default: latest) if its macro F1 exceeds the active model's.

        The registry is updated last, so retries are safe. Before that update, a rerun reaches the
        same decision and completes the promotion; after it, a rerun is a no-op.
        """
        registry = self.read_registry(spark)
        metrics = self.read_metrics(spark)
        decision = decide_promotion(registry, metrics, candidate_id)
        if decision is None or not decision.promoted:
            return decision
        is_candidate = F.col("model_id") == decision.candidate_id
        candidate_metrics = metrics.filter(is_candidate)
        if decision.candidate_id in files.list_names(spark, self.candidates):
            TermModel.load(spark, f"{self.candidates}/{decision.candidate_id}").save(
                self.current
            )
        else:
            log.warning(
                "%s is not stored here; only its entry is promoted",
                decision.candidate_id,
            )
        write_csv(candidate_metrics, self.current, "metrics")
        unregistered = self._entries(candidate_metrics).join(
            registry, "model_id", "left_anti"
        )
        updated_registry = registry.unionByName(unregistered).withColumn(
            "is_active", is_candidate
        )
        self.registry.replace_partitions(updated_registry)
        return decision

    def _entries(self, metrics: DataFrame) -> DataFrame:
        path = F.concat(F.lit(f"{self.candidates}/"), "model_id").alias("path")
        return metrics.select(
            "model_id", path, "created_at", F.lit(False).alias("is_active")
        )

    def _table(self, name: str, columns: dict[str, str]) -> Table:
        # Only one model is added per night, so use a single partition and overwrite it in full.
        return Table(
            f"{self.root}/{name}",
            columns,
            ("model_id",),
            partition_by_hash("model_id", 1),
        )
