"""Review jobs and reports that run against the tables in a data directory.

Jobs that persist tables write them to a scratch folder and read their results back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import latest
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import materialize, make_scratch_folder
from millrace.reviews import dashboard, labels, model, registry
from millrace.reviews.model import TermModel
from millrace.reviews.registry import ModelStore
from millrace.reviews.retraining import RetrainingPipeline, new_candidate_id
from millrace.reviews.schema import LABELLED, MESSAGES, METRICS, REGISTRY
from millrace.sources.csv_files import write_csv
from millrace.sources.topics import MESSAGE_KEY


def _create_model_store_with_history(spark: SparkSession, data_dir: str) -> ModelStore:
    store = ModelStore(make_scratch_folder(spark, "review-models"))
    run_concurrently(
        spark,
        lambda: store.add_models(REGISTRY.read(spark, data_dir)),
        lambda: store.add_metrics(METRICS.read(spark, data_dir)),
    )
    return store


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set in long format and read it back."""
    folder = make_scratch_folder(spark, "review-labels")
    labels.write_training_set(LABELLED.read(spark, data_dir), folder)
    return labels.read_training_set(spark, folder)


def retrain_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nightly retraining and return held-out predictions, metrics and the promotion result."""
    pipeline = RetrainingPipeline(_create_model_store_with_history(spark, data_dir))
    decision = pipeline.run(LABELLED.read(spark, data_dir))
    candidate_metrics = pipeline.home.read_metrics(spark).filter(
        F.col("model_id") == pipeline.model_id
    )
    accuracy = candidate_metrics.agg(F.max("accuracy")).first()[0]
    return pipeline.held_out(spark).withColumns(
        {
            "accuracy": F.lit(accuracy).cast("double"),
            "f1_macro": F.lit(decision and decision.new_f1).cast("double"),
            "old_f1": F.lit(decision and decision.old_f1).cast("double"),
            "promoted": F.lit(decision and decision.promoted).cast("boolean"),
        }
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run promotion for the latest candidate on a copy of the registry and return the decision."""
    return registry.decision_to_dataframe(
        spark, _create_model_store_with_history(spark, data_dir).promote(spark)
    )


def model_registry_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered models with their metrics, ranked newest first."""
    return registry.build_overview(
        REGISTRY.read(spark, data_dir), METRICS.read(spark, data_dir)
    )


def model_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model by querying the `active_model` view."""
    return spark.table(registry.create_active_view(spark, REGISTRY.path_in(data_dir)))
