"""CLI commands for `millrace reviews`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.ranking import top
from millrace.reviews import dashboard, labels, messages, registry
from millrace.reviews.keywords import KeywordClassifier
from millrace.reviews.live import SentimentJob, SentimentTrend
from millrace.reviews.registry import ModelStore
from millrace.reviews.retraining import RetrainingPipeline, new_candidate_id
from millrace.reviews.schema import LABELLED, METRICS, REGISTRY
from millrace.sources.databases import Database, SinkName, open_sink
from millrace.sources.topics import open_topic

Stage = Literal["prepare", "train", "evaluate", "promote"]


def _read_labelled_reviews(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return messages.read_review_file(spark, path)
    return LABELLED.read_path(spark, path)


def publish(
    spark: SparkSession, reviews: str, topic: str, per_second: float | None = None
) -> None:
    """Publish the Review column of a CSV file with a header row to a topic as JSON messages."""
    messages.publish(
        messages.read_review_file(spark, reviews), open_topic(topic), per_second
    )


def judge(
    spark: SparkSession,
    topic: str,
    folder: str,
    models: str | None = None,
    keywords_id: str = KeywordClassifier.model_id,
    sink: SinkName | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Classify the topic's reviews and store one result per review and aspect.

    With --models, use that folder's current model; otherwise use the keyword classifier. With
    --sink database, also write each batch to the database configured by spark.millrace.jdbc.*.
    With --every, such as '10 seconds', the job keeps running; otherwise it stops once caught up.
    """
    classifier = KeywordClassifier(keywords_id)
    if models:
        classifier = ModelStore(models).current_model(spark)
    job = SentimentJob(folder, open_sink(spark, sink))
    return job.start(open_topic(topic).stream(spark), classifier, every)


def trend(
    spark: SparkSession, topic: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain result counts per minute and sentiment."""
    return SentimentTrend(folder).start(
        open_topic(topic).stream(spark), KeywordClassifier(), every
    )


def show_trend(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> DataFrame:
    """Show the current counts from the trend job's folder."""
    return SentimentTrend(folder).trend.current(spark, since)


def export(spark: SparkSession, folder: str, since: datetime | None = None) -> None:
    """Copy the stored results to the database configured by spark.millrace.jdbc.*."""
    results = SentimentJob(folder).results
    Database.from_settings(spark).copy(
        SentimentJob.NAME, results, results.read_since(spark, since)
    )


def compact(
    spark: SparkSession, folder: str, days: Sequence[str] | None = None
) -> None:
    """Compact small files in all partitions, or only --days (e.g. 2025-09-30). Stop the job first."""
    SentimentJob(folder).results.compact(spark, days)


def prepare(spark: SparkSession, labelled: str, folder: str) -> None:
    """Unpivot the wide-format label file (.csv or Parquet) into the long-format training set."""
    labels.write_training_set(_read_labelled_reviews(spark, labelled), folder)


def retrain(
    spark: SparkSession,
    labelled: str,
    models: str,
    model_id: str | None = None,
    from_stage: Stage = "prepare",
) -> DataFrame:
    """Prepare the labels, train a candidate, evaluate it and promote it if it is better.

    To resume a failed pipeline run, pass its --model-id and --from-stage.
    """
    pipeline = RetrainingPipeline(ModelStore(models), model_id or new_candidate_id())
    return registry.decision_to_dataframe(
        spark, pipeline.run(_read_labelled_reviews(spark, labelled), from_stage)
    )


def promote(
    spark: SparkSession,
    models: str,
    registry_table: str | None = None,
    metrics_table: str | None = None,
    metric_files: str | None = None,
) -> DataFrame:
    """Promote the newest evaluated candidate if it is strictly better than the current model.

    Any given registry, metrics table or folder of per-candidate CSV files is first copied into
    --models. The sources are never modified.
    """
    store = ModelStore(models)
    if registry_table:
        store.add_models(REGISTRY.read_path(spark, registry_table))
    if metrics_table:
        store.add_metrics(METRICS.read_path(spark, metrics_table))
    if metric_files:
        store.add_metrics(registry.read_metric_files(spark, metric_files))
    return registry.decision_to_dataframe(spark, store.promote(spark))


def list_models(spark: SparkSession, models: str) -> DataFrame:
    """List all registered models with their metrics, newest first."""
    store = ModelStore(models)
    return registry.build_overview(
        store.read_registry(spark), store.read_metrics(spark)
    ).orderBy("rank")


def show(
    spark: SparkSession,
    folder: str,
    panel: Literal["totals", "aspects", "results"],
    since: datetime | None = None,
) -> DataFrame:
    """Show a dashboard panel computed from the stored results."""
    results_df = SentimentJob(folder).results.read_since(spark, since)
    if panel == "results":
        order_by = [
            F.desc("received_at"),
            F.desc("shard"),
            F.desc("log_offset"),
            "aspect",
        ]
        return top(results_df.drop("day"), 30, order_by)
    panels = {
        "totals": dashboard.sentiment_totals,
        "aspects": dashboard.sentiment_by_aspect,
    }
    return panels[panel](results_df)
