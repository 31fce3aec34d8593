"""Nightly retraining: prepare labels, train and evaluate a candidate, and promote it if better."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import has_text
from millrace.plans.lineage import materialize
from millrace.reviews import labels, model
from millrace.reviews.model import TermModel
from millrace.reviews.registry import PromotionDecision, ModelStore
from millrace.sources import files
from millrace.sources.csv_files import write_csv

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def new_candidate_id() -> str:
    """Generate a timestamp-based ID that sorts chronologically."""
    return f"cand_{datetime.now(UTC):%Y%m%d_%H%M%S}"


def _is_held_out() -> Column:
    return F.col("review_id") % HOLD_OUT_EVERY == 0


@dataclass(frozen=True)
class RetrainingPipeline:
    """Runs the retraining stages for a single candidate model.

    Each stage reads only persisted upstream output and overwrites its own. A failure stops the
    pipeline, which can be resumed from the failed stage using the same `model_id`.
    """

    home: ModelStore
    model_id: str = field(default_factory=new_candidate_id)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.model_id):
            raise ValueError(f"a model id must be a plain name, not {self.model_id!r}")

    @property
    def folder(self) -> str:
        """Output folder for the candidate's model, held-out predictions and metrics file."""
        return f"{self.home.candidates}/{self.model_id}"

    def run(
        self, labelled: DataFrame, from_stage: str = "prepare"
    ) -> PromotionDecision | None:
        spark = labelled.sparkSession
        stages = {
            "prepare": lambda: self.prepare(labelled),
            "train": lambda: self.train(spark),
            "evaluate": lambda: self.evaluate(spark),
            "promote": lambda: self.promote(spark),
        }
        stage_names = list(stages)
        for name in stage_names[stage_names.index(from_stage) :]:
            log.info("%s: %s", self.model_id, name)
            result = stages[name]()
        return result

    def prepare(self, labelled: DataFrame) -> None:
        labels.write_training_set(labelled, self.home.root)

    def train(self, spark: SparkSession) -> None:
        examples = labels.read_training_set(spark, self.home.root).filter(
            ~_is_held_out()
        )
        model.train(examples, self.model_id).save(self.folder)

    def evaluate(self, spark: SparkSession) -> None:
        """Evaluate the saved candidate on held-out reviews and register it with its metrics."""
        candidate = TermModel.load(spark, self.folder)
        examples = labels.read_training_set(spark, self.home.root)
        reviews = (
            examples.filter(_is_held_out() & has_text("review"))
            .groupBy("review_id", "review")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("aspect", "label"))).alias(
                    "labels"
                )
            )
        )
        predictions = candidate.judge(reviews, ["review_id"]).selectExpr(
            "review_id", "aspect", "labels[aspect] AS label", "sentiment AS predicted"
        )
        path = files.claim_table_path(spark, self.folder, "held_out")
        predictions.write.mode("overwrite").parquet(path)
        raw_metrics = labels.build_metrics_row(
            labels.evaluate_predictions(self.held_out(spark)), self.model_id
        )
        rounded_columns = {name: F.round(name, 3) for name in ("accuracy", "f1_macro")}
        metrics = materialize(raw_metrics.withColumns(rounded_columns))
        write_csv(metrics, self.folder, "metrics")
        self.home.register(metrics)

    def promote(self, spark: SparkSession) -> PromotionDecision | None:
        return self.home.promote(spark, self.model_id)

    def held_out(self, spark: SparkSession) -> DataFrame:
        """Read the candidate's prediction and true label for each held-out review and aspect."""
        schema = "review_id bigint, aspect string, label string, predicted string"
        return spark.read.schema(schema).parquet(f"{self.folder}/held_out")
