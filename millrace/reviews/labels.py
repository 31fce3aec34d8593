"""Build the long-format training set from manual labels and evaluate classifiers against it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import has_text
from millrace.reviews.keywords import KeywordClassifier
from millrace.reviews.schema import ASPECTS, SENTIMENTS
from millrace.sources.csv_files import read_csv, write_csv

TRAINING_SET = "training_set"
OVERALL = "ALL"

_TRAINING_COLUMNS = "review_id bigint, aspect string, review string, label string"


def _build_label_expressions(labelled_df: DataFrame) -> list[str]:
    """Build SQL for each aspect's label: 1 and 2 are positive, -1 negative, anything else neutral."""
    available_cols = {name.lower() for name in labelled_df.columns}

    def build_sentiment_sql(aspect: str) -> str:
        raw_label = (
            f"try_cast(`{aspect}` AS double)"
            if aspect.lower() in available_cols
            else "double(NULL)"
        )
        return f"CASE WHEN {raw_label} IN (1, 2) THEN 'positive' WHEN {raw_label} = -1 THEN 'negative' END"

    return [
        f"nvl({build_sentiment_sql(aspect)}, 'neutral') AS `{aspect}`"
        for aspect in ASPECTS
    ]


def _unpivot_aspects(wide_df: DataFrame, *id_cols: str) -> DataFrame:
    return wide_df.unpivot(list(id_cols), list(ASPECTS), "aspect", "label")


def unpivot_labels(labelled_df: DataFrame) -> DataFrame:
    """Return one `label` per review and aspect. Aspects with no column default to neutral."""
    wide_df = labelled_df.filter("review != ''").selectExpr(
        "review_id", "review", *_build_label_expressions(labelled_df)
    )
    long_df = _unpivot_aspects(wide_df.distinct(), "review_id", "review")
    return long_df.select("review_id", "aspect", "review", "label")


def write_training_set(labelled_df: DataFrame, folder: str) -> None:
    """Write long-format labels to `folder` as CSV with a header, overwriting the previous set."""
    write_csv(unpivot_labels(labelled_df), folder, TRAINING_SET)


def read_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, f"{folder}/{TRAINING_SET}", _TRAINING_COLUMNS)


def predict_with_keywords(
    labelled_df: DataFrame, classifier: KeywordClassifier
) -> DataFrame:
    """Return `label` and `predicted` per review and aspect, dropping the text before the shuffle."""
    predictions_df = classifier.verdicts(labelled_df.filter(has_text("review")))
    wide_df = predictions_df.selectExpr(
        "review_id", "sentiment AS predicted", *_build_label_expressions(labelled_df)
    )
    return _unpivot_aspects(wide_df.distinct(), "review_id", "predicted")


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy and macro F1 per aspect and overall ('ALL'). An undefined F1 counts as 0."""
    confusion_df = predictions_df.groupBy("aspect", "label", "predicted").count()
    with_overall_df = confusion_df.withColumn(
        "aspect", F.explode(F.array("aspect", F.lit(OVERALL)))
    )

    def build_f1_sql(sentiment: str) -> str:
        actual = f"int(label = '{sentiment}')"
        predicted = f"int(predicted = '{sentiment}')"
        true_positive = f"{actual} * {predicted}"
        actual_plus_predicted = f"({actual} + {predicted})"
        return f"nvl(try_divide(2 * sum(count * {true_positive}), sum(count * {actual_plus_predicted})), 0D)"

    return with_overall_df.groupBy("aspect").agg(
        F.sum("count").alias("n"),
        F.expr("sum(IF(label = predicted, count, 0)) / sum(count) AS accuracy"),
        F.expr(
            f"({' + '.join(map(build_f1_sql, SENTIMENTS))}) / {len(SENTIMENTS)} AS f1_macro"
        ),
    )


def build_metrics_row(aspect_metrics_df: DataFrame, model_id: str) -> DataFrame:
    """Return the overall scores as a row for the metrics table."""
    return aspect_metrics_df.filter(F.col("aspect") == OVERALL).select(
        F.lit(model_id).alias("model_id"),
        "accuracy",
        "f1_macro",
        F.lit(datetime.now(UTC)).alias("created_at"),
    )
