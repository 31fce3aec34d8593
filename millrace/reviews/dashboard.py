"""Review dashboard queries. The input has one result row per review and aspect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import safe_divide
from millrace.reviews.schema import SENTIMENTS


def sentiment_totals(results: DataFrame) -> DataFrame:
    """Return the count and share of each sentiment, including those with no results."""
    counts_sql = ", ".join(
        f"'{name}', count_if(sentiment = '{name}')" for name in SENTIMENTS
    )
    totals_df = results.selectExpr(
        f"map({counts_sql}) AS counts", "count(*) AS n_total"
    )
    per_sentiment_df = totals_df.select(
        F.explode("counts").alias("sentiment", "n_results"), "n_total"
    )
    return per_sentiment_df.withColumn("share", safe_divide("n_results", "n_total"))


def sentiment_by_aspect(results: DataFrame) -> DataFrame:
    """Count results by aspect and sentiment."""
    return results.groupBy("aspect", "sentiment").agg(F.count("*").alias("n_results"))
