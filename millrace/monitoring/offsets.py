"""Audit topic offsets for redelivered and lost messages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages, redeliveries, lost offsets and offset gaps per topic and shard.

    A shard is too large to sort in one task, so offsets are aggregated into 64-bit bitmap words,
    mostly before the shuffle. A run of consecutive offsets starts at a set bit whose preceding
    bit is unset. Each word's highest bit is carried into the next word so runs can span words.
    """
    offsets_df = reduce(
        DataFrame.union,
        (
            messages_df.select(
                F.lit(topic).alias("topic"), "shard", "log_offset", "received_at"
            )
            for topic, messages_df in topics.items()
        ),
    )
    own_word_flags_sql = "IF(log_offset & 63 = 63, array(true, false), array(true))"
    bitmaps_df = (
        offsets_df.withColumn("own", F.explode(F.expr(own_word_flags_sql)))
        .groupBy(
            "topic", "shard", F.expr("shiftright(log_offset, 6) + int(NOT own) AS word")
        )
        .agg(
            F.expr("bit_or(IF(own, shiftleft(1L, int(log_offset & 63)), 0L)) AS seen"),
            F.expr("bit_or(bigint(NOT own)) AS carried"),
            F.count_if("own").alias("n_rows"),
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            F.max("received_at").alias("newest"),
        )
    )
    return bitmaps_df.groupBy("topic", "shard").agg(
        F.expr("sum(bit_count(seen)) AS n_messages"),
        F.expr("sum(n_rows) - sum(bit_count(seen)) AS n_redelivered"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.expr("max(last) - min(first) + 1 - sum(bit_count(seen)) AS n_lost"),
        F.expr("sum(bit_count(seen & ~(shiftleft(seen, 1) | carried))) - 1 AS n_gaps"),
        F.max("newest").alias("last_received_at"),
    )
