"""Read camera feeds and merge them into messages for the frame topic."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.payloads import to_json_object
from millrace.functions.values import finite_or_null
from millrace.sources import files
from millrace.traffic.frames import FIELDS

log = logging.getLogger(__name__)

FeedReader = Callable[[SparkSession, str], DataFrame]


def read_table_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feed: `camera_id`, `timestamp`, `video_name`, `frame_id`, binary `image`."""
    return spark.read.parquet(path)


def read_picture_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read images stored as CAMERA/VIDEO/frame-17.jpg into the same schema as `read_table_feed`."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{jpg,jpeg,png,pgm}"
    )
    path_parts = F.split("path", "/")
    return reader.load(path).select(
        F.lit(path.rstrip("/").rpartition("/")[2]).alias("camera_id"),
        F.col("modificationTime").cast("double").alias("timestamp"),
        F.element_at(path_parts, -2).alias("video_name"),
        F.regexp_extract("path", r"([0-9]+)\.\w+$", 1)
        .try_cast("int")
        .alias("frame_id"),
        F.col("content").alias("image"),
    )


def read_feeds(
    spark: SparkSession, paths: Sequence[str], reader: FeedReader = read_table_feed
) -> dict[int, DataFrame]:
    """Read feeds, keyed by their index in `paths`. Missing feeds are logged and skipped."""
    feeds = {}
    for feed_index, path in enumerate(paths):
        if files.exists(spark, path):
            feeds[feed_index] = reader(spark, path)
        else:
            log.warning("camera feed %d is absent: %s", feed_index, path)
    if not feeds:
        raise FileNotFoundError(f"none of the camera feeds exists: {', '.join(paths)}")
    return feeds


def to_messages(feeds: Mapping[int, DataFrame]) -> DataFrame:
    """Build one message per frame, with its `feed` index and image size, without a shuffle."""
    feed_dfs = [
        df.withColumn("feed", F.lit(feed_index)) for feed_index, df in feeds.items()
    ]
    merged_df = reduce(DataFrame.unionByName, feed_dfs).withColumns(
        {
            "timestamp": finite_or_null("timestamp"),
            # Strip the MIME line breaks that Spark inserts into base64 output.
            "frame_data": F.replace(F.base64("image"), F.lit("\r\n")),
            "n_bytes": F.length("image"),
        }
    )
    return merged_df.withColumn("payload", to_json_object(FIELDS)).drop(
        "image", "frame_data"
    )
