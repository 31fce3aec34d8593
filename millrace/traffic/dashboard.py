"""Traffic dashboard panels, computed from a counts table with one row per frame.

`vehicle_type` is a comma-separated list of a frame's classes in pixel order. Charts group by the
full string, so 'car,bus' and 'bus,car' are distinct; `class_totals` splits it into classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kpis(counts: DataFrame) -> DataFrame:
    """Return frame, vehicle, active camera and type list counts, plus the last update time."""
    grouped_df = counts.groupBy("camera_id", "vehicle_type").agg(
        F.count("*").alias("frames"),
        F.sum("n_vehicles").alias("vehicles"),
        F.max("received_at").alias("last"),
    )
    return grouped_df.selectExpr(
        "nvl(sum(frames), 0) AS n_frames",
        "nvl(sum(vehicles), 0) AS total_vehicles",
        "count(DISTINCT camera_id) AS n_cameras",
        "count(DISTINCT vehicle_type) AS n_type_lists",
        "max(last) AS last_received_at",
    )


def by_camera_and_type(counts: DataFrame) -> DataFrame:
    """Count frames and vehicles per camera and type list."""
    return counts.groupBy("camera_id", "vehicle_type").agg(
        F.count("*").alias("n_frames"), F.sum("n_vehicles").alias("n_vehicles")
    )


def time_trend(counts: DataFrame) -> DataFrame:
    """Count vehicles per second of footage and type list, across all cameras."""
    return counts.groupBy("frame_time", "vehicle_type").agg(
        F.sum("n_vehicles").alias("n_vehicles")
    )


def class_totals(counts: DataFrame) -> DataFrame:
    """Count vehicles and frames per camera and class, with its share of the camera's vehicles."""
    type_counts_df = counts.groupBy("camera_id", "vehicle_type").count()
    exploded_df = type_counts_df.withColumn(
        "names", F.split("vehicle_type", ",")
    ).withColumn(
        "vehicle_class", F.explode(F.array_remove(F.array_distinct("names"), ""))
    )
    n_per_frame = F.size("names") - F.size(
        F.array_remove("names", F.col("vehicle_class"))
    )
    totals_df = exploded_df.groupBy("camera_id", "vehicle_class").agg(
        F.sum(F.col("count") * n_per_frame).alias("n_vehicles"),
        F.sum("count").alias("n_frames"),
    )
    camera_total = F.sum("n_vehicles").over(Window.partitionBy("camera_id"))
    return totals_df.withColumn("share", F.col("n_vehicles") / camera_total)


def feed_health(counts: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Return total, invalid and late frame counts, max delay and last frame time per camera."""
    delay = F.unix_seconds("received_at") - F.unix_seconds("frame_time")
    return counts.groupBy("camera_id").agg(
        F.count("*").alias("n_frames"),
        F.count_if(~F.col("image_ok")).alias("n_bad_images"),
        F.count_if(delay > late_seconds).alias("n_late"),
        F.max(delay).alias("max_delay_s"),
        F.max("frame_time").alias("last_frame_time"),
    )
