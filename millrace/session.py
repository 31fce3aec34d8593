"""Spark session configuration. These settings affect performance only, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These only affect performance, so they are applied to any session that has not already set them.
TUNING_SETTINGS = {
    # The JVM is slow to JIT-compile methods near 8000 bytes and never compiles larger ones. The
    # generated scoring code is about that size, so this limit makes Spark use smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "6000",
    # Let AQE coalesce cached partitions so that small batches are not written as many tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Also the minimum input split size. At the 4 MB default, compressed JSON takes seconds to parse.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}

# The default INT96 has no min/max statistics, so timestamp filters could not skip row groups.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can exceed the default of 100 cached classes, forcing them all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with `settings` overriding the library defaults."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=options)
    return apply_default_settings(
        SparkSession.getActiveSession() or builder.getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply any `settings` that are not already set and return the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
