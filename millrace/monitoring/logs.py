"""Container logs: parsing, routing, shipping, counting and retention."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.payloads import with_pushdown_barrier, json_object
from millrace.functions.text import is_full_match
from millrace.functions.times import floor_time
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import materialize
from millrace.sources.datasets import Dataset
from millrace.sources.tables import Table, partition_by_day
from millrace.streaming.batches import append_stream

LINES = Dataset(
    "container_logs",
    {
        "line_id": "bigint",
        "collected_at": "timestamp",
        "container_name": "string",
        "line": "string",
    },
)

RETENTION_HOURS = 168
CATCH_ALL = "catch_all"

_RECORD_SCHEMA = {
    "record": {
        "time": {"repr": "string"},
        "level": {"name": "string"},
        "message": "string",
    }
}
_ZONED_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?[+-]\d\d:\d\d"


@dataclass(frozen=True)
class Route:
    """A routing rule that labels logs from containers whose name fully matches `pattern`."""

    service: str = "fraud"
    pattern: str = "fraud_app.*"
    job: str = "fraud-logs"

    def takes(self) -> Column:
        return is_full_match(container(), self.pattern)


def container() -> Column:
    """Return the container name without its stack prefix."""
    return F.substring_index("container_name", "/", -1).alias("container")


def parse(lines: DataFrame) -> DataFrame:
    """Extract `container`, `log_time`, `level` and `message`, keeping lines that are not JSON.

    The logged timestamp is used only if it has a UTC offset. Otherwise `log_time` falls back to
    `collected_at`.
    """
    parsed_df = with_pushdown_barrier(
        lines, "_json", json_object("line", _RECORD_SCHEMA, allow_nan=False)
    )
    raw_time = F.col("_json.record.time.repr")
    event_time = F.when(
        is_full_match(raw_time, _ZONED_TIMESTAMP_PATTERN),
        raw_time.try_cast("timestamp"),
    )
    return parsed_df.select(
        "line_id",
        container(),
        F.coalesce(event_time, "collected_at").alias("log_time"),
        F.col("_json.record.level.name").alias("level"),
        F.col("_json.record.message").alias("message"),
        "line",
    )


def count_by_level(lines: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Count distinct log lines and containers per `log_time` window and level."""
    window_start = floor_time("log_time", window_seconds).alias("window_start")
    level = F.coalesce("level", F.lit("unknown")).alias("level")
    deduplicated_df = (
        parse(lines).select("line_id", "container", window_start, level).distinct()
    )
    return deduplicated_df.groupBy("window_start", "level").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("container").alias("n_containers"),
    )


@dataclass(frozen=True)
class LogStore:
    """Stores parsed, labelled log lines.

    The table is partitioned by day of `log_time`, so retention only touches the oldest partitions.
    """

    folder: str

    @property
    def table(self) -> Table:
        columns = {
            "line_id": "bigint",
            "container": "string",
            "log_time": "timestamp",
            **dict.fromkeys(("level", "message", "line", "job", "service"), "string"),
        }
        layout = partition_by_day("log_time")
        return Table(
            f"{self.folder}/lines", columns, ("line_id",), layout, order=("log_time",)
        )

    def start(
        self, lines: DataFrame, route: Route, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests the log lines matching `route`."""
        checkpoint = f"{self.folder}/checkpoint"
        return append_stream(
            lines,
            partial(_parse_and_label, route=route),
            self.table,
            checkpoint,
            trigger_interval,
        )

    def add(self, lines: DataFrame, route: Route) -> None:
        """Ingest the log lines matching `route` as a single batch."""
        self.table.create(lines.sparkSession)
        self.table.insert_new(_parse_and_label(lines, route))

    def expire(
        self, spark: SparkSession, now: datetime, retention: timedelta
    ) -> DataFrame:
        """Delete lines older than `now - retention` and return deleted and kept counts per day."""
        before_df = materialize(self._lines_per_day(spark, "n_before"))
        self.table.delete_where(spark, self.table.layout.before(now - retention))
        counts_df = before_df.join(
            self._lines_per_day(spark, "n_kept"), "log_date", "left"
        ).fillna(0)
        return counts_df.selectExpr(
            "log_date", "n_before - n_kept AS n_deleted", "n_kept"
        )

    def _lines_per_day(self, spark: SparkSession, count_col: str) -> DataFrame:
        grouped_by_day = self.table.read(spark).groupBy(F.col("day").alias("log_date"))
        return grouped_by_day.agg(F.count("*").alias(count_col))


def _parse_and_label(lines: DataFrame, route: Route) -> DataFrame:
    # Deduplicate before parsing, since the parsed columns would double the shuffle size.
    parsed_df = parse(lines.filter(route.takes()).distinct())
    return parsed_df.withColumns(
        {"job": F.lit(route.job), "service": F.lit(route.service)}
    )


@dataclass(frozen=True)
class LogRouter:
    """Routes each log line to either the service table or the catch-all table, never both."""

    folder: str
    route: Route = Route()

    def table(self, name: str) -> Table:
        return Table(
            f"{self.folder}/{name}",
            LINES.columns,
            ("line_id",),
            partition_by_day("collected_at"),
        )

    def add(self, lines: DataFrame) -> None:
        spark = lines.sparkSession
        service_table = self.table(self.route.service)
        catch_all_table = self.table(CATCH_ALL)
        service_table.create(spark)
        catch_all_table.create(spark)
        # The two filters are disjoint, so each line is still shuffled only once.
        matches_route = self.route.takes()
        extent = service_table.extent(lines)
        run_concurrently(
            spark,
            lambda: service_table.insert_new(
                lines.filter(matches_route).distinct(), extent
            ),
            lambda: catch_all_table.insert_new(
                lines.filter(~matches_route).distinct(), extent
            ),
        )

    def volumes(self, spark: SparkSession) -> DataFrame:
        """Count lines and bytes per container and route in the destination tables."""
        service_df, catch_all_df = (
            self.table(name).read(spark).withColumn("route", F.lit(name))
            for name in (self.route.service, CATCH_ALL)
        )
        return (
            service_df.union(catch_all_df)
            .groupBy(container(), "route")
            .agg(
                F.count("*").alias("n_lines"),
                F.sum(F.octet_length("line")).alias("n_bytes"),
            )
        )
