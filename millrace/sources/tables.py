"""Partitioned Parquet tables whose writes can safely be interrupted and retried.

Every table derives its partition value from a data column. Duplicate rows therefore always land
in the same partition, and a write only has to scan the partitions that its input touches,
regardless of table size. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import EPOCH, floor_micros, utc_date, year_month
from millrace.operators.matching import MAX_BROADCAST_KEYS, filter_by_keys
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import cached
from millrace.session import WRITE_SETTINGS, apply_default_settings
from millrace.sources import file_times, files
from millrace.sources.datasets import to_ddl
from millrace.sources.file_times import ALL_TIME, TimeRange

# Loads touching at most this many partitions are written without a shuffle. Wider loads are
# rebalanced first; otherwise every task would write a small file to every partition.
FEW_PARTITIONS = 4

# Maximum number of time ranges in a scan filter. Beyond this, the closest ranges are merged.
MAX_TIME_RANGES = 32

# At or above this size, existing rows are filtered by a small load's keys to avoid shuffling them.
SEARCH_FROM_BYTES = 256 * 1024 * 1024

# Loads with at least this many rows are first checked for duplicates with a key-only join.
KEYS_FIRST_FROM_ROWS = 50_000

# Size limit for broadcasting the new or duplicate keys of such a load.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENTRY = 32

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Staging folder prefix and markers for partition overwrites. Staged rows are visible to readers
# once `_PLAN` is written, until it is deleted or the `_DONE` marker is added.
_REPLACEMENT = "_replacement-"
_PLAN = "plan.json"
_DONE = "done"


@dataclass(frozen=True)
class PartitionSpec:
    """Defines how the partition `column` of type `kind` is derived from the data column `source`.

    If `source` is a timestamp, `spelling` is the `strftime` format of the partition value.
    """

    column: str
    kind: str
    source: str
    derive: Callable[[Column | str], Column]
    spelling: str | None = None

    def before(self, time: datetime) -> Column:
        """Return a predicate for rows earlier than `time` that allows partition pruning."""
        cutoff = F.lit(time)
        return (F.col(self.column) <= self.derive(cutoff)) & (
            F.col(self.source) < cutoff
        )


def partition_by_day(time: str) -> PartitionSpec:
    return PartitionSpec("day", "date", time, utc_date, "%Y-%m-%d")


def partition_by_month(time: str) -> PartitionSpec:
    return PartitionSpec("yyyymm", "int", time, year_month, "%Y%m")


def partition_by_hash(key: str, n_buckets: int) -> PartitionSpec:
    return PartitionSpec(
        "bucket", "int", key, lambda name: F.pmod(F.hash(name), F.lit(n_buckets))
    )


@dataclass(frozen=True)
class LoadExtent:
    """A load's row count and partitions, with the min and max timestamp of each hour it touches."""

    partitions: Mapping[str, Sequence[TimeRange]]
    n_rows: int

    @property
    def first_time(self) -> datetime:
        """The earliest timestamp. Requires a non-empty load for a time-partitioned table."""
        return EPOCH + timedelta(microseconds=self.ranges()[0][0])

    def ranges(self) -> list[TimeRange]:
        """Merge the time ranges into at most `MAX_TIME_RANGES`, splitting at the widest gaps."""
        spans = sorted(chain.from_iterable(self.partitions.values()))
        by_gap = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )
        splits = (
            [0, *sorted(by_gap[: MAX_TIME_RANGES - 1]), len(spans)] if spans else []
        )
        return [
            (spans[start][0], spans[end - 1][1])
            for start, end in zip(splits, splits[1:])
        ]


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table with an explicit schema, a key and a per-file sort order."""

    path: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    layout: PartitionSpec
    order: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return to_ddl({**self.columns, self.layout.column: self.layout.kind})

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist. Existing data is preserved."""
        files.claim_folder(spark, self.path)

    def partitions(
        self, spark: SparkSession, since: datetime | None = None
    ) -> list[str]:
        """List partition values as formatted in folder names, optionally from `since` onward."""
        existing, replacement = self._listing(spark)
        values = sorted({*existing, *self._plan(spark, replacement)})
        if since is None:
            return values
        min_value = since.astimezone(UTC).strftime(self.layout.spelling)
        return [
            value
            for value in values
            if (len(value), value) >= (len(min_value), min_value)
        ]

    def read(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        existing, replacement = self._listing(spark)
        if partitions is None and replacement is None:
            return spark.read.schema(self.schema).parquet(self.path)
        replaced = self._plan(spark, replacement)
        selected = {*existing, *replaced} if partitions is None else set(partitions)
        df = self._scan(
            spark, map(self._folder, selected.intersection(existing) - replaced.keys())
        )
        if selected.isdisjoint(replaced):
            return df
        predicate = (
            F.col(self.layout.column)
            .cast("string")
            .isin(*selected.intersection(replaced))
        )
        return df.union(self._replacing_rows(spark, replacement).filter(predicate))

    def read_since(self, spark: SparkSession, since: datetime | None) -> DataFrame:
        """Read a time-partitioned table from `since` onward, without listing older files."""
        if since is None:
            return self.read(spark)
        recent_df = self.read(spark, self.partitions(spark, since))
        return recent_df.filter(F.col(self.layout.source) >= F.lit(since))

    def locate(self, spark: SparkSession, condition: Column) -> LoadExtent:
        """Return the extent of the rows matching `condition`, reading only the required columns."""
        return self.extent(self.read(spark).filter(condition))

    def extent(self, df: DataFrame) -> LoadExtent:
        """Compute the extent of `df` in this table, with one entry per partition or hour."""
        micros = F.unix_micros(
            self.layout.source if self.layout.spelling else F.lit(None)
        )
        hourly = df.groupBy(
            self._partition().cast("string"), floor_micros(micros, 3600)
        )
        partitions, n_rows = {}, 0
        for value, _, lo, hi, n in hourly.agg(
            F.min(micros), F.max(micros), F.count("*")
        ).collect():
            partitions.setdefault(value, []).extend([] if lo is None else [(lo, hi)])
            n_rows += n
        return LoadExtent(partitions, n_rows)

    def read_extent(self, spark: SparkSession, extent: LoadExtent) -> DataFrame:
        """Read the rows in `extent`, possibly with a few extras, skipping non-overlapping files."""
        return self._nearby(spark, extent)[0]

    def file_sizes(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> dict:
        """Return a list of data file sizes, in bytes, for each partition."""
        existing = self._listing(spark)[0]
        selected = (
            existing if partitions is None else set(partitions).intersection(existing)
        )
        return {
            value: [*files.list_file_sizes(spark, self._folder(value)).values()]
            for value in selected
        }

    def append(self, df: DataFrame, extent: LoadExtent | None = None) -> None:
        """Append rows without checking for existing keys."""
        spark = df.sparkSession
        partitioned_df = self._laid_out(df, extent)
        if not self.settle(spark) or not self.layout.spelling:
            self._write(partitioned_df, "append")
            return
        staging_path = files.make_working_folder(spark, f"{self.path}/_incoming-")
        try:
            self._write(partitioned_df, "append", staging_path)
            for value in self._values(files.list_names(spark, staging_path)):
                spans = extent.partitions[value] if extent else [ALL_TIME]
                file_times.commit_files(
                    spark, self._folder(value, staging_path), self._folder(value), spans
                )
        finally:
            files.remove_working_folder(spark, staging_path)

    def insert_new(self, df: DataFrame, extent: LoadExtent | None = None) -> None:
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged.

        `df` must already be deduplicated. The insert is idempotent, so it handles redelivered
        input and completes interrupted loads. If available, pass an `extent` covering `df` to
        avoid an extra pass over the data.
        """
        if extent is not None and not extent.n_rows:
            return
        if not self.settle(df.sparkSession):
            self.append(df, extent)
            return
        extent = extent or self.extent(df)
        existing_keys_df = self._stored_keys(df, extent)
        if extent.n_rows < KEYS_FIRST_FROM_ROWS:
            self.append(df.join(existing_keys_df, list(self.key), "left_anti"), extent)
        else:
            self._insert_by_keys(df, existing_keys_df, extent)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        self.rewrite(df, [])

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        spark = df.sparkSession
        if not self.settle(spark):
            self.append(df)
            return
        existing_df = self.read(spark, self.extent(df).partitions)
        unchanged_df = existing_df.join(df, list(self.key), "left_anti")
        self.replace_partitions(self._conform(unchanged_df).union(self._conform(df)))

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        n_files: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `partitions`.

        Spark deletes a partition before moving the new files in, so the new rows are fully staged
        first and then committed by writing a plan file. If the job fails after that, readers use
        the staged rows and the next write completes the overwrite.
        """
        spark = apply_default_settings(df.sparkSession, WRITE_SETTINGS)
        self.create(spark)
        replacement = files.make_working_folder(spark, f"{self.path}/{_REPLACEMENT}")
        try:
            staged_df = self._conform(df)
            column = self.layout.column
            partition_writer = staged_df.withColumn(
                column, self._partition()
            ).write.partitionBy(column)
            writer = partition_writer if n_files else staged_df.write
            writer.parquet(f"{replacement}/rows", compression="zstd")
        except Exception:
            files.remove_working_folder(spark, replacement)
            raise
        staged_partitions = self.extent(
            self._replacing_rows(spark, replacement)
        ).partitions
        plan = dict.fromkeys(set(partitions).intersection(self.settle(spark)), 0)
        plan |= {value: (n_files or {}).get(value) for value in staged_partitions}
        files.write_json_atomic(spark, f"{replacement}/{_PLAN}", plan)
        self.settle(spark)

    def delete_where(self, spark: SparkSession, condition: Column) -> int:
        """Delete the rows matching `condition`, rewriting only the affected partitions."""
        self.settle(spark)
        delete_extent = self.locate(spark, condition)
        if delete_extent.n_rows:
            retained_df = self.read(spark, delete_extent.partitions).filter(
                ~condition.eqNullSafe(True)
            )
            self.rewrite(retained_df, delete_extent.partitions)
        return delete_extent.n_rows

    def compact(
        self,
        spark: SparkSession,
        partitions: Iterable[str] | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact files until each partition has at most one below a quarter of `target_bytes`.

        Partitions that already meet this condition are not rewritten.
        """
        self.settle(spark)
        while n_files := {
            value: max(min(sum(sizes) // target_bytes, len(sizes) - 1), 1)
            for value, sizes in self.file_sizes(spark, partitions).items()
            if sum(4 * size < target_bytes for size in sizes) > 1
        }:
            self.rewrite(self.read(spark, n_files), n_files, n_files)
            partitions = n_files

    def settle(self, spark: SparkSession) -> list[str]:
        """Create the table if needed, complete any pending overwrite and return the partitions."""
        self.create(spark)
        existing, replacement = self._listing(spark)
        if replacement is None:
            return existing
        plan = self._plan(spark, replacement)
        staging_path = f"{replacement}/rows"
        if staged := self._values(files.list_names(spark, staging_path)):
            merges = (
                partial(self._merge, spark, self._folder(v, staging_path), plan[v])
                for v in staged
            )
            for merge_batch in batched(merges, spark.sparkContext.defaultParallelism):
                run_concurrently(spark, *merge_batch)
        elif any(n != 0 for n in plan.values()):
            staged_df = self._replacing_rows(spark, replacement)
            self._write(staged_df.hint("rebalance", self.layout.column), "overwrite")
        for value in (value for value, n in plan.items() if n == 0):
            self._no_rows(spark).write.mode("overwrite").parquet(self._folder(value))
        if not files.remove_working_folder(spark, replacement, first=_PLAN):
            files.make_folder(spark, f"{replacement}/{_DONE}")
        return sorted({*existing, *plan})

    def _merge(self, spark: SparkSession, folder: str, n_files: int | None) -> None:
        """Overwrite one partition from `folder`, coalescing to `n_files` without a shuffle."""
        df = spark.read.schema(to_ddl(self.columns)).parquet(folder)
        coalesced_df = df.coalesce(n_files) if n_files else df
        self._write(
            coalesced_df.withColumn(self.layout.column, self._partition()), "overwrite"
        )

    def _insert_by_keys(
        self, df: DataFrame, existing_keys_df: DataFrame, extent: LoadExtent
    ) -> None:
        """Insert rows whose key is not in `existing_keys_df`, shuffling only keys where possible.

        Most loads are almost all new rows or almost all duplicates, so the smaller key set is
        broadcast to filter `df`. Full rows are shuffled only if both key sets are large.
        """
        key = F.struct(*self.key)
        flagged_df = (
            df.select(*self.key)
            .join(
                existing_keys_df.withColumn("_stored", F.lit(True)),
                list(self.key),
                "left",
            )
            .select(key.alias("_key"), F.col("_stored").isNull().alias("_new"))
        )
        with cached(flagged_df) as keys_df:
            entry_bytes = (
                F.octet_length(F.col("_key").cast("string")) + _BYTES_PER_ENTRY
            )
            sizes = dict(keys_df.groupBy("_new").agg(F.sum(entry_bytes)).collect())
            if True not in sizes:
                return
            if False in sizes:
                use_new_keys = min(sizes, key=sizes.get)
                join_keys_df = keys_df.filter(F.col("_new") == use_new_keys).select(
                    "_key"
                )
                if sizes[use_new_keys] <= MAX_BROADCAST_BYTES:
                    join_keys_df = F.broadcast(join_keys_df)
                df = df.join(
                    join_keys_df,
                    key == F.col("_key"),
                    "semi" if use_new_keys else "anti",
                )
            self.append(df, extent)

    def _listing(self, spark: SparkSession) -> tuple[list[str], str | None]:
        """Return the partitions on disk and the staging folder of a pending overwrite, if any."""
        names = files.list_names(spark, self.path)
        for folder in (
            f"{self.path}/{name}" for name in names if name.startswith(_REPLACEMENT)
        ):
            if {_PLAN, _DONE}.intersection(files.list_names(spark, folder)) == {_PLAN}:
                return self._values(names), folder
        return self._values(names), None

    def _plan(
        self, spark: SparkSession, replacement: str | None
    ) -> dict[str, int | None]:
        """Read the overwrite plan, which maps each partition to its target file count, if set."""
        return files.read_json(spark, f"{replacement}/{_PLAN}") if replacement else {}

    def _replacing_rows(self, spark: SparkSession, replacement: str) -> DataFrame:
        df = spark.read.schema(to_ddl(self.columns)).parquet(f"{replacement}/rows")
        return df.withColumn(self.layout.column, self._partition())

    def _nearby(self, spark: SparkSession, extent: LoadExtent) -> tuple[DataFrame, int]:
        """Return the rows in the extent's time ranges and the size in bytes of the files read."""
        range_filters = [
            f"`{self.layout.source}` BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for start, end in extent.ranges()
        ]
        predicate = " OR ".join(range_filters) or "true"
        existing, replacement = self._listing(spark)
        if replacement:
            return (
                self.read(spark, extent.partitions).filter(predicate),
                SEARCH_FROM_BYTES,
            )
        sizes = {}
        for value in extent.partitions.keys() & existing:
            sizes |= file_times.find_overlapping_files(
                spark, self._folder(value), extent.partitions[value]
            )
        return self._scan(spark, sizes).filter(predicate), sum(sizes.values())

    def _stored_keys(self, df: DataFrame, extent: LoadExtent) -> DataFrame:
        existing_df, scan_bytes = self._nearby(df.sparkSession, extent)
        keys_df = existing_df.select(*self.key)
        should_prefilter = (
            scan_bytes >= SEARCH_FROM_BYTES and extent.n_rows <= MAX_BROADCAST_KEYS
        )
        return (
            filter_by_keys(keys_df, df, self.key, extent.n_rows)
            if should_prefilter
            else keys_df
        )

    def _scan(self, spark: SparkSession, paths: Iterable[str]) -> DataFrame:
        if not (paths := sorted(paths)):
            return self._no_rows(spark).withColumn(
                self.layout.column, self._partition()
            )
        return (
            spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        )

    def _partition(self) -> Column:
        return self.layout.derive(self.layout.source)

    def _values(self, names: Iterable[str]) -> list[str]:
        prefix = f"{self.layout.column}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _folder(self, partition: str, root: str | None = None) -> str:
        return f"{root or self.path}/{self.layout.column}={partition}"

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        # The optimizer treats `limit(0)` as an empty relation and eliminates joins against it.
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def _laid_out(self, df: DataFrame, extent: LoadExtent | None) -> DataFrame:
        partitioned_df = self._conform(df).withColumn(
            self.layout.column, self._partition()
        )
        if extent is not None and len(extent.partitions) <= FEW_PARTITIONS:
            return partitioned_df
        # Unlike `repartition`, the rebalance hint splits skewed partitions.
        return partitioned_df.hint("rebalance", self.layout.column)

    def _write(
        self, partitioned_df: DataFrame, mode: str, path: str | None = None
    ) -> None:
        apply_default_settings(partitioned_df.sparkSession, WRITE_SETTINGS)
        (
            partitioned_df.sortWithinPartitions(self.layout.column, *self.order)
            .write.partitionBy(self.layout.column)
            .options(
                partitionOverwriteMode="dynamic", **files.isolated_append_options()
            )
            .mode(mode)
            .parquet(path or self.path)
        )
