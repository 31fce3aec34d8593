"""Per-partition index of file time ranges, used for data skipping.

A stream adds files to a partition every few seconds. Each load after the first writes an index
entry to the partition's `_times` folder, under the hours it covers. Later loads list the entries
for their own hours and open only the overlapping files. Spark's readers ignore the index, and a
partition without one is scanned in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.functions.times import MICROS_PER_SECOND
from millrace.sources import files

# Inclusive start and end timestamps, in epoch microseconds.
TimeRange = tuple[int, int]

HOUR = 3600 * MICROS_PER_SECOND
ALL_TIME: TimeRange = (-(2**63), 2**63 - 1)

# A load covering more hours than this writes a single index entry that every later load checks.
_FEW_HOURS = 3
_ANY_HOUR_FOLDER = "_times/any"
_INITIAL_INDEX_ENTRY = f"{_ANY_HOUR_FOLDER}/{ALL_TIME[0]}_{ALL_TIME[1]}_first"


def commit_files(
    spark: SparkSession,
    staging_path: str,
    partition: str,
    time_ranges: Sequence[TimeRange],
) -> None:
    """Move staged files into a partition, indexing them first if the partition already exists."""
    if not files.exists(spark, partition):
        files.move(spark, staging_path, partition)
        return
    if not files.exists(spark, f"{partition}/{_INITIAL_INDEX_ENTRY}"):
        initial_entry = {
            "spans": [ALL_TIME],
            "sizes": files.list_file_sizes(spark, partition),
        }
        files.write_json_atomic(
            spark, f"{partition}/{_INITIAL_INDEX_ENTRY}", initial_entry
        )
    sizes = files.list_file_sizes(spark, staging_path)
    entry_name = f"{min(time_ranges)[0]}_{max(time_ranges)[1]}_{uuid.uuid4().hex}"
    covers_many_hours = len(time_ranges) > _FEW_HOURS or ALL_TIME in time_ranges
    for folder in (
        [_ANY_HOUR_FOLDER] if covers_many_hours else _hour_folders(time_ranges)
    ):
        files.write_json_atomic(
            spark,
            f"{partition}/{folder}/{entry_name}",
            {"spans": time_ranges, "sizes": sizes},
        )
    for file in sizes:
        files.move(spark, f"{staging_path}/{file}", f"{partition}/{file}")


def find_overlapping_files(
    spark: SparkSession, partition: str, time_ranges: Sequence[TimeRange]
) -> dict[str, int]:
    """Return the paths that may contain rows in `time_ranges`, mapped to their sizes in bytes.

    Each range must fall within a single hour.
    """
    if not time_ranges or not files.exists(
        spark, f"{partition}/{_INITIAL_INDEX_ENTRY}"
    ):
        return {partition: sum(files.list_file_sizes(spark, partition).values())}

    def overlaps(min_time: int, max_time: int) -> bool:
        return any(min_time <= end and start <= max_time for start, end in time_ranges)

    matching_files = {}
    for folder in (_ANY_HOUR_FOLDER, *_hour_folders(time_ranges)):
        for entry_name in files.list_names(spark, f"{partition}/{folder}"):
            if not entry_name.startswith(".") and overlaps(
                *map(int, entry_name.split("_")[:2])
            ):
                entry = files.read_json(spark, f"{partition}/{folder}/{entry_name}")
                if any(overlaps(*time_range) for time_range in entry["spans"]):
                    matching_files |= {
                        f"{partition}/{file}": size
                        for file, size in entry["sizes"].items()
                    }
    return {
        path: size for path, size in matching_files.items() if files.exists(spark, path)
    }


def _hour_folders(time_ranges: Sequence[TimeRange]) -> list[str]:
    return [f"_times/{start // HOUR}" for start, _ in time_ranges]
