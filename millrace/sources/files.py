"""File utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Marks a folder as owned by this library. Spark's readers ignore underscore-prefixed names.
_OWNER_MARKER = "_millrace"

_MAX_JSON_BYTES = 2**30

# Working folders created by this process. These are the only paths it is allowed to delete.
_working_folders: set[str] = set()


def isolated_append_options() -> dict[str, str]:
    """Return write options that isolate an append from uncommitted files of earlier writes.

    An application killed mid-write leaves completed task output in its attempt folder. All writes
    use attempt ID 0 by default, so the next write would commit those files too.
    """
    return {"mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for libraries that have a different default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> str:
    """Return `path`, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def claim_folder(spark: SparkSession, folder: str) -> None:
    """Mark a new or empty folder as owned by this library, unless it is already marked.

    Unmarked, non-empty folders are rejected so that a mistyped path cannot destroy unrelated data.
    """
    _claim_with_marker(spark, folder, mark=f"{folder}/{_OWNER_MARKER}")


def claim_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Claim ownership of table `name` in `folder` and return its path for an overwrite."""
    path = f"{folder}/{name}"
    # Store the marker next to the table folder so that an overwrite does not delete it.
    _claim_with_marker(spark, path, mark=f"{folder}/{_OWNER_MARKER}_{name}")
    return path


def _claim_with_marker(spark: SparkSession, folder: str, mark: str) -> None:
    if exists(spark, mark):
        return
    if set(list_names(spark, folder)) - {_OWNER_MARKER}:
        raise FileExistsError(
            f"{folder} holds files that were not written by this library"
        )
    make_folder(spark, mark)


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    make_folder(spark, path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_working_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named working folder whose path starts with `prefix`."""
    path = f"{prefix}{uuid.uuid4().hex}"
    make_folder(spark, path)
    _working_folders.add(path)
    return path


def remove_working_folder(
    spark: SparkSession, folder: str, first: str | None = None
) -> bool:
    """Delete a working folder if this process created it, starting with the entry `first`."""
    if folder not in _working_folders:
        return False
    for path in (f"{folder}/{first}", folder) if first else (folder,):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"cannot remove {path}")
    _working_folders.remove(folder)
    return True


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot move {path} to {new_path}")


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file atomically by renaming a temporary file."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path, "note", _MAX_JSON_BYTES))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str, what: str, at_most: int) -> bytes:
    """Read a config or model file, raising `ValueError` if it exceeds `at_most` bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, require_exists(spark, path, what))
    if fs.getFileStatus(hadoop_path).getLen() > at_most:
        raise ValueError(f"{what} is larger than {at_most} bytes: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each data file in a folder, keyed by file name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    sizes = {
        entry.getPath().getName(): entry.getLen()
        for entry in fs.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }
