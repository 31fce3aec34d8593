"""Normalize fraud records from the topic and from export files to a common schema.

A record has the typed fields of `schema.FIELDS`, with missing values as null. Records are not
deduplicated here: each job selects the columns it needs before deduplicating, which reduces
shuffle size.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.fraud.schema import FIELDS, TRANSACTIONS, UNKNOWN_SOURCE
from millrace.functions.payloads import (
    any_not_null,
    to_json_object,
    with_payload_fields,
)
from millrace.functions.times import EPOCH, event_time
from millrace.functions.values import finite_or_null_sql
from millrace.sources.csv_files import read_csv
from millrace.sources.topics import MESSAGE_COLUMNS


def parse(messages: DataFrame) -> DataFrame:
    """Parse payloads into fields and add `readable`, which is true if any field is non-null."""
    return with_payload_fields(messages, FIELDS).withColumn(
        "readable", any_not_null(FIELDS)
    )


def readable(messages: DataFrame) -> DataFrame:
    """Parse messages and return only the readable records."""
    return parse(messages).filter("readable")


def from_export(exported: DataFrame) -> DataFrame:
    """Convert exported transactions to records, adding missing fields as null columns."""
    input_columns = set(exported.columns)
    field_exprs = [
        f"{finite_or_null_sql(name, dtype) if name in input_columns else f'CAST(NULL AS {dtype})'} AS {name}"
        for name, dtype in FIELDS.items()
    ]
    passthrough_columns = [
        f"`{name}`" for name in exported.columns if name not in FIELDS
    ]
    return exported.selectExpr(*passthrough_columns, *field_exprs)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a Parquet table, or from CSV with a header if the path ends in `.csv`.

    If the CSV lacks these columns, `txn_id` is the row number plus a hash of the file's path and
    modification time, and `received_at` is that modification time. Values that cannot be cast to
    their column's type become null.
    """
    if not path.endswith(".csv"):
        return from_export(TRANSACTIONS.read_path(spark, path))
    raw_df = read_csv(spark, path)
    modified_at = F.col("_metadata.file_modification_time")
    file_hash = F.shiftrightunsigned(F.xxhash64("_metadata.file_path", modified_at), 2)
    # Each file is already read by a single task, so this window adds no skew beyond the scan's.
    row_number = F.row_number().over(Window.partitionBy(file_hash).orderBy("_read_as"))
    columns = {"txn_id": file_hash + row_number, "received_at": modified_at}
    columns |= {name: F.col(f"`{name}`") for name in raw_df.columns}
    typed_columns = [
        columns.get(name, F.lit(None)).try_cast(dtype).alias(name)
        for name, dtype in TRANSACTIONS.columns.items()
    ]
    return from_export(
        raw_df.withColumn("_read_as", F.monotonically_increasing_id()).select(
            *typed_columns
        )
    )


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the records labelled as either fraud or non-fraud."""
    return records.filter("fraud_bool IN (0, 1)")


def source() -> Column:
    """Return `source_id`, defaulting to `UNKNOWN_SOURCE` when null."""
    return F.coalesce("source_id", F.lit(UNKNOWN_SOURCE)).alias("source_id")


def happened_at() -> Column:
    """Return the record's event timestamp."""
    return event_time("event_time")


def transaction_id() -> Column:
    """Build a message's ID in the store. It is deterministic, so replays produce the same ID."""
    parts = F.unix_seconds(happened_at()), source(), "shard", "log_offset"
    return F.concat_ws("_", *parts).alias("transaction_id")


def parse_id_timestamp(transaction_id: str | None) -> datetime | None:
    """Parse the epoch-seconds prefix of a transaction ID, or return None if there is none."""
    match = re.match(r"(-?[0-9]{1,10})_", transaction_id or "")
    return EPOCH + timedelta(seconds=int(match[1])) if match else None


def as_json() -> Column:
    """Serialize the record's fields as a strictly valid JSON object."""
    return to_json_object(FIELDS)


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that have no usable fields, with a rejection `reason`."""
    reason = (
        F.when(F.coalesce("payload", F.lit("")) == "", "empty")
        .when(~F.col("is_object"), "not_object")
        .otherwise("no_fields")
    )
    unreadable = parsed.filter("NOT readable")
    return unreadable.select(*MESSAGE_COLUMNS, reason.alias("reason"))


def to_messages(transactions: DataFrame) -> DataFrame:
    """Build one message per exported transaction, with its null field count in `n_null`."""
    n_null = F.expr(" + ".join(f"int({name} IS NULL)" for name in FIELDS))
    # Deduplicate before serializing, since the typed fields are a third the size of their JSON.
    deduplicated = transactions.select("txn_id", *FIELDS).distinct()
    return deduplicated.select(
        "txn_id", "source_id", as_json().alias("payload"), n_null.alias("n_null")
    )
