"""Gateway record schema and helpers. Each record represents one stage of one SMS."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.sources.datasets import Dataset

# Record schema, in the column order of the gateway log.
COLUMNS = {
    "id": "string",
    "sms_id": "string",
    "partner": "string",
    "telco": "string",
    "phone": "string",
    "message": "string",
    "content": "string",
    "content_type": "string",
    "brandname": "string",
    "sms_type": "string",
    "status": "string",
    "stage": "string",
    "kafka_topic": "string",
    "source_ip": "string",
    "username": "string",
    "priority": "smallint",
    "send_dt": "timestamp",
    "received_dt": "timestamp",
    "latency_ms": "bigint",
    "error_code": "string",
    "error_msg": "string",
    "event_time": "timestamp",
    "created_at": "timestamp",
}

RECORDS = Dataset("sms_messages", COLUMNS)

# SMS delivery stages, in order.
STAGES = ("send", "publish", "consume", "callback")

# Downstream consumers of the archive read latencies as unsigned 32-bit integers.
MAX_LATENCY_MS = 2**32 - 1


def latency_in_range() -> Column:
    """Return whether `latency_ms` is within the valid range, or null if it is null."""
    return F.col("latency_ms").between(0, MAX_LATENCY_MS)


def happened_at() -> Column:
    """Return the record's `event_time`, falling back to `created_at`."""
    return F.coalesce("event_time", "created_at")
