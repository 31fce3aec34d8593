"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# 2100-01-01. Larger values come from producers that send epoch milliseconds.
MAX_VALID_EPOCH_SECONDS = 4_102_444_800


def floor_micros(micros: Column, seconds: int) -> Column:
    """Round epoch microseconds down to a multiple of `seconds`."""
    return micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return F.timestamp_micros(floor_micros(F.unix_micros(time), seconds))


def round_to_millisecond(time: Column | str) -> Column:
    """Round a timestamp to the nearest millisecond."""
    return F.timestamp_millis(
        F.unix_millis(F.timestamp_micros(F.unix_micros(time) + 500))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def year_month(time: Column | str) -> Column:
    """Return the UTC year and month of a timestamp as a YYYYMM integer."""
    date = utc_date(time)
    return F.year(date) * 100 + F.month(date)


def month_start(yyyymm: int, month_offset: int = 0) -> datetime:
    """Return the start of month `yyyymm`, shifted by `month_offset` months."""
    year, month = divmod(yyyymm // 100 * 12 + yyyymm % 100 - 1 + month_offset, 12)
    return datetime(year, month + 1, 1, tzinfo=UTC)


def format_utc(name: str) -> Column:
    """Format the timestamp column `name` as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    timestamp_ntz = (
        f"timestampadd(SECOND, unix_seconds({name}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return F.expr(timestamp_ntz).cast("string")


def parse_epoch_seconds(epoch_column: str) -> Column:
    """Convert producer-supplied epoch seconds to a timestamp, or null if out of range."""
    seconds = F.col(epoch_column)
    return F.when(
        (seconds >= 0) & (seconds < MAX_VALID_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def event_time(epoch_column: str) -> Column:
    """Return the producer's timestamp if it is valid, falling back to `received_at`."""
    return F.coalesce(parse_epoch_seconds(epoch_column), F.col("received_at"))


def get_time_range(df: DataFrame, time: str) -> tuple[datetime, datetime]:
    """Return the min and max of a timestamp column, or the epoch for both if it has no values."""
    bounds = df.agg(F.unix_micros(F.min(time)), F.unix_micros(F.max(time))).first()
    min_time, max_time = (
        EPOCH + timedelta(microseconds=micros or 0) for micros in bounds
    )
    return min_time, max_time


def get_max_timestamp(df: DataFrame, time: str) -> datetime:
    """Return the max of a timestamp column, used as 'now' by jobs that run on historical data."""
    return get_time_range(df, time)[1]
