"""SQL helpers for the reference queries that the tests use to validate the Spark jobs.

The queries use the DuckDB dialect and run in UTC against views named after the input tables. They
define the expected results as simply as possible and share no logic with the jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

_JSON_FIELD_TEMPLATES = {
    "double": "CASE WHEN json_type({0}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
    "AND isfinite(try_cast({0}::VARCHAR AS DOUBLE)) THEN {0}::VARCHAR::DOUBLE END",
    "int": "CASE WHEN json_type({0}) IN ('BIGINT', 'UBIGINT') "
    "THEN try_cast({0}::VARCHAR AS INTEGER) END",
    "string": "{0} ->> '$'",
}


def messages(table: str, fields: Mapping[str, str]) -> str:
    """Build a query for deduplicated messages with `is_object`, JSON `members` and typed fields."""
    json_paths = ", ".join(f"'$.{name}'" for name in fields)
    typed_columns = ", ".join(
        f'{_JSON_FIELD_TEMPLATES[data_type].format(f"members[{index}]")} AS "{name}"'
        for index, (name, data_type) in enumerate(fields.items(), start=1)
    )
    return f"""
        SELECT *, {typed_columns}
        FROM (
            SELECT *,
                CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                    AS is_object,
                CASE WHEN is_object THEN json_extract(payload, [{json_paths}]) END AS members
            FROM (SELECT DISTINCT * FROM {table})
        )"""


def event_time(epoch_column: str) -> str:
    """Build an event time expression that falls back to `received_at` for invalid epoch values."""
    is_in_range = f'"{epoch_column}" >= 0 AND "{epoch_column}" < 4102444800'
    return f'CASE WHEN {is_in_range} THEN to_timestamp("{epoch_column}") ELSE received_at END'


def year_month(timestamp: str) -> str:
    return f"(year({timestamp}) * 100 + month({timestamp}))::INTEGER"


def five_minute_window(timestamp: str) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / 300) * 300)"
