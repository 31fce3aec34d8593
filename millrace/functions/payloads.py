"""Parsing and serializing JSON payloads with a declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import finite_or_null_sql

# Random field name, so that a payload cannot spoof the wrapper added around it for parsing.
_SENTINEL = f"s{uuid.uuid4().hex}"
_STRING = r"""r'("(?:[^"\\]++|\\.)*+)"'"""
_MARKED_STRING = r"""r'("(?:[^"\\~]++|\\.|~(?!"))*+)~"'"""

# Maps each field name to its type ("int", "double" or "string") or to a nested object's schema.
type Members = Mapping[str, str | Members]


def json_object(json_expr: str, schema: Members, allow_nan: bool = True) -> Column:
    """Parse JSON into a struct with the given schema, or null unless it is exactly one object.

    Missing or mistyped fields become null without affecting the others. For duplicate keys, the
    last value is used, including in nested objects.
    """
    return F.expr(_object(json_expr, schema, allow_nan))


def _object(json_expr: str, schema: Members, allow_nan: bool) -> str:
    """Build the SQL expression for `json_object`.

    Most payloads need only one strict parse; the fallback runs only if that fails. It is needed
    because after an error, `from_json` continues without distinguishing type mismatches from
    syntax errors and keeps the earlier value of a duplicate key. Allowing NaN also allows `INF`.
    """
    syntax_ok = _bind_once_sql(
        _parse_with_sentinel_sql(json_expr, {}, allow_nan),
        "v",
        _is_fully_parsed_sql("v"),
    )
    is_valid = f"{syntax_ok} AND regexp_replace({json_expr}, {_STRING}, '') NOT RLIKE 'INF|[+]Inf'"
    # Append a marker to every JSON string to distinguish it from other values read as strings.
    marked_json = f"regexp_replace({json_expr}, {_STRING}, '$1~\"')"
    raw_fields = _parse_with_sentinel_sql(
        marked_json, {f"{name}~": "string" for name in schema}, allow_nan
    )
    fields = [
        f"{_decode_marked_sql(f't.`{name}~`', dtype, allow_nan)} AS `{name}`"
        for name, dtype in schema.items()
    ]
    fallback = _bind_once_sql(
        f"{raw_fields}.{_SENTINEL}[0]",
        "t",
        f"struct({', '.join(fields)}, t.{_SENTINEL})",
    )
    result = f"IF({_is_fully_parsed_sql('p')}, p.{_SENTINEL}[0], IF({is_valid}, {fallback}, NULL))"
    return _bind_once_sql(
        _parse_with_sentinel_sql(json_expr, schema, allow_nan=False), "p", result
    )


def _sql_type(dtype: str | Members) -> str:
    if isinstance(dtype, str):
        return dtype
    fields = (
        f"`{name}`: {_sql_type(field_type)}"
        for name, field_type in {**dtype, _SENTINEL: "int"}.items()
    )
    return f"struct<{', '.join(fields)}>"


def _parse_with_sentinel_sql(json_expr: str, schema: Members, allow_nan: bool) -> str:
    """Build SQL that parses JSON as the first element of an array and sets `failed` on any error.

    `from_json` ignores trailing content. The sentinel is the second element only if there is none.
    """
    wrapper_schema = f"{_SENTINEL} array<{_sql_type(schema)}>, failed string"
    wrapped = f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":1}}]}}')"""
    options = (
        "'allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'failed', "
        f"'allowNonNumericNumbers', '{allow_nan}'"
    )
    return f"from_json({wrapped}, '{wrapper_schema}', map({options}))"


def _is_fully_parsed_sql(parsed: str) -> str:
    payload, sentinel = (f"get({parsed}.{_SENTINEL}, {index})" for index in range(2))
    return f"{parsed}.failed IS NULL AND {payload} IS NOT NULL AND {sentinel}.{_SENTINEL} = 1"


def _bind_once_sql(value: str, name: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _decode_marked_sql(marked: str, dtype: str | Members, allow_nan: bool) -> str:
    """Build SQL that converts a raw field value with `~` string markers to `dtype`."""
    if dtype in ("int", "double"):
        return f"try_cast({marked} AS {dtype})"
    unmarked_json = f"regexp_replace({marked}, {_MARKED_STRING}, '$1\"')"
    if dtype != "string":
        nested_json = f"IF(endswith({marked}, '}}'), {unmarked_json}, NULL)"
        return _bind_once_sql(nested_json, "j", _object("j", dtype, allow_nan))
    # NaN and the infinities are the only non-string values that the parser returns quoted.
    non_string = (
        f"IF(startswith({marked}, '\"'), btrim({marked}, '\"'), {unmarked_json})"
    )
    return f"IF(endswith({marked}, '~'), left({marked}, length({marked}) - 1), {non_string})"


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column without letting predicate pushdown re-evaluate it.

    The optimizer inlines a plain projection into every filter that references it, which would
    parse a payload once per field tested. It never inlines the output of a generator.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def with_payload_fields(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add `is_object` and one column per `payload` field, with non-finite numbers set to null."""
    parsed = with_pushdown_barrier(df, "_object", json_object("payload", schema))
    fields = [
        f"{finite_or_null_sql(f'_object.{name}', dtype)} AS {name}"
        for name, dtype in schema.items()
    ]
    return parsed.selectExpr(*df.columns, "_object IS NOT NULL AS is_object", *fields)


def any_not_null(columns: Iterable[str]) -> Column:
    """Return whether at least one of the columns is not null."""
    return F.expr(" OR ".join(f"`{name}` IS NOT NULL" for name in columns))


def to_json_object(columns: Iterable[str]) -> Column:
    """Serialize the columns to a JSON object, including null fields."""
    fields = ", ".join(f"`{name}`" for name in columns)
    return F.to_json(F.expr(f"struct({fields})"), {"ignoreNullFields": "false"})
