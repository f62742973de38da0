"""Strict parsers for string columns. Each takes a column name and returns null for invalid input.

Spark's casts alone are too lenient for this: they accept "1d", "0x1p3", "NaN" and "2025-1-5".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from wattledger.functions import quoted

# Possessive quantifiers prevent backtracking over long runs of digits.
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++{point}?\d*+|{point}\d++)(?:[eE][+-]?\d++)?"
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Fast path for nearly all numbers. A match cannot overflow, so no cast is needed to know that it
# is finite.
_SHORT_DECIMAL = r"-?\d{{1,30}}+(?:{point}\d++)?"

_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE}(?: {_TIME_OF_DAY})?",
}


def parse_as(column: str, type_name: str) -> Column:
    """Parse a column as int, bigint, double, date, timestamp_ntz or string, without trimming."""
    column_sql = quoted(column)
    if type_name == "string":
        return col(column_sql)
    cast_sql = f"try_cast({column_sql} AS {type_name})"
    if type_name == "double":
        is_valid = _is_finite_number(column_sql, cast_sql, point="[.]")
    else:
        is_valid = _matches(column_sql, _PATTERNS[type_name])
    return expr(f"CASE WHEN {is_valid} THEN {cast_sql} END")


def parse_decimal_comma(column: str) -> Column:
    """Parse a finite number with a decimal comma or point, ignoring surrounding whitespace.

    "123,34", "222.", ",5" and "1,5E2" are valid; "1.234,56", "12,5 MW" and "NaN" are not.
    """
    is_valid, cast_sql = _decimal_comma_sql(quoted(column))
    return expr(f"CASE WHEN {is_valid} THEN {cast_sql} END")


def is_decimal_comma_number(column: str) -> Column:
    """Check whether ``parse_decimal_comma`` accepts the value, usually without casting it."""
    is_valid, _ = _decimal_comma_sql(quoted(column))
    return expr(f"({is_valid}) IS TRUE")


def _decimal_comma_sql(column_sql: str) -> tuple[str, str]:
    cast_sql = f"try_cast(replace({column_sql}, ',', '.') AS double)"
    return (
        _is_finite_number(column_sql, cast_sql, point="[.,]", padding=r"\s*+"),
        cast_sql,
    )


def _is_finite_number(
    column_sql: str, cast_sql: str, point: str, padding: str = ""
) -> str:
    is_short = _matches(column_sql, _SHORT_DECIMAL.format(point=point))
    is_decimal = _matches(column_sql, padding + _DECIMAL.format(point=point) + padding)
    return f"{is_short} OR ({is_decimal} AND abs({cast_sql}) < double('Infinity'))"


def _matches(column_sql: str, pattern: str) -> str:
    return rf"{column_sql} RLIKE r'\A{pattern}\z'"
