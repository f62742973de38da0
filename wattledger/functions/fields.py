"""CSV field parsing and type inference."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    split,
    substring,
    transform,
    when,
)

from wattledger.functions import ColumnOrName, as_column, quoted
from wattledger.functions.parsing import parse_as

# Type inference candidates, narrowest first. Maps each reported type name to its Spark type.
_CANDIDATE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}
_MAX_NUMERIC_RANK = list(_CANDIDATE_TYPES).index("double")


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a CSV line into an array of fields, ignoring separators inside double quotes.

    Enclosing quotes are stripped. An unterminated quote extends to the end of the line.
    """
    line = as_column(line)
    escaped_sep = re.escape(separator)
    field_pattern = rf'{escaped_sep}((?:[^"{escaped_sep}]++|"[^"]*+"?+)*+)'
    raw_fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, escaped_sep)
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), unquoted).otherwise(field)


def field_at(fields_col: str, position_expr: str) -> Column:
    """Return the field at a 1-based position (a SQL expression), or null if empty or missing."""
    return expr(f"nullif(get({quoted(fields_col)}, int({position_expr}) - 1), '')")


def type_rank(field: str) -> Column:
    """Return the rank of the narrowest type the field parses as, or null for a null field."""
    return coalesce(
        *(
            when(parse_as(field, spark_type).isNotNull(), rank)
            for rank, spark_type in enumerate(_CANDIDATE_TYPES.values())
        )
    )


def common_type(rank: ColumnOrName) -> Column:
    """Aggregate ``type_rank`` values into the name of the narrowest common type.

    Numbers widen from int to bigint to double, and dates widen to timestamps. Anything else,
    including a mix of numeric and temporal types, falls back to string. Returns null if there
    are no non-null fields.
    """
    is_mixed = (F.min(rank) <= _MAX_NUMERIC_RANK) & (F.max(rank) > _MAX_NUMERIC_RANK)
    return when(is_mixed, "string").otherwise(
        get(lit(list(_CANDIDATE_TYPES)), F.max(rank))
    )
