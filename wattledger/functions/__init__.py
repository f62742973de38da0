"""Column expressions for batch and streaming queries, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-ins accept."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier. Spark still substitutes ``${...}`` variables in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def sql_struct(column_names: Iterable[str]) -> str:
    """Build a SQL struct expression from the given columns."""
    return f"struct({', '.join(map(quoted, column_names))})"
