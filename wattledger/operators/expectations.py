"""Data quality rules defined as named SQL conditions. A row passes only if the result is true."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from wattledger.functions.numbers import sum_or_zero

Rules = Mapping[str, str]


def passes_all_rules(rules: Rules) -> Column:
    """Return a predicate that is true if a row passes every rule, and false or null otherwise."""
    return reduce(and_, map(expr, rules.values()), lit(True))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_all_rules(rules))


def evaluate_rules(
    df: DataFrame, rules: Rules, weight: Column | None = None
) -> DataFrame:
    """Return one row per rule with its ``rule_name`` and ``passed`` and ``failed`` row counts.

    Rules are evaluated independently in a single scan. For pre-aggregated input, ``weight`` is the
    number of source rows that each row represents.
    """
    weight = lit(1) if weight is None else weight
    rule_results = []
    for name, condition in rules.items():
        passed = sum_or_zero(when(expr(condition), weight))
        failed = sum_or_zero(weight) - passed
        rule_results.append(
            struct(
                lit(name).alias("rule_name"),
                passed.alias("passed"),
                failed.alias("failed"),
            )
        )
    return df.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))
