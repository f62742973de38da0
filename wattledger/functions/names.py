"""Normalization of plant and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    lower,
    position,
    regexp_replace,
    replace,
    upper,
)

from wattledger.functions import ColumnOrName

# Variants of N in source files: the Spanish capital, and the replacement character left by
# decoding errors.
N_VARIANTS = ("Ñ", "\ufffd")


def normalize_name(name: ColumnOrName) -> Column:
    """The name's ASCII letters and digits in lower case: "Côte d'Ivoire" gives "ctedivoire"."""
    return lower(regexp_replace(name, "[^a-zA-Z0-9]", ""))


def plant_name(name: ColumnOrName) -> Column:
    """Normalize a plant name to the form used in the hubs: "la peña" becomes "LA_PEÑA".

    Uppercasing is applied last, so a lowercase ñ keeps its tilde. Stored keys depend on this.
    """
    return upper(_replace_n_variants(replace(name, lit(" "), lit("_"))))


def normalize_upper_name(name: ColumnOrName) -> Column:
    """Uppercase the name and replace every ñ with N: "la peña" becomes "LA PENA"."""
    return _replace_n_variants(upper(name))


def shortest_repeating_unit(name: ColumnOrName) -> Column:
    """Return the shortest prefix that repeats to form the name: "ABAB" and "AB" both give "AB"."""
    return left(name, position(name, concat(name, name), lit(2)) - 1)


def _replace_n_variants(name: Column) -> Column:
    for variant in N_VARIANTS:
        name = replace(name, lit(variant), lit("N"))
    return name
