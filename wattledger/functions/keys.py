"""Hash key expressions that return lowercase hex strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, sha1, sha2

from wattledger.functions import ColumnOrName


def sha1_key(*columns: ColumnOrName, separator: str = "|") -> Column:
    """Return the SHA-1 hash of the concatenated column values.

    Nulls are skipped along with their separator, and separators inside values are not escaped,
    so ``(null, "a", "b")`` and ``("a|b",)`` collide. The key is never null.
    """
    return sha1(concat_ws(separator, *columns))


def sha256_key(*columns: ColumnOrName, separator: str = "") -> Column:
    """Hash the concatenated values with SHA-256, handling nulls and separators like ``sha1_key``."""
    return sha2(concat_ws(separator, *columns), 256)
