"""Helpers for building corpus tables and generating synthetic text."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ID, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float64())},
}

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "ÀÉ İß 風車 🙂 \x00 end", "a" * 300]

_SYLLABLES = "ba de ki lo mu na re si to vu an el ir".split()


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    fields = _SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame, with ``extra_columns`` set to the literal "own"."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(3)
    return df.select("*", *(lit("own").alias(column) for column in extra_columns))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def generate_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_sentence(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words)).capitalize() + "."
