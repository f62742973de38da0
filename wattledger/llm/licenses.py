"""License detection: find license mentions and license template matches in documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    size,
    when,
)

from wattledger.llm.corpus import bytes_of, read_table
from wattledger.llm.license_templates import MENTIONS, TEMPLATES
from wattledger.llm.tasks import per_row, with_computed_columns
from wattledger.llm.token_automaton import TokenAutomaton
from wattledger.llm.words import find_word_offsets, split_words

_MATCH_SCHEMA = "label string, is_mention boolean, first_word long, end_word long, start long, end long"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the labels of all its matches.

    ``score`` is 1 if a template matches, 0.5 if a license is only mentioned, and 0 otherwise.
    """

    def join_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("licenses")
    mentions = F.filter(matches, lambda match: match["is_mention"])
    score = when(size(matches) > size(mentions), 1.0).when(size(mentions) > 0, 0.5)
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        join_labels(mentions).alias("base_labels"),
        join_labels(matches).alias("labels"),
        score.otherwise(0.0).alias("score"),
    )


def with_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Sequence[tuple[str, str]] = MENTIONS,
    max_variable_words: int = 20,
) -> DataFrame:
    """Add or replace the columns ``n_words`` and ``licenses`` (the matches found in ``text``).

    ``templates`` and ``mentions`` are (label, pattern) pairs in SPDX template markup. A pattern
    matches if all its required words appear in sequence, ignoring case, whitespace and
    punctuation, with up to ``max_variable_words`` words in each variable region. Each match has
    ``label``, ``is_mention``, and its end-exclusive span in both words and code points.

    Matches are sorted by span and may overlap. Null and empty texts have no words and no matches.
    Each row is processed independently.
    """
    patterns = [*mentions, *templates]
    automaton = TokenAutomaton([pattern for _, pattern in patterns], max_variable_words)
    metadata = [
        (label, index < len(mentions)) for index, (label, _) in enumerate(patterns)
    ]

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        if not (matches := automaton.matches(words)):
            return len(words), []
        starts, ends = find_word_offsets(text)
        return len(words), [
            (
                *metadata[index],
                first_word,
                end_word,
                int(starts[first_word]),
                int(ends[end_word - 1]),
            )
            for first_word, end_word, index in matches
        ]

    schema = f"n_words long, licenses array<struct<{_MATCH_SCHEMA}>>"
    return with_computed_columns(
        documents, per_row(scan_text), schema, bytes_of("text")
    )
