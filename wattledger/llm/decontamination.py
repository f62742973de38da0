"""Benchmark decontamination: detect n-gram overlap between test items and training documents.

An Aho-Corasick automaton built from the normalized questions and answers scans each normalized
document once. Long items are split into consecutive patterns of half the n-gram size. Every n-gram
contains such a pattern, so checking the n-grams around each match finds them all, while keeping
the automaton no larger than the benchmark text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    length,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from wattledger.llm.arrays import merge_spans
from wattledger.llm.corpus import bytes_of, read_table
from wattledger.llm.tasks import per_row, with_computed_columns
from wattledger.llm.words import find_word_offsets, split_words
from wattledger.session import materialize

_SPANS_TYPE = "array<struct<first_word long, end_word long, start long, end long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of overlapping words and matched benchmark items for each document."""
    annotated_df = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return annotated_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = 13,
    min_percent: float = 5,
    automaton_bytes: int = 3 << 20,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the ``benchmark`` items.

    ``item_columns`` lists an item's text columns, such as question and answer. An n-gram is
    ``window_words`` consecutive words from one of them, or the whole text if it is shorter. These
    columns are added, replacing any with the same names:

    n_words        number of words in the document
    n_hit          number of words covered by a matching n-gram
    hit_spans      merged matches, as word and code point offsets into the original, end-exclusive
    item_ids       distinct ``item_id`` values of the matching n-grams, sorted as strings
    contaminated   whether ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``

    Null texts are treated as empty. Items with a null id are matched but omitted from ``item_ids``.
    Items are deduplicated, and each document row is evaluated independently.

    An automaton uses about 100 bytes of memory per byte of text. A benchmark larger than
    ``automaton_bytes`` is hash-partitioned into shards of about that size, with one pass per shard.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    texts = explode(array(*map(bytes_of, item_columns)))
    items_df = benchmark.select(
        col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    items_df = items_df.filter(length("text") > 0)
    num_shards = math.ceil(
        (items_df.agg(F.sum(length("text"))).first()[0] or 1) / automaton_bytes
    )

    annotated_df = documents.withColumns(
        {
            "hit_spans": array().cast(_SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        scanner = _ContaminationScanner(
            [(item_id, bytes(text)) for item_id, text in shard_df.collect()],
            window_words,
        )
        annotated_df = with_computed_columns(
            materialize(annotated_df) if shard else annotated_df,
            per_row(scanner.scan),
            _RESULT_SCHEMA,
            bytes_of("text"),
            col("hit_spans"),
            col("item_ids"),
        )
    n_hit = col("n_hit")
    meets_threshold = 100 * n_hit >= min_percent * col("n_words")
    return annotated_df.withColumn("contaminated", (n_hit > 0) & meets_threshold)


class _ContaminationScanner:
    """Scans documents for benchmark n-grams.

    The scanner is serialized with the item texts and builds its automaton lazily on the executors.
    """

    def __init__(
        self, items: list[tuple[str | None, bytes]], window_words: int
    ) -> None:
        self.items = items
        self.window_words = window_words

    @cached_property
    def items_by_window(self) -> dict[bytes, list[str | None]]:
        ngram_index = defaultdict(list)
        for item_id, text in self.items:
            words = split_words(text)
            for start in range(max(len(words) - self.window_words, 0) + 1):
                ngram_index[b" ".join(words[start : start + self.window_words])].append(
                    item_id
                )
        return ngram_index

    @cached_property
    def automaton(self) -> Automaton:
        """Automaton mapping each pattern to its word count and the widths of its source n-grams."""
        automaton = Automaton()
        for words in filter(None, (split_words(text) for _, text in self.items)):
            width = min(len(words), self.window_words)
            size = width if width == len(words) else (width + 1) // 2
            for start in range(0, len(words) - size + 1, size):
                pattern = _join_with_padding(words[start : start + size]).decode(
                    "latin-1"
                )
                _, widths = automaton.get(pattern, (size, ()))
                automaton.add_word(pattern, (size, tuple({*widths, width})))
        automaton.make_automaton()
        return automaton

    def scan(
        self, text: bytes, previous_spans: list[dict], previous_item_ids: list[str]
    ) -> tuple:
        """Return a document's result columns, merged with the matches from previous passes."""
        words = split_words(text)
        hits = [(span["first_word"], span["end_word"]) for span in previous_spans]
        matched_ngrams = set()
        for start, end in self._candidates(words):
            if (ngram := b" ".join(words[start:end])) in self.items_by_window:
                if hits and hits[-1][0] <= start <= hits[-1][1] <= end:
                    start, _ = hits.pop()
                hits.append((start, end))
                matched_ngrams.add(ngram)
        if not hits:
            return len(words), 0, [], []

        starts, ends = merge_spans(*np.array(hits).T)
        word_starts, word_ends = find_word_offsets(text)
        spans = np.column_stack(
            (starts, ends, word_starts[starts], word_ends[ends - 1])
        ).tolist()
        item_ids = set(previous_item_ids).union(
            *map(self.items_by_window.get, matched_ngrams)
        ) - {None}
        return (
            len(words),
            int((ends - starts).sum()),
            list(map(tuple, spans)),
            sorted(item_ids),
        )

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the start and end word offsets of each n-gram that contains an automaton match.

        Matches are ordered by end position, so an n-gram with several matches is yielded once.
        """
        normalized = _join_with_padding(words).decode("latin-1")
        next_start = [0] * (self.window_words + 1)
        end = prev_position = 0
        for position, (size, widths) in (
            self.automaton.iter(normalized) if self.automaton else ()
        ):
            end = end + normalized.count(" ", prev_position, position)
            prev_position = position
            for width in widths:
                last_start = min(end - size, len(words) - width)
                for start in range(max(end - width, next_start[width]), last_start + 1):
                    next_start[width] = start + 1
                    yield start, start + width


def _join_with_padding(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words can match."""
    return b" %b " % b" ".join(words)
