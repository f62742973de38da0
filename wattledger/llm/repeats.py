"""Exact substring deduplication: use suffix arrays to remove passages seen earlier in the corpus.

A suffix array of the whole corpus would not fit on one machine, and is not needed: suffixes can
only share a long prefix if they share its anchor. The algorithm has four steps.

1. Split texts into segments, and shuffle only the segment hashes and positions by anchor.
2. Deduplicate identical segments, keeping the earliest, within each task and then across tasks.
3. Fetch the distinct segments of each anchor and build one suffix array over them. Among adjacent
   suffixes that match for a full window, all but the earliest are duplicates.
4. Re-split the segments of hot anchors (too frequent for one suffix array) with longer anchors.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from wattledger.llm.arrays import (
    to_binary_array,
    group_start_mask,
    chunk_by_size,
    flatten_bytes,
    merge_spans,
    runs,
)
from wattledger.llm.corpus import bytes_of, read_table
from wattledger.llm.segments import (
    DUPLICATE,
    HOT_ANCHOR,
    SEGMENT_DTYPE,
    compare_segments,
    split_into_segments,
    rebatch_segments,
    merge_overlapping_duplicates,
)
from wattledger.llm.suffix_array import build_suffix_arrays
from wattledger.llm.tasks import map_batches, map_groups, per_row, with_computed_columns
from wattledger.operators.frames import union_all
from wattledger.session import materialize

_TEXT_KEYS = ["document", "version"]
_PIECE_KEYS = [*_TEXT_KEYS, "origin"]
_COMPARISON_FIELDS = [*_PIECE_KEYS, "start", "size", "anchor", "rivals"]
_COMPARISON_SCHEMA = "document long, version long, origin int, start int, size int, anchor long, rivals int"
_SPAN_SCHEMA = "document long, version long, start int, size int"

_SORT_CHUNK_BYTES = 1 << 19
_SEGMENTS_PER_BUCKET = 100_000
_MIN_BUCKETS = 2048

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of duplicate bytes and a digest of the remaining text."""
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    num_bytes = length(bytes_of("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def remove_repeated_substrings(
    documents: DataFrame, window: int = 100, max_group_size: int = 24
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, replacing any existing columns with those names.

    A byte of the UTF-8 encoded ``text`` is removed if it is part of a ``window``-byte substring
    that also starts earlier: in a document with a smaller integer ``doc_id``, or earlier in the
    same document. Spans are maximal runs of removed bytes, with exclusive ends, and may split a
    multi-byte character. ``documents`` is scanned several times, so it should be a stored table.

    Null texts are treated as empty. Null ids sort last, different texts with the same id are
    ordered by hash, and rows with the same id and text count as one document. Whole segments are
    considered equal if two 64-bit hashes match. ``max_group_size`` limits the number of segments
    per suffix array and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    pieces = documents.select(*_text_key(), lit(0), bytes_of("text")).toDF(
        *_PIECE_KEYS, "data"
    )
    key_col, spans_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "spans"))
    spans_by_text = union_all(
        _find_repeated_spans(pieces, window, max_group_size)
    ).groupBy(struct(*_TEXT_KEYS).alias(key_col))
    spans_by_text = spans_by_text.agg(
        collect_list(array("start", col("start") + col("size"))).alias(spans_col)
    )

    joined = documents.withColumn(key_col, struct(*_text_key())).join(
        _materialize_with_shuffle_cleanup(spans_by_text), key_col, "left"
    )
    output_ddl = "removed_spans array<struct<start long, end long>>, kept_bytes binary"
    deduplicated = with_computed_columns(
        joined, per_row(_remove_spans), output_ddl, bytes_of("text"), col(spans_col)
    )
    return deduplicated.drop(key_col, spans_col)


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with eager shuffle file cleanup, unless the session config disables it.

    Three steps each shuffle roughly the size of the corpus, and Spark would otherwise keep all
    their shuffle files until a later garbage collection.
    """
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            conf.set(_SHUFFLE_CLEANUP_SETTING, True)
            stack.callback(conf.unset, _SHUFFLE_CLEANUP_SETTING)
        return materialize(df)


def _text_key() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [doc_id.alias("document"), xxhash64("text").alias("version")]


def _find_repeated_spans(
    pieces: DataFrame, window: int, max_group_size: int
) -> Iterator[DataFrame]:
    """Yield spans that cover the repeated windows. The last pass uses full windows as anchors."""
    for anchor_bytes in sorted(
        {math.ceil(fraction * window) for fraction in (0.4, 0.75, 1)}
    ):
        if not (total_bytes := pieces.agg(F.sum(length("data"))).first()[0]):
            break
        limit = max_group_size if anchor_bytes < window else math.inf
        compared = _materialize_with_shuffle_cleanup(
            _compare_segments_by_anchor(
                pieces, total_bytes, window, anchor_bytes, limit
            )
        )
        yield compared.filter(col("rivals") == DUPLICATE).select(
            *_TEXT_KEYS, "start", "size"
        )

        candidates = _materialize_with_shuffle_cleanup(
            _with_segment_bytes(compared.filter(col("rivals") != DUPLICATE), pieces)
        )
        find_repeats = partial(_repeats_by_suffix_array, window=window)
        yield map_groups(
            candidates.filter(col("rivals") > 1),
            ["rivals", "anchor"],
            find_repeats,
            _SPAN_SCHEMA,
        )

        hot_segments = candidates.filter(col("rivals") == HOT_ANCHOR)
        pieces = hot_segments.select(*_TEXT_KEYS, col("start").alias("origin"), "data")
    yield pieces.sparkSession.createDataFrame([], _SPAN_SCHEMA).limit(0)


def _compare_segments_by_anchor(
    pieces: DataFrame,
    total_bytes: int,
    window: int,
    anchor_bytes: int,
    max_group_size: float,
) -> DataFrame:
    """Compare segments in buckets of bounded size and return those that share an anchor."""
    expected_segments = 2 * total_bytes // (window - anchor_bytes + 2)
    num_buckets = max(expected_segments // _SEGMENTS_PER_BUCKET, _MIN_BUCKETS)

    def split_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for segments in rebatch_segments(
            chunk
            for row in rows
            for chunk in split_into_segments(*row, window, anchor_bytes)
        ):
            yield _pack_into_buckets(
                merge_overlapping_duplicates(
                    compare_segments(segments, max_group_size)
                ),
                num_buckets,
            )

    def compare_within_buckets(batch: pa.RecordBatch, is_first: np.ndarray) -> Iterator:
        for start, count in zip(*runs(is_first)):
            packed, _ = flatten_bytes(batch["segments"].slice(start, count))
            segments = compare_segments(packed.view(SEGMENT_DTYPE), max_group_size)
            matched = segments[segments["rivals"] != 1]
            yield [matched[name].copy() for name in _COMPARISON_FIELDS]

    bucketed = map_batches(pieces, split_and_bucket, "bucket long, segments binary")
    return map_groups(bucketed, ["bucket"], compare_within_buckets, _COMPARISON_SCHEMA)


def _pack_into_buckets(
    segments: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, pa.Array]:
    """Bucket the segments by anchor and pack each bucket into one binary value.

    Segments already marked ``DUPLICATE`` or ``HOT_ANCHOR`` are salted across buckets instead, so
    that frequent text does not cause skew. Only one segment of each hot anchor goes to the anchor's
    own bucket, to propagate the ``HOT_ANCHOR`` status.
    """
    should_salt = segments["rivals"] < 0
    hot_rows = np.flatnonzero(segments["rivals"] == HOT_ANCHOR)
    should_salt[
        hot_rows[np.unique(segments["anchor"][hot_rows], return_index=True)[1]]
    ] = False
    salt = segments["version"] + segments["document"] + segments["start"]
    bucket_ids = np.where(should_salt, salt, segments["anchor"]) % num_buckets
    order = np.argsort(bucket_ids)
    bucket_starts, _ = runs(group_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order)) * SEGMENT_DTYPE.itemsize
    return bucket_ids[order[bucket_starts]], to_binary_array(
        segments.take(order).view(np.uint8), offsets
    )


def _with_segment_bytes(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``, reading each piece once for all its segments."""
    segment_list = collect_list(struct("start", "size", "anchor", "rivals")).alias(
        "wanted"
    )

    def extract_segments(data: Column) -> Column:
        def with_data(segment: Column) -> Column:
            position = segment["start"] - col("origin") + 1
            return segment.withField("data", substring(data, position, segment["size"]))

        return transform("wanted", with_data)

    joined = pieces.join(
        segments.groupBy(*_PIECE_KEYS).agg(segment_list), _PIECE_KEYS
    ).dropDuplicates(_PIECE_KEYS)
    return joined.select(
        *_TEXT_KEYS, inline(flatten(transform(array("data"), extract_segments)))
    )


def _repeats_by_suffix_array(
    batch: pa.RecordBatch, is_first: np.ndarray, window: int
) -> Iterator:
    """Build a suffix array for each anchor in the batch and yield the repeated spans."""
    group_bounds = np.append(np.flatnonzero(is_first), len(batch))
    group_bytes = np.add.reduceat(batch["size"].to_numpy(), group_bounds[:-1])
    for chunk in chunk_by_size(group_bytes, _SORT_CHUNK_BYTES):
        chunk_bounds = group_bounds[chunk.start : chunk.stop + 1]
        segments = batch[chunk_bounds[0] : chunk_bounds[-1]]
        doc_ids, versions, segment_starts = (
            segments[name].to_numpy() for name in (*_TEXT_KEYS, "start")
        )
        data, offsets = flatten_bytes(segments["data"])

        positions = build_suffix_arrays(data, offsets[chunk_bounds - chunk_bounds[0]])
        rows = np.arange(len(segments)).repeat(np.diff(offsets))[positions]
        has_full_window = positions + window <= offsets[rows + 1]
        positions = positions[has_full_window]
        rows = rows[has_full_window]

        windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
        run_starts, run_lengths = runs(group_start_mask(windows[positions]))
        corpus_order = (
            np.lexsort((segment_starts, versions, doc_ids)).argsort()[rows] * len(data)
            + positions
        )
        is_repeat = corpus_order > np.minimum.reduceat(corpus_order, run_starts).repeat(
            run_lengths
        )

        positions = np.sort(positions[is_repeat])
        rows = np.sort(rows[is_repeat])
        run_starts, run_lengths = runs(
            group_start_mask(rows, positions - np.arange(len(positions)))
        )
        positions = positions[run_starts]
        rows = rows[run_starts]
        span_starts = segment_starts[rows] + positions - offsets[rows]
        yield doc_ids[rows], versions[rows], span_starts, run_lengths + window - 1


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    if not spans:
        return [], text
    starts, ends = (bounds.tolist() for bounds in merge_spans(*np.array(spans).T))
    kept_bytes = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(starts, ends)), kept_bytes
