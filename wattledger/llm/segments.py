"""Split texts into overlapping segments so that identical byte windows get the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Schleimer et
al., "Winnowing", 2003), which depends only on the window's bytes. A segment is a run of windows
that share one occurrence of their anchor. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from wattledger.llm.arrays import group_start_mask, runs, splitmix64_hash

# ``document`` and ``version`` identify a text, and ``origin`` is the offset in that text of the
# piece the segment came from. ``rivals`` is the number of distinct segments with this anchor, or
# one of the status codes ``DUPLICATE`` and ``HOT_ANCHOR``.
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("digest", "<u8"),
        ("document", "<i8"),
        ("version", "<i8"),
        ("origin", "<i4"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("rivals", "<i4"),
    ]
)
DUPLICATE = -1
HOT_ANCHOR = -2

_WINDOWS_PER_CHUNK = 1 << 18
_SEGMENTS_PER_CHUNK = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(
    doc_id: int, version: int, origin: int, piece: bytes, window: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the segments of a piece of text in order, one array per chunk."""
    for chunk_start in range(0, len(piece) - window + 1, _WINDOWS_PER_CHUNK):
        data = piece[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1]
        hashes = _substring_hashes(data, anchor_bytes)
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        starts, window_counts = runs(group_start_mask(anchor_positions))
        sizes = window_counts + window - 1
        spans = map(slice, starts.tolist(), (starts + sizes).tolist())

        segments = np.empty(len(starts), SEGMENT_DTYPE)
        segments["anchor"] = splitmix64_hash(hashes[anchor_positions[starts]]).view(
            np.int64
        )
        segments["digest"] = [xxh3_64_intdigest(data[span]) for span in spans]
        segments["document"], segments["version"], segments["origin"] = (
            doc_id,
            version,
            origin,
        )
        segments["start"], segments["size"], segments["rivals"] = (
            origin + chunk_start + starts,
            sizes,
            1,
        )
        yield segments


def rebatch_segments(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch segments into arrays of bounded size, regardless of text length or batch size."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= _SEGMENTS_PER_CHUNK * SEGMENT_DTYPE.itemsize:
            yield np.frombuffer(buffer, SEGMENT_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, SEGMENT_DTYPE)


def compare_segments(segments: np.ndarray, max_group_size: float) -> np.ndarray:
    """Return the segments in input order, with ``rivals`` computed within each anchor group.

    A segment identical to an earlier one is permanently marked ``DUPLICATE``. The rest of the group
    is marked ``HOT_ANCHOR`` if it has more than ``max_group_size`` segments, or if one of them
    already has that status. A segment listed twice is returned once.
    """
    anchor_order = np.argsort(segments["anchor"])
    anchor_order = anchor_order[segments["rivals"][anchor_order] != DUPLICATE]
    _, group_sizes = runs(group_start_mask(segments["anchor"][anchor_order]))
    rows = np.sort(anchor_order[(group_sizes > 1).repeat(group_sizes)])
    keys = [
        segments[name][rows]
        for name in ("anchor", "digest", "document", "version", "start")
    ]
    order = np.lexsort(keys[::-1])
    rows, keys = rows[order], [key[order] for key in keys]

    group_ids = group_start_mask(keys[0]).cumsum() - 1
    is_original = group_start_mask(*keys[:2])
    distinct_counts = np.bincount(group_ids, is_original)
    is_hot = (distinct_counts > max_group_size) | (
        np.bincount(group_ids, segments["rivals"][rows] == HOT_ANCHOR) > 0
    )
    statuses = segments["rivals"].copy()
    statuses[rows] = np.where(
        is_original, np.where(is_hot, HOT_ANCHOR, distinct_counts)[group_ids], DUPLICATE
    )

    redundant_rows = rows[~group_start_mask(*keys)]
    compared = np.delete(segments, redundant_rows)
    compared["rivals"] = np.delete(statuses, redundant_rows)
    return compared


def merge_overlapping_duplicates(segments: np.ndarray) -> np.ndarray:
    """Merge each run of overlapping duplicates into one segment. Input must be in text order."""
    is_duplicate = segments["rivals"] == DUPLICATE
    starts = segments["start"]
    ends = starts + segments["size"]
    is_first = (
        group_start_mask(segments["document"], segments["version"], is_duplicate)
        | ~is_duplicate
    )
    is_first[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    run_starts, run_lengths = runs(is_first)
    merged = segments[run_starts]
    merged["size"] = ends[run_starts + run_lengths - 1] - starts[run_starts]
    return merged


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring by repeatedly combining hashes of shorter ones."""
    current_length = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(
            len(data) - current_length + 1, f"<u{current_length}", data, strides=(1,)
        )
        * _HASH_MULTIPLIER
    )
    while step := min(current_length, length - current_length):
        hashes = ((hashes ^ (hashes >> 29))[:-step] * _HASH_MULTIPLIER) + hashes[step:]
        current_length += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each ``width`` consecutive hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)
