"""Near-duplicate detection with SimHash, using an anchor-points similarity join on fingerprints.

The join follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the codewords
of a covering code. Each fingerprint is replicated to every anchor within the covering radius plus
the distance threshold, which includes the nearest anchor of every matching fingerprint.

A code over all 64 bits would need ten thousand replicas at distance 3. Instead, the bits are split
into enough bands that matching fingerprints differ by at most one bit in some band, and each band
is covered by a Hamming code of radius 1. Distance 3 needs two 31-bit bands and at most 32 replicas.
The join has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wattledger.llm.arrays import chunk_by_size, concat_ranges, runs, label_components
from wattledger.llm.corpus import bytes_of, read_table
from wattledger.llm.tasks import (
    replicate_to_tiles,
    map_groups,
    per_row,
    with_computed_columns,
)
from wattledger.operators.components import find_connected_components
from wattledger.session import materialize

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 14
_COMPARISONS_PER_CHUNK = 1 << 20


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts with no words have fingerprint 0
    and are linked as usual. Rows with the same id each get a result and share a component. A row
    with a null id adds no links, and takes the component of an identical fingerprint, if any.
    Other columns are ignored.
    """
    fingerprints = with_fingerprints(documents, shingle_size).select(
        "doc_id", "fingerprint"
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, rows_per_block: int = 4096
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the join. To limit skew, an anchor with more than
    ``rows_per_block`` distinct fingerprints is split across tasks.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31.")
    distinct_fingerprints = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    distinct_fingerprints = materialize(distinct_fingerprints)

    edges = _link_by_anchor(
        _explode_by_anchor(distinct_fingerprints, max_distance),
        max_distance,
        rows_per_block,
    )
    edges = edges.unionByName(_link_by_id(fingerprints, distinct_fingerprints))
    roots = find_connected_components(materialize(edges), "first_id", ["star"])
    components = distinct_fingerprints.join(roots, "first_id", "left").select(
        "fingerprint", coalesce("root", "first_id").alias("component_id")
    )
    labelled = fingerprints.join(components, "fingerprint", "left")
    return labelled.select("doc_id", "fingerprint", "component_id")


def with_fingerprints(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add the SimHash ``fingerprint``: the bits set in more than half of the shingle hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_size`` words is a single shingle.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive.")
    compute = per_row(lambda text: (_compute_fingerprint(text, shingle_size),))
    return with_computed_columns(
        documents, compute, "fingerprint long", bytes_of("text")
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _explode_by_anchor(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to every codeword within two bits of one of its bands.

    In a Hamming code the syndrome is the XOR of the 1-based positions of the set bits, and
    codewords have syndrome 0. They are therefore found by flipping two positions whose XOR is the
    syndrome, where position 0 is a no-op and gives the nearest codeword.
    """
    num_bands = max_distance // 2 + 1
    num_parity_bits = (64 // num_bands + 1).bit_length() - 1
    code_length = 2**num_parity_bits - 1

    def parity(index: int) -> Column:
        mask = sum(1 << bit for bit in range(code_length) if (bit + 1) >> index & 1)
        return bit_count(col("word").bitwiseAND(mask)) % 2

    def bit_mask(position: Column) -> Column:
        shifted = call_function("shiftleft", lit(1).cast("long"), position)
        return shiftrightunsigned(shifted, 1)

    band_words = [
        shiftrightunsigned("fingerprint", band * code_length).bitwiseAND(
            2**code_length - 1
        )
        + (band << code_length)
        for band in range(num_bands)
    ]
    replicas = (
        fingerprints.withColumn("word", explode(array(*band_words)))
        .withColumn(
            "syndrome",
            sum(parity(index) * 2**index for index in range(num_parity_bits)),
        )
        .withColumn("flip", explode(lit(list(range(code_length + 1)))))
    )
    flip = col("flip")
    other_flip = col("flip").bitwiseXOR(col("syndrome"))
    return replicas.filter((flip == 0) | (flip < other_flip)).select(
        col("word")
        .bitwiseXOR(bit_mask(flip))
        .bitwiseXOR(bit_mask(other_flip))
        .alias("anchor"),
        (flip == 0).alias("is_nearest"),
        "fingerprint",
        col("first_id").cast("long"),
    )


def _link_by_anchor(
    replicas: DataFrame, max_distance: int, rows_per_block: int
) -> DataFrame:
    """Return (``first_id``, ``star``) edges, where ids with the same ``star`` are connected."""
    block_counts = replicas.groupBy("anchor").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    hot_anchors = materialize(block_counts.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tiles = replicate_to_tiles(
        replicas.join(hot_anchors, "anchor", "left"), block_id, num_blocks
    ).drop("block", "blocks")
    compare = partial(_compare_tiles, max_distance=max_distance)
    tile_keys = ["anchor", "low_block", "high_block"]
    return map_groups(tiles, tile_keys, compare, "first_id long, star long")


def _compare_tiles(
    batch: pa.RecordBatch, is_first: np.ndarray, max_distance: int
) -> Iterator:
    """Compare each ``is_nearest`` fingerprint with its whole tile; reduce matches to star edges."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    ids = batch["first_id"].to_numpy()
    nearest_rows = np.flatnonzero(batch["is_nearest"].to_numpy(zero_copy_only=False))
    tile_ids = is_first.cumsum()[nearest_rows] - 1
    starts, sizes = (values[tile_ids] for values in runs(is_first))
    for chunk in chunk_by_size(sizes, _COMPARISONS_PER_CHUNK):
        left = nearest_rows[chunk].repeat(sizes[chunk])
        right = concat_ranges(starts[chunk], sizes[chunk])
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        is_match &= fingerprints[left] < fingerprints[right]
        yield label_components(ids[left[is_match]], ids[right[is_match]])


def _link_by_id(fingerprints: DataFrame, distinct_fingerprints: DataFrame) -> DataFrame:
    """Return star edges that connect different fingerprints with the same ``doc_id``."""
    has_conflict = (F.min("fingerprint") != F.max("fingerprint")).alias("differ")
    conflicting_ids = fingerprints.groupBy("doc_id").agg(has_conflict).filter("differ")
    versions = fingerprints.join(conflicting_ids, "doc_id", "semi").join(
        distinct_fingerprints, "fingerprint"
    )
    return versions.select("first_id", col("doc_id").alias("star"))
