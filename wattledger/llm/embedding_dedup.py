"""Near-duplicate embedding detection: bucket by spherical-cap filter, then verify exact cosine.

Candidate pairs are never shuffled. Tasks compare tiles of a filter's vectors and return only each
vector's link count and enough edges to preserve the connected components. Each pair is counted
once, in the first filter both vectors share.

A large group of duplicates or near duplicates would still need quadratic work. Vectors within half
the threshold angle of a centroid form a clique, so their links are counted without comparing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wattledger.llm.arrays import runs, label_components
from wattledger.llm.cap_filters import CapFilters
from wattledger.llm.corpus import read_table
from wattledger.llm.tasks import replicate_to_tiles, map_batches, map_groups
from wattledger.operators.components import find_connected_components
from wattledger.session import materialize

# Expected number of vectors passing each filter if the vectors were uniformly distributed.
_RANDOM_COLLISION_LOAD = 0.02
_MIN_CLIQUE = 16
_ROUNDING_MARGIN = 1e-9

_TILE_KEYS = ["filter", "low_block", "high_block"]


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the representative of its component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked only if the cosine similarity of their ``embedding`` values, in double
    precision, is at least ``min_cosine``. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. ``component_id`` is the smallest id
    in the connected component, and the row with that id is kept.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    Neither are vectors of different dimensions. A row with a null id has no component and is kept.
    Rows with the same id are treated as one, using their lexicographically smallest valid
    normalized vector. Other columns are ignored.
    """
    if not (0.5 <= min_cosine < 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must lie from 0.5 to below 1, and recall between 0 and 1."
        )
    vectors = materialize(_normalize_valid_vectors(embeddings))
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("unit"))).first()
    filters = CapFilters(
        dimensions or 0, _RANDOM_COLLISION_LOAD / max(count, 100), min_cosine, recall
    )

    candidates = materialize(
        vectors.join(_with_shared_filters(vectors, filters), "vec_id")
    )
    candidates = materialize(_with_cliques(candidates, min_cosine))
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    schema = "vec_id long, star long, links long"
    verified = map_groups(
        _assign_tiles(candidates, block_rows), _TILE_KEYS, verify, schema
    )
    star_edges = materialize(verified.unionByName(_clique_star_edges(candidates)))

    link_counts = star_edges.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = link_counts.join(
        find_connected_components(star_edges, "vec_id", ["star"]), "vec_id", "left"
    )
    return (embeddings.select("vec_id").join(components, "vec_id", "left")).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("root", "vec_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _normalize_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one L2-normalized vector, ``unit``, per ``vec_id``, dropping invalid vectors."""

    def normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for ids, vectors in _iter_matrices(batches):
            max_abs = np.abs(vectors).max(axis=1, keepdims=True)
            is_valid = (np.isfinite(max_abs) & (max_abs > 0)).ravel()
            # Scaling by a power of two is exact and avoids overflow and underflow when squaring.
            vectors = np.ldexp(vectors[is_valid], -np.frexp(max_abs[is_valid])[1])
            yield ids[is_valid], list(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            )

    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    df = df.filter(col("vec_id").isNotNull() & (F.size("embedding") > 0))
    unit_vectors = map_batches(df, normalize_batches, "vec_id long, unit array<double>")
    return unit_vectors.groupBy("vec_id").agg(F.min("unit").alias("unit"))


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, matrix)`` for each vector length in each batch, converting nulls to NaN."""
    for ids, vectors in (batch.columns for batch in batches):
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
            yield ids.to_numpy()[indices], values.reshape(-1, length)


def _with_shared_filters(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Return the sorted ``filters`` that each vector shares with at least one other vector.

    ``crowd`` is the one with the most vectors, or null if it has fewer than ``_MIN_CLIQUE``.
    """

    def assign_filters(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for ids, unit_vectors in _iter_matrices(batches):
            filter_ids, offsets = filters.passed(unit_vectors)
            yield ids, np.full(
                len(ids), unit_vectors.shape[1]
            ), pa.ListArray.from_arrays(offsets, filter_ids)

    schema = "vec_id long, length int, passed array<long>"
    assignments = materialize(map_batches(vectors, assign_filters, schema))
    memberships = assignments.withColumn("filter", explode("passed")).select(
        "vec_id", (col("filter") * filters.dimensions + col("length")).alias("filter")
    )
    bucket_sizes = (
        memberships.groupBy("filter")
        .agg(F.count("*").alias("load"))
        .filter(col("load") > 1)
    )
    largest_bucket = max_by("filter", struct("load", "filter"))
    return (
        memberships.join(materialize(bucket_sizes), "filter").groupBy("vec_id")
    ).agg(
        sort_array(collect_list("filter")).alias("filters"),
        when(F.max("load") >= _MIN_CLIQUE, largest_bucket).alias("crowd"),
    )


def _with_cliques(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Set ``clique`` to ``crowd`` for vectors within half the threshold angle of its centroid."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    coordinates = vectors.dropna(subset="crowd").select("crowd", posexplode("unit"))
    sums = coordinates.groupBy("crowd", "pos").agg(F.sum("col").alias("total"))
    centroid = sort_array(collect_list(struct("pos", "total")))["total"]
    centroids = sums.groupBy("crowd").agg(centroid.alias("centre"))
    cos_half_angle = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    centroids = materialize(
        centroids.withColumn("bar", cos_half_angle * sqrt(dot("centre", "centre")))
    )

    # Fall back to the vector's first filter when `crowd` is null to avoid skew on null join keys.
    join_condition = (
        coalesce(vectors["crowd"], vectors["filters"][0]) == centroids["crowd"]
    )
    clique = when(dot("unit", "centre") > col("bar"), vectors["crowd"]).alias("clique")
    return vectors.join(centroids, join_condition, "left").select(
        "vec_id", "unit", "filters", clique
    )


def _clique_star_edges(vectors: DataFrame) -> DataFrame:
    members = vectors.select("vec_id", "clique").dropna()
    link_count = (F.count("*") - 1).alias("links")
    cliques = materialize(
        members.groupBy("clique").agg(F.min("vec_id").alias("star"), link_count)
    )
    return members.join(cliques, "clique").drop("clique")


def _assign_tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each filter's vectors into blocks and replicate them to tiles (block pairs).

    The filter's largest clique gets dedicated blocks, paired only with the remaining (open) blocks.
    ``counted_at`` lists a vector's earlier filters and its clique, to avoid double-counting pairs.
    """
    memberships = vectors.select(
        "vec_id", "clique", posexplode("filters").alias("earlier", "filter")
    )
    counts = memberships.groupBy("filter", "clique").agg(
        F.count("*").alias("vectors"), F.count("clique").alias("members")
    )
    open_rows = F.sum("vectors") - F.max("members")
    # Sizing clique blocks like the open blocks bounds the extra replication by the clique size.
    clique_block_rows = least(greatest(open_rows, lit(_MIN_CLIQUE)), lit(block_rows))
    layouts = counts.groupBy("filter").agg(
        max_by("clique", struct("members", "clique")).alias("largest"),
        ceil(F.max("members") / clique_block_rows).alias("clique_blocks"),
        ceil(open_rows / block_rows).alias("open_blocks"),
    )
    joined = memberships.join(
        materialize(layouts.filter(col("open_blocks") > 0)), "filter"
    )
    joined = joined.join(vectors.drop("clique"), "vec_id")

    id_hash = xxhash64("vec_id")
    open_blocks = col("open_blocks")
    in_largest_clique = col("clique") == col("largest")
    block = when(in_largest_clique, open_blocks + pmod(id_hash, "clique_blocks"))
    block = block.otherwise(pmod(id_hash, open_blocks))
    num_paired_blocks = when(in_largest_clique, open_blocks).otherwise(
        open_blocks + col("clique_blocks")
    )
    counted_at = array_compact(
        array_append(F.slice("filters", 1, "earlier"), col("clique"))
    )
    return replicate_to_tiles(joined, block, num_paired_blocks).select(
        *_TILE_KEYS, "block", "vec_id", "unit", counted_at.alias("counted_at")
    )


def _verify_tiles(
    batch: pa.RecordBatch, is_first: np.ndarray, min_cosine: float
) -> Iterator:
    """Yield each tile's linked vector ids with their tile-local component label and link count."""
    ids = batch["vec_id"].to_numpy()
    block = batch["block"].to_numpy()
    in_low, in_high = (
        block == batch[side].to_numpy() for side in ("low_block", "high_block")
    )
    values = batch["unit"].values.to_numpy()
    offsets = batch["unit"].offsets.to_numpy()
    results = []
    for start, size in zip(*runs(is_first)):
        tile = slice(start, start + size)
        unit_vectors = values[offsets[start] : offsets[start + size]].reshape(size, -1)
        low = in_low[tile].nonzero()[0]
        high = in_high[tile].nonzero()[0]
        is_similar = unit_vectors[low] @ unit_vectors[high].T >= min_cosine
        if len(low) == len(high) == size:
            is_similar &= low[:, None] < high
        if is_similar.any():
            incidence = _incidence_matrix(batch["counted_at"][tile])
            left, right = np.nonzero(
                is_similar & (incidence[low] @ incidence[high].T == 0)
            )
            endpoints = ids[tile][low[left]], ids[tile][high[right]]
            results.append(
                (
                    *label_components(*endpoints),
                    np.unique(endpoints, return_counts=True)[1],
                )
            )
    if results:
        yield map(np.concatenate, zip(*results))


def _incidence_matrix(lists: pa.ListArray) -> np.ndarray:
    """Build a 0/1 matrix with a row per list and a column per value that occurs more than once."""
    rows = np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())
    _, columns, counts = np.unique(
        lists.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    entry_mask = is_shared[columns]
    matrix = np.zeros((len(lists), is_shared.sum()), np.float32)
    matrix[rows[entry_mask], is_shared.cumsum()[columns[entry_mask]] - 1] = 1
    return matrix
