"""Exact near-duplicate search over embeddings, prefiltered by tiled int8 matrix products.

A unit vector x is quantised to x' (int8 codes times a scale), with error e = |x - x'|. By the
Cauchy-Schwarz inequality, x.y <= x'.y' + e_x + e_y + e_x e_y, so a pair whose bound is below the
threshold cannot match. Only the codes are replicated to every tile. Full vectors are shuffled only
for the few rows with a candidate match in that tile, and only candidate pairs are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.batches import make_arrow_udf, flatten_strings, expand_struct
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.scratch import TemporaryTables, materialize

_GROUP_KEYS = ("label", "dimensions")
_TILE_KEYS = (*_GROUP_KEYS, "low", "high")
_ROUNDING_TOLERANCE = (
    1e-5  # well above the float32 rounding error in computing the bound
)
_MAX_EXACT_FLOAT32_DIMENSIONS = (
    2**24 // 127**2
)  # limit for exact int8 dot products in float32
_MAX_GATHERED_VALUES = 1 << 20
_STRIP_ROWS = 512  # vectors per operand of each matrix product


class QuantisedVectors(NamedTuple):
    """Int8 codes with a per-row scale and quantisation error (distance from the unit vector)."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    block_bytes: int = 8 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Find near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows with the same non-null label are linked if their double-precision cosine similarity is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    row is marked ``kept``. Each label's distinct vectors are hash-partitioned into enough blocks to
    keep all tasks busy, each with at most about ``block_bytes`` of codes. A task compares two
    blocks and returns one row per linked vector, never one per pair.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different lengths are never linked to each other. Every row counts as a vector, even
    if its id is null or duplicated. Other columns are ignored. Empty input gives an empty result.
    """
    if threshold > 1:
        raise ValueError("threshold must be at most 1")
    df = embeddings.select(id_col, label_col, vector_col).toDF("id", "label", "vector")
    is_valid = (
        F.isnotnull("label")
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
        & F.exists("vector", lambda value: value != 0)
    )
    content_hash = F.unhex(F.md5(F.to_json(F.struct("label", "vector"))))
    df = df.withColumn("node", F.when(is_valid, content_hash))

    with TemporaryTables(embeddings.sparkSession) as temp_tables:
        df = temp_tables.keep(df)
        distinct_df = temp_tables.keep(
            df.dropna(subset="node")
            .groupBy("node", "label", F.size("vector").alias("dimensions"))
            .agg(F.first("vector"), F.count("*"), F.min("id"))
            .toDF("node", *_GROUP_KEYS, "vector", "copies", "least_id")
        )
        links_df = temp_tables.keep(
            _find_links_per_tile(distinct_df, threshold, block_bytes)
        )
        components_df = connected_components(
            links_df.select("node", "leader"), keep=temp_tables.keep
        )
        nodes_df = (
            distinct_df.select("node", "copies", "least_id")
            .join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(components_df, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        min_ids_df = nodes_df.groupBy("component").agg(
            F.min("least_id").alias("smallest")
        )
        joined_df = lookup(
            df.select("id", "node"), lookup(nodes_df, min_ids_df, "component"), "node"
        )
        component_id = F.coalesce("smallest", "id")
        return materialize(
            joined_df.select(
                F.col("id").alias(id_col),
                F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise finite, non-zero rows to unit length and quantise them to int8."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
    return QuantisedVectors(
        codes, scales[:, 0].astype(np.float32), errors.astype(np.float32)
    )


def compute_cosine_upper_bounds(a: QuantisedVectors, b: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of each row of ``a`` with each of ``b``."""
    # Compute the integer products with floating-point BLAS, in a dtype that represents them exactly.
    dtype = (
        np.float32 if a.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSIONS else np.float64
    )
    bounds = a.codes.astype(dtype) @ b.codes.astype(dtype).T
    bounds *= a.scales[:, None]
    bounds *= b.scales
    bounds += a.errors[:, None] * (1 + b.errors.max(initial=0))
    bounds += b.errors + _ROUNDING_TOLERANCE
    return bounds


def _find_links_per_tile(
    distinct_df: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Return the ``links`` count and component root (``leader``) per tile and linked ``node``."""
    spark = distinct_df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    # Each vector's codes are replicated to one tile per block, so keep the block count low.
    blocks_for_memory = F.ceil(F.count("*") * F.col("dimensions") / block_bytes)
    blocks_for_parallelism = F.least(
        F.ceil(F.count("*") / _STRIP_ROWS), F.lit(math.isqrt(2 * num_partitions))
    )
    block_counts_df = distinct_df.groupBy(*_GROUP_KEYS).agg(
        F.greatest(blocks_for_memory, blocks_for_parallelism).alias("blocks")
    )
    encode_udf = make_arrow_udf(
        spark, _encode_vectors, "codes binary, scale float, error float"
    )
    tiled_df = (
        expand_struct(distinct_df, encode_udf("vector"))
        .transform(lookup, block_counts_df, _GROUP_KEYS)
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "node", "codes", "scale", "error")
    )
    candidates_df = group_by_tile(tiled_df).applyInArrow(
        lambda tile: _filter_tile_candidates(tile, threshold),
        tiled_df.drop("codes", "scale", "error").schema,
    )
    candidate_vectors_df = candidates_df.join(
        distinct_df.select("node", "vector", "copies"), "node"
    )
    return group_by_tile(candidate_vectors_df).applyInArrow(
        lambda tile: _verify_tile_links(tile, threshold),
        "node binary, links bigint, leader binary",
    )


def _encode_vectors(vectors: pa.Array) -> list[tuple]:
    lengths = vectors.value_lengths().to_numpy()
    encoded = {}
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        codes, scales, errors = quantise(_to_matrix(vectors.take(indices)))
        encoded.update(
            zip(
                indices.tolist(),
                zip(map(bytes, codes), scales.tolist(), errors.tolist()),
            )
        )
    return [encoded[i] for i in range(len(vectors))]


def _filter_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows that have at least one candidate match within the tile."""
    codes = (
        flatten_strings(tile["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    quantised = QuantisedVectors(
        codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
    )
    is_candidate = np.zeros(len(tile), bool)
    for a, b in _iter_candidate_pairs(tile, quantised, threshold):
        is_candidate[a] = is_candidate[b] = True
    return tile.drop_columns(["codes", "scale", "error"]).filter(is_candidate)


def _verify_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _rescale_vectors(_to_matrix(tile["vector"].combine_chunks()))
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    leader = np.arange(len(tile))
    for a, b in _iter_candidate_pairs(tile, quantise(vectors), threshold):
        is_link = (
            _compute_dot_products(vectors, a, b) / (norms[a] * norms[b]) >= threshold
        )
        a, b = a[is_link], b[is_link]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        leader = _union_components(leader, a, b)
    leader_nodes = tile["node"].take(leader)
    return pa.table(
        {"node": tile["node"], "links": link_counts, "leader": leader_nodes}
    ).filter(link_counts > 0)


def _iter_candidate_pairs(
    tile: pa.Table, quantised: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, strip by strip, the row indices of pairs whose upper bound meets ``threshold``."""
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()

    def split_into_strips(block_id: int) -> list[tuple[np.ndarray, QuantisedVectors]]:
        indices = np.flatnonzero(block_ids == block_id)
        strips = np.split(indices, range(_STRIP_ROWS, len(indices), _STRIP_ROWS))
        return [
            (rows, QuantisedVectors(*(field[rows] for field in quantised)))
            for rows in strips
        ]

    column_strips = split_into_strips(high)
    for strip_idx, (rows, row_vectors) in enumerate(split_into_strips(low)):
        for columns, column_vectors in column_strips[strip_idx if low == high else 0 :]:
            i, j = np.nonzero(
                compute_cosine_upper_bounds(row_vectors, column_vectors) >= threshold
            )
            is_unique_pair = (rows[i] < columns[j]) | (low != high)
            yield rows[i[is_unique_pair]], columns[j[is_unique_pair]]


def _compute_dot_products(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    products = np.empty(len(a))
    batch_size = _MAX_GATHERED_VALUES // vectors.shape[1] + 1
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum("ij,ij->i", vectors[a[batch]], vectors[b[batch]])
    return products


def _union_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each ``a``-``b`` pair; return each row's root (smallest index)."""
    while (is_disjoint := leader[a] != leader[b]).any():
        a = leader[a[is_disjoint]]
        b = leader[b[is_disjoint]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return leader


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale to near unit size by a power of two, preserving cosines exactly."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
