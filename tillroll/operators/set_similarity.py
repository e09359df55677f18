"""Nearest neighbour search by Jaccard similarity.

Short sets are joined on a shared subset, since a short set has few subsets large enough to reach
the threshold. Among targets with the same overlap with a query, the smallest is the most similar.
Keeping one target per subset therefore gives the exact answer at a cost linear in the set count.

If either set is too long for that, the pair is found by MinHash locality-sensitive hashing (LSH).
Two sets agree on a band of n MinHashes with probability similarity ** n. With 48 bands of three, a
pair at 0.6 is missed less than once in 100,000 times, however many sets there are. A query is
compared with every target in its buckets, so the cost is quadratic in dense buckets. These are
split into bounded tiles, each a matrix product that emits only the best match for each query.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import first_per_key
from tillroll.operators.frames import repartition_before_explode, union_all
from tillroll.operators.joins import lookup
from tillroll.operators.running import with_row_number
from tillroll.scratch import materialize

# Words processed at a time when building a tile's matrices; bounds memory even for long sets.
_WORD_CHUNK_SIZE = 2048
# Above this many subsets, their hashes take more space than the set's words in its LSH buckets.
_MAX_SUBSETS = 512
_MASK_BITS = 31


def find_most_similar_sets(
    queries: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar target for each query, if its similarity is at least ``threshold``.

    Both inputs have ``id`` and ``words``, a non-empty array without duplicates. The result has
    ``id``, ``target_id`` and the exact ``similarity``. Ties are broken by smallest ``target_id``.
    """
    set_size = F.size("words")
    masks = _subset_masks(threshold)
    queries = queries.select(
        "id", "words", F.monotonically_increasing_id().alias("number")
    )
    targets = with_row_number(
        targets.select("id", "words"), [], [set_size, "id"], "number"
    )
    queries = materialize(queries)
    targets = materialize(targets)

    is_long = set_size > len(masks)
    candidate_dfs = [
        _match_by_subsets(queries.filter(~is_long), targets.filter(~is_long), masks)
    ]
    if (
        min_long_size := queries.union(targets)
        .filter(is_long)
        .agg(F.min(set_size))
        .first()[0]
    ):
        can_match_long = set_size / min_long_size >= threshold
        candidate_dfs.append(
            find_candidate_pairs(
                queries.filter(is_long), targets.filter(can_match_long)
            )
        )
        if len(masks) / min_long_size >= threshold:
            short_queries = queries.filter(~is_long & can_match_long)
            candidate_dfs.append(
                find_candidate_pairs(short_queries, targets.filter(is_long))
            )
    matches = union_all(candidate_dfs).filter(F.col("similarity") >= threshold)
    return first_per_key(matches, ["id"], -F.col("similarity"), "target_id")


def _subset_masks(threshold: float) -> list[list[int]]:
    """Return bitmasks of the subsets a similar set may share, for each short set size from 1."""
    masks = []
    for size in range(1, _MASK_BITS + 1):
        overlaps = [
            overlap for overlap in range(1, size + 1) if overlap / size >= threshold
        ]
        if sum(comb(size, overlap) for overlap in overlaps) > _MAX_SUBSETS:
            break
        bits = [1 << i for i in range(size)]
        masks.append(
            [
                sum(subset)
                for overlap in overlaps
                for subset in combinations(bits, overlap)
            ]
        )
    return masks


def _match_by_subsets(
    queries: DataFrame, targets: DataFrame, masks: list[list[int]]
) -> DataFrame:
    """For each query and overlap size, return the matching target with the lowest ``number``."""
    subset_index = (
        _hash_subsets(targets, masks)
        .groupBy("subset")
        .agg(F.min("number").alias("target"))
    )
    jaccard_expr = (
        "size(array_intersect(words, others)) / size(array_union(words, others))"
    )
    return (
        lookup(_hash_subsets(queries, masks), subset_index, "subset", "inner")
        .groupBy("number", "overlap")
        .agg(F.min("target").alias("target"))
        .join(queries, "number")
        .join(targets.toDF("target_id", "others", "target"), "target")
        .selectExpr("id", "target_id", f"{jaccard_expr} AS similarity")
    )


def _hash_subsets(sets: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Emit a row per subset: the set's ``number``, size ``overlap`` and 64-bit hash ``subset``."""
    hashed = sets.selectExpr(
        "number", "transform(words, word -> xxhash64(word)) AS hashes"
    )
    masks_by_size = F.from_json(F.lit(json.dumps(masks)), "array<array<int>>")
    masked_hashes = (
        f"IF(getbit(mask, {n}) = 1, get(hashes, {n}), 0L)" for n in range(len(masks))
    )
    return (
        repartition_before_explode(hashed, "number")
        .withColumn("mask", F.explode(F.get(masks_by_size, F.size("hashes") - 1)))
        .selectExpr(
            "number",
            "bit_count(mask) AS overlap",
            f"{' ^ '.join(masked_hashes)} AS subset",
        )
    )


def find_candidate_pairs(
    queries: DataFrame,
    targets: DataFrame,
    num_bands: int = 48,
    hashes_per_band: int = 3,
    tile_size: int = 512,
) -> DataFrame:
    """Return each query's best match per tile as distinct ``id``, ``target_id``, ``similarity``.

    An LSH bucket's tiles cover all its pairs, with at most about ``tile_size`` sets per side.
    Ties are broken by smallest target ID.
    """
    sets = union_all(
        df.select("id", "words", F.lit(is_query).alias("is_query"))
        for df, is_query in ((queries, True), (targets, False))
    )
    id_type = sets.schema["id"].dataType.simpleString()
    return (
        _group_into_tiles(
            _assign_lsh_buckets(sets, num_bands, hashes_per_band), tile_size
        )
        .mapInArrow(
            _best_matches_in_tiles,
            f"id {id_type}, target_id {id_type}, similarity double",
        )
        .distinct()
    )


def _assign_lsh_buckets(
    sets: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    minhashes = (
        F.expr(f"array_min(transform(hashes, word -> xxhash64(word, tree, {i})))")
        for i in range(hashes_per_band)
    )
    hashed = sets.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
    return (
        repartition_before_explode(hashed, "id")
        .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select(*sets.columns, F.xxhash64(*minhashes).alias("bucket"))
    )


def _group_into_tiles(bucketed_sets: DataFrame, tile_size: int) -> DataFrame:
    """Return a row per tile: ``members`` (queries, then targets) and the count of ``queries``."""
    block_counts = bucketed_sets.groupBy("bucket").agg(
        F.expr(f"ceil(count_if(is_query) / {tile_size}) AS query_blocks"),
        F.expr(f"ceil(count_if(NOT is_query) / {tile_size}) AS target_blocks"),
    )
    replicated = (
        lookup(
            bucketed_sets,
            block_counts.filter("query_blocks > 0 AND target_blocks > 0"),
            "bucket",
            "inner",
        )
        .selectExpr(
            "bucket",
            "is_query",
            "struct(id, words) AS member",
            "pmod(xxhash64(id), IF(is_query, query_blocks, target_blocks)) AS own",
            "explode(sequence(0L, IF(is_query, target_blocks, query_blocks) - 1)) AS other",
        )
        .withColumn("query_block", F.expr("IF(is_query, own, other)"))
        .withColumn("target_block", F.expr("IF(is_query, other, own)"))
    )
    tile_keys = ["bucket", "query_block", "target_block"]
    return (
        repartition_before_explode(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(IF(is_query, member, NULL)) AS queries"),
            F.expr("sort_array(collect_list(IF(is_query, NULL, member))) AS targets"),
        )
        .filter("size(queries) > 0 AND size(targets) > 0")
        .selectExpr("concat(queries, targets) AS members", "size(queries) AS queries")
    )


def _best_matches_in_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sets = batch["members"].flatten().flatten()
        word_ids = sets.flatten().dictionary_encode().indices.to_numpy()
        set_sizes = sets.value_lengths().to_numpy()
        set_offsets = np.concatenate([[0], np.cumsum(set_sizes)])
        tile_ends = np.cumsum(batch["members"].value_lengths().to_numpy())
        matches = []
        for start, end, num_queries in zip(
            [0, *tile_ends], tile_ends, batch["queries"].to_pylist()
        ):
            scores = _similarity_matrix(
                word_ids[set_offsets[start] : set_offsets[end]],
                set_sizes[start:end],
                num_queries,
            )
            best_targets = start + num_queries + scores.argmax(axis=1)
            matches.append(
                (start + np.arange(num_queries), best_targets, scores.max(axis=1))
            )
        if matches:
            query_indices, target_indices, similarities = map(
                np.concatenate, zip(*matches)
            )
            columns = [
                ids.take(query_indices),
                ids.take(target_indices),
                pa.array(similarities),
            ]
            yield pa.record_batch(columns, ["id", "target_id", "similarity"])


def _similarity_matrix(
    word_ids: np.ndarray, set_sizes: np.ndarray, num_queries: int
) -> np.ndarray:
    """Compute Jaccard similarity of the first ``num_queries`` flattened sets against the rest."""
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    vocabulary, word_ids = np.unique(word_ids, return_inverse=True)
    present_by_side = np.zeros((2, len(vocabulary)), bool)
    present_by_side[(set_indices < num_queries).astype(int), word_ids] = True
    is_shared = present_by_side.all(axis=0)
    col_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[word_ids]
    num_shared = int(is_shared.sum())
    overlaps = np.zeros((num_queries, len(set_sizes) - num_queries))
    for start in range(0, num_shared, _WORD_CHUNK_SIZE):
        incidence = np.zeros(
            (len(set_sizes), min(num_shared - start, _WORD_CHUNK_SIZE)), np.float32
        )
        in_chunk = (col_indices >= start) & (col_indices < start + _WORD_CHUNK_SIZE)
        incidence[set_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += incidence[:num_queries] @ incidence[num_queries:].T
    return overlaps / (
        set_sizes[:num_queries, None] + set_sizes[num_queries:] - overlaps
    )
