"""Compute the word shingles of each document, ranked by document frequency.

Most shingles occur only once in a corpus and cannot produce a match, so each document is reduced to
its shingle count and its shared shingles. A shingle is a 56-bit hash. A shared shingle stores its
frequency level in the high byte, so a numeric sort puts the rarest first.

Shingles are shuffled in packed binary blocks, at about eight bytes per shingle, rather than as
rows. To avoid skew, the most common shingles are counted up front and partitioned by document id,
so no task receives every document containing one. When there are too many buckets for a task to
fill a block for each, blocks are routed through intermediate shuffle stages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    release_memory,
    broadcast_model,
    split_words,
)
from tillroll.scratch import TemporaryTables

HASH_BITS = 56

_SHINGLES_PER_BUCKET = 1_000_000
_FAN_OUT = 1 << 14
_MAX_COMMON = 1 << 20
_COMMON_FROM = 1024
_BATCH_FREQUENCY_THRESHOLD = 3
_PACKED_BLOCK_SCHEMA = "bucket int, content binary"
_SHINGLE_SET_SCHEMA = "id bigint, size bigint, digest binary, shared array<bigint>"


def frequency_level(count: np.ndarray | int) -> np.ndarray:
    """Map a document frequency to a log-scale level: two per doubling, and 0 for one document."""
    return (2 * np.log2(count)).astype(np.int64)


def find_shared_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``id``, ``size``, ``shared`` and ``digest`` for each document with at least one word.

    ``docs`` must have ``id`` and ``text`` columns and is scanned twice. ``shared`` lists the
    shingles that also occur in other documents, rarest first. Identical shingle sets have the same
    ``digest``. Both are null if the fraction of shared shingles is below ``threshold``, since no
    other document can then reach that similarity.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    total_shingles, common_shingles = _estimate_shingle_frequencies(docs, width)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * max(
        1, math.ceil(total_shingles / _SHINGLES_PER_BUCKET / num_partitions)
    )
    common_shingles = broadcast_model(spark, common_shingles)

    # Number of buckets per block at each shuffle stage. Up to 100 GB of text needs only one stage.
    spans = [1]
    while spans[0] * _FAN_OUT < num_buckets:
        spans.insert(0, spans[0] * _FAN_OUT)

    def pack_by_shingle(ids, shingles, span=spans[0]):
        partition_keys = np.where(shingles >> HASH_BITS, _hash_ids(ids), shingles)
        return _pack_blocks(partition_keys % num_buckets, ids, shingles, span)

    def pack_by_document(ids, values, span=spans[0]):
        return _pack_blocks(_hash_ids(ids) % num_buckets, ids, values, span)

    def emit_shingle_blocks(batches):
        for batch in batches:
            shingle_sets = hash_shingles(batch["text"], width)
            ids = np.repeat(
                batch["id"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            shingles = _encode_frequency_levels(
                np.concatenate(shingle_sets), *common_shingles.value
            )
            yield from pack_by_shingle(ids, shingles).to_batches()
        release_memory()

    def apply_per_bucket(
        blocks: DataFrame, func: Callable, schema: str = _PACKED_BLOCK_SCHEMA
    ) -> DataFrame:
        grouped = blocks.repartitionById(num_partitions, "bucket").groupBy("bucket")
        return grouped.applyInArrow(
            lambda bucket_blocks: func(*_unpack_blocks(bucket_blocks)), schema
        )

    def route_blocks(blocks: DataFrame, pack_func: Callable) -> DataFrame:
        for span in spans[1:]:
            blocks = apply_per_bucket(blocks, partial(pack_func, span=span))
        return blocks

    shingle_blocks = route_blocks(
        docs.mapInArrow(emit_shingle_blocks, _PACKED_BLOCK_SCHEMA), pack_by_shingle
    )
    counted_blocks = apply_per_bucket(
        shingle_blocks,
        lambda ids, shingles: pack_by_document(*_count_bucket_shingles(ids, shingles)),
    )
    build_sets = partial(_build_shingle_sets, threshold=threshold)
    return apply_per_bucket(
        route_blocks(counted_blocks, pack_by_document), build_sets, _SHINGLE_SET_SCHEMA
    )


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded_words = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short one still fills a whole shingle.
    padded = np.insert(
        word_hashes[encoded_words.indices.to_numpy()], np.repeat(offsets[1:], width), 0
    )
    window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        window_hashes = _mix_bits(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    window_hashes = (window_hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width)[:-1]
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [
        _sorted_unique(window_hashes[start:end]) for start, end in zip(starts, ends)
    ]


def _estimate_shingle_frequencies(
    docs: DataFrame, width: int
) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """Return the total shingle count and up to ``_MAX_COMMON`` common shingles with their levels.

    Each batch reports only shingles that occur in it at least ``_BATCH_FREQUENCY_THRESHOLD`` times.
    This may underestimate a level, which affects the order of the shingles but not the results.
    """
    total_count_key = -1

    def count_frequent_shingles(batches):
        for batch in batches:
            batch_shingles = np.concatenate(hash_shingles(batch["text"], width))
            shingles, counts = np.unique(batch_shingles, return_counts=True)
            is_frequent = counts >= _BATCH_FREQUENCY_THRESHOLD
            columns = np.append(shingles[is_frequent], total_count_key), np.append(
                counts[is_frequent], len(batch_shingles)
            )
            yield pa.record_batch(list(columns), ["shingle", "count"])
        release_memory()

    partial_counts = docs.select("text").mapInArrow(
        count_frequent_shingles, "shingle bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    with TemporaryTables(docs.sparkSession) as temp_tables:
        common_shingles = temp_tables.keep(
            total_counts.filter(F.col("count") >= _COMMON_FROM)
        )
        level = F.floor(2 * F.log2("count"))
        level_sizes = sorted(
            common_shingles.groupBy(level).count().collect(), reverse=True
        )
        cumulative_sizes = accumulate(size for _, size in level_sizes)
        top_levels = [
            level_value
            for (level_value, _), size in zip(level_sizes, cumulative_sizes)
            if size <= _MAX_COMMON
        ]
        most_common = (
            common_shingles.filter(level.isin(top_levels)).toArrow().sort_by("shingle")
        )
    shingles, counts = (column.to_numpy() for column in most_common.columns)
    return int(counts[:1].sum()), (shingles[1:], frequency_level(counts[1:]))


def _encode_frequency_levels(
    shingles: np.ndarray, common_shingles: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    indices = (
        pc.index_in(shingles, pa.array(common_shingles))
        .fill_null(len(common_shingles))
        .to_numpy()
    )
    return shingles | np.append(levels, 0)[indices] << HASH_BITS


def _count_bucket_shingles(
    ids: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shared shingles, plus its unshared shingle count at level 0."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    ranked = shingles | frequency_level(counts)[inverse] << HASH_BITS
    ranked = np.where(shingles >> HASH_BITS, shingles, ranked)
    is_shared = ranked >> HASH_BITS > 0
    doc_ids, unshared_counts = np.unique(ids[~is_shared], return_counts=True)
    return np.append(doc_ids, ids[is_shared]), np.append(
        unshared_counts, ranked[is_shared]
    )


def _build_shingle_sets(
    ids: np.ndarray, values: np.ndarray, threshold: Fraction
) -> pa.Table:
    rows = []
    for doc_id, indices in _group_indices(ids):
        doc_values = values[indices]
        unshared_count = int(doc_values[doc_values >> HASH_BITS == 0].sum())
        shared_shingles = _sorted_unique(doc_values[doc_values >> HASH_BITS > 0])
        row = {"id": doc_id, "size": unshared_count + len(shared_shingles)}
        if len(shared_shingles) >= threshold * row["size"]:
            digest_input = (
                b"own %d" % doc_id
                if unshared_count
                else b"set " + shared_shingles.tobytes()
            )
            row |= {
                "digest": xxhash.xxh3_128_digest(digest_input),
                "shared": shared_shingles,
            }
        rows.append(row)
    int64 = pa.int64()
    schema = {
        "id": int64,
        "size": int64,
        "digest": pa.binary(),
        "shared": pa.list_(int64),
    }
    return pa.Table.from_pylist(rows, pa.schema(schema))


def _pack_blocks(
    buckets: np.ndarray, ids: np.ndarray, values: np.ndarray, span: int
) -> pa.Table:
    """Pack (id, value) pairs into one row per group of ``span`` buckets.

    Each row is keyed by the bucket in its group that this task uses as an intermediate. Bytes of
    the same significance are stored together (byte shuffling) to improve compression.
    """
    pairs = np.stack([ids, values], axis=1).astype("<i8", copy=False).view(np.uint8)
    bucket_offset = (
        TaskContext.get().partitionId() % span
    )  # deterministic across task retries
    blocks = {
        group * span + bucket_offset: pairs.take(indices, axis=0).T.tobytes()
        for group, indices in _group_indices(buckets // span)
    }
    columns = [
        pa.array(list(blocks), pa.int32()),
        pa.array(blocks.values(), pa.binary()),
    ]
    return pa.table(columns, ["bucket", "content"])


def _unpack_blocks(blocks: pa.Table) -> np.ndarray:
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(16, -1)
        for block in blocks["content"].to_pylist()
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view("<i8").T.copy()


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs, in ascending order."""
    order = pc.sort_indices(pa.array(keys)).to_numpy().view(np.int64)
    group_starts = np.flatnonzero(_run_start_mask(keys[order]))
    for start, end in pairwise([*group_starts, len(keys)]):
        yield int(keys[order[start]]), order[start:end]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values)]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (_mix_bits(ids.view(np.uint64)) >> np.uint64(8)).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
    return mixed ^ mixed >> np.uint64(32)
