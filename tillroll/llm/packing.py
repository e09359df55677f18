"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the packing is planned on a histogram of chunk
lengths, which has at most ``capacity`` entries. Spark then assigns row numbers within each length
and joins them to the plan. The result is identical to packing the whole corpus on one machine.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    make_arrow_udf,
    unflatten_strings,
    lengths_to_offsets,
    broadcast_model,
    sanitize_text,
)
from tillroll.llm.bpe import Vocabulary
from tillroll.operators.running import with_row_number
from tillroll.scratch import materialize

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLAN_COLUMNS = (
    "slot_length",
    "first",
    "last",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns the id column with ``piece`` (zero-based chunk index), ``start``, ``length`` and
    ``tokens`` (the chunk's token ids as little-endian uint32). A null or empty text yields one
    chunk containing only ``end_id``. Rows with null or duplicate ids are processed like any other.
    Other columns are ignored.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)
    chunk_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _chunk_token_ids(
            broadcast_vocab.value.encode(texts), end_id, capacity
        ),
        "array<binary>",
    )
    chunks_df = docs.select(id_col, F.posexplode(chunk_udf(sanitize_text(text_col))))
    return chunks_df.toDF("id", "piece", "tokens").select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("tokens") / _TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("length"),
        "tokens",
    )


def pack_pieces(
    chunks_df: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding zero-based ``sequence_id`` and ``offset`` columns.

    Chunks are contiguous within a sequence. Those of equal length are assigned slots by ``order``,
    and duplicate rows each get their own slot. Both columns are null if the length is null or not
    between 1 and ``capacity``. Empty input yields no sequences. Existing columns with either name
    are replaced, and all others are preserved.
    """
    # Sort only the lengths and ordering keys. Full rows, including tokens, are joined back last.
    keyed_df = chunks_df.select(
        F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
    )
    keyed_df = materialize(keyed_df)
    sort_key = F.struct(*(F.col("row")[name].alias(name) for name in order)).alias(
        "rank"
    )
    lengths_df = keyed_df.select("key", "row.length", sort_key).filter(
        F.col("length").between(1, capacity)
    )
    length_counts = dict(lengths_df.groupBy("length").count().collect())
    plan_rows = np.array(
        list(_generate_plan_rows(length_counts, capacity)), np.int64
    ).reshape(-1, len(_PLAN_COLUMNS))
    plan_df = chunks_df.sparkSession.createDataFrame(
        pa.table(list(plan_rows.T), names=_PLAN_COLUMNS)
    )
    assignments_df = (
        with_row_number(lengths_df, ["length"], ["rank", "key"], "number")
        .join(
            F.broadcast(plan_df),
            F.expr("length = slot_length AND number BETWEEN first AND last"),
        )
        .selectExpr(
            "key",
            "first_sequence + (number - first) DIV per_sequence AS sequence_id",
            "first_offset + (number - first) % per_sequence * length AS offset",
        )
    )
    passthrough_cols = [
        name
        for name in chunks_df.columns
        if name.lower() not in assignments_df.columns[1:]
    ]
    return keyed_df.join(assignments_df, "key", "left").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *assignments_df.columns[1:],
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``tokens`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.aggregate(
                sorted_chunks["tokens"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            sorted_chunks["offset"].alias("offsets"),
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of chunk lengths) and how many sequences use it.

    A pattern combines the longest remaining chunk with the chunks that best fill the remaining
    capacity. It repeats until one of its lengths has too few chunks left, which can happen at most
    log2(capacity) + 1 times per length. The plan size is therefore bounded regardless of the counts.
    """
    remaining_counts = Counter(length_counts)
    lengths = sorted(+remaining_counts)
    while lengths:
        longest = lengths[-1]
        remaining_counts[longest] -= 1
        pattern = Counter(
            [longest, *_solve_subset_sum(lengths, remaining_counts, capacity - longest)]
        )
        remaining_counts[longest] += 1
        num_sequences = min(
            remaining_counts[length] // copies for length, copies in pattern.items()
        )
        yield pattern, num_sequences
        for length, copies in pattern.items():
            remaining_counts[length] -= copies * num_sequences
            if not remaining_counts[length]:
                lengths.remove(length)


def _solve_subset_sum(
    lengths: list[int], remaining_counts: Counter, target: int
) -> Iterator[int]:
    """Yield the chunk lengths with the largest sum not exceeding ``target``, using a bitset.

    Longer chunks are tried first to save the shorter ones for later sequences.
    """
    reachable_sums = 1
    target_mask = (2 << target) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        for _ in range(min(remaining_counts[length], target // length)):
            history.append((length, reachable_sums))
            reachable_sums |= reachable_sums << length & target_mask
        if reachable_sums >> target:
            break
    total = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            total -= length
            yield length


def _generate_plan_rows(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLAN_COLUMNS`` rows, each mapping chunks numbered ``first`` to ``last`` to slots."""
    assigned, sequence_id = Counter(), 0
    for pattern, num_sequences in plan_sequences(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, assigned[length] + 1, assigned[
                length
            ] + copies * num_sequences, copies, sequence_id, offset
            assigned[length] += copies * num_sequences
            offset += copies * length
        sequence_id += num_sequences


def _chunk_token_ids(
    id_lists: pa.LargeListArray, end_id: int, capacity: int
) -> pa.Array:
    doc_offsets = id_lists.offsets.to_numpy()
    token_ids = np.insert(
        id_lists.values.to_numpy().astype(_TOKEN_ID_DTYPE), doc_offsets[1:], end_id
    )
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    chunk_counts = -(-np.diff(doc_offsets) // capacity)
    list_offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = np.repeat(
        doc_offsets[:-1] - list_offsets[:-1] * capacity, chunk_counts
    )
    chunk_starts += np.arange(len(chunk_starts)) * capacity
    chunks = unflatten_strings(
        token_ids, np.append(chunk_starts, len(token_ids)) * _TOKEN_ID_DTYPE.itemsize
    )
    return pa.LargeListArray.from_arrays(list_offsets, chunks)
