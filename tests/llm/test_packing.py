from __future__ import annotations

import math
import os
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENTS_SCHEMA, add_decoy_columns
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.bpe import Vocabulary
from tillroll.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_sequences,
)


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's length, asserting it is filled from 0 without gaps or overlaps."""
    lengths_by_id = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths_by_id[piece.sequence_id]
        lengths_by_id[piece.sequence_id] += piece.length
    return list(lengths_by_id.values())


@given(st.lists(st.integers(1, 30), max_size=40))
def test_each_sequence_includes_longest_remaining_piece_and_maximises_fill(lengths):
    remaining = Counter(lengths)
    for combination, repeats in plan_sequences(remaining, 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert combination <= remaining and longest in combination
            assert sum(combination.elements()) == max(subset_sums)
            remaining = remaining - combination
    assert not remaining


def test_uses_fewer_sequences_than_best_fit_decreasing():
    assert list(plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_plan_size_is_bounded_for_large_piece_counts():
    counts = {length: 10**11 // (length + 7) for length in range(1, 513)}
    plan = list(plan_sequences(counts, 512))
    total_tokens = sum(length * count for length, count in counts.items())
    assert (
        len(plan) < 3 * 512
        and sum(repeats for _, repeats in plan) < 1.001 * total_tokens / 512
    )


def test_chunks_packs_and_assembles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a a a"),
        (3, "a a a"),
        (None, "a a"),
        (5, "a " * 4),
    ]
    docs = add_decoy_columns(
        spark.createDataFrame([*rows, (6, "a " * 9_997)], DOCUMENTS_SCHEMA), "piece"
    )
    pieces_df = chunk_documents(
        docs, Vocabulary.read(spark, queries.TOKENIZER_FILE), capacity=4
    )
    packed_df = pack_pieces(
        add_decoy_columns(pieces_df, "offset", "number", "row"), capacity=4
    )
    assert packed_df.columns[5:] == [
        "number",
        "row",
        "odd.na`me",
        "sequence_id",
        "offset",
    ]
    actual = collect_sorted_tuples(packed_df, "doc_id", "piece", "start", "length")
    assert actual[:5] == [
        (None, 0, 0, 3),
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 4),
        (3, 0, 0, 4),
    ]
    assert actual[5:8] + actual[-1:] == [
        (5, 0, 0, 4),
        (5, 1, 4, 1),
        (6, 0, 0, 4),
        (6, 2499, 9996, 2),
    ]
    assert get_sequence_lengths(packed_df.collect()) == [4] * 2504
    sequence_counts = Counter(
        (struct.unpack("<4I", row.tokens), tuple(row.offsets))
        for row in assemble_sequences(packed_df).collect()
    )
    a_id = 320
    assert sequence_counts == {
        ((a_id, a_id, a_id, a_id), (0,)): 2500,
        ((a_id, a_id, a_id, 0), (0,)): 2,
        ((a_id, a_id, 0, 0), (0, 3)): 1,
        ((a_id, 0, 0, 0), (0, 2, 3)): 1,
    }


def test_handles_invalid_lengths_and_empty_tables(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (3,), (9,)], "length int")
    packed_df = pack_pieces(pieces_df, capacity=4, order=["length"])
    assert collect_sorted_tuples(packed_df) == [
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
        (9, None, None),
    ]
    assert pack_pieces(pieces_df.limit(0), order=["length"]).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc in read_table(sample_dir, "documents"):
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc["doc_id"], piece_index, start, len(piece_tokens), checksum)
            )
    actual = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    lengths = get_sequence_lengths(actual)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
