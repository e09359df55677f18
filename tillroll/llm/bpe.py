"""Byte-pair encoding (BPE) and decoding, vectorised by splitting at forced token boundaries.

Two bytes that are not adjacent in any vocabulary token can never be merged, so there is always a
token boundary between them. The fragments between these boundaries are independent: all fragments
in a batch are merged at once using array operations, and their ids are concatenated.
"""

from __future__ import annotations

import json
import os
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Location
from tillroll.llm.batches import (
    make_arrow_udf,
    flatten_strings,
    lengths_to_offsets,
    broadcast_model,
    sanitize_text,
    expand_struct,
)
from tillroll.llm.pretokenizer import CHAR_TO_BYTE, Pretokenizer, bytes_of

_NO_MERGE = np.iinfo(np.uint32).max
_MAX_CACHE_BYTES = 8 << 20


class Vocabulary:
    """A byte-level BPE model, loaded from the JSON format of the tokenizers library."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain byte-level BPE models are supported")
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

        self._pretokenizer = Pretokenizer(spec)
        self._added_ids = pa.array(
            [[i] for i in added_tokens.values()], pa.large_list(pa.int32())
        )
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [token_to_id[char + suffix] for char in alphabet], np.int32
        )
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        # Every adjacent byte pair within a token comes from the junction of some merge.
        self._joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self._joinable[CHAR_TO_BYTE[left[-1]], CHAR_TO_BYTE[right[0]]] = True
        self._reach = _reach(merges)

        # Without a decoder, tokens are output as they appear in the file, separated by spaces.
        to_bytes = bytes_of if spec["decoder"] else str.encode
        tokens = {i: to_bytes(t) for t, i in token_to_id.items()} | {
            i: t.encode() for t, i in added_tokens.items()
        }
        self._tokens = pa.array(
            [tokens.get(i) for i in range(max(tokens) + 1)], pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "
        self._memo = pa.array([], pa.large_binary()), self._added_ids[:0]

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Vocabulary:
        """Load the file ``name`` from a Spark-readable folder (default: local TOKENIZER_DIR)."""
        folder = folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls((Location(spark, folder) / name).read_text())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each non-null text. Each distinct word is encoded only once."""
        words, offsets = self._pretokenizer.words(texts)
        dict_encoded = words.dictionary_encode()
        return _concat_lists(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that can never share a token with the next byte."""
        return np.append(~self._joinable[data[:-1], data[1:]], True)[: len(data)]

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, using a bounded cache of the first words seen."""
        cached_words, ids = self._memo
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([ids, self._encode_words(new_words)])
        if cached_words.nbytes + new_words.nbytes < _MAX_CACHE_BYTES:
            self._memo = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        pieces = self._pretokenizer.pieces(words)
        added_pieces = self._pretokenizer.added_pieces
        dict_encoded = pa.concat_arrays(
            [added_pieces, pieces.values]
        ).dictionary_encode()
        piece_ids = self._encode_pieces(dict_encoded.dictionary[len(added_pieces) :])
        ids = pa.concat_arrays([self._added_ids, piece_ids]).take(
            dict_encoded.indices[len(added_pieces) :]
        )
        return _concat_lists(ids, pieces.offsets.to_numpy())

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_strings(pieces)
        last_indices = offsets[1:] - 1
        ids = self._inner_ids[data]
        is_end = self.forced_boundaries(data)
        ids[last_indices], is_end[last_indices] = (
            self._final_ids[data[last_indices]],
            True,
        )
        merged = self._merge_fragments(ids, is_end)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(merged >= 0)[offsets], merged[merged >= 0]
        )

    def _merge_fragments(self, ids: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Apply BPE merges. Return each token's id at its first byte position, and -1 elsewhere.

        Each pass applies every merge that has the best rank in its window, so a long fragment is
        merged at many positions at once. Tokens with no merge in their window are final and are
        excluded from later passes.
        """
        result = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids), dtype=np.int32)
        ranks = np.full(len(ids), _NO_MERGE, np.uint32)
        stale_idx = np.flatnonzero(~is_end)
        while len(ids):
            pair_keys = ids[stale_idx].astype(np.int64) << 32 | ids[stale_idx + 1]
            ranks[stale_idx] = self._pairs.get_indexer(pair_keys).astype(np.uint32)
            best_ranks = _best_rank_in_window(ranks, is_end, self._reach)
            is_active = best_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~is_active)
            result[positions[done_idx]], is_end[done_idx - 1] = ids[done_idx], True

            merge_idx = np.flatnonzero((ranks == best_ranks) & is_active)
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            # Overlapping pairs, as in "aaa", merge left to right, so defer them until the first merges.
            merge_idx = merge_idx[
                ((merge_idx - run_start) & 1 == 0)
                & (ranks[run_start - 1] != ranks[merge_idx])
            ]
            ids[merge_idx], is_end[merge_idx], ranks[merge_idx] = (
                self._merged_ids[ranks[merge_idx]],
                is_end[merge_idx + 1],
                _NO_MERGE,
            )
            is_active[merge_idx + 1] = False
            is_changed = np.zeros(len(ids), bool)
            is_changed[merge_idx] = is_changed[merge_idx - 1] = True

            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            is_end = is_end[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            stale_idx = np.flatnonzero(is_changed[active_idx] & ~is_end)
        return result


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, matching the tokenizers library.

    No tokens are added, truncated or padded, and no shuffle is needed. Special tokens that appear
    literally in the text map to their ids. Null or empty text gives an empty array. An existing
    ``ids`` column is replaced.
    """
    model = broadcast_model(docs.sparkSession, vocabulary)
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.StructArray.from_arrays([model.value.encode(texts)], ["ids"]),
        "ids array<int>",
    )
    return expand_struct(docs, encode_udf(sanitize_text(text_col)))


def decode_ids(
    docs: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ids, matching the tokenizers library.

    Special tokens are kept, null and unknown ids are skipped, and a null array gives an empty
    string. An existing ``decoded`` column is replaced.
    """
    model = broadcast_model(docs.sparkSession, vocabulary)
    decode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda ids: list(zip(model.value.decode(ids))),
        "decoded string",
    )
    return expand_struct(docs, decode_udf(ids_col))


def _reach(merges: list[list[str]]) -> int:
    """Return the maximum distance, in tokens, from which a better-ranked merge can affect a pair.

    This is the length of the longest token. It is unbounded if any merge ranks before a merge
    that produces one of its inputs.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        return sys.maxsize
    return max(map(len, rank_by_token), default=1)


def _best_rank_in_window(
    ranks: np.ndarray, is_end: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Return each token's best rank across its own and both adjacent chunks of its fragment."""
    is_chunk_end = is_end.copy()
    is_chunk_end[chunk_size - 1 :: chunk_size] = True
    offsets = np.append(0, np.flatnonzero(is_chunk_end) + 1)
    chunk_min = np.minimum.reduceat(ranks, offsets[:-1])
    window_min = chunk_min.copy()
    continued_idx = np.flatnonzero(~is_end[offsets[1:] - 1])
    window_min[continued_idx] = np.minimum(
        chunk_min[continued_idx], chunk_min[continued_idx + 1]
    )
    window_min[continued_idx + 1] = np.minimum(
        window_min[continued_idx + 1], chunk_min[continued_idx]
    )
    return np.repeat(window_min, np.diff(offsets))


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)
