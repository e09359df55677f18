"""Merkle trees for document change detection: roots test equality, and subtrees locate edits.

The hierarchy is root, sections, paragraphs, sentences. A paragraph is a line plus its trailing
newlines. A section ends at a blank line or at a boundary chosen by the paragraph hash (one in eight
on average). This content-defined chunking means inserting a paragraph shifts no later boundary.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    make_arrow_udf,
    unflatten_strings,
    flatten_strings,
    sanitize_text,
    expand_struct,
)
from tillroll.operators.dedup import first_per_key
from tillroll.scratch import materialize

LEVELS = ("sections", "paragraphs", "sentences")

_HASH_BYTES = 16
_SECTION_PARAGRAPHS = 8
_LEVEL_SCHEMA = "struct<hashes: binary, ends: array<int>>"
_TREE_SCHEMA = ", ".join(
    ["root binary", *(f"{level} {_LEVEL_SCHEMA}" for level in LEVELS)]
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of the full text, treating null as an empty string.

    The struct contains ``root`` and, for each of ``LEVELS``, the concatenated 16-byte node
    ``hashes`` and the nodes' end offsets in code points (``ends``).
    """
    return make_arrow_udf(SparkSession.active(), build_trees, _TREE_SCHEMA)(
        sanitize_text(text)
    )


def fingerprint(tree: Column) -> Column:
    """Return the tree's root hash as a lowercase hex string."""
    return F.lower(F.hex(tree["root"]))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees into a struct of ``equal``, ``likeness``, ``removed`` and ``added``.

    ``removed`` holds spans of the old text and ``added`` spans of the new text. The texts are not
    needed, and only subtrees missing from the other tree are traversed. ``likeness`` is the
    fraction of both texts outside those spans, so it is 1 if both are empty or content has only
    moved. Duplicate nodes are matched earliest first. Returns null if either tree is null.
    """
    schema = f"equal boolean, likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> list[tuple | None]:
        return [
            a and b and compute_tree_diff(a, b)
            for a, b in zip(_trees_to_dicts(old_trees), _trees_to_dicts(new_trees))
        ]

    return make_arrow_udf(SparkSession.active(), compare, schema)(old, new)


def fingerprint_documents(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``tree`` and ``fingerprint`` columns without a shuffle.

    Identical texts get identical values, with null treated as an empty string. Existing columns
    with either name are replaced, and all others are preserved.
    """
    trees_df = expand_struct(docs, F.struct(merkle_tree(text_col).alias("tree")))
    return expand_struct(
        trees_df, F.struct(fingerprint(F.col("tree")).alias("fingerprint"))
    )


def find_changed_documents(
    old_df: DataFrame, new_df: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Diff two stored snapshots of ``fingerprint_documents`` output, without needing the text.

    Returns one row per changed id, with ``change`` set to ``added``, ``removed`` or ``edited``.
    Edited rows also have ``likeness``, ``removed`` and ``added`` from ``compare_trees``. Ids and
    root hashes are joined first, so full trees are only compared where the roots differ.

    Rows with a null id or tree are ignored, and duplicate ids are resolved by keeping the smallest
    root hash. Other columns are ignored, and either input may be empty.
    """
    snapshots = [
        df.select(id_col, "tree").toDF("id", "tree").dropna() for df in (old_df, new_df)
    ]
    old_roots_df, new_roots_df = (
        df.groupBy("id").agg(F.min("tree.root")) for df in snapshots
    )
    roots_df = old_roots_df.toDF("id", "old_root").join(
        new_roots_df.toDF("id", "new_root"), "id", "full"
    )
    # Materialize the changes so Spark knows their size when deciding whether to broadcast them.
    changes_df = materialize(roots_df.filter("old_root IS DISTINCT FROM new_root"))
    edited_ids_df = changes_df.dropna().select("id")
    for name, df in zip(("old", "new"), snapshots):
        trees_df = first_per_key(
            df.join(edited_ids_df, "id", "semi"), ["id"], F.col("tree.root")
        )
        changes_df = changes_df.join(
            trees_df.withColumnRenamed("tree", name), "id", "left"
        )
    change_type = F.when(F.isnull("old_root"), "added").when(
        F.isnull("new_root"), "removed"
    )
    return expand_struct(changes_df, compare_trees("old", "new")).select(
        F.col("id").alias(id_col),
        change_type.otherwise("edited").alias("change"),
        *("likeness", "removed", "added"),
    )


def build_trees(texts: pa.Array) -> pa.StructArray:
    """Build Merkle trees for non-null texts, one level at a time across the whole batch."""
    data, text_offsets = flatten_strings(texts)
    sentence_ends, paragraph_ends, blank_line_ends = _find_boundaries(
        data, text_offsets
    )
    sentence_hashes = _hash_segments(data, sentence_ends, b"sentence")
    paragraph_hashes = _hash_parent_nodes(
        sentence_hashes, sentence_ends, paragraph_ends, b"paragraph"
    )
    is_section_end = paragraph_hashes[::_HASH_BYTES] % _SECTION_PARAGRAPHS == 0
    section_ends = np.union1d(blank_line_ends, paragraph_ends[is_section_end])
    section_hashes = _hash_parent_nodes(
        paragraph_hashes, paragraph_ends, section_ends, b"section"
    )
    root_hashes = _hash_parent_nodes(
        section_hashes, section_ends, text_offsets[1:], b"document"
    )

    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    def build_level(hashes: np.ndarray, ends: np.ndarray) -> pa.StructArray:
        node_offsets = np.searchsorted(ends, text_offsets, "right")
        relative_ends = to_char_offsets(ends) - np.repeat(
            to_char_offsets(text_offsets[:-1]), np.diff(node_offsets)
        )
        fields = unflatten_strings(
            hashes, node_offsets * _HASH_BYTES
        ), pa.ListArray.from_arrays(node_offsets, relative_ends)
        return pa.StructArray.from_arrays(fields, ["hashes", "ends"])

    return pa.StructArray.from_arrays(
        [
            unflatten_strings(root_hashes, np.arange(len(text_offsets)) * _HASH_BYTES),
            build_level(section_hashes, section_ends),
            build_level(paragraph_hashes, paragraph_ends),
            build_level(sentence_hashes, sentence_ends),
        ],
        ["root", *LEVELS],
    )


def compute_tree_diff(old: dict, new: dict) -> tuple[bool, float, list, list]:
    """Return ``(equal, likeness, removed, added)`` for one pair of trees. See ``compare_trees``."""
    if old["root"] == new["root"]:
        return True, 1.0, [], []
    lengths = [max(tree["sections"]["ends"], default=0) for tree in (old, new)]
    removed, added = ([(0, length)] for length in lengths)
    for level in LEVELS:
        old_nodes = _get_nodes_in_spans(old[level], removed)
        new_nodes = _get_nodes_in_spans(new[level], added)
        removed, added = _find_unmatched_spans(
            old_nodes, new_nodes
        ), _find_unmatched_spans(new_nodes, old_nodes)
    changed_chars = sum(end - start for start, end in removed + added)
    return False, 1 - changed_chars / sum(lengths), removed, added


def _find_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> list[np.ndarray]:
    """Return the exclusive end byte offsets of sentences, paragraphs and runs of blank lines.

    The end of a text counts as all three.
    """
    is_text_end = np.zeros(len(data), bool)
    is_text_end[text_offsets[text_offsets > 0] - 1] = True

    def preceded_by(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask & ~is_text_end, 1)

    is_newline = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    ends_paragraph = is_newline & ~np.roll(is_newline, -1)
    ends_sentence = ends_paragraph | (data == ord(" ")) & preceded_by(is_terminator)
    ends_blank_lines = ends_paragraph & preceded_by(is_newline)
    boundary_masks = ends_sentence, ends_paragraph, ends_blank_lines
    return [np.flatnonzero(mask | is_text_end) + 1 for mask in boundary_masks]


def _hash_segments(data: np.ndarray, ends: np.ndarray, level: bytes) -> np.ndarray:
    content, digests = data.tobytes(), []
    new_hasher = blake2b(digest_size=_HASH_BYTES, person=level).copy
    for start, end in pairwise([0, *ends.tolist()]):
        (hasher := new_hasher()).update(content[start:end])
        digests.append(hasher.digest())
    return np.frombuffer(b"".join(digests), np.uint8)


def _hash_parent_nodes(
    child_hashes: np.ndarray,
    child_ends: np.ndarray,
    parent_ends: np.ndarray,
    level: bytes,
):
    return _hash_segments(
        child_hashes,
        np.searchsorted(child_ends, parent_ends, "right") * _HASH_BYTES,
        level,
    )


def _trees_to_dicts(trees: pa.StructArray) -> list[dict | None]:
    """Convert trees to dicts like ``to_pylist``, without creating an Arrow scalar per offset."""
    dicts = [{"root": root} for root in trees.field("root").to_pylist()]
    for level in LEVELS:
        hashes = trees.field(level).field("hashes")
        ends = trees.field(level).field("ends")
        flat_ends = ends.values.to_numpy().tolist()
        ranges = pairwise(ends.offsets.to_pylist())
        for tree, node_hashes, (start, stop) in zip(dicts, hashes.to_pylist(), ranges):
            tree[level] = {"hashes": node_hashes, "ends": flat_ends[start:stop]}
    return [
        tree if valid else None
        for tree, valid in zip(dicts, trees.is_valid().to_pylist())
    ]


def _get_nodes_in_spans(
    level: dict, spans: list[tuple[int, int]]
) -> list[tuple[bytes, int, int]]:
    hashes, ends = level["hashes"], level["ends"]
    return [
        (
            hashes[i * _HASH_BYTES : (i + 1) * _HASH_BYTES],
            ends[i - 1] if i else 0,
            ends[i],
        )
        for start, end in spans
        for i in range(bisect_right(ends, start), bisect_right(ends, end))
    ]


def _find_unmatched_spans(
    nodes: list[tuple], other_nodes: list[tuple]
) -> list[tuple[int, int]]:
    """Return the spans of nodes with no match in ``other_nodes``, merging adjacent spans."""
    remaining_counts = Counter(digest for digest, _, _ in other_nodes)
    spans = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
    return spans
