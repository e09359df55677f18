from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_decoy_columns,
)
from tests.support import collect_sorted_tuples
from tillroll.llm.merkle import (
    LEVELS,
    build_trees,
    find_changed_documents,
    compare_trees,
    compute_tree_diff,
    fingerprint_documents,
    merkle_tree,
)

TEXT_STRATEGY = st.text("ab. \n🙂", max_size=14)


def build_tree_dicts(*texts: str) -> list[dict]:
    return build_trees(pa.array(texts, pa.string())).to_pylist()


def get_chars_outside_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    return sorted(
        c for i, c in enumerate(text) if not any(a <= i < b for a, b in spans)
    )


@given(st.lists(TEXT_STRATEGY))
def test_tree_is_batch_independent_and_covers_full_text(texts):
    trees = build_tree_dicts(*texts)
    assert trees == [build_tree_dicts(text)[0] for text in texts]
    assert len({tree["root"] for tree in trees}) == len(set(texts))
    for text, tree in zip(texts, trees):
        sections, paragraphs, sentences = (set(tree[level]["ends"]) for level in LEVELS)
        assert sections <= paragraphs <= sentences and max(sections, default=0) == len(
            text
        )


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_characters_outside_diff_spans_match(old, new):
    is_equal, similarity, removed, added = compute_tree_diff(
        *build_tree_dicts(old, new)
    )
    assert is_equal == (old == new) and 0 <= similarity <= 1
    assert get_chars_outside_spans(old, removed) == get_chars_outside_spans(new, added)


def test_level_boundaries_for_short_text():
    [tree] = build_tree_dicts("Öne. Two!\n\nThree 3.5? Four")
    assert [tree[level]["ends"] for level in LEVELS] == [
        [11, 26],
        [11, 26],
        [5, 11, 22, 26],
    ]


def test_locates_edits_in_long_text():
    rng = random.Random(1)
    lines = [
        f"{generate_text(rng, 5)}. {generate_text(rng, 5)}.\n" for _ in range(20_000)
    ]
    old = "".join(lines)
    new = "".join([*lines[:10], "Inserted.\n", *lines[10:15_000], *lines[15_001:]])
    old_tree, new_tree = build_tree_dicts(old, new)
    is_equal, similarity, removed, added = compute_tree_diff(old_tree, new_tree)
    assert not is_equal and similarity > 0.9999
    assert [old[start:end] for start, end in removed] == [lines[15_000]]
    assert [new[start:end] for start, end in added] == ["Inserted.\n"]
    hashes = new_tree["sections"]["hashes"]
    section_hashes = [hashes[start : start + 16] for start in range(0, len(hashes), 16)]
    assert (
        sum(digest not in old_tree["sections"]["hashes"] for digest in section_hashes)
        <= 3
    )


def test_handles_edge_case_rows(spark):
    docs = add_decoy_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "tree", "fingerprint"
    )
    fingerprinted_df = fingerprint_documents(docs)
    actual = [
        fingerprint
        for _, fingerprint in collect_sorted_tuples(
            fingerprinted_df, "doc_id", "fingerprint"
        )
    ]
    assert actual[:6] == actual[6:] and actual[0] == actual[1] and len(set(actual)) == 5
    assert fingerprint_documents(docs.limit(0)).collect() == []

    other_tree = F.when(F.col("doc_id") > 0, merkle_tree(F.lit("x")))
    diff_df = fingerprinted_df.filter("doc_id < 4").select(
        "doc_id", compare_trees("tree", other_tree)
    )
    assert [result for _, result in sorted(diff_df.collect())] == [
        None,
        (False, 0.0, [], [(0, 1)]),
        (False, 0.0, [(0, 7)], [(0, 1)]),
        (True, 1.0, [], []),
    ]


def test_compares_snapshots_without_text_column(spark):
    def make_snapshot(*rows: tuple):
        trees_df = fingerprint_documents(
            spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA)
        )
        return add_decoy_columns(trees_df.drop("text"), "id", "old", "change")

    old_df = make_snapshot(
        (1, "Same."), (2, "One. Two.\nEnd."), (3, "Gone."), (4, None), (None, "Who?")
    )
    new_df = make_snapshot(
        (1, "Same."), *[(2, "One. Six.\nEnd.")] * 2, (4, ""), (5, None), (None, "Eh?")
    )
    assert sorted(find_changed_documents(old_df, new_df).collect()) == [
        (2, "edited", 1 - 10 / 28, [(5, 10)], [(5, 10)]),
        (3, "removed", None, None, None),
        (5, "added", None, None, None),
    ]
    changes_from_empty = collect_sorted_tuples(
        find_changed_documents(old_df.limit(0), new_df), "doc_id", "change"
    )
    assert changes_from_empty == [(doc_id, "added") for doc_id in (1, 2, 4, 5)]
