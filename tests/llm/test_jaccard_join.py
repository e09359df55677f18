from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    compute_reference_components,
    add_decoy_columns,
)
from tests.support import assert_same_rows, rows, run_sql, collect_sorted_tuples
from tillroll.check_sql import load_check_sql
from tillroll.llm import jaccard_join, queries, shingles
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_links,
    generate_prefix_signatures,
)
from tillroll.llm.shingles import HASH_BITS


def build_shingle_sets(texts: list[str | None], width: int = 5) -> list[set]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    return shingle_sets


def find_similar_pairs(
    shingle_sets: list[set], threshold_percent: int = 80
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def compute_brute_force_components(
    texts: list[str | None], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, width)
    component_ids = compute_reference_components(
        range(len(shingle_sets)),
        list(find_similar_pairs(shingle_sets, threshold_percent)),
    )
    return [
        (i, len(shingle_set), component_ids[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = random.Random(3)
    for _ in range(1500):
        levels = rng.sample(range(1, 7), rng.randint(1, 3))
        union_size = int((overlap := rng.randint(1, 60)) / threshold)
        token_pool = [
            rng.choice(levels) << HASH_BITS | rng.getrandbits(40)
            for _ in range(union_size)
        ]
        split_index = rng.randint(overlap, len(token_pool))
        a, b = (
            dict(
                generate_prefix_signatures(
                    len(tokens), sorted(tokens), threshold, [3, 5]
                )
            )
            for tokens in (
                token_pool[:split_index],
                token_pool[:overlap] + token_pool[split_index:],
            )
        )
        assert any(
            min(a[signature], b[signature]) >= overlap
            for signature in a.keys() & b.keys()
        )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    def build_signatures(level: int, other_tokens: range) -> set[int]:
        tokens = [level << HASH_BITS | token for token in (0, *other_tokens)]
        return set(
            dict(generate_prefix_signatures(len(tokens), tokens, Fraction(4, 5), [3]))
        )

    assert build_signatures(2, range(100, 140)) & build_signatures(2, range(1000, 1040))
    assert not build_signatures(3, range(100, 140)) & build_signatures(
        3, range(1000, 1040)
    )


@pytest.mark.parametrize(
    "width, percent, frequent_from", [(5, 80, (4, 16)), (2, 55, (8,))]
)
def test_near_duplicate_components_match_brute_force(
    spark, monkeypatch, width, percent, frequent_from
):
    monkeypatch.setattr(jaccard_join, "_TILE_MEMBERS", 7)
    monkeypatch.setattr(jaccard_join, "_OUTSIDERS_WORTH_BITMAPS", 2)
    for name, value in {"_FAN_OUT": 3, "_COMMON_FROM": 10, "_MAX_COMMON": 300}.items():
        monkeypatch.setattr(shingles, name, value)
    rng = random.Random(width)
    shared_passage = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for num_words in (1, 4, 5, 6, 9, 20, 36, 70, 70, 140, 300):
        variants = [generate_text(rng, num_words)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += [*variants, variants[0].upper(), f"{shared_passage}\n{variants[0]}"]
    rng.shuffle(texts)
    docs = add_decoy_columns(documents(spark, texts), "id", "size", "component_id")
    options = {
        "width": width,
        "threshold": percent / 100,
        "frequent_from": frequent_from,
    }
    assert collect_sorted_tuples(
        find_jaccard_components(docs, **options)
    ) == compute_brute_force_components(texts, width, percent)


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_MEMBERS", 7)
    rng, texts = random.Random(11), [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for num_words in (4, 9, 40, 90, 260):
        variants = [generate_text(rng, num_words)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += variants
    rng.shuffle(texts)
    input_rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = add_decoy_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA),
        "node",
        "class_id",
        "n_links",
    )
    pairs_df, members_df = find_jaccard_links(docs, frequent_from=(4, 16))

    shingle_sets = build_shingle_sets(texts)
    links = find_similar_pairs(shingle_sets)
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    expected_pairs = [
        (i, j, similarity)
        for (i, j), similarity in links.items()
        if i in class_ids and j in class_ids
    ]
    assert (
        len(expected_pairs) > 200
        and sorted(map(tuple, pairs_df.collect())) == expected_pairs
    )
    degrees = Counter(node for link in links for node in link)
    expected_members = [(i, class_ids[i], degrees[i]) for i in (0, *range(len(texts)))]
    assert collect_sorted_tuples(members_df) == [(None, None, 0), *expected_members]


def test_empty_input_has_no_links(spark):
    pairs_df, members_df = find_jaccard_links(documents(spark, []))
    assert pairs_df.collect() == members_df.collect() == []


def test_large_cluster_verifies_linear_number_of_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 150_000)
    texts = [base_text] * 1500 + [
        apply_random_edits(rng, base_text, 1) for _ in range(1500)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    actual = collect_sorted_tuples(
        find_jaccard_components(documents(spark, texts)), "doc_id", "component_id"
    )
    assert [component for _, component in actual] == [0] * 3000 + [3000, 3000, 3002]
    assert sum(pair_counts) < 20 * 1500


def test_keeps_one_document_per_duplicate_group(spark):
    nine_words = "a b c d e f g h i"
    input_rows = [
        *[(7, nine_words), (7, nine_words), (7, None)],
        (9, nine_words[:-2]),  # Shares 4 of 5 shingles, exactly at the threshold
        (-3, "a b c d e f"),
        *[(None, nine_words), (None, nine_words), (4, None), (5, "")],
    ]
    docs = add_decoy_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA), "component_id", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (None, nine_words),
        (None, nine_words),
        (-3, "a b c d e f"),
        (4, None),
        (5, ""),
        (7, nine_words),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, load_check_sql(queries.near_duplicate_documents))
    assert_same_rows(
        rows(queries.near_duplicate_documents(spark, sample_dir)), expected
    )
