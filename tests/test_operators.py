"""Compare generic operators with brute-force results, using low limits to force multiple passes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.plans import measure_shuffle_bytes
from tests.support import collect_sorted_tuples
from tillroll.operators.dedup import (
    deduplicate_on_either_key,
    first_per_key,
    last_per_key,
)
from tillroll.operators.graphs import connected_components, resolve_chains
from tillroll.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from tillroll.operators.joins import flag_present, lookup
from tillroll.operators.medians import lower_median
from tillroll.operators.neighbours import recommend_top_k
from tillroll.operators.periods import resolve_as_of
from tillroll.operators.running import running_total
from tillroll.operators.set_similarity import (
    find_candidate_pairs,
    find_most_similar_sets,
)
from tillroll.operators.string_matching import find_closest_names, find_phrases


@pytest.fixture
def dice():
    return random.Random(11)


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    data = [
        ("a", 2, "x"),
        ("a", None, None),
        ("a", 1, "y"),
        (None, 5, "z"),
        (None, 6, None),
    ]
    df = spark.createDataFrame(data, "key string, at int, value string")
    assert collect_sorted_tuples(first_per_key(df, ["key"], "at")) == [
        (None, 5, "z"),
        ("a", None, None),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["key"], "at")) == [
        (None, 6, None),
        ("a", 2, "x"),
    ]


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_either_key_deduplication_matches_sequential_scan(spark, dice, block_rows):
    chain = [(f"c{n // 2}", f"c{(n + 1) // 2}") for n in range(90)]
    values = [None, *map(str, range(70))]
    pairs = [
        pair
        for link in chain
        for pair in (link, tuple(dice.choices(values, k=2)), ("h", "h"))
    ]
    data = [(7 * n, *pair) for n, pair in enumerate(pairs)]
    expected = []
    for row in data:
        if all(row[1] != other[1] and row[2] != other[2] for other in expected):
            expected.append(row)

    df = spark.createDataFrame(
        dice.sample(data, len(data)), "n long, x string, y string"
    )
    assert (
        collect_sorted_tuples(
            deduplicate_on_either_key(df, ("x", "y"), "n", block_rows=block_rows)
        )
        == expected
    )


@pytest.mark.parametrize("block_edges", [50, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, dice, block_edges):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(dice.sample(range(2000, 2150), 2)) for _ in range(80)]
    expected = []
    for edge in map(frozenset, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (5001, None)], "x long, y long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df, block_edges).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(expected)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(n, n + 1) for n in range(150)]
    cyclic_chains = [(n, n + 1) for n in range(200, 260)] + [(260, 257), (300, 300)]
    resolved_df = resolve_chains(
        spark.createDataFrame(chain + cyclic_chains, "x long, y long")
    )
    assert collect_sorted_tuples(resolved_df) == [
        *((node, successor, 150, 150 - node) for node, successor in chain),
        *((*edge, None, None) for edge in cyclic_chains),
    ]


def test_running_total_accumulates_across_partitions(spark, settings, dice):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    group_sizes = {None: 120, "a": 1, "hot": 400, "z": 30}
    values = {
        key: [dice.randint(-9, 9) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    data = [
        (key, n, value) for key in group_sizes for n, value in enumerate(values[key])
    ]
    df = spark.createDataFrame(
        dice.sample(data, len(data)), "key string, n int, value int"
    )

    totals_df = running_total(df, ["key"], ["n"], F.col("value"), "so_far")
    expected = [
        (key, n, total)
        for key in group_sizes
        for n, total in enumerate(accumulate(values[key]))
    ]
    assert collect_sorted_tuples(totals_df, "key", "n", "so_far") == expected


def test_lower_median_across_value_buckets(spark, dice):
    def random_cents():
        return dice.choice([100_000, -1, dice.randint(-500_000, 500_000)])

    groups = {
        key: sorted(Decimal(random_cents()) / 100 for _ in range(key))
        for key in range(1, 40)
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = lower_median(
        spark.createDataFrame(data, "key int, price decimal(10,2)"), "key", "price"
    )
    assert collect_sorted_tuples(medians_df) == [
        (n, v[(n - 1) // 2], v[0], v[-1], n) for n, v in groups.items()
    ]


@pytest.mark.parametrize("max_size, min_support, needed", [(None, 0.035, 7), (2, 0, 3)])
def test_frequent_itemsets_match_brute_force(
    spark, dice, max_size, min_support, needed
):
    baskets = [
        dice.choices("aaabbccdefghijklmnop", k=dice.randint(1, 7)) for _ in range(196)
    ]
    baskets += [
        list("abcdefghijqrs"),
        list("acegikmoqrst"),
        list("bcdklmnopqs"),
        list("qt"),
    ]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, (max_size or 7) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    data = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    baskets_df = build_weighted_baskets(
        spark.createDataFrame(data, "n int, item string"), "n", "item"
    )

    itemsets_df = find_frequent_itemsets(baskets_df, 3, min_support, max_size)
    assert collect_sorted_tuples(itemsets_df) == sorted(
        (list(s), n, 200) for s, n in subset_counts.items() if n >= needed
    )


def test_closest_names_match_brute_force(spark, dice):
    @cache
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        substitution_cost = levenshtein(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost, levenshtein(a[1:], b) + 1, levenshtein(a, b[1:]) + 1
        )

    def random_strings(count):
        return [
            "".join(dice.choices("abé😀", k=dice.randrange(9))) for _ in range(count)
        ]

    names = list(enumerate(random_strings(60)))
    texts = sorted(set(random_strings(200)))
    nearest = {
        text: min((levenshtein(text, name), n) for n, name in names) for text in texts
    }
    matches_df = find_closest_names(
        spark.createDataFrame(zip(texts), "text string"),
        spark.createDataFrame(names, "name_id int, name string"),
        max_distance=2,
    )
    assert collect_sorted_tuples(matches_df) == [
        (text, n, edits) for text, (edits, n) in nearest.items() if edits <= 2
    ]


def test_phrases_are_found_anywhere_in_long_text(spark):
    words = ["b", "a", *["x"] * 3000, "a", "b"]
    texts_df = spark.createDataFrame(
        [(1, words), (2, [])], "n int, words array<string>"
    )
    phrases_df = spark.createDataFrame(
        [(["a", "b"],), (["b"],)], "phrase array<string>"
    )
    matches = collect_sorted_tuples(
        find_phrases(texts_df, phrases_df), "n", "start", "phrase"
    )
    assert matches == [(1, 1, ["b"]), (1, 3003, ["a", "b"]), (1, 3004, ["b"])]


def create_word_sets_df(spark, word_sets):
    return spark.createDataFrame(
        enumerate(map(list, word_sets)), "id int, words array<string>"
    )


def test_most_similar_sets_have_high_recall_and_exact_similarity(spark, dice):
    def random_sets():
        unique_sets = {
            frozenset(dice.sample("abcdefghijklmnop", dice.randint(1, 9)))
            for _ in range(300)
        }
        return sorted(unique_sets, key=sorted)

    def jaccard(a, b):
        return len(a & b) / len(a | b)

    queries, targets = random_sets(), random_sets()
    best_scores = [
        max(jaccard(query, target) for target in targets) for query in queries
    ]
    matches = collect_sorted_tuples(
        find_most_similar_sets(
            create_word_sets_df(spark, queries),
            create_word_sets_df(spark, targets),
            0.6,
        )
    )

    assert sum(score == best_scores[n] for n, _, score in matches) >= 0.95 * sum(
        s >= 0.6 for s in best_scores
    )
    assert all(
        jaccard(queries[n], targets[target]) == score >= 0.6
        for n, target, score in matches
    )


def test_candidate_count_scales_linearly_for_long_texts_with_small_vocabulary(
    spark, dice
):
    def count_candidates(num_sets, vocab_size):
        sides = (
            [dice.sample(range(vocab_size), 20) for _ in range(num_sets)] for _ in "qt"
        )
        return find_candidate_pairs(
            *(create_word_sets_df(spark, side) for side in sides)
        ).count()

    # Once most buckets contain a target, adding targets does not add candidates per query.
    assert (
        count_candidates(2_000, vocab_size=50)
        < 2.5 * count_candidates(1_000, vocab_size=50)
        < 2.5 * 96 * 1_000
    )
    assert count_candidates(4_000, vocab_size=300) < 20 * 4_000


def test_nearest_neighbour_is_found_in_dense_buckets(spark, dice):
    targets = [set(dice.sample(range(50), 20)) for _ in range(10_000)]
    queries = [
        {
            *dice.sample(sorted(target), 16),
            *dice.sample(sorted(set(range(50)) - target), 4),
        }
        for target in targets[:300]
    ]
    max_overlaps = [max(len(query & target) for target in targets) for query in queries]
    matches_df = find_most_similar_sets(
        create_word_sets_df(spark, queries), create_word_sets_df(spark, targets), 0.6
    )
    assert collect_sorted_tuples(matches_df, "id", "similarity") == [
        (n, s / (40 - s)) for n, s in enumerate(max_overlaps)
    ]


@pytest.mark.parametrize("words, size", [(12, 9), (3_000, 2_500)])
def test_small_tiles_cover_all_pairs_in_bucket(spark, dice, words, size):
    queries, targets = (
        [set(dice.sample(range(words), size)) for _ in range(12)] for _ in "qt"
    )
    pairs_df = find_candidate_pairs(
        create_word_sets_df(spark, queries),
        create_word_sets_df(spark, targets),
        tile_size=4,
    )
    expected = []
    for n, query in enumerate(queries):
        scores = [len(query & target) / len(query | target) for target in targets]
        expected.append((n, scores.index(max(scores)), max(scores)))
    assert (
        collect_sorted_tuples(
            first_per_key(pairs_df, ["id"], -F.col("similarity"), "target_id")
        )
        == expected
    )


def test_as_of_join_matches_brute_force(spark, dice):
    def to_timestamp(day_offset):
        return None if day_offset < 0 else datetime(2024, 1, 1) + timedelta(day_offset)

    def random_period(key):
        start = dice.randint(-3, 70)
        stop = -1 if dice.random() < 0.03 else start + dice.randint(-1, 12)
        return (
            key,
            dice.choice([None, *"uvwxyz"]),
            to_timestamp(start),
            to_timestamp(stop),
        )

    periods = [random_period(key) for key in ["crowded"] * 90 + ["sparse"] * 4 + [None]]
    queries = [
        (key, to_timestamp(n))
        for key in (None, "crowded", "other", "sparse")
        for n in range(-1, 90)
    ]
    expected = []
    for key, as_of in queries:
        active_periods = [
            (datetime.max - (start or datetime.min), value)
            for period_key, value, start, stop in periods
            if key
            and as_of
            and value
            and period_key == key
            and (start or as_of) <= as_of < (stop or as_of.max)
        ]
        latest_value = min(active_periods)[1] if active_periods else None
        expected.append(
            (key, as_of, latest_value, len({value for _, value in active_periods}))
        )

    validity_schema = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    periods_df = spark.createDataFrame(
        periods * 2, f"code string, owner string, {validity_schema}"
    )
    queries_df = spark.createDataFrame(queries, "code string, seen timestamp_ntz")
    assert (
        collect_sorted_tuples(
            resolve_as_of(queries_df, periods_df, "code", "seen", "owner")
        )
        == expected
    )


def test_lookup_matches_null_keys_and_flag_present_does_not(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "key string")
    counts_df = df.filter("key IS DISTINCT FROM 'b'").groupBy("key").count()
    assert collect_sorted_tuples(lookup(df, counts_df, "key")) == [
        (None, 1),
        ("a", 2),
        ("a", 2),
        ("b", None),
    ]
    flagged_df = flag_present(df, "key", counts_df.select("key"), "present")
    assert collect_sorted_tuples(flagged_df) == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_recommendations_match_brute_force(spark):
    purchase_probability = np.kron([[0.7, 0.05], [0.05, 0.6]], np.ones((30, 8)))
    purchases = (
        np.random.default_rng(3).random(purchase_probability.shape)
        < purchase_probability
    ).astype(int)
    data = [(f"{user:02}", f"{item:02}") for user, item in zip(*purchases.nonzero())]
    buyer_counts = purchases.sum(axis=0)[:, None]
    popularity = purchases.mean(axis=0)
    affinity = np.maximum(purchases.T @ purchases - buyer_counts * popularity, 0) / (
        buyer_counts + 20
    )
    scores = np.where(
        purchases,
        -np.inf,
        popularity + purchases @ affinity / purchases.sum(axis=1)[:, None],
    )

    recommendations = collect_sorted_tuples(
        recommend_top_k(spark.createDataFrame(data, "user string, item string"), 3)
    )
    assert len(recommendations) == 3 * len(purchases)
    for user, item, score, rank in recommendations:
        assert score == pytest.approx(scores[int(user), int(item)], abs=1e-6)
        assert score == pytest.approx(np.sort(scores[int(user)])[-rank], abs=1e-6)


def test_recommendation_scores_include_affinity_of_every_neighbour(spark):
    purchases = (np.random.default_rng(5).random((150, 120)) < 0.2).astype(int)
    data = [(f"{user:03}", f"{item:03}") for user, item in zip(*purchases.nonzero())]
    buyer_counts = purchases.sum(axis=0)[:, None]
    popularity = purchases.mean(axis=0)
    affinity = np.maximum(purchases.T @ purchases - buyer_counts * popularity, 0) / (
        buyer_counts + 20
    )
    scores = np.where(
        purchases,
        -np.inf,
        popularity + purchases @ affinity / purchases.sum(axis=1)[:, None],
    )

    recommendations = collect_sorted_tuples(
        recommend_top_k(spark.createDataFrame(data, "user string, item string"), 5)
    )
    assert len(recommendations) == 5 * len(purchases)
    for user, item, score, rank in recommendations:
        assert score == pytest.approx(scores[int(user), int(item)], abs=1e-6)
        assert score == pytest.approx(np.sort(scores[int(user)])[-rank], abs=1e-6)


def test_recommendations_are_independent_of_tile_size(spark, dice):
    data = [
        (user, item)
        for user in range(40)
        for item in dice.sample(range(12), user % 12 + 1)
    ]
    purchases_df = spark.createDataFrame(
        [*data, (40, 12), (41, 13), (42, 14)], "user int, item int"
    )
    tiled_df = recommend_top_k(purchases_df, 5, tile_purchases=20, tile_pulls=20)
    assert collect_sorted_tuples(tiled_df) == collect_sorted_tuples(
        recommend_top_k(purchases_df, 5)
    )


def test_scoring_does_not_shuffle_user_item_cross_product(spark, settings, dice):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    data = [
        (user, item) for user in range(2_000) for item in dice.sample(range(400), 8)
    ]
    recommendations_df = recommend_top_k(
        spark.createDataFrame(data, "user int, item int"), 5
    )
    assert measure_shuffle_bytes(spark, recommendations_df.collect) < 2 * 2_000 * 400
