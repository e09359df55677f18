"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

When all sets are sorted in the same order, rarest token first, two similar sets must share a prefix
token. Rare tokens are indexed individually. Frequent tokens would generate many false-positive
candidates, so they are indexed in pairs or triples, and the prefix is extended until similar sets
must share one such combination (Wang et al., "Local Similarity Search for Unstructured Text",
2016).

A cluster of near-duplicates fills entire index buckets. Its members are first verified against one
pivot per bucket, then only against documents in other connected components. If many comparisons
remain, parity bitmaps (Sandes, Teodoro and Melo, 2020) prune candidate pairs during the join.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import make_arrow_udf, sanitize_text, expand_struct
from tillroll.llm.shingles import HASH_BITS, frequency_level, find_shared_shingles
from tillroll.operators.dedup import first_per_key
from tillroll.operators.frames import repartition_before_explode, union_all
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.scratch import Materializer, TemporaryTables, materialize
from tillroll.session import with_settings

# Each step's result is materialized, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_NUM_BANDS = 64  # band = signature % _NUM_BANDS
_TILE_MEMBERS = 1024
_OUTSIDERS_WORTH_BITMAPS = 8
_COMPARISONS_PER_ENTRY = 8
_MAX_STALLED_PASSES = 2


class JaccardLinks(NamedTuple):
    """Similar ``pairs`` of equivalence classes (identical documents) and all class ``members``."""

    pairs: DataFrame
    members: DataFrame


def find_jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    frequent_from: Sequence[int] = (128, 2048),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``.

    A document is represented as the set of ``width``-word shingles of its full text, with A-Z
    lowercased; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, checked with integer arithmetic. ``component_id`` is the
    minimum id in the connected component. Shingles are compared by 56-bit hash. Those occurring in
    at least ``frequent_from[0]`` documents are indexed in pairs, those reaching the next cutoff in
    triples, and so on; these cutoffs never affect the result.

    Text that is null or has no words has no shingles or links. Rows with the same id are merged
    into one document with the union of their shingles. Rows with a null id get nulls. Other columns
    are ignored, and empty input yields an empty result.
    """
    min_similarity = _as_fraction(threshold)
    rows = _select_id_and_text(docs, id_col, text_col)
    spark = docs.sparkSession
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF), TemporaryTables(
        spark
    ) as temp_tables:
        members, distinct_sets = _group_identical_sets(
            rows, width, min_similarity, temp_tables.keep
        )
        index = _build_signature_index(distinct_sets, min_similarity, frequent_from)
        components = _find_components(
            index, distinct_sets, min_similarity, temp_tables.keep
        )
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        assignments = materialize(
            lookup(
                members, lookup(components, min_ids, "component"), "node"
            ).selectExpr("id", "size", "coalesce(smallest, node) AS smallest")
        )
    return lookup(rows.select("id"), assignments, "id").select(
        F.col("id").alias(id_col),
        F.when(F.isnotnull("id"), F.coalesce("size", F.lit(0))).alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"),
    )


def find_jaccard_links(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    frequent_from: Sequence[int] = (128, 2048),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardLinks:
    """Return all links, not just those ``find_jaccard_components`` needs to connect a component.

    Documents with identical sets form an equivalence class identified by its minimum id, so exact
    duplicates produce no pairs. ``pairs`` contains classes ``a`` < ``b`` and their ``similarity``;
    n distinct, mutually similar texts produce n(n - 1)/2 pairs. ``members`` contains each row's id,
    ``class_id`` and ``n_links``, the number of other documents linked to it, including duplicates.

    Options and edge cases are handled as in ``find_jaccard_components``. A row with no words forms
    a singleton class, and a row with a null id has no class; neither has links.
    """
    min_similarity = _as_fraction(threshold)
    rows = _select_id_and_text(docs, id_col, text_col)
    spark = docs.sparkSession
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF), TemporaryTables(
        spark
    ) as temp_tables:
        members, distinct_sets = _group_identical_sets(
            rows, width, min_similarity, temp_tables.keep
        )
        entries = temp_tables.keep(
            _build_signature_index(distinct_sets, min_similarity, frequent_from)
        )
        entries = temp_tables.keep(
            _filter_unresolved_entries(entries, min_similarity), instead_of=entries
        )
        entries = temp_tables.keep(
            _add_bitmaps(entries, distinct_sets), instead_of=entries
        )
        candidates = _generate_cross_component_pairs(entries, min_similarity)
        ordered_pairs = candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        pairs = materialize(
            _verify_candidate_pairs(ordered_pairs, distinct_sets, min_similarity)
        )
        members = materialize(members)

    class_sizes = members.groupBy("node").agg(F.count("*").alias("copies"))
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) AS (own, node)")
    neighbour_counts = (
        lookup(directed_edges, class_sizes, "node")
        .groupBy("own")
        .sum("copies")
        .toDF("node", "others")
    )
    member_counts = lookup(
        lookup(members, class_sizes, "node"), neighbour_counts, "node"
    )
    member_stats = lookup(rows.select("id"), member_counts, "id").select(
        F.col("id").alias(id_col),
        F.coalesce("node", "id").alias("class_id"),
        F.expr("coalesce(copies - 1, 0) + coalesce(others, 0)").alias("n_links"),
    )
    return JaccardLinks(pairs, member_stats)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **join_options: object,
) -> DataFrame:
    """Keep the document with the minimum id in each component from ``find_jaccard_components``.

    All columns are preserved. Rows with the same id are deduplicated to the one with the longest
    text. Rows with a null id or no words are not treated as near-duplicates and are retained.
    """
    components = find_jaccard_components(
        docs, id_col=id_col, text_col=text_col, **join_options
    )
    canonical_ids = components.filter(F.col(id_col) == F.col("component_id")).select(
        "component_id"
    )
    rows = (
        docs.dropna(subset=id_col)
        .select(id_col, F.struct("*"))
        .toDF("component_id", "row")
    )
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    unique_rows = first_per_key(
        rows, ["component_id"], -F.octet_length(text), F.xxhash64(text)
    )
    canonical_docs = unique_rows.join(canonical_ids, "component_id", "semi").select(
        "row.*"
    )
    return canonical_docs.union(docs.filter(F.isnull(id_col)))


def generate_prefix_signatures(
    size: int, shared: Sequence[int], threshold: Fraction, class_levels: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield a set's prefix signatures, each with its ``reach``: an upper bound on the overlap with
    any set whose first shared signature is this one.

    Each class of frequent tokens is hash-partitioned into groups, and tokens are combined only
    within a group, so the signature count is linear in the set size. The number of groups depends
    on the power-of-two size band of the smaller set in a pair, so a set is indexed once for each
    band that could contain a match. The first k - 1 tokens of a group do not complete a
    combination, which extends the prefix.
    """
    min_overlap = math.ceil(threshold * size)
    extra_tokens_per_group = sum(range(len(class_levels) + 1))
    groups_per_token = min(1 - threshold, threshold / (extra_tokens_per_group + 1))
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        num_groups = math.floor(groups_per_token * 2 ** (band - 1))
        max_overlap = len(shared)
        tokens_by_group = defaultdict(list)
        for token in shared:
            if max_overlap < min_overlap:
                break
            token_class = (
                bisect_right(class_levels, token >> HASH_BITS) if num_groups else 0
            )
            group_tokens = (
                tokens_by_group[token_class, token % num_groups] if token_class else []
            )
            for other_tokens in combinations(group_tokens, token_class):
                yield (
                    token + sum(other_tokens)
                ) % 2**HASH_BITS * _NUM_BANDS + band, max_overlap
            max_overlap -= len(group_tokens) >= token_class
            group_tokens.append(token)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint"), sanitize_text(text_col)).toDF(
        "id", "text"
    )


def _group_identical_sets(
    rows: DataFrame, width: int, threshold: Fraction, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``id``, ``size`` and ``node`` (the minimum id among identical sets), and
    the deduplicated sets that could have links."""
    sets = keep(find_shared_shingles(rows.dropna(subset="id"), width, threshold))
    distinct_sets = keep(first_per_key(sets.dropna(subset="digest"), ["digest"], "id"))
    members = lookup(
        sets.drop("shared"), distinct_sets.selectExpr("digest", "id AS node"), "digest"
    )
    return members.selectExpr("id", "size", "coalesce(node, id) AS node"), distinct_sets


def _build_signature_index(
    sets: DataFrame, threshold: Fraction, frequent_from: Sequence[int]
) -> DataFrame:
    """Return one row per set and signature. A cluster's most typical set has the top ``rank``."""
    class_levels = sorted(
        int(frequency_level(doc_count)) for doc_count in frequent_from
    )

    def compute_signatures(sizes: pa.Array, token_lists: pa.Array) -> list[tuple]:
        results = []
        for size, tokens in zip(
            sizes.to_pylist(), token_lists.to_numpy(zero_copy_only=False)
        ):
            entries = generate_prefix_signatures(
                size, tokens.tolist(), threshold, class_levels
            )
            results.append(
                (int((tokens >> HASH_BITS).sum()) * 1024 // size, list(entries))
            )
        return results

    result_schema = (
        "rank bigint, entries array<struct<signature: bigint, reach: bigint>>"
    )
    signatures_col = make_arrow_udf(
        sets.sparkSession, compute_signatures, result_schema
    )("size", "shared")
    return expand_struct(sets, signatures_col).selectExpr(
        "id", "size", "rank", "id AS component", "inline(entries)"
    )


def _find_components(
    index: DataFrame, sets: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Return the ``node`` and ``component`` of each linked set.

    Pivot passes repeat until the remaining comparisons fit the budget or the passes stop halving
    them. All remaining comparisons are then evaluated, so no link between components is missed.
    """
    entries = keep(index)
    comparison_budget = _COMPARISONS_PER_ENTRY * entries.count()
    entries = keep(_filter_unresolved_entries(entries, threshold))
    links, remaining, stalled_passes = [], math.inf, 0
    for iteration in count():
        links.append(
            keep(_verified(_generate_pivot_pairs(entries, threshold), sets, threshold))
        )
        components = connected_components(union_all(links), keep=keep).toDF(
            "id", "merged"
        )
        non_pivot_entries = lookup(
            entries.filter("id <> pivot.id"), components, "id"
        ).select(
            *("signature", "id", "size", "reach"),
            F.coalesce("merged", "id").alias("component"),
            F.xxhash64("id", F.lit(iteration)).alias("rank"),
        )
        entries = keep(_filter_unresolved_entries(non_pivot_entries, threshold))
        previous = remaining
        remaining = (
            _filter_outside_pivot_component(entries).agg(F.sum("members")).first()[0]
            or 0
        )
        stalled_passes += remaining > previous / 2
        if remaining <= comparison_budget or stalled_passes == _MAX_STALLED_PASSES:
            break
    entries = keep(_add_bitmaps(entries, sets))
    links.append(
        _verified(_generate_cross_component_pairs(entries, threshold), sets, threshold)
    )
    return connected_components(union_all(links), keep=keep)


def _filter_unresolved_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep entries that could link two components; add their bucket's ``pivot`` and ``members``."""
    buckets = entries.groupBy("signature").agg(
        F.max(F.struct("rank", "id", "size", "reach", "component")).alias("pivot"),
        F.count("*").cast("double").alias("members"),
        F.min("size").alias("least_size"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    return (
        lookup(entries, buckets.filter("is_mixed"), "signature", "inner")
        .filter(_meets_threshold(F.col("reach"), "size", "least_size", threshold))
        .drop("rank", "least_size", "is_mixed")
    )


def _filter_outside_pivot_component(entries: DataFrame) -> DataFrame:
    return entries.filter("component <> pivot.component")


def _generate_pivot_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    is_candidate = _meets_threshold(
        F.least("reach", "pivot.reach"), "size", "pivot.size", threshold
    )
    return (
        _filter_outside_pivot_component(entries)
        .filter(is_candidate)
        .selectExpr("pivot.id AS a", "id AS b")
    )


def _add_bitmaps(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the set's parity ``bitmap`` to entries compared often enough to justify the cost."""

    def compute_bitmaps(token_lists: pa.Array, bands: pa.Array) -> list[tuple]:
        results = []
        for tokens, band in zip(
            token_lists.to_numpy(zero_copy_only=False), bands.to_pylist()
        ):
            num_bits = max(64, 4 << band)
            parity = np.bincount(tokens % num_bits, minlength=num_bits) & 1
            results.append((len(tokens), np.packbits(parity).view(np.int64)))
        return results

    bitmap_udf = make_arrow_udf(
        sets.sparkSession, compute_bitmaps, "tokens bigint, words array<bigint>"
    )
    counts = _filter_outside_pivot_component(entries).groupBy("signature").count()
    large_buckets = counts.filter(F.col("count") >= _OUTSIDERS_WORTH_BITMAPS)
    bands = large_buckets.select(
        "signature", (F.col("signature") % _NUM_BANDS).alias("band")
    )
    entries = lookup(entries, bands, "signature")
    bitmap_inputs = entries.select("id", "band").dropna().distinct().join(sets, "id")
    bitmaps = bitmap_inputs.select(
        "id", "band", bitmap_udf("shared", "band").alias("bitmap")
    )
    return lookup(entries, bitmaps, ["id", "band"])


def _generate_cross_component_pairs(
    entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair entries outside the pivot's component with their bucket's members using a tiled join."""
    # The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference.
    max_overlap = F.expr("""(a.bitmap.tokens + b.bitmap.tokens - aggregate(
                zip_with(a.bitmap.words, b.bitmap.words, (x, y) -> bit_count(x ^ y)),
                0, (total, bits) -> total + bits)) DIV 2""")
    member = F.struct("id", "size", "reach", "component", "bitmap")
    num_slices = F.ceil(F.col("members") / _TILE_MEMBERS)
    slice_id = F.pmod(F.xxhash64("id"), num_slices)
    all_slices = F.explode(F.sequence(F.lit(0), num_slices - 1))
    left_df = _filter_outside_pivot_component(entries).select(
        "signature", slice_id.alias("row"), all_slices, member
    )
    left_df = left_df.toDF("signature", "row", "column", "a")
    active_tile_rows = (
        _filter_outside_pivot_component(entries)
        .select("signature", slice_id.alias("row"))
        .distinct()
    )
    right_df = lookup(entries, active_tile_rows, "signature", "inner").select(
        "signature",
        "row",
        slice_id.alias("column"),
        member.alias("b"),
        "pivot.component",
    )
    tile_keys = ["signature", "row", "column"]
    return (
        repartition_before_explode(left_df, *tile_keys)
        .join(repartition_before_explode(right_df, *tile_keys), tile_keys)
        .filter("a.component < b.component OR b.component = component")
        .filter(
            _meets_threshold(
                F.least("a.reach", "b.reach"), "a.size", "b.size", threshold
            )
        )
        .filter(
            F.isnull("a.bitmap")
            | _meets_threshold(max_overlap, "a.size", "b.size", threshold)
        )
        .selectExpr("a.id AS a", "b.id AS b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    return _verify_candidate_pairs(pairs, sets, threshold).select("a", "b")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs whose Jaccard similarity meets the threshold."""
    pairs = pairs.distinct()
    for side in "ab":
        side_sets = sets.select("id", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = lookup(pairs, side_sets, side, "inner")
    overlap = F.size(F.array_intersect("a_shared", "b_shared")).cast("bigint")
    similarity = overlap / (F.col("a_size") + F.col("b_size") - overlap)
    similar_pairs = pairs.filter(
        _meets_threshold(overlap, "a_size", "b_size", threshold)
    )
    return similar_pairs.select("a", "b", similarity.alias("similarity"))


def _meets_threshold(
    overlap: Column, size: str, other_size: str, threshold: Fraction
) -> Column:
    """Check overlap / union >= threshold, rearranged so that ``overlap`` is evaluated only once."""
    total_size = F.col(size) + F.col(other_size)
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
