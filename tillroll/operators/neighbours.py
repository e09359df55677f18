"""Item-to-item collaborative filtering (Linden, Smith and York, 2003).

Every user is scored against every item in tiles, each cogrouping a block of user baskets with a
block of items and their incoming affinities. A tile sums the affinities in arrays and emits only
each user's top items, so the full set of user-item candidates is never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from tillroll.operators.running import with_row_number
from tillroll.scratch import materialize

# Smoothing prior: average buyers added to each item, to shrink affinities from small samples.
_PRIOR_BUYERS = 20
# Affinities are fixed-point integers, so sums are order-independent and rankings deterministic.
_AFFINITY_SCALE = 10_000_000


def recommend_top_k(
    purchases: DataFrame,
    k: int,
    tile_purchases: int = 250_000,
    tile_pulls: int = 2_000_000,
) -> DataFrame:
    """Return each user's top ``k`` unpurchased items, with ``score`` and rank ``place``.

    ``purchases`` holds distinct ``user`` and ``item`` pairs. The score is the fraction of users who
    bought the item, plus the mean affinity (``pull``) from the user's items to it.
    ``tile_purchases`` and ``tile_pulls`` roughly cap the purchases and affinities per tile; neither
    affects the result.
    """
    itemsets = find_frequent_itemsets(
        build_weighted_baskets(purchases, "user", "item"), 1, max_size=2
    )
    items = itemsets.filter(F.size("items") == 1).selectExpr(
        "get(items, 0) AS item", "baskets AS buyers", "baskets / all_baskets AS share"
    )
    items = with_row_number(items, [], ["item"], "number")
    items = materialize(items.withColumn("number", F.col("number").cast("int")))
    candidates = materialize(
        _with_affinities(items, itemsets.filter(F.size("items") == 2))
    )
    baskets = (
        purchases.join(items, "item")
        .groupBy("user")
        .agg(F.collect_list("number").alias("bought"))
    )

    num_purchases, num_affinities = candidates.agg(
        total("buyers"), total(F.size("pulls") + 1)
    ).first()
    block_counts = {
        "user_block": num_purchases // tile_purchases + 1,
        "item_block": num_affinities // tile_pulls + 1,
    }

    def assign_tiles(
        df: DataFrame, key: str, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({key}), {block_counts[hashed_col]}) AS {hashed_col}",
            f"explode(sequence(0L, {block_counts[replicated_col] - 1}L)) AS {replicated_col}",
        )

    user_type, item_type = (
        purchases.schema[name].dataType.simpleString() for name in ("user", "item")
    )
    rank = F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("score"), "item")
    )
    return (
        assign_tiles(baskets, "user", "user_block", "item_block")
        .groupBy(*block_counts)
        .cogroup(
            assign_tiles(candidates, "item", "item_block", "user_block").groupBy(
                *block_counts
            )
        )
        .applyInArrow(
            lambda baskets, candidates: _top_k_in_tile(baskets, candidates, k),
            f"user {user_type}, item {item_type}, score double",
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
    )


def _with_affinities(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``sources``, the items with positive affinity to this one, and its values ``pulls``."""
    pair_counts = pairs.selectExpr(
        "get(items, 0) AS item", "get(items, 1) AS other", "baskets"
    )
    affinity_expr = (
        f"cast((baskets - buyers * share) / (buyers + {_PRIOR_BUYERS}) AS decimal(8,7))"
    )
    affinities = (
        pair_counts.union(pair_counts.select("other", "item", "baskets"))
        .join(items.selectExpr("item", "number AS source", "buyers"), "item")
        .join(items.selectExpr("item AS other", "number AS target", "share"), "other")
        .selectExpr(
            "target AS number",
            "source",
            f"int({affinity_expr} * {_AFFINITY_SCALE}) AS pull",
        )
        .filter("pull > 0")
        .groupBy("number")
        .agg(F.collect_list(F.struct("source", "pull")).alias("pulled"))
    )
    return items.join(affinities, "number", "left").selectExpr(
        *items.columns,
        "coalesce(pulled.source, array()) AS sources",
        "coalesce(pulled.pull, array()) AS pulls",
    )


def _top_k_in_tile(baskets: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` unpurchased candidates, breaking ties by smallest item."""
    candidates = candidates.sort_by("number")
    item_numbers = candidates["number"].to_numpy()
    popularity = candidates["share"].to_numpy()
    source_lists = candidates["sources"].combine_chunks()
    sources = source_lists.flatten().to_numpy()
    source_order = np.argsort(sources, kind="stable")
    sources = sources[source_order]
    targets = source_lists.value_parent_indices().to_numpy()[source_order]
    affinities = (
        candidates["pulls"]
        .combine_chunks()
        .flatten()
        .to_numpy()[source_order]
        .astype(float)
    )

    user_indices = []
    item_indices = []
    top_scores = []
    for user_index, basket in enumerate(baskets["bought"]):
        purchased = basket.values.to_numpy()
        slices = list(
            map(
                slice,
                sources.searchsorted(purchased),
                sources.searchsorted(purchased, "right"),
            )
        )
        user_targets, weights = (
            np.concatenate([arr[s] for s in slices]) for arr in (targets, affinities)
        )
        scores = popularity + np.bincount(
            user_targets, weights, len(popularity)
        ) / _AFFINITY_SCALE / len(purchased)
        top_indices = np.flatnonzero(np.isin(item_numbers, purchased, invert=True))
        if 0 < k < len(top_indices):
            top_indices = top_indices[
                scores[top_indices] >= np.partition(scores[top_indices], -k)[-k]
            ]
        top_indices = top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]
        user_indices += [user_index] * len(top_indices)
        item_indices += top_indices.tolist()
        top_scores += scores[top_indices].tolist()
    return pa.table(
        {
            "user": baskets["user"].take(pa.array(user_indices, pa.int64())),
            "item": candidates["item"].take(pa.array(item_indices, pa.int64())),
            "score": pa.array(top_scores, pa.float64()),
        }
    )
