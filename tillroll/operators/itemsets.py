"""Exact, level-wise frequent itemset mining.

Baskets are never self-joined. Each level keeps, per basket and frequent prefix, the items that
complete a frequent itemset; only pairs of those items can form a larger one. Pairs are aggregated
map-side, so only counts are shuffled, and pair generation for a large basket is split across many
tasks. Unlike an FP-tree, none of this has to fit in memory.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.operators.frames import repartition_before_explode, union_all
from tillroll.operators.joins import lookup
from tillroll.scratch import TemporaryTables, materialize

# Number of a basket's items that one task pairs with all subsequent items.
_ITEMS_PER_CHUNK = 64


def build_weighted_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Collapse identical baskets into a sorted ``items`` array with their count as ``weight``.

    The array size is bounded by the cardinality of ``item_col``, however many rows a basket has.
    ``basket`` is the smallest ID among the identical baskets.
    """
    return (
        df.groupBy(basket_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"), F.min(basket_col).alias("basket"))
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int,
    min_support: float = 0,
    max_size: int | None = None,
) -> DataFrame:
    """Return the itemsets that meet both the ``min_baskets`` count and ``min_support`` fraction.

    ``baskets`` is the output of ``build_weighted_baskets``. The result has the itemset in
    ``items``, its support count in ``baskets`` and the total basket count in ``all_baskets``.
    """
    with TemporaryTables(baskets.sparkSession) as scratch:
        projected = scratch.keep(
            baskets.selectExpr("*", "slice(items, 1, 0) AS prefix")
        )
        num_baskets = projected.agg(total("weight")).first()[0]
        min_count = max(
            1, min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets)
        )
        candidates = projected.select(
            "basket", "weight", "prefix", F.explode("items").alias("item")
        )
        levels = []
        while True:
            counts = candidates.groupBy("prefix", "item").agg(
                F.sum("weight").alias("baskets")
            )
            levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
            # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
            if len(levels) == max_size or levels[-1].count() <= len(levels):
                break
            extensions = (
                lookup(
                    candidates, levels[-1].drop("baskets"), ["prefix", "item"], "semi"
                )
                .groupBy("basket", "weight", "prefix")
                .agg(F.sort_array(F.collect_list("item")).alias("items"))
            )
            projected = scratch.keep(
                extensions.filter(F.size("items") > 1), instead_of=projected
            )
            candidates = extend_prefixes(projected)
    return union_all(levels).select(
        F.array_append("prefix", F.col("item")).alias("items"),
        "baskets",
        F.lit(num_baskets).alias("all_baskets"),
    )


def extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit a row per pair of ``items``: the first appended to ``prefix``, the second as ``item``."""
    chunks = projected.selectExpr(
        "*", f"explode(sequence(1, size(items) - 1, {_ITEMS_PER_CHUNK})) AS strip"
    ).selectExpr(
        "basket",
        "weight",
        "prefix",
        "strip",
        "slice(items, strip, size(items)) AS items",
    )
    return (
        repartition_before_explode(chunks, "basket", "prefix", "strip")
        .selectExpr(
            "*", f"posexplode(slice(items, 1, {_ITEMS_PER_CHUNK})) AS (place, first)"
        )
        .selectExpr(
            "basket",
            "weight",
            "array_append(prefix, first) AS prefix",
            "items",
            "place",
        )
        .selectExpr("*", "explode(slice(items, place + 2, size(items))) AS item")
        .drop("items", "place")
    )
