"""Market basket analysis of brands. A basket is the set of brands on one receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from tillroll.plans.star import branded_lines
from tillroll.sources.tables import Tables


def brand_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return the brand pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    itemsets = find_frequent_itemsets(
        _load_baskets(spark, data_dir), min_baskets, max_size=2
    )
    brand_counts = itemsets.filter(F.size("items") == 1).selectExpr(
        "get(items, 0)", "baskets"
    )
    pairs = itemsets.filter(F.size("items") == 2).selectExpr(
        "get(items, 0) AS brand_a",
        "get(items, 1) AS brand_b",
        "baskets AS baskets_both",
        "all_baskets",
    )
    lift = safe_divide("baskets_both", "baskets_a") * safe_divide(
        "all_baskets", "baskets_b"
    )
    return (
        pairs.join(brand_counts.toDF("brand_a", "baskets_a"), "brand_a")
        .join(brand_counts.toDF("brand_b", "baskets_b"), "brand_b")
        .select(
            "brand_a",
            "brand_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def frequent_brand_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Return the frequent brand itemsets of any size, with their support."""
    return find_frequent_itemsets(
        _load_baskets(spark, data_dir), min_baskets, min_support
    ).select(
        F.array_join("items", ",").alias("brand_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", "all_baskets").alias("support"),
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weighted_baskets(
        branded_lines(Tables(spark, data_dir)), "receipt_id", "brand_id"
    )
