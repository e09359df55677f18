"""Suggest brands for unlinked items from their descriptions. These jobs are read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import word_set, words
from tillroll.model import ITEMS
from tillroll.operators.joins import select_with_key_alias, lookup
from tillroll.operators.set_similarity import find_most_similar_sets
from tillroll.operators.string_matching import find_phrases
from tillroll.sources.tables import Tables


def link_items_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unlinked item to a brand whose name appears word for word in its description.

    Matches are ranked by longest name, then earliest position, then smallest brand id.
    """
    tables = Tables(spark, data_dir)
    return find_brands_in_descriptions(tables.items, tables.brands)


def find_brands_in_descriptions(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Match the given items to brands by the rules described in ``link_items_by_description``."""
    brand = F.struct(F.col("_id").alias("brand_id"), F.col("name").alias("brand_name"))
    brand_phrases = (
        brands.groupBy(words("name").alias("phrase"))
        .agg(F.min(brand).alias("brand"), F.count("*").alias("namesakes"))
        .filter(F.size("phrase") > 0)
    )
    unlinked = items.filter(F.isnull("brand_id")).select(
        F.col("_id").alias("item_id"), words("description").alias("words")
    )
    return (
        find_phrases(unlinked, brand_phrases)
        .groupBy("item_id", "phrase", "brand", "namesakes")
        .agg(F.min("start").alias("start"))
        .groupBy("item_id")
        .agg(
            F.min_by("brand", F.struct(-F.size("phrase"), "start")).alias("brand"),
            F.sum("namesakes").cast("int").alias("matching_brands"),
        )
        .select("item_id", "brand.*", "matching_brands")
    )


def nearest_branded_item(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """For each unlinked item, find the linked item with the most similar set of description words.

    Long descriptions use approximate MinHash search, which can miss the best match; short ones use
    exact search. The reported similarity is always exact.
    """
    items = (
        Tables(spark, data_dir)
        .items.filter(F.col("description") != F.expr(ITEMS["description"].default))
        .select("_id", "brand_id", word_set("description").alias("words"))
        .filter(F.size("words") > 0)
    )
    unlinked = items.filter(F.isnull("brand_id"))
    linked = items.filter(F.isnotnull("brand_id"))
    queries, targets = (
        df.groupBy("words").agg(F.min("_id").alias("id")) for df in (unlinked, linked)
    )
    neighbours = (
        find_most_similar_sets(queries, targets, min_similarity)
        .join(select_with_key_alias(linked, "target_id", "brand_id"), "target_id")
        .join(queries, "id")
    )
    return lookup(unlinked.drop("brand_id"), neighbours, "words", "inner").selectExpr(
        "_id AS item_id", "target_id AS neighbour_id", "brand_id", "similarity"
    )
