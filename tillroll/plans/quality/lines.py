"""Checks for price outliers and user corrections in receipt lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import total, sum_if
from tillroll.functions.text import is_non_empty
from tillroll.operators.joins import select_with_key_alias, lookup
from tillroll.operators.medians import lower_median
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables


def item_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """List lines whose unit price is more than ``factor`` times above or below the item median."""
    price = F.col("item_price")
    median = F.col("median")
    priced_lines = select_with_key_alias(
        Tables(spark, data_dir).lines, "line_id", "item_id", "item_price"
    ).filter(F.isnotnull("item_id") & (price > 0))
    # Few items have outliers, so filter to those before joining back to the lines.
    medians = lower_median(priced_lines, "item_id", "item_price").filter(
        (F.col("greatest") > median * factor) | (F.col("least") * factor < median)
    )
    return (
        lookup(priced_lines, materialize(medians), "item_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            *priced_lines.columns,
            median.alias("median_price"),
            F.col("rows").alias("priced_lines"),
        )
    )


def flagged_item_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per item that were flagged for review or corrected by users."""
    tables = Tables(spark, data_dir)
    # These columns have low cardinality per item, so pre-aggregating leaves few rows to join.
    line_counts = tables.lines.groupBy(
        "item_id",
        "needs_review",
        "user_flagged_new_item",
        "user_flagged_barcode",
        (F.col("user_flagged_price") != F.col("final_price")).alias("price_corrected"),
    ).count()
    needs_review = F.col("needs_review")
    is_new_item = F.col("user_flagged_new_item")
    barcode_corrected = has_barcode_correction()
    price_corrected = F.col("price_corrected")
    return (
        line_counts.join(
            select_with_key_alias(tables.items, "item_id", "barcode"), "item_id"
        )
        .groupBy("item_id", "barcode")
        .agg(
            total("count").alias("line_count"),
            sum_if(
                needs_review | is_new_item | barcode_corrected | price_corrected,
                "count",
            ).alias("flagged_lines"),
            sum_if(needs_review, "count").alias("review_lines"),
            sum_if(is_new_item, "count").alias("new_item_lines"),
            sum_if(barcode_corrected, "count").alias("barcode_corrections"),
            sum_if(price_corrected, "count").alias("price_corrections"),
        )
        .filter(F.col("flagged_lines") > 0)
    )


def has_barcode_correction() -> Column:
    """Return whether a line has a user-flagged barcode that differs from its joined item's."""
    return is_non_empty("user_flagged_barcode") & (
        F.col("user_flagged_barcode") != F.col("barcode")
    )
