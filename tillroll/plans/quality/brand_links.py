"""Diagnostics for receipt entries that cannot be resolved to a brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import scan_month
from tillroll.functions.measures import sum_money, coalesce_zero, safe_divide, total
from tillroll.model import ENTRY_BRAND_CODE_FIELD, RECEIPTS
from tillroll.operators.joins import flag_present, select_with_key_alias
from tillroll.scratch import materialize
from tillroll.sources import exports
from tillroll.sources.tables import Tables


def brand_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's lines and spend into no_item, no_brand, unknown_brand and linked."""
    tables = Tables(spark, data_dir)
    link_state = F.when(F.isnull("brand_id"), "no_brand").when(
        F.col("stored"), "linked"
    )
    items = flag_present(
        tables.items, "brand_id", tables.brands.select("_id"), "stored"
    ).select(
        F.col("_id").alias("item_id"),
        link_state.otherwise("unknown_brand").alias("link_state"),
    )
    monthly_line_count = F.sum("line_count").over(Window.partitionBy("scan_month"))
    return (
        tables.lines.join(items, "item_id", "left")
        .join(
            select_with_key_alias(tables.receipts, "receipt_id", "date_scanned"),
            "receipt_id",
            "left",
        )
        .groupBy(
            scan_month(), F.coalesce("link_state", F.lit("no_item")).alias("link_state")
        )
        .agg(F.count("*").alias("line_count"), sum_money("final_price").alias("spend"))
        .withColumn("line_share", safe_divide("line_count", monthly_line_count))
    )


def brand_code_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each brand code in the raw receipts as missing, unknown, matched or ambiguous."""
    tables = Tables(spark, data_dir)
    brands_per_code = tables.brands.groupBy("brand_code").count()
    brand_count = coalesce_zero("count")
    match_status = (
        F.when(F.isnull("brand_code"), "missing")
        .when(brand_count == 0, "unknown")
        .when(brand_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        get_entries_with_brand_code(tables)
        .groupBy("brand_code")
        .agg(
            F.count("*").alias("entries"), F.count_distinct("barcode").alias("barcodes")
        )
        .join(brands_per_code, "brand_code", "left")
        .withColumns({"stored_brands": brand_count, "verdict": match_status})
        .drop("count")
    )


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List barcodes whose first entry, which sets the brand, lacks their most frequent code."""
    code_counts = (
        get_entries_with_brand_code(Tables(spark, data_dir))
        .groupBy("barcode", F.nullif("brand_code", F.lit("")).alias("code"))
        .agg(
            F.count("*").alias("uses"),
            F.min(F.struct("line_no", "position")).alias("first_use"),
        )
    )
    has_code = F.isnotnull("code")
    frequency_order = F.when(has_code, F.struct(-F.col("uses"), "code"))
    return (
        code_counts.groupBy("barcode")
        .agg(
            total("uses").alias("entries"),
            F.count("code").alias("distinct_codes"),
            F.min_by("code", "first_use").alias("first_code"),
            F.min_by("code", frequency_order).alias("leading_code"),
            F.max(F.when(has_code, F.col("uses"))).alias("leading_entries"),
        )
        .filter(~F.col("first_code").eqNullSafe(F.col("leading_code")))
    )


def approx_frequent_unlinked_barcodes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return barcodes accounting for at least ``min_share`` of the raw entries with no brand link.

    Entries are pre-aggregated by barcode to minimize the cost of joining to items. This gives
    exact counts at no extra cost, although an approximate sketch would be sufficient.
    """
    tables = Tables(spark, data_dir)
    counts = materialize(
        exports.entries(tables.export(RECEIPTS))
        .groupBy("barcode")
        .agg(F.count("*").alias("approx_entries"))
        .join(tables.items.filter(F.isnotnull("brand_id")), "barcode", "anti")
    )
    total_unlinked = counts.select(total("approx_entries")).scalar()
    return counts.withColumn("unlinked_entries", total_unlinked).filter(
        safe_divide("approx_entries", "unlinked_entries") >= min_share
    )


def get_entries_with_brand_code(tables: Tables) -> DataFrame:
    """Return all raw entries with ``brand_code``, which is null unless the field is a string."""
    return exports.entries(
        tables.export(RECEIPTS), item_fields=[ENTRY_BRAND_CODE_FIELD]
    )
