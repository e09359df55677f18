"""Denormalized tables that join the whole warehouse for ad hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_money, total
from tillroll.operators.frames import union_all
from tillroll.operators.joins import select_with_key_alias
from tillroll.plans.star import item_brands_with_attributes, join_lines
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Replace, Warehouse

LINE_MART_TABLE = "receipt_line_mart"

_RECEIPT_COLUMNS = ("user_id", "date_scanned", "rewards_receipt_status")
_LINE_COLUMNS = ("item_id", "quantity_purchased", "final_price")
_ITEM_COLUMNS = ("barcode", "description", "brand_id")


def receipt_line_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return each stored receipt's lines joined to their user, item and brand.

    A receipt without lines gets one row with a null ``line_id``. If a foreign key is null or
    dangling, the columns from the referenced table are null.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    users = warehouse.users.selectExpr(
        "_id AS user_id", "state AS user_state", "createddate AS user_created"
    )
    brands = warehouse.brands.selectExpr(
        "_id AS brand_id", "name AS brand_name", "category AS brand_category"
    )
    receipts = select_with_key_alias(
        warehouse.receipts, "receipt_id", *_RECEIPT_COLUMNS
    )
    receipts = receipts.join(users, "user_id", "left")
    items = select_with_key_alias(warehouse.items, "item_id", *_ITEM_COLUMNS).join(
        brands, "brand_id", "left"
    )
    lines = select_with_key_alias(
        warehouse.lines, "line_id", "receipt_id", *_LINE_COLUMNS
    )

    # Equivalent to one outer join, but Spark can't split a skewed partition (a very large
    # receipt) on the nullable side of an outer join.
    with_lines = lines.join(receipts, "receipt_id").join(items, "item_id", "left")
    without_lines = receipts.join(
        lines.select("receipt_id").distinct(), "receipt_id", "anti"
    )
    mart = union_all([with_lines, without_lines]).select(
        *("receipt_id", "line_id", *_RECEIPT_COLUMNS, "user_state", "user_created"),
        *(*_LINE_COLUMNS, *_ITEM_COLUMNS, "brand_name", "brand_category"),
    )
    return warehouse.commit(Replace(LINE_MART_TABLE, mart))[0]


def category_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, receipt count and spend by brand category and manufacturer.

    Flagging each receipt's first row, overall and per category, makes the distinct receipt counts
    additive like the other measures. The rollup then runs on a few pre-aggregated rows instead of
    expanding every fact row into three grouping sets.
    """
    tables = Tables(spark, data_dir)
    items = item_brands_with_attributes(tables, "category", "cpg")
    window = Window.partitionBy("receipt_id").orderBy("category", "cpg")
    is_first_in_receipt = F.row_number().over(window) == 1
    is_first_in_category = is_first_in_receipt | ~F.lag("category").over(
        window
    ).eqNullSafe(F.col("category"))
    manufacturer_totals = (
        join_lines(tables.lines, items, tables.receipts)
        .groupBy("receipt_id", "category", "cpg")
        .agg(F.count("*").alias("lines"), F.sum("final_price").alias("spend"))
        .withColumns(
            {
                "opens_receipt": is_first_in_receipt,
                "opens_category": is_first_in_category,
            }
        )
        .groupBy("category", "cpg")
        .agg(
            total("lines").alias("lines"),
            sum_money("spend").alias("spend"),
            F.count("*").alias("manufacturer_receipts"),
            F.count_if("opens_category").alias("category_receipts"),
            F.count_if("opens_receipt").alias("total_receipts"),
        )
    )
    levels = ["manufacturer", "category", "total"]
    level_index = (F.grouping("category") + F.grouping("cpg")).cast("int")
    receipt_counts = F.array(*(total(f"{level}_receipts") for level in levels))
    return (
        manufacturer_totals.rollup("category", "cpg")
        .agg(
            F.get(F.lit(levels), level_index).alias("level"),
            total("lines").alias("line_count"),
            F.get(receipt_counts, level_index).alias("receipt_count"),
            sum_money("spend").alias("spend"),
        )
        .select("level", "category", "cpg", "line_count", "receipt_count", "spend")
    )
