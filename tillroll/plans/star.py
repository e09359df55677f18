"""Star schema joins shared across jobs.

A line joins to its brand only through its item. It is *branded* if its receipt exists and its
item exists with a non-null brand id, whether or not that id is in the brands table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import select_with_key_alias
from tillroll.sources.tables import Tables

_RECEIPT_COLUMNS = ("user_id", "purchase_date", "date_scanned")


def item_brands(items: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``brand_id`` for items with a non-null brand id."""
    return select_with_key_alias(items, "item_id", "brand_id").filter(
        F.isnotnull("brand_id")
    )


def item_brands_with_attributes(tables: Tables, *brand_columns: str) -> DataFrame:
    """Inner join ``item_brands`` to the brands table, adding ``brand_columns``."""
    brands = select_with_key_alias(tables.brands, "brand_id", *brand_columns)
    return item_brands(tables.items).join(brands, "brand_id")


def join_lines(lines: DataFrame, items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Inner join ``lines`` to ``items`` (keyed by ``item_id``) and then to ``receipts``.

    Items are joined first because most have no brand. The result stays partitioned by receipt, so
    counting distinct receipts needs no further shuffle.
    """
    receipt_headers = select_with_key_alias(receipts, "receipt_id", *_RECEIPT_COLUMNS)
    return lines.join(items, "item_id").join(receipt_headers, "receipt_id")


def branded_lines(tables: Tables) -> DataFrame:
    """Return branded lines with their ``brand_id`` and their receipt's user and dates."""
    return join_lines(tables.lines, item_brands(tables.items), tables.receipts)


def dated_branded_lines(tables: Tables) -> DataFrame:
    return branded_lines(tables).filter(F.isnotnull("date_scanned"))


def with_brand_name(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the brand ``name`` for each row's ``brand_id``, or null if no brand matches."""
    return df.join(
        select_with_key_alias(tables.brands, "brand_id", "name"), "brand_id", "left"
    )


def with_line_totals(tables: Tables, **aggregates: Column) -> DataFrame:
    """Return all receipts, keyed by ``receipt_id``, with line aggregates (null if no lines)."""
    line_totals = tables.lines.groupBy("receipt_id").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    receipts = tables.receipts.withColumnRenamed("_id", "receipt_id")
    return receipts.join(line_totals, "receipt_id", "left")
