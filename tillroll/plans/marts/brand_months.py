"""Pre-aggregated brand-by-month summary that lets frequent reports avoid fact table scans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import is_in_months, scan_month
from tillroll.functions.measures import sum_money
from tillroll.model import BRANDS, ITEMS, LINES, RECEIPTS
from tillroll.operators.frames import union_all
from tillroll.operators.joins import select_with_key_alias
from tillroll.plans.loading.run import RECEIPT_TABLES, load_exports
from tillroll.plans.reports.brand_rankings import top_k_by_line_count
from tillroll.plans.scan_months import branded_lines_in_months
from tillroll.plans.star import (
    dated_branded_lines,
    item_brands,
    join_lines,
    with_brand_name,
)
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Change, Replace, ReplacePartitions, Warehouse

SUMMARY_TABLE = "brand_month_summary"

_INPUT_TABLES = (LINES, RECEIPTS, ITEMS, BRANDS)


def brand_month_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return line count, receipt count, spend and last scan per brand and scan month."""
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    refresh_summary(warehouse)
    return warehouse.read(SUMMARY_TABLE)


def refresh_brand_month_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the receipt export and overwrite only the affected month partitions of the summary.

    Returns the summary with a ``refreshed`` flag for those months.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    refresh_summary(warehouse)
    load_exports(source, warehouse, RECEIPT_TABLES)
    months = refresh_summary(warehouse)
    is_refreshed = (
        F.lit(True) if months is None else is_in_months("last_scanned", months)
    )
    return warehouse.read(SUMMARY_TABLE).withColumn("refreshed", is_refreshed)


def top_brands_from_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months_back: int = 0,
    k: int = 5,
) -> DataFrame:
    """Return a month's top ``k`` brands from the summary table.

    A stale summary is refreshed first. Otherwise no fact table is scanned and nothing is written.
    """
    tables = Tables(spark, warehouse_dir or data_dir)
    if _is_up_to_date(tables):
        summary = tables.read(SUMMARY_TABLE)
    else:
        summary = brand_month_summary(spark, data_dir, warehouse_dir)
    target_month = summary.select(
        F.add_months(F.max("scan_month"), -months_back)
    ).scalar()
    top_brands = top_k_by_line_count(
        summary.filter(F.col("scan_month") == target_month), k
    )
    return top_brands.select("brand_id", "name", "last_scanned", "line_count")


def refresh_summary(warehouse: Warehouse) -> list[date] | None:
    """Refresh the summary and return the overwritten months, or None after a full rebuild."""
    stale_months = _find_stale_months(warehouse)
    if stale_months is None:
        summary = _summarize(dated_branded_lines(warehouse), warehouse)
        warehouse.commit(_month_partitioned_change(Replace, summary))
    elif stale_months:
        summary = _summarize(
            branded_lines_in_months(warehouse, stale_months), warehouse
        )
        warehouse.commit(_month_partitioned_change(ReplacePartitions, summary))
    return stale_months


def _is_up_to_date(tables: Tables) -> bool:
    version = tables.listing(SUMMARY_TABLE).version
    return all(tables.listing(table.name).version < version for table in _INPUT_TABLES)


def _month_partitioned_change(change_cls: type[Change], df: DataFrame) -> Change:
    return change_cls(
        SUMMARY_TABLE, df.hint("rebalance", "scan_month"), partition_by="scan_month"
    )


def _summarize(lines: DataFrame, tables: Tables) -> DataFrame:
    totals = lines.groupBy("brand_id", scan_month()).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("receipt_id").alias("receipt_count"),
        sum_money("final_price").alias("spend"),
        F.max("date_scanned").alias("last_scanned"),
    )
    return with_brand_name(totals, tables).select(
        *totals.columns[:2], "name", *totals.columns[2:]
    )


def _find_stale_months(warehouse: Warehouse) -> list[date] | None:
    """Return the months affected by rows appended since the summary was written.

    A line is counted once it, its receipt and its item all exist, regardless of arrival order.
    Returns None if a full rebuild is needed: the summary does not exist yet, or an input table was
    overwritten rather than appended to.
    """
    if not warehouse.has_committed(SUMMARY_TABLE):
        return None
    if _is_up_to_date(warehouse):
        return []
    snapshot = Tables(
        warehouse.spark, warehouse.folder, warehouse.listing(SUMMARY_TABLE).version
    )
    appended = [
        warehouse.appended_since(snapshot, table.name) for table in _INPUT_TABLES
    ]
    if any(df is None for df in appended):
        return None
    new_lines, new_receipts, new_items, new_brands = appended
    late_parent_lines = (
        snapshot.lines.join(select_with_key_alias(parents, key), key, "semi")
        for parents, key in ((new_receipts, "receipt_id"), (new_items, "item_id"))
    )
    dated_receipts = warehouse.receipts.filter(F.isnotnull("date_scanned"))
    affected_lines = join_lines(
        union_all([new_lines, *late_parent_lines]),
        item_brands(warehouse.items),
        dated_receipts,
    )
    stale_brand_rows = warehouse.read(SUMMARY_TABLE).join(
        select_with_key_alias(new_brands, "brand_id"), "brand_id", "semi"
    )
    months = (
        affected_lines.select(scan_month())
        .union(stale_brand_rows.select("scan_month"))
        .distinct()
    )
    return sorted(row.scan_month for row in months.collect())
