"""Deduplicate receipt lines that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import LINES
from tillroll.operators.joins import lookup
from tillroll.operators.running import with_row_number
from tillroll.plans.star import with_line_totals
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables, collect_scan_months
from tillroll.sources.warehouse import Rewrite, Warehouse


def remove_reloaded_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the duplicate lines created by repeated loads and return them.

    Only the scan month partitions that contain duplicates are rewritten.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    duplicates = materialize(find_reloaded_lines(warehouse))
    if months := collect_scan_months(duplicates):
        deduplicated = warehouse.read_filed(LINES.name, months).join(
            duplicates, "_id", "anti"
        )
        warehouse.commit(Rewrite.of_months(warehouse, LINES.name, months, deduplicated))
    return duplicates.drop("scan_month")


def find_reloaded_lines(tables: Tables) -> DataFrame:
    """Find duplicate lines, using the receipt's item count to rule out real repeat purchases.

    A receipt was loaded ``copies`` times if its total line quantity is ``copies`` times its item
    count and the size of every group of identical lines is divisible by ``copies``. In each group,
    the ``count / copies`` lines with the smallest ids are kept and the rest are returned.
    """
    candidates = (
        with_line_totals(tables, quantity=F.sum("quantity_purchased"))
        .filter("purchased_item_count > 0 AND quantity > purchased_item_count")
        .filter("try_mod(quantity, purchased_item_count) = 0")
        .selectExpr("receipt_id", "quantity DIV purchased_item_count AS copies")
    )
    content = F.to_json(F.struct(*LINES.columns[2:])).alias("content")
    lines = materialize(
        tables.read_filed(LINES.name)
        .join(materialize(candidates), "receipt_id")
        .select("_id", "receipt_id", "copies", "final_price", "scan_month", content)
    )
    group_cols = ["receipt_id", "content"]
    group_sizes = lines.groupBy(*group_cols, "copies").count()
    excluded_receipts = (
        group_sizes.filter("count % copies <> 0").select("receipt_id").distinct()
    )
    reloaded_groups = lookup(group_sizes, excluded_receipts, "receipt_id", "anti")
    keep_counts = reloaded_groups.selectExpr(*group_cols, "count DIV copies AS quota")
    return (
        lookup(
            with_row_number(lines, group_cols, ["_id"], "place"),
            keep_counts,
            group_cols,
            "inner",
        )
        .filter("place > quota")
        .select("_id", "receipt_id", "copies", "final_price", "scan_month")
    )
