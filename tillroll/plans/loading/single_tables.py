"""Single-table load jobs. See ``rules`` for which records are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import BRANDS, ITEMS, LINES, RECEIPTS, USERS, Table
from tillroll.operators.frames import empty, union_all
from tillroll.plans.loading.run import RECEIPT_TABLES, load_exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse


def load_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new users from the export and return the table."""
    return _load_table(Tables(spark, data_dir), warehouse_dir, USERS)


def load_brands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the export's brands whose id and barcode are both new, and return the table."""
    return _load_table(Tables(spark, data_dir), warehouse_dir, BRANDS)


def load_receipts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new receipts from the export and return the table.

    Receipts with an unknown user are skipped; a later run inserts them once the user is loaded.
    """
    return _load_table(Tables(spark, data_dir), warehouse_dir, RECEIPTS)


def load_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert an item for each new barcode on the raw receipts.

    Returns the table, with ``inserted`` marking the items that this call added.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    existing = warehouse.items.withColumn("inserted", F.lit(False))
    inserted = load_exports(source, warehouse, [ITEMS]).values()
    return union_all(
        [existing, *(items.withColumn("inserted", F.lit(True)) for items in inserted)]
    )


def load_receipt_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the export's items and receipts, then append its receipt lines.

    Returns the appended lines with their source export line and array position.
    Each export line is loaded only once, even across reruns and different jobs.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    inserted = load_exports(source, warehouse, RECEIPT_TABLES, trace_lines=True)
    lineage_schema = LINES.schema.add("line_no", "long").add("position", "integer")
    empty_lines = empty(spark, lineage_schema.add("item_barcode", "string"))
    return inserted.get(LINES, empty_lines).select(
        "line_no",
        "position",
        "receipt_id",
        "item_barcode",
        *(f.name for f in LINES.fed_fields),
    )


def _load_table(source: Tables, warehouse_dir: str | None, table: Table) -> DataFrame:
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    load_exports(source, warehouse, [table])
    return warehouse.read(table.name)
