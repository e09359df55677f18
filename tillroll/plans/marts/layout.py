"""Physical layout of the fact tables and the key lookups it optimizes.

The loader partitions receipts and lines by scan month, sorts them by receipt, and writes Bloom
filters on the user, receipt and item keys. These jobs apply that layout to rows written by other
means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import scan_month
from tillroll.functions.measures import AMOUNT_TYPE, sum_money, coalesce_zero, total
from tillroll.model import FACT_KEYS, LINES, MONEY_COLUMNS, RECEIPTS, Table
from tillroll.operators.frames import union_all
from tillroll.operators.joins import select_with_key_alias
from tillroll.plans.loading.run import RECEIPT_TABLES, load_exports
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Rewrite, Warehouse

# Maximum number of lookup keys to push down to the scan for file and row group skipping.
_MAX_PUSHDOWN_KEYS = 1_000


def partition_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Partition both fact tables by scan month, using the receipt's month for each line.

    Returns the written row count and amount per table and month. Undated rows have a null month.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    partition_facts_by_month(warehouse)
    return union_all(
        warehouse.read_filed(table.name)
        .groupBy(F.lit(table.name).alias("table_name"), "scan_month")
        .agg(F.count("*").alias("row_count"), sum_money(amount_column).alias("amount"))
        for table, amount_column in MONEY_COLUMNS.items()
    )


def index_facts_for_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Optimize the fact table layout and report how many files a lookup by each key must read.

    Returns, per key column, the row count, distinct value count, maximum rows per value and mean
    number of files per value.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    partition_facts_by_month(warehouse)
    return union_all(
        warehouse.read_filed(name, file_column="file")
        .groupBy(key, "file")
        .count()
        .groupBy(key)
        .agg(total("count").alias("rows"), F.count("*").alias("files"))
        .agg(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("lookup_key"),
            total("rows").alias("row_count"),
            F.count(key).alias("key_count"),
            F.max("rows").alias("most_rows_per_key"),
            F.avg("files").alias("mean_files_per_key"),
        )
        for name, keys in FACT_KEYS.items()
        for key in keys
    )


def look_up_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookups: DataFrame | None = None,
) -> DataFrame:
    """Partition the facts, load the receipt export, and run ``lookup_receipts`` on ``lookups``.

    ``lookups`` defaults to the delete requests, which previews the data they would remove.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    partition_facts_by_month(warehouse)
    load_exports(source, warehouse, RECEIPT_TABLES)
    return lookup_receipts(
        warehouse, source.read("delete_requests") if lookups is None else lookups
    )


def lookup_receipts(tables: Tables, lookups: DataFrame) -> DataFrame:
    """Return one row with line totals per distinct ``entity``, ``target_id`` and matching receipt.

    User and receipt lookups aggregate all lines of each matching receipt. Item lookups match the
    receipts containing the item and aggregate only that item's lines. Other entities and nulls
    match nothing.
    """

    def select_target_ids(entity: str) -> DataFrame:
        return lookups.filter(F.col("entity") == entity).select("target_id")

    def aggregate_lines(lines: DataFrame, *keys: str) -> DataFrame:
        measures = F.count("*").alias("lines"), F.sum("final_price").alias("spend")
        return lines.groupBy(F.col("receipt_id").alias("_id"), *keys).agg(*measures)

    def with_lookup_columns(df: DataFrame, entity: str, key: str) -> DataFrame:
        return df.withColumns({"entity": F.lit(entity), "target_id": F.col(key)})

    receipts = tables.receipts.select("_id", "user_id", "date_scanned", "total_spent")
    receipt_matches = materialize(
        union_all(
            with_lookup_columns(
                filter_facts_by_key(receipts, key, select_target_ids(entity)),
                entity,
                key,
            )
            for entity, key in (("user", "user_id"), ("receipt", "_id"))
        )
    )
    line_totals = aggregate_lines(
        filter_facts_by_key(tables.lines, "receipt_id", receipt_matches.select("_id"))
    )
    item_lines = filter_facts_by_key(tables.lines, "item_id", select_target_ids("item"))
    item_lines = materialize(aggregate_lines(item_lines, "item_id"))
    item_matches = item_lines.join(
        filter_facts_by_key(receipts, "_id", item_lines.select("_id")), "_id"
    )
    matches = [
        receipt_matches.join(line_totals, "_id", "left"),
        with_lookup_columns(item_matches, "item", "item_id"),
    ]
    return union_all(matches).select(
        *(
            "entity",
            "target_id",
            F.col("_id").alias("receipt_id"),
            *receipts.columns[1:],
        ),
        coalesce_zero("lines").alias("line_count"),
        coalesce_zero("spend").cast(AMOUNT_TYPE).alias("line_spend"),
    )


def filter_facts_by_key(facts: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """Filter a fact table scan to rows whose ``key`` is in the single-column ``values``."""
    lookup_keys = values.toDF(key).dropna().distinct()
    pushdown_keys = [
        value for (value,) in lookup_keys.limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    filtered = (
        facts.filter(F.col(key).isin(pushdown_keys))
        if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS
        else facts
    )
    return filtered.join(lookup_keys, key, "semi").select(facts.columns)


def partition_facts_by_month(warehouse: Warehouse) -> None:
    """Move unpartitioned fact rows into their month partitions, leaving other files untouched."""
    warehouse.commit(
        *(
            Rewrite(
                table.name,
                with_scan_month(
                    warehouse.read(table.name, [None]), table, warehouse.receipts
                ),
                folders=warehouse.folders(table.name, [None]),
            )
            for table in (RECEIPTS, LINES)
        )
    )


def with_scan_month(df: DataFrame, table: Table, receipts: DataFrame) -> DataFrame:
    """Add the ``scan_month`` partition column to the rows of a fact table."""
    if table == RECEIPTS:
        return df.select("*", scan_month())
    months = select_with_key_alias(
        receipts.select("_id", scan_month()), "receipt_id", "scan_month"
    )
    return df.join(months, "receipt_id", "left")
