"""Compaction of the small files produced by loads.

A *partition* here is a whole dimension table or one scan month of a fact table. It is compact if it
has at most one file, plus one for each full 32 MB. Files are coalesced without a shuffle. Only
unpartitioned lines are shuffled, once, to look up the scan month from their receipts.
"""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_money
from tillroll.model import FACT_KEYS, MONEY_COLUMNS, TABLES, Table
from tillroll.operators.frames import union_all
from tillroll.plans.loading.whole_warehouse import load_deliveries
from tillroll.plans.marts.layout import with_scan_month
from tillroll.plans.quality.keys import IntegrityError
from tillroll.plans.repair.deletes import CASCADING_TABLES, apply_delete_requests
from tillroll.session import run_in_parallel, with_settings
from tillroll.sources.tables import Tables, collect_scan_months
from tillroll.sources.warehouse import Rewrite, Warehouse

_SMALL_FILE_BYTES = 32 * 1024 * 1024
_TARGET_FILE_BYTES = 4 * _SMALL_FILE_BYTES

# Spark would otherwise run an entire union of single-file partitions in one task.
_MERGE_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


def compact_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the new deliveries, apply the delete requests, and compact the five tables.

    Files written and then superseded during this run are removed. Returns the row count, total
    amount and file count of each partition, read back after compaction.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    load_deliveries(source, warehouse)
    apply_delete_requests(warehouse, source.read("delete_requests"), CASCADING_TABLES)
    compact(warehouse)
    warehouse.remove_superseded()
    return union_all(
        warehouse.read_filed(name, file_column="file")
        .groupBy(F.lit(name).alias("table_name"), "scan_month")
        .agg(
            F.count("*").alias("row_count"),
            sum_money(MONEY_COLUMNS.get(table, F.lit(0))).alias("amount"),
            F.count_distinct("file").alias("file_count"),
        )
        for name, table in TABLES.items()
    )


def compact(warehouse: Warehouse) -> None:
    """Rewrite fragmented partitions and publish them after verifying their checksums."""
    before = warehouse.snapshot()
    with warehouse.transaction(), with_settings(warehouse.spark, _MERGE_SETTINGS):
        tasks = (
            partial(_compact_table, warehouse, before, table)
            for table in TABLES.values()
        )
        run_in_parallel(warehouse.spark, *tasks)


def _compact_table(warehouse: Warehouse, before: Tables, table: Table) -> None:
    name = table.name
    if name in FACT_KEYS:
        # Use a hash join so the wide line rows are sorted only once, on write.
        receipts = before.receipts.hint("shuffle_hash")
        unpartitioned = with_scan_month(before.read(name, [None]), table, receipts)
        if collect_scan_months(unpartitioned) - {None}:
            folders = before.folders(name, [None])
            warehouse.commit(
                Rewrite(name, unpartitioned, distributed=True, folders=folders)
            )
    # The file count is estimated from the input size, so repeat if the output is much smaller.
    while months := _find_fragmented_months(warehouse, table):
        warehouse.commit(_merged(warehouse, table, months))
    old = set(before.folders(name))
    new = set(warehouse.folders(name))
    if old != new:
        replaced, written = (
            warehouse.read_folders(name, dirs) for dirs in (old - new, new - old)
        )
        if _checksum(written) != _checksum(replaced):
            raise IntegrityError(f"compacting {name} would change its content")


def _find_fragmented_months(tables: Tables, table: Table) -> set[date | None]:
    sizes_by_month = {
        month: tables.file_sizes(folders)
        for month, folders in tables.sections(table.name).items()
    }
    return {
        month
        for month, sizes in sizes_by_month.items()
        if len(sizes) > 1 + sum(sizes) // _SMALL_FILE_BYTES
    }


def _merged(tables: Tables, table: Table, months: set[date | None]) -> Rewrite:
    def coalesce_partition(month: date | None) -> DataFrame:
        size = sum(tables.file_sizes(tables.folders(table.name, [month])))
        return tables.read_filed(table.name, [month]).coalesce(
            math.ceil(size / _TARGET_FILE_BYTES)
        )

    rows = union_all(map(coalesce_partition, months))
    return Rewrite(
        table.name, rows, distributed=True, folders=tables.folders(table.name, months)
    )


def _checksum(rows: DataFrame) -> tuple:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return tuple(rows.agg(F.count("*"), F.sum(row_hash)).first())
