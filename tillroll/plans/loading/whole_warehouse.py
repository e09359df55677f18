"""Jobs that create, build and update all five tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import scan_month
from tillroll.functions.measures import AMOUNT_TYPE, sum_money, total
from tillroll.model import (
    BRANDS,
    FOREIGN_KEYS,
    ITEMS,
    LINES,
    MONEY_COLUMNS,
    RECEIPTS,
    TABLES,
    Table,
)
from tillroll.operators.frames import bytes_per_core, empty, explode_rows, union_all
from tillroll.plans.loading.gate import find_delivery_errors
from tillroll.plans.loading.run import (
    ALL_TABLES,
    IncrementalLoad,
    get_backlog,
    load_exports,
)
from tillroll.plans.loading.staging import StagedExports
from tillroll.plans.quality.keys import require_integrity
from tillroll.plans.star import with_line_totals
from tillroll.scratch import TemporaryTables
from tillroll.session import with_settings
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Replace, Warehouse

DELIVERY_LOG_TABLE = "delivery_log"
_DELIVERY_LOG_SCHEMA = (
    "delivered_on date, table_name string, inserted_rows bigint, total_rows bigint"
)

# Lower and upper bounds on shuffle bytes per task when loading a delivery.
_LEAST_TASK_BYTES = 4 * 1024 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024

# Reference column for each table; rows where it is null count as unlinked.
_LINK_COLUMNS = {
    BRANDS: "cpg",
    ITEMS: "brand_id",
    RECEIPTS: "user_id",
    LINES: "item_id",
}


def reset_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop the five tables and recreate them empty. Returns their columns as read from storage."""
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    create_tables(warehouse)

    def describe_table(name: str) -> DataFrame:
        table = spark.read.parquet(*warehouse.paths(name))
        columns = explode_rows(
            {"column_name": column, "position": position, "data_type": data_type}
            for position, (column, data_type) in enumerate(table.dtypes, 1)
        )
        row_count_df = table.agg(F.count("*").alias("row_count"))
        return row_count_df.select(
            F.lit(name).alias("table_name"), columns, "row_count"
        )

    return union_all(describe_table(name) for name in TABLES)


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the five tables from the three exports and validate their key constraints.

    Returns each table's row count, unlinked row count and total amount.
    """
    warehouse = build(Tables(spark, data_dir), warehouse_dir)

    def summarize_table(table: Table) -> DataFrame:
        link_column = _LINK_COLUMNS.get(table)
        money_column = MONEY_COLUMNS.get(table)
        return warehouse.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(link_column) if link_column else F.lit(False)).alias(
                "unlinked_rows"
            ),
            (
                sum_money(money_column) if money_column else F.lit(0).cast(AMOUNT_TYPE)
            ).alias("amount"),
        )

    return union_all(summarize_table(table) for table in TABLES.values())


def update_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load all three exports. Rerun after a failure to resume.

    Previously processed export lines are skipped, except receipts deferred for a missing user.
    Returns the receipt and line totals per scan month after the load.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    load_exports(source, warehouse)
    return monthly_totals(warehouse)


def load_deliveries_in_order(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load unprocessed deliveries, oldest first, and return the delivery log.

    With ``strict``, the first delivery containing an invalid value fails before any of it is
    written, blocking all later deliveries.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    load_deliveries(source, warehouse, strict)
    log = warehouse.read_or_empty(
        DELIVERY_LOG_TABLE, StructType.fromDDL(_DELIVERY_LOG_SCHEMA)
    )
    # A delivery that arrived in parts has one log entry per part.
    return log.groupBy("delivered_on", "table_name").agg(
        F.sum("inserted_rows").alias("inserted_rows"),
        F.max("total_rows").alias("total_rows"),
    )


def create_tables(warehouse: Warehouse) -> None:
    """Replace everything in the warehouse with five empty tables with constraint metadata."""
    warehouse.start_over()
    warehouse.commit(
        *(
            Replace(table.name, empty(warehouse.spark, _schema_with_constraints(table)))
            for table in TABLES.values()
        )
    )


def build(source: Tables, warehouse_dir: str | None = None) -> Warehouse:
    """Run a full refresh of the warehouse from the exports in ``source``.

    Readers see the previous tables until the new ones are complete and their keys are validated.
    """
    warehouse = Warehouse(source.spark, warehouse_dir)
    with warehouse.transaction():
        create_tables(warehouse)
        load_exports(source, warehouse)
        require_integrity(warehouse)
    return warehouse


def load_deliveries(source: Tables, warehouse: Warehouse, strict: bool = False) -> None:
    """Load each delivery's unprocessed lines in one commit, deduplicating within the delivery."""
    backlog = get_backlog(source, warehouse, ALL_TABLES)
    delivery_dates = [date.fromisoformat(day) for day in backlog.deliveries]
    errors_by_date = find_delivery_errors(source, delivery_dates) if strict else {}
    settings = _delivery_settings(source, len(delivery_dates)) if delivery_dates else {}
    with TemporaryTables(source.spark) as scratch, with_settings(
        source.spark, settings
    ):
        staged = StagedExports(source, backlog, scratch, per_delivery=True)
        for day in delivery_dates:
            if day in errors_by_date:
                raise errors_by_date[day]
            before = warehouse.snapshot()
            with warehouse.transaction(), TemporaryTables(
                source.spark
            ) as delivery_scratch:
                IncrementalLoad(
                    staged,
                    warehouse,
                    backlog.of_delivery(day.isoformat()),
                    delivery_scratch,
                ).run()
                warehouse.commit(
                    Append(
                        DELIVERY_LOG_TABLE, _delivery_log_entry(before, warehouse, day)
                    )
                )


def monthly_totals(tables: Tables) -> DataFrame:
    """Return the count and total spend of receipts and receipt lines per scan month."""
    return (
        with_line_totals(tables, lines=F.count("*"), spend=F.sum("final_price"))
        .groupBy(scan_month())
        .agg(
            F.count("*").alias("receipt_count"),
            sum_money("total_spent").alias("total_spent"),
            total("lines").alias("line_count"),
            sum_money("spend").alias("line_spend"),
        )
    )


def _schema_with_constraints(table: Table) -> StructType:
    """Return the schema with key and length constraints as column metadata for other tools."""
    foreign_keys = {key.column: key for key in FOREIGN_KEYS if key.child == table}
    schema = StructType()
    for field in table.fields:
        key = foreign_keys.get(field.name)
        constraints = {
            "unique": field.name in table.unique,
            "max_length": field.form.max_length,
            "parent_table": key and key.parent.name,
            "on_delete": key and key.on_delete,
        }
        metadata = {name: value for name, value in constraints.items() if value}
        schema.add(field.name, field.form.data_type, metadata=metadata)
    return schema


def _delivery_settings(source: Tables, delivery_count: int) -> dict[str, str]:
    """Return AQE settings tuned to the delivery size, omitting any already set on the session.

    A delivery's facts span only a month or two, which Spark would process in very few tasks. Ids
    share a prefix and are slow to sort, so prefer a shuffled hash join when runtime statistics
    show that one side is small enough.
    """
    delivery_bytes_per_core = (
        bytes_per_core(source.read(RECEIPTS.export)) // delivery_count
    )
    task_bytes = min(max(delivery_bytes_per_core, _LEAST_TASK_BYTES), _MAX_TASK_BYTES)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(_MAX_TASK_BYTES),
    }
    return {
        name: settings[name]
        for name in settings
        if source.spark.conf.get(name, None) is None
    }


def _delivery_log_entry(before: Tables, after: Tables, delivered_on: date) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        inserted_count = (
            after.appended_since(before, name).select(F.count("*")).scalar()
        )
        return after.read(name).agg(
            F.lit(delivered_on).alias("delivered_on"),
            F.lit(name).alias("table_name"),
            inserted_count.alias("inserted_rows"),
            F.count("*").alias("total_rows"),
        )

    return union_all(count_rows(name) for name in TABLES).hint("rebalance")
