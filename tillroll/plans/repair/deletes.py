"""Apply delete requests, enforcing each foreign key's ``on_delete`` action.

A request applies only if it matches the ``_id`` of a stored row of its entity; unmatched and
duplicate requests are no-ops. All tables are updated in one commit, and deletions are logged to
``removed_rows``. Only the affected tables and scan month partitions are rewritten. Their previous
folders, listed by ``superseded_folders``, still contain the deleted rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import (
    BRANDS,
    FACT_KEYS,
    FOREIGN_KEYS,
    ITEMS,
    LINES,
    RECEIPTS,
    TABLES,
    USERS,
    Table,
)
from tillroll.operators.frames import empty, union_all
from tillroll.operators.joins import (
    flag_maybe_present,
    flag_present,
    select_with_key_alias,
)
from tillroll.scratch import TemporaryTables
from tillroll.session import run_in_parallel
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Change, Rewrite, Warehouse

REMOVED_ROWS_TABLE = "removed_rows"
CASCADING_TABLES = (USERS, RECEIPTS, ITEMS)

# The ``entity`` value that identifies each table in a delete request.
_ENTITY_NAMES = {USERS: "user", BRANDS: "brand", ITEMS: "item", RECEIPTS: "receipt"}

# Tables grouped in dependency order: deletes cascade only to later groups.
_CASCADE_ORDER = ((USERS, BRANDS, ITEMS), (RECEIPTS,), (LINES,))


def cascade_delete(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested users, receipts and items, along with all dependent rows.

    Returns each deleted row with its ``cause``: request or cascade.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    return apply_delete_requests(
        warehouse, source.read("delete_requests"), CASCADING_TABLES
    )


def detach_deleted_brands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested brands and set ``brand_id`` to null on their items.

    Returns all items, with ``detached`` set on those whose brand was deleted.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    items = warehouse.items
    deleted = apply_delete_requests(warehouse, source.read("delete_requests"), [BRANDS])
    detached_ids = items.join(
        select_with_key_alias(deleted, "brand_id"), "brand_id", "semi"
    ).select("_id")
    updated_items = warehouse.items.select("_id", "barcode", "brand_id")
    return flag_present(updated_items, "_id", detached_ids, "detached")


def apply_delete_requests(
    warehouse: Warehouse, requests: DataFrame, tables: Collection[Table]
) -> DataFrame:
    """Apply the delete requests that target ``tables`` and return the log of deleted rows."""
    spark, deleted = warehouse.spark, {}

    def stage_deletes(table: Table) -> None:
        delete_keys = _get_deleted_parent_ids(table, deleted, "cascade")
        if table in tables:
            table_requests = requests.filter(F.col("entity") == _ENTITY_NAMES[table])
            delete_keys["_id"] = table_requests.select("target_id").distinct()
        if delete_keys:
            df = warehouse.read_filed(table.name)
            if table.name in FACT_KEYS:
                _, df = _split_delete_candidates(df, delete_keys)
            deleted[table] = scratch.keep(_find_rows_to_delete(df, delete_keys))

    with TemporaryTables(spark) as scratch:
        for group in _CASCADE_ORDER:
            run_in_parallel(spark, *(partial(stage_deletes, table) for table in group))
        delete_log = union_all(
            deleted_rows.select(F.lit(table.name).alias("table_name"), "*")
            for table, deleted_rows in deleted.items()
        )
        affected_months = defaultdict(set)
        for name, month in (
            delete_log.select("table_name", "scan_month").distinct().collect()
        ):
            affected_months[TABLES[name]].add(month)
        delete_log = delete_log.drop("scan_month")
        if not affected_months:
            return empty(spark, delete_log.schema)
        deleted = {table: deleted[table] for table in affected_months}
        changes = [
            _build_delete_change(warehouse, table, deleted, affected_months[table])
            for table in TABLES.values()
        ]
        return warehouse.commit(
            Append(REMOVED_ROWS_TABLE, delete_log), *filter(None, changes)
        )[0]


def _get_deleted_parent_ids(
    table: Table, deleted: dict[Table, DataFrame], on_delete: str
) -> dict:
    """Map the foreign key columns of ``table`` with the given action to deleted parent ids."""
    return {
        fk.column: select_with_key_alias(deleted[fk.parent], fk.column)
        for fk in FOREIGN_KEYS
        if fk.child == table and fk.on_delete == on_delete and fk.parent in deleted
    }


def _split_delete_candidates(
    df: DataFrame, delete_keys: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into those that cannot match a delete key and those that may."""
    flags = [f"risky_{column}" for column in delete_keys]
    for flag, (column, keys) in zip(flags, delete_keys.items()):
        df = flag_maybe_present(df, column, keys, flag)
    is_candidate = F.expr(" OR ".join(flags))
    return df.filter(~is_candidate).drop(*flags), df.filter(is_candidate).drop(*flags)


def _find_rows_to_delete(df: DataFrame, delete_keys: dict[str, DataFrame]) -> DataFrame:
    """Return the rows that match ``delete_keys`` on any column, scanning those columns once."""
    for column, keys in delete_keys.items():
        df = flag_present(df, column, keys, f"fatal_{column}")
    is_requested = F.col("fatal__id") if "_id" in delete_keys else F.lit(False)
    cause = F.when(is_requested, "request").otherwise("cascade").alias("cause")
    delete_condition = " OR ".join(f"fatal_{column}" for column in delete_keys)
    return df.filter(delete_condition).select("_id", cause, "scan_month")


def _build_delete_change(
    tables: Tables, table: Table, deleted: dict[Table, DataFrame], months: set
) -> Change | None:
    """Build a partition rewrite that drops deleted rows and nulls references to deleted parents."""
    set_null_keys = _get_deleted_parent_ids(table, deleted, "set_null")
    months = set(tables.sections(table.name)) if set_null_keys else months
    if not months:
        return None
    df = tables.read_filed(table.name, months)
    # Filter on the deleted parent keys, which are far fewer than the child rows they cascade to.
    delete_keys = _get_deleted_parent_ids(table, deleted, "cascade")
    if table in deleted and table in _ENTITY_NAMES:
        delete_keys["_id"] = (
            deleted[table].filter(F.col("cause") == "request").select("_id")
        )
    if table.name in FACT_KEYS:
        # Facts are already partitioned by month, so rebalance only rows a join may have shuffled.
        unaffected, candidates = _split_delete_candidates(df, delete_keys)
        df = unaffected.unionByName(
            _exclude_deleted_rows(candidates, delete_keys).hint(
                "rebalance", "scan_month"
            )
        )
    else:
        df = _exclude_deleted_rows(df, delete_keys)
    for column, keys in set_null_keys.items():
        df = flag_present(df, column, keys, "is_lost")
        df = df.withColumn(column, F.when(~F.col("is_lost"), F.col(column))).drop(
            "is_lost"
        )
    return Rewrite.of_months(tables, table.name, months, df, distributed=True)


def _exclude_deleted_rows(
    df: DataFrame, delete_keys: dict[str, DataFrame]
) -> DataFrame:
    for column, keys in delete_keys.items():
        df = df.join(keys, column, "anti")
    return df
