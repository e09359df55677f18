"""Upsert redelivered records, which the insert-only loads would ignore."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import scan_month
from tillroll.model import LINES, RECEIPTS, USERS, Table
from tillroll.operators.dedup import last_per_key
from tillroll.plans.loading import rejects, rules
from tillroll.plans.loading.staging import drop_valid_raw_lines
from tillroll.scratch import TemporaryTables, materialize
from tillroll.sources import exports
from tillroll.sources.tables import Tables, collect_scan_months
from tillroll.sources.warehouse import Append, Change, Rewrite, Warehouse


def upsert_latest_receipts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently modified version of each receipt. Line items are not modified.

    Returns the table with an ``action`` column: inserted, updated or kept.
    """
    return _merge_table(
        Tables(spark, data_dir), warehouse_dir, RECEIPTS, merge_receipts
    )


def upsert_user_logins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new users and update each existing user's last login if the incoming one is later.

    Returns the table with an ``action`` column: inserted, updated or kept.
    """
    return _merge_table(Tables(spark, data_dir), warehouse_dir, USERS, merge_logins)


def merge_receipts(valid: DataFrame, tables: Tables) -> DataFrame:
    """Merge incoming receipts. Only a strictly later ``modify_date`` replaces a stored row."""
    with_known_user = rules.flag_orphans(valid, tables.users).filter(~F.col("orphan"))
    versions = with_known_user.select("line_no", *RECEIPTS.columns)
    latest = last_per_key(versions, ["_id"], "modify_date", "line_no")
    action = _merge_action("modify_date")
    row = F.when(action == "kept", F.col("stored")).otherwise(F.col("sent"))
    return (
        _join_incoming_with_stored(tables.receipts, latest, RECEIPTS)
        .select("_id", row.alias("row"), action.alias("action"))
        .select("_id", "row.*", "action")
    )


def merge_logins(valid: DataFrame, tables: Tables) -> DataFrame:
    """Merge incoming users, keeping the latest login.

    All other columns come from the stored row, or from the first incoming record for a new user.
    """
    incoming = (
        valid.groupBy("_id")
        .agg(
            F.min_by(F.struct(*USERS.columns[1:]), "line_no")
            .withField("lastlogin", F.max("lastlogin"))
            .alias("row")
        )
        .select("_id", "row.*")
    )
    latest_login = F.greatest("stored.lastlogin", "sent.lastlogin")
    row = F.coalesce("stored", "sent").withField("lastlogin", latest_login)
    return (
        _join_incoming_with_stored(tables.users, incoming, USERS)
        .select("_id", row.alias("row"), _merge_action("lastlogin").alias("action"))
        .select("_id", "row.*", "action")
    )


def _merge_table(
    source: Tables,
    warehouse_dir: str | None,
    table: Table,
    merge_fn: Callable[[DataFrame, Tables], DataFrame],
) -> DataFrame:
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    parsed = exports.documents(source.export(table), table.fed_fields)
    with TemporaryTables(source.spark) as temp_tables:
        documents = temp_tables.keep(drop_valid_raw_lines(parsed))
        merged = merge_fn(documents.filter(exports.is_valid()), warehouse)
        changed = materialize(merged.filter(F.col("action") != "kept"))
        warehouse.commit(
            *_build_upserts(warehouse, table, changed, temp_tables),
            rejects.append_to_quarantine(
                warehouse, table, rejects.select_invalid_lines(documents)
            ),
        )
    written = warehouse.read(table.name).join(
        changed.select("_id", "action"), "_id", "left"
    )
    return written.fillna({"action": "kept"})


def _build_upserts(
    tables: Tables, table: Table, changed: DataFrame, temp_tables: TemporaryTables
) -> Iterator[Change]:
    """Append changed rows and rewrite only the scan month partitions with their old versions."""
    yield Append(
        table.name, changed.select("*", scan_month()) if table == RECEIPTS else changed
    )
    updated = changed.filter(F.col("action") == "updated")
    old_versions = tables.read_filed(table.name).join(updated, "_id", "semi")
    if not (months := collect_scan_months(old_versions)):
        return
    unchanged = tables.read_filed(table.name, months).join(updated, "_id", "anti")
    yield Rewrite.of_months(tables, table.name, months, unchanged)
    if table == RECEIPTS and any(tables.sections(LINES.name)):
        month_changes = old_versions.select("_id", scan_month()).join(
            updated.select("_id", scan_month()), "_id"
        )
        month_changes = month_changes.toDF(
            "receipt_id", "scan_month", "new_month"
        ).dropna(subset="scan_month")
        yield from _move_line_partitions(
            tables,
            temp_tables.keep(month_changes.filter("NOT scan_month <=> new_month")),
        )


def _move_line_partitions(tables: Tables, month_changes: DataFrame) -> Iterator[Change]:
    """Move line items to their receipt's new scan month partition, otherwise unchanged."""
    if months := collect_scan_months(month_changes):
        month_changes = month_changes.select(
            "receipt_id", F.struct("new_month").alias("move")
        )
        lines = tables.read_filed(LINES.name, months).join(
            month_changes, "receipt_id", "left"
        )
        target_month = F.expr("IF(move IS NULL, scan_month, move.new_month)")
        yield Rewrite.of_months(
            tables, LINES.name, months, lines.withColumn("scan_month", target_month)
        )


def _join_incoming_with_stored(
    stored: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Return one row per incoming ``_id`` with structs ``sent`` and ``stored`` (null if new)."""
    attributes = F.struct(*table.columns[1:])
    return stored.select("_id", attributes.alias("stored")).join(
        incoming.select("_id", attributes.alias("sent")), "_id", "right"
    )


def _merge_action(timestamp_col: str) -> Column:
    incoming_ts = F.col(f"sent.{timestamp_col}")
    stored_ts = F.col(f"stored.{timestamp_col}")
    is_later = F.coalesce(incoming_ts > stored_ts, incoming_ts.isNotNull())
    return (
        F.when(F.isnull("stored"), "inserted")
        .when(is_later, "updated")
        .otherwise("kept")
    )
