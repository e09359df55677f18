"""Orphan receipts (unknown user): the impact of dropping them, and strategies for loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import scan_month
from tillroll.functions.measures import (
    AMOUNT_TYPE,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from tillroll.model import LINES, RECEIPTS, SKIPPED, USERS
from tillroll.operators.joins import flag_present, select_with_key_alias, lookup
from tillroll.plans.loading import rules
from tillroll.plans.loading.ledger import Backlog
from tillroll.plans.loading.run import RECEIPT_TABLES, IncrementalLoad, load_exports
from tillroll.plans.loading.staging import StagedExports
from tillroll.plans.star import with_line_totals
from tillroll.scratch import TemporaryTables, materialize
from tillroll.sources import exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Replace, Warehouse

RELEASED_RECEIPTS_TABLE = "released_receipts"
PARKED_RECEIPTS_TABLE = "parked_receipts"
RECOVERED_RECEIPTS_TABLE = "recovered_receipts"


def orphan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts a load skips because their user is unknown, with per-user totals."""
    orphans = materialize(
        _read_valid_receipts(
            Tables(spark, data_dir), "date_scanned", "rewards_receipt_status"
        )
        .filter("orphan")
        .select(
            "line_no",
            F.col("_id").alias("receipt_id"),
            "user_id",
            "date_scanned",
            "total_spent",
            "rewards_receipt_status",
        )
    )
    user_totals = orphans.groupBy("user_id").agg(
        F.count("*").alias("user_orphan_count"),
        sum_money("total_spent").alias("user_orphan_spend"),
    )
    return lookup(orphans, user_totals, "user_id")


def underreported_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt count and spend excluded due to unknown users, per scan month."""
    is_orphan = F.col("orphan")
    return (
        _read_valid_receipts(Tables(spark, data_dir), "date_scanned")
        .groupBy(scan_month())
        .agg(
            F.count("*").alias("receipt_count"),
            sum_money("total_spent").alias("all_spent"),
            F.count_if(is_orphan).alias("orphan_count"),
            sum_money(F.when(is_orphan, F.col("total_spent"))).alias("orphan_spent"),
            F.count_distinct(F.when(is_orphan, F.col("user_id"))).alias(
                "missing_users"
            ),
        )
        .withColumn("lost_share", safe_divide("orphan_spent", "all_spent"))
        .withColumnRenamed("all_spent", "total_spent")
    )


def admit_orphan_receipts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load receipts including orphans, inserting a placeholder row for each unknown user.

    Both are committed atomically, so readers never see a receipt without its user. Receipt lines
    are added by the next load of that table. Returns the receipt count, total spend and earliest
    scan for each placeholder user.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    documents = exports.documents(source.export(RECEIPTS), RECEIPTS.fed_fields)
    with TemporaryTables(spark) as scratch:
        validated = rules.validate_by_id(documents)
        receipts = scratch.keep(
            rules.select_new_receipts(validated, warehouse.receipts)
        )
        placeholders, receipts = warehouse.commit(
            Append(
                USERS.name, rules.build_placeholder_users(receipts, warehouse.users)
            ),
            Append(RECEIPTS.name, receipts),
        )
    user_totals = receipts.groupBy("user_id").agg(
        F.count("*").alias("receipt_count"),
        sum_money("total_spent").alias("total_spent"),
        F.min("date_scanned").alias("first_scanned"),
    )
    return user_totals.join(
        select_with_key_alias(placeholders, "user_id"), "user_id", "semi"
    )


def recover_orphan_receipts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load receipts, then users, then reprocess the skipped orphan receipts and their lines.

    The fact tables end up as if users had been loaded first. Returns every receipt with its line
    totals and ``origin``: stored, loaded, released (late-arriving user) or admitted (placeholder).
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    load_exports(source, warehouse, RECEIPT_TABLES, retry_held=False)
    load_exports(source, warehouse, [USERS])
    recover_held_receipts(source, warehouse)

    log_schema = StructType.fromDDL("receipt_id string, origin string")
    return (
        with_line_totals(warehouse, lines=F.count("*"), spend=F.sum("final_price"))
        .transform(
            flag_present, "receipt_id", source.receipts.select("_id"), "was_stored"
        )
        .join(
            warehouse.read_or_empty(RECOVERED_RECEIPTS_TABLE, log_schema),
            "receipt_id",
            "left",
        )
        .select(
            "receipt_id",
            "user_id",
            F.expr("coalesce(origin, IF(was_stored, 'stored', 'loaded')) AS origin"),
            "total_spent",
            coalesce_zero("lines").alias("line_count"),
            coalesce_zero("spend").cast(AMOUNT_TYPE).alias("line_spend"),
        )
    )


def recover_held_receipts(source: Tables, warehouse: Warehouse) -> None:
    """Insert all orphan receipts in ``skipped_documents``, whether or not their user now exists.

    Only their export lines are reparsed. A single transaction writes the receipts, their lines,
    the placeholder users and the ``recovered_receipts`` log, and clears the skipped documents.
    """
    if not warehouse.has_committed(SKIPPED):
        return
    if warehouse.read(SKIPPED).filter(F.col("target_table") == RECEIPTS.name).isEmpty():
        return
    backlog = Backlog(warehouse.snapshot(), {}, frozenset([RECEIPTS.name, LINES.name]))
    with warehouse.transaction(), TemporaryTables(source.spark) as scratch:
        staged = StagedExports(source, backlog, scratch)
        receipts = IncrementalLoad(
            staged, warehouse, backlog, scratch, admit_orphans=True
        ).run()[RECEIPTS]
        recovery_log = rules.flag_orphans(receipts, backlog.before.users).selectExpr(
            "_id AS receipt_id", "IF(orphan, 'admitted', 'released') AS origin"
        )
        warehouse.commit(Append(RECOVERED_RECEIPTS_TABLE, recovery_log))


def replay_parked_receipts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Defer receipts that arrive before their user, and release them when the user is delivered.

    Writes released receipts, typed and ready to load, to ``released_receipts`` and the raw lines
    of pending ones to ``parked_receipts``. Returns both; ``released_on`` is null for pending rows.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    user_arrivals = (
        exports.documents(source.export(USERS), USERS.fed_fields)
        .filter(exports.is_valid())
        .groupBy(F.col("_id").alias("user_id"))
        .agg(F.min("delivered_on").alias("released_on"))
    )
    is_pending = F.isnull("released_on")
    deferred = (
        _read_valid_receipts(source, *RECEIPTS.columns, users=warehouse.users)
        .filter("orphan")
        .transform(lookup, user_arrivals, "user_id")
        .withColumnRenamed("delivered_on", "parked_on")
        .filter(is_pending | (F.col("released_on") > F.col("parked_on")))
        .select("line_no", "parked_on", "released_on", *RECEIPTS.columns)
    )
    raw_lines = source.read(RECEIPTS.export).select("line_no", "raw_line")
    with TemporaryTables(spark) as scratch:
        deferred = scratch.keep(deferred)
        released, pending = warehouse.commit(
            Replace(RELEASED_RECEIPTS_TABLE, deferred.filter(~is_pending)),
            Replace(
                PARKED_RECEIPTS_TABLE,
                deferred.filter(is_pending).join(raw_lines, "line_no"),
            ),
        )
    return released.unionByName(pending.drop("raw_line")).select(
        "line_no",
        F.col("_id").alias("receipt_id"),
        "user_id",
        "parked_on",
        "released_on",
        "total_spent",
    )


def _read_valid_receipts(
    source: Tables, *columns: str, users: DataFrame | None = None
) -> DataFrame:
    """Read deduplicated, valid receipts with their user, total, ``columns`` and ``orphan`` flag."""
    documents = exports.documents(source.export(RECEIPTS), RECEIPTS.fed_fields)
    users = source.users if users is None else users
    return rules.select_valid_receipts(documents, users, "total_spent", *columns)
