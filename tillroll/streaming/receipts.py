"""Receipt-level streaming jobs: ingestion, user matching and status tracking.

Functions that take streams return a writer that can be started with any trigger. The ``stream_*``
functions replay the stored exports through a writer and return its output. No watermarks are used,
because receipts can arrive months late and must not be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.model import RECEIPTS, USERS
from tillroll.operators.dedup import last_per_key
from tillroll.operators.frames import union_all
from tillroll.operators.joins import flag_present
from tillroll.plans.loading import rejects, rules
from tillroll.plans.loading.staging import drop_valid_raw_lines
from tillroll.scratch import Materializer
from tillroll.sources import exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Change, Replace, Warehouse
from tillroll.streaming.runtime import build_warehouse_writer, replay
from tillroll.streaming.state import unbounded_state_settings

REJECTED_RECEIPTS_TABLE = "refused_receipts"
SEEN_USERS_TABLE = "seen_users"
PENDING_RECEIPTS_TABLE = "waiting_receipts"
MATCHED_RECEIPTS_TABLE = "matched_receipts"
RECEIPT_STATUSES_TABLE = "receipt_statuses"


def stream_load_receipts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Stream the receipt export into ``fact_receipts`` and return the inserted receipts."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    replay(receipt_loader, warehouse, [source.export(RECEIPTS)], "line_no", batches)
    inserted = warehouse.appended_since(source, RECEIPTS.name)
    return (
        warehouse.receipts.join(source.receipts, "_id", "anti")
        if inserted is None
        else inserted
    )


def stream_match_receipts_to_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Stream the receipt and user exports and return valid receipts that have a matching user."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    inputs = [source.export(RECEIPTS), source.export(USERS)]
    replay(user_matcher, warehouse, inputs, "line_no", batches)
    return warehouse.read(MATCHED_RECEIPTS_TABLE)


def stream_receipt_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Stream the receipt export and return each receipt's first and current status."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    inputs = [source.export(RECEIPTS)]
    replay(
        status_tracker,
        warehouse,
        inputs,
        "line_no",
        batches,
        unbounded_state_settings(spark),
    )
    return warehouse.commit(
        Replace(RECEIPT_STATUSES_TABLE, get_current_statuses(warehouse))
    )[0]


def receipt_loader(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Insert receipts using the batch load rules. Micro-batches must arrive in ``line_no`` order.

    A later duplicate must never be loaded in place of the first occurrence. If the first was
    inserted or its short ID was already in use, ``fact_receipts`` is enough to detect this. Only
    the few rejected as invalid or orphaned need separate tracking, in ``refused_receipts``.
    """

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> list[Change]:
        documents = materialize(batch_df)
        candidates = documents
        if warehouse.has_committed(REJECTED_RECEIPTS_TABLE):
            candidates = documents.join(
                warehouse.read(REJECTED_RECEIPTS_TABLE), "full_id", "anti"
            )
        validated = materialize(rules.validate_receipts(candidates, warehouse.users))
        rejected = validated.filter(F.col("refusal").isin("invalid", "orphan"))
        return [
            Append(
                RECEIPTS.name, rules.select_new_receipts(validated, warehouse.receipts)
            ),
            Append(
                REJECTED_RECEIPTS_TABLE,
                rejected.select("full_id", "line_no", "refusal", "user_id"),
            ),
            rejects.append_to_quarantine(
                warehouse, RECEIPTS, rejects.select_invalid_lines(documents)
            ),
        ]

    documents = drop_valid_raw_lines(exports.documents(lines, RECEIPTS.fed_fields))
    return build_warehouse_writer(documents, warehouse, "receipt_loader", build_changes)


def user_matcher(
    receipt_lines: DataFrame, user_lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each valid receipt to ``matched_receipts`` once its user record has arrived.

    A stream-stream join would keep every receipt in state indefinitely, with high-volume users
    skewing that state to single tasks. Instead, only unmatched receipts are buffered, in a table
    any task can read. Each micro-batch appends to the table and semi-joins it with the batch's new
    users. Read it with ``get_pending_receipts``.
    """

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> list[Change]:
        incoming = materialize(batch_df)
        users = incoming.filter(F.isnull("receipt_id")).select("user_id").distinct()
        seen_users = warehouse.read_or_empty(SEEN_USERS_TABLE, users.schema)
        new_users = materialize(users.join(seen_users, "user_id", "anti"))
        pending = warehouse.read_or_empty(PENDING_RECEIPTS_TABLE, incoming.schema)
        receipts = incoming.filter(F.isnotnull("receipt_id"))
        receipts = flag_present(
            receipts, "user_id", seen_users.union(new_users), "is_known"
        )
        matched = receipts.filter("is_known").drop("is_known")
        return [
            Append(SEEN_USERS_TABLE, new_users),
            Append(
                MATCHED_RECEIPTS_TABLE,
                matched.unionByName(pending.join(new_users, "user_id", "semi")),
            ),
            Append(
                PENDING_RECEIPTS_TABLE, receipts.filter("NOT is_known").drop("is_known")
            ),
        ]

    receipts = (
        exports.documents(receipt_lines, RECEIPTS.fed_fields)
        .filter(exports.is_valid() & F.isnotnull("user_id"))
        .selectExpr(
            "line_no", "_id AS receipt_id", "user_id", "date_scanned", "total_spent"
        )
    )
    users = exports.documents(user_lines, USERS.fed_fields).filter(exports.is_valid())
    combined = union_all([receipts, users.selectExpr("_id AS user_id")])
    compaction_filters = {
        PENDING_RECEIPTS_TABLE: lambda df: _filter_unmatched_receipts(df, warehouse)
    }
    return build_warehouse_writer(
        combined, warehouse, "user_matcher", build_changes, compaction_filters
    )


def get_pending_receipts(tables: Tables) -> DataFrame:
    """Return the receipts that ``user_matcher`` has not yet matched to a user."""
    return _filter_unmatched_receipts(tables.read(PENDING_RECEIPTS_TABLE), tables)


def status_tracker(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update ``receipt_statuses`` as receipt versions arrive, possibly out of order.

    Each micro-batch appends only the changed receipts. Read the table with
    ``get_current_statuses``.
    """

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> list[Change]:
        return [Append(RECEIPT_STATUSES_TABLE, batch_df)]

    version = F.struct(
        "modify_date", "line_no", "rewards_receipt_status", "total_spent"
    )
    statuses = (
        exports.documents(lines, RECEIPTS.fed_fields)
        .filter(exports.is_valid())
        .groupBy(F.col("_id").alias("receipt_id"))
        .agg(
            F.min(version).alias("earliest"),
            F.max(version).alias("latest"),
            F.count("*").alias("documents"),
        )
        .selectExpr(
            "receipt_id",
            "earliest.rewards_receipt_status AS first_status",
            "latest.rewards_receipt_status AS current_status",
            "latest.modify_date",
            "latest.total_spent",
            "documents",
        )
    )
    writer = build_warehouse_writer(
        statuses,
        warehouse,
        "status_tracker",
        build_changes,
        {RECEIPT_STATUSES_TABLE: _get_latest_statuses},
    )
    return writer.outputMode("update")


def get_current_statuses(tables: Tables) -> DataFrame:
    """Return the latest row per receipt from the table written by ``status_tracker``."""
    return _get_latest_statuses(tables.read(RECEIPT_STATUSES_TABLE))


def _filter_unmatched_receipts(pending: DataFrame, tables: Tables) -> DataFrame:
    return pending.join(tables.read(SEEN_USERS_TABLE), "user_id", "anti").select(
        pending.columns
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    return last_per_key(statuses, ["receipt_id"], "documents")
