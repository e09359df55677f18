"""SCD Type 2 history for brands; ``dim_brands`` keeps only the first version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.model import BRANDS
from tillroll.operators.dedup import last_per_key
from tillroll.plans.loading import rejects
from tillroll.plans.loading.ledger import Backlog
from tillroll.plans.loading.staging import drop_valid_raw_lines
from tillroll.scratch import TemporaryTables
from tillroll.sources import exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Change, Replace, Warehouse

BRAND_HISTORY_TABLE = "brand_history"
BRAND_SNAPSHOTS_TABLE = "brand_states"

_ATTRIBUTE_COLUMNS = BRANDS.columns[1:]


def track_brand_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the history table, with one row per brand version and validity period.

    The history is seeded from the stored brands. A brand's last valid document in each delivery
    is treated as a full snapshot, and starts a new version if it differs from the previous one.
    ``valid_to`` is the next version's start date. Snapshots are also persisted, to support late
    and partial deliveries.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    if not warehouse.has_committed(BRAND_HISTORY_TABLE):
        null_delivery_cols = "date(NULL) AS delivered_on", "bigint(NULL) AS line_no"
        initial_snapshots = _extract_snapshots(
            warehouse.brands.selectExpr("*", *null_delivery_cols)
        )
        warehouse.commit(
            Replace(BRAND_SNAPSHOTS_TABLE, initial_snapshots),
            Replace(BRAND_HISTORY_TABLE, _build_versions(initial_snapshots)),
        )

    backlog = Backlog.of(source, warehouse, {BRAND_HISTORY_TABLE: BRANDS.export})
    with TemporaryTables(spark) as temp_tables:
        lines = backlog.lines_for([BRAND_HISTORY_TABLE], source.export(BRANDS))
        parsed = drop_valid_raw_lines(exports.documents(lines, BRANDS.fed_fields))
        parsed = temp_tables.keep(parsed, partition_by="delivered_on")
        for delivery in map(backlog.of_delivery, backlog.deliveries):
            changes = _merge_history(
                warehouse, delivery.lines_for([BRAND_HISTORY_TABLE], parsed)
            )
            warehouse.commit(
                *changes, loaded=delivery.record(warehouse, BRAND_HISTORY_TABLE)
            )
    warehouse.remove_superseded()
    return warehouse.read(BRAND_HISTORY_TABLE)


def _merge_history(tables: Tables, documents: DataFrame) -> list[Change]:
    """Build the history changes, recomputing versions only for the brands in ``documents``."""
    incoming = _extract_snapshots(documents.filter(exports.is_valid()))
    snapshots = (
        tables.read(BRAND_SNAPSHOTS_TABLE)
        .join(incoming, "brand_id", "semi")
        .unionByName(incoming)
    )
    unaffected_history = tables.read(BRAND_HISTORY_TABLE).join(
        incoming, "brand_id", "anti"
    )
    return [
        Append(BRAND_SNAPSHOTS_TABLE, incoming),
        Replace(
            BRAND_HISTORY_TABLE,
            unaffected_history.unionByName(_build_versions(snapshots)).hint(
                "rebalance"
            ),
        ),
        rejects.append_to_quarantine(
            tables, BRANDS, rejects.select_invalid_lines(documents)
        ),
    ]


def _extract_snapshots(documents: DataFrame) -> DataFrame:
    columns = (
        "_id AS brand_id",
        "delivered_on AS valid_from",
        "line_no",
        *_ATTRIBUTE_COLUMNS,
    )
    return _latest_snapshot_per_day(documents.selectExpr(*columns))


def _latest_snapshot_per_day(snapshots: DataFrame) -> DataFrame:
    return last_per_key(snapshots, ["brand_id", "valid_from"], "line_no")


def _build_versions(snapshots: DataFrame) -> DataFrame:
    """Build versions from snapshots, deduplicating per brand and delivery before windowing."""
    window = Window.partitionBy("brand_id").orderBy("valid_from")
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    return (
        _latest_snapshot_per_day(snapshots)
        .withColumn("is_change", ~attributes.eqNullSafe(F.lag(attributes).over(window)))
        .filter("is_change")
        .select(
            "brand_id",
            F.row_number().over(window).alias("version"),
            *_ATTRIBUTE_COLUMNS,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )
