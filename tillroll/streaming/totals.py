"""Streaming aggregations that maintain small summary tables.

Functions that take a stream return a writer that can be started with any trigger. The ``stream_*``
functions replay a stored table through a writer and return the summary. No watermark is used: late
rows update their day or month regardless of age, and state size is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import truncate_to_day, scan_month
from tillroll.functions.measures import sum_money, safe_divide, total
from tillroll.model import BRANDS, LINES, RECEIPTS
from tillroll.plans.quality.audit import DEFAULT_MAX_SHARE, exceeds_limit
from tillroll.plans.reports import receipt_status
from tillroll.scratch import Materializer
from tillroll.sources import exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Change, Replace, Warehouse
from tillroll.streaming.runtime import build_warehouse_writer, replay
from tillroll.streaming.state import small_state_settings

BRAND_MONTHS_TABLE = "live_brand_months"
DAILY_SPEND_TABLE = "daily_spend_by_status"
FEED_ALERTS_TABLE = "brand_feed_alerts"


def stream_brand_month_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Stream the raw receipts and return line count, spend and latest scan per brand and month."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    replay(brand_month_totals, warehouse, [source.export(RECEIPTS)], "line_no", batches)
    return warehouse.read(BRAND_MONTHS_TABLE)


def stream_daily_spend_by_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Stream the stored receipts and return daily metrics for accepted and rejected receipts."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    inputs = [source.receipts]
    replay(
        daily_spend,
        warehouse,
        inputs,
        "modify_date",
        batches,
        small_state_settings(),
        key="_id",
    )
    return warehouse.read(DAILY_SPEND_TABLE)


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Stream the brand export and return each delivery's alert status for missing brand codes."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    inputs = [source.export(BRANDS)]
    replay(
        brand_feed_monitor,
        warehouse,
        inputs,
        "line_no",
        batches,
        small_state_settings(),
    )
    return warehouse.read(FEED_ALERTS_TABLE)


def brand_month_totals(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate valid line items of valid receipts into ``live_brand_months``, keeping duplicates.

    Each micro-batch is pre-aggregated by barcode before the join with items, which a stream-static
    join followed by a streaming aggregation would not allow. The table holds the running state.
    """

    def aggregate_monthly(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "scan_month").agg(
            total("line_count").alias("line_count"),
            sum_money("spend").alias("spend"),
            F.max("last_scanned").alias("last_scanned"),
        )

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> list[Change]:
        brand_lookup = warehouse.items.select("barcode", "brand_id").dropna().distinct()
        batch_totals = aggregate_monthly(
            materialize(aggregate_monthly(batch_df, "barcode")).join(
                brand_lookup, "barcode"
            ),
            "brand_id",
        )
        existing_totals = warehouse.read_or_empty(
            BRAND_MONTHS_TABLE, batch_totals.schema
        )
        return [
            Replace(
                BRAND_MONTHS_TABLE,
                aggregate_monthly(
                    existing_totals.unionByName(batch_totals), "brand_id"
                ),
            )
        ]

    line_items = (
        exports.entries(
            lines, document_fields=RECEIPTS.fed_fields, line_fields=LINES.fed_fields
        )
        .filter(
            exports.is_valid() & F.isnull("line_faults") & F.isnotnull("date_scanned")
        )
        .select(
            "barcode",
            scan_month(),
            F.lit(1).alias("line_count"),
            F.col("final_price").alias("spend"),
            F.col("date_scanned").alias("last_scanned"),
        )
    )
    return build_warehouse_writer(
        line_items, warehouse, BRAND_MONTHS_TABLE, build_changes
    )


def daily_spend(receipts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain count, average spend and items per scan day for accepted and rejected receipts."""
    daily_metrics = (
        receipt_status.filter_by_status(receipts)
        .filter(F.isnotnull("date_scanned"))
        .groupBy(
            truncate_to_day("date_scanned").alias("scan_day"),
            receipt_status.STATUS_COLUMN,
        )
        .agg(
            F.count("*").alias("receipt_count"),
            receipt_status.average_spent(),
            receipt_status.items_purchased(),
        )
    )
    return _build_overwrite_writer(daily_metrics, warehouse, DAILY_SPEND_TABLE)


def brand_feed_monitor(
    lines: DataFrame, warehouse: Warehouse, max_share: float = DEFAULT_MAX_SHARE
) -> DataStreamWriter:
    """Set ``alert`` for deliveries whose share of missing brand codes exceeds ``max_share``."""
    field_name = BRANDS["brand_code"].member
    brand_code = F.col("doc")[field_name]
    is_document = F.isnotnull("doc")
    is_missing_code = is_document & (
        brand_code.isNull() | F.is_variant_null(brand_code)
    )
    delivery_metrics = (
        exports.parse_lines(lines, f"struct<{field_name}: variant>")
        .groupBy("delivered_on")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_document).alias("malformed_lines"),
            F.count_if(is_document).alias("documents"),
            F.count_if(is_missing_code).alias("missing_codes"),
        )
        .withColumn("missing_share", safe_divide("missing_codes", "documents"))
        .withColumn("alert", exceeds_limit(F.col("missing_share"), max_share))
    )
    return _build_overwrite_writer(delivery_metrics, warehouse, FEED_ALERTS_TABLE)


def _build_overwrite_writer(
    aggregate: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Overwrite ``table`` with the complete result of a small aggregation on every micro-batch."""
    writer = build_warehouse_writer(
        aggregate, warehouse, table, lambda df, _: [Replace(table, df)]
    )
    return writer.outputMode("complete")
