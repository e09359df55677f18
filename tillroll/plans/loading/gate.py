"""Validate each delivery before any of it is written, for all-or-nothing (strict) loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.functions.text import is_non_empty
from tillroll.model import DOCUMENT_TABLES, LINES, RECEIPTS, Table
from tillroll.operators.frames import union_all
from tillroll.sources import exports
from tillroll.sources.tables import Tables


class DeliveryRejectedError(Exception):
    """Raised when a delivery fails validation during a strict load."""


def strict_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict load would accept each delivery of each export.

    Malformed lines are skipped and do not block a delivery. A delivery is blocked if a document
    has no id, if the first occurrence of an id in that delivery is invalid, or if any receipt has
    an invalid line item. ``load_deliveries_in_order(strict=True)`` enforces these results.
    """
    return _validate_exports(Tables(spark, data_dir))


def find_delivery_errors(
    source: Tables, deliveries: list[date]
) -> dict[date, DeliveryRejectedError]:
    """Return the error to raise for each of ``deliveries`` with a blocking line in any export."""
    blocked = _validate_exports(source).filter(
        F.col("delivered_on").isin(deliveries) & ~F.col("may_load")
    )
    message = F.format_string(
        "%s has %d blocking lines from %d",
        "export_name",
        "blocking_lines",
        "first_blocking_line",
    )
    errors = (
        blocked.groupBy("delivered_on")
        .agg(F.sort_array(F.collect_list(message)))
        .collect()
    )
    return {
        day: DeliveryRejectedError(f"delivery of {day}: {'; '.join(messages)}")
        for day, messages in errors
    }


def _validate_exports(source: Tables) -> DataFrame:
    return union_all(
        _validate_deliveries(source.export(table), table) for table in DOCUMENT_TABLES
    )


def _validate_deliveries(export: DataFrame, table: Table) -> DataFrame:
    """Return one validation result per delivery of the source export for ``table``."""
    always_blocks = exports.is_document() & (~exports.has_id() | F.col("faulty_entry"))
    blocks_if_first = exports.has_id() & ~exports.is_valid() & ~always_blocks
    stats_per_id = (
        _validate_lines(export, table)
        .groupBy("delivered_on", "full_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~exports.is_document()).alias("malformed"),
            F.count_if(always_blocks).alias("blocking"),
            F.min(F.when(always_blocks, F.col("line_no"))).alias("first_blocking"),
            F.min_by(F.when(blocks_if_first, F.col("line_no")), "line_no").alias(
                "invalid_first"
            ),
        )
    )
    blocking_count = total("blocking") + F.count("invalid_first")
    return stats_per_id.groupBy(
        F.lit(table.export).alias("export_name"), "delivered_on"
    ).agg(
        total("lines").alias("line_count"),
        total("malformed").alias("malformed_lines"),
        blocking_count.alias("blocking_lines"),
        F.min(F.least("first_blocking", "invalid_first")).alias("first_blocking_line"),
        (blocking_count == 0).alias("may_load"),
    )


def _validate_lines(export: DataFrame, table: Table) -> DataFrame:
    if table != RECEIPTS:
        return exports.documents(export, table.fed_fields).withColumn(
            "faulty_entry", F.lit(False)
        )
    return (
        exports.elements(export, table.fed_fields, (), LINES.fed_fields)
        .groupBy("line_no", "delivered_on", "full_id", "problem")
        .agg(
            F.bool_or(is_non_empty("barcode") & F.isnotnull("line_faults")).alias(
                "faulty_entry"
            )
        )
    )
