"""Data quality checks for receipts: invalid dates, mismatched totals and duplicate scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import LATE_SCAN_DAYS, scan_lag_days, seconds_between
from tillroll.functions.measures import AMOUNT_TYPE, coalesce_zero
from tillroll.operators.frames import explode_rows
from tillroll.operators.joins import select_with_key_alias, lookup
from tillroll.plans.star import with_line_totals
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables

# Maps each rule name to its (earlier, later) timestamp columns. Equal timestamps are valid.
_TIMELINE_RULES = {
    "scanned_before_purchase": ("purchase_date", "date_scanned"),
    "modified_before_created": ("create_date", "modify_date"),
    "finished_before_scanned": ("date_scanned", "finished_date"),
    "awarded_before_scanned": ("date_scanned", "points_awarded_date"),
}


def flag_scan_lag(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (LATE_SCAN_DAYS, 150, 1000),
) -> DataFrame:
    """Bucket receipts by days from purchase to scan: unknown, negative, normal or over_N."""
    lag = scan_lag_days()
    band = F.when(lag.isNull(), "unknown").when(lag < 0, "negative")
    for days in sorted(thresholds, reverse=True):
        band = band.when(lag > days, f"over_{days}")
    return Tables(spark, data_dir).receipts.select(
        F.col("_id").alias("receipt_id"),
        lag.alias("lag_days"),
        band.otherwise("normal").alias("lag_band"),
    )


def check_receipt_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per receipt and violated timestamp ordering rule, with the gap in seconds."""
    checks = explode_rows(
        {
            "rule_name": rule,
            "broken": F.col(later_col) < F.col(earlier_col),
            "gap_seconds": seconds_between(later_col, earlier_col),
        }
        for rule, (earlier_col, later_col) in _TIMELINE_RULES.items()
    )
    receipts = Tables(spark, data_dir).receipts
    return (
        receipts.select(F.col("_id").alias("receipt_id"), checks)
        .filter("broken")
        .drop("broken")
    )


def reconcile_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose stated total or item count differs from the sum of their lines."""
    receipts = with_line_totals(
        Tables(spark, data_dir),
        lines=F.count("*"),
        spend=F.sum("final_price"),
        quantity=F.sum("quantity_purchased"),
    )
    return receipts.select(
        "receipt_id",
        coalesce_zero("lines").alias("line_count"),
        coalesce_zero("spend").cast(AMOUNT_TYPE).alias("line_spend"),
        coalesce_zero("quantity").alias("line_quantity"),
        (coalesce_zero("total_spent") - coalesce_zero("spend"))
        .cast(AMOUNT_TYPE)
        .alias("spend_gap"),
        (coalesce_zero("purchased_item_count") - coalesce_zero("quantity")).alias(
            "quantity_gap"
        ),
    ).filter((F.col("spend_gap") != 0) | (F.col("quantity_gap") != 0))


def duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with the same purchase time, total and item set as an earlier scan.

    Lines are compared only for receipts that share a purchase time and total. To avoid collecting
    item sets, each is represented by its size and an order-independent 192-bit hash.
    """
    tables = Tables(spark, data_dir)
    purchase_key = ["purchase_date", "total_spent"]
    receipts = select_with_key_alias(
        tables.receipts,
        "receipt_id",
        *purchase_key,
        "user_id",
        "date_scanned",
        "points_earned",
    ).dropna(subset=purchase_key)
    duplicate_keys = receipts.groupBy(purchase_key).count().filter(F.col("count") > 1)
    candidates = materialize(lookup(receipts, duplicate_keys, purchase_key, "semi"))

    item_set_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in range(3)
    )
    fingerprints = (
        tables.lines.join(candidates, "receipt_id", "semi")
        .select("receipt_id", "item_id")
        .dropna()
        .distinct()
        .groupBy("receipt_id")
        .agg(F.array(F.count("*"), *item_set_hashes).alias("contents"))
    )
    scans = materialize(candidates.join(fingerprints, "receipt_id"))
    scan_order = F.struct(
        F.isnull("date_scanned"), "date_scanned", "receipt_id", "user_id"
    )
    originals = scans.groupBy(*purchase_key, "contents").agg(
        F.min(scan_order).alias("original")
    )
    same_user = F.coalesce(F.col("user_id") == F.col("original.user_id"), F.lit(False))
    return (
        lookup(scans, originals, [*purchase_key, "contents"])
        .filter(F.col("receipt_id") != F.col("original.receipt_id"))
        .select(
            "receipt_id",
            F.col("original.receipt_id").alias("original_id"),
            same_user.alias("same_user"),
            "points_earned",
        )
    )
