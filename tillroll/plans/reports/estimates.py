"""Sketch-based approximations of metrics that would otherwise need a sort or a distinct count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import scan_lag_days, scan_month
from tillroll.functions.measures import total
from tillroll.operators.frames import explode_rows
from tillroll.plans.star import dated_branded_lines
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Replace, Warehouse

REACH_SKETCHES_TABLE = "brand_reach_sketches"

# 2^12 registers per HyperLogLog sketch give a standard error of 1.6%.
_SKETCH_BITS = 12


def approx_brand_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct receipts and users per brand, by month and overall (null ``scan_month``).

    Also writes the monthly sketches, so ``estimate_reach_between`` can query any range of months.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    monthly_sketches = (
        dated_branded_lines(warehouse)
        .groupBy("brand_id", scan_month())
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("receipt_id", _SKETCH_BITS).alias("receipts"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    (sketches,) = warehouse.commit(Replace(REACH_SKETCHES_TABLE, monthly_sketches))
    grouping_sets = [["brand_id", "scan_month"], ["brand_id"]]
    return sketches.groupingSets(grouping_sets, "brand_id", "scan_month").agg(
        *_reach_aggregates()
    )


def estimate_reach_between(
    tables: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Estimate each brand's reach over a range of months, using only the stored sketches."""
    in_range = F.col("scan_month").between(first_month.replace(day=1), last_month)
    return (
        tables.read(REACH_SKETCHES_TABLE)
        .filter(in_range)
        .groupBy("brand_id")
        .agg(*_reach_aggregates())
    )


def approx_receipt_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of spend, item count and scan lag for each receipt status.

    The relative rank error is 1/``accuracy``.
    """
    measures = {
        "total_spent": F.col("total_spent"),
        "purchased_item_count": F.col("purchased_item_count"),
        "lag_days": scan_lag_days(),
    }
    measure_rows = explode_rows(
        {"measure": name, "seen": m.cast("double")} for name, m in measures.items()
    )
    estimates = F.percentile_approx("seen", [p / 100 for p in percentiles], accuracy)
    percentile_rows = explode_rows(
        {"percentile": p, "value": F.get("values", i)}
        for i, p in enumerate(percentiles)
    )
    return (
        Tables(spark, data_dir)
        .receipts.select("rewards_receipt_status", measure_rows)
        .filter(F.isnotnull("seen"))
        .groupBy("rewards_receipt_status", "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("values"))
        .select("*", percentile_rows)
        .select(
            "rewards_receipt_status", "measure", "percentile", "value_count", "value"
        )
    )


def _reach_aggregates() -> list[Column]:
    return [
        total("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("receipts")).alias("approx_receipts"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    ]
