"""End-to-end job that builds the business reports from the raw exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.plans.loading.whole_warehouse import build
from tillroll.plans.quality.audit import quality_audit
from tillroll.plans.reports import brand_rankings, receipt_status, shoppers
from tillroll.session import run_in_parallel
from tillroll.sources.tables import Tables

# (report function, subject column, value column)
_REPORTS = (
    (brand_rankings.top_brands_latest_month, "brand_id", "line_count"),
    (brand_rankings.top_brands_previous_month, "brand_id", "line_count"),
    (receipt_status.avg_spend_by_status, receipt_status.STATUS_COLUMN, "average_spent"),
    (
        receipt_status.items_by_status,
        receipt_status.STATUS_COLUMN,
        "total_items_purchased",
    ),
    (shoppers.top_brands_by_cohort_spend, "brand_name", "total_spend"),
    (shoppers.top_brands_by_cohort_transactions, "brand_name", "num_transactions"),
)


def exports_to_answers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the raw exports only and return its ``business_answers``."""
    warehouse = build(Tables(spark, data_dir), warehouse_dir)
    return business_answers(spark, str(warehouse.folder))


def business_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the six standard reports and the quality audit into (report, subject, value) rows."""
    results = run_in_parallel(
        spark, *(partial(report, spark, data_dir) for report, _, _ in _REPORTS)
    )
    report_dfs = {
        report.__name__: result.select(subject_col, value_col)
        for result, (report, subject_col, value_col) in zip(results, _REPORTS)
    }
    report_dfs["quality_audit"] = quality_audit(spark, data_dir).unpivot(
        [], None, "subject", "value"
    )
    return union_all(
        df.toDF("subject", "value").select(
            F.lit(name).alias("report"), "subject", F.col("value").cast("double")
        )
        for name, df in report_dfs.items()
    )
