"""Monthly brand rankings by receipt line count.

The latest month is that of the most recent branded line, not of the most recent receipt or the
current date. Lines count regardless of status or quantity, and ties go to the smaller brand id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import LATE_SCAN_DAYS, is_late_scan, scan_month
from tillroll.functions.measures import coalesce_zero
from tillroll.plans.scan_months import recent_branded_lines
from tillroll.plans.star import dated_branded_lines, with_brand_name
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables


def top_brands_latest_month(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` brands by line count in the latest scan month."""
    return _top_brands(Tables(spark, data_dir), months_back=0, k=k)


def top_brands_previous_month(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` brands by line count in the calendar month before the latest, if any."""
    return _top_brands(Tables(spark, data_dir), months_back=1, k=k)


def brand_rank_change(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the latest month's top ``k`` brands with their prior-month rank. Ties share a rank."""
    tables = Tables(spark, data_dir)
    monthly = materialize(_monthly_line_counts(tables, months=2).drop("last_scanned"))
    latest_month = monthly.select(F.max("scan_month")).scalar()
    latest = top_k_by_line_count(
        monthly.filter(F.col("scan_month") == latest_month), k
    ).withColumn(
        "latest_rank", F.rank().over(_month_window().orderBy(F.desc("line_count")))
    )
    previous = _with_rank(
        monthly.filter(F.col("scan_month") == F.add_months(latest_month, -1))
    )
    previous = previous.selectExpr(
        "brand_id", "line_count AS previous_line_count", "rank AS previous_rank"
    )
    return with_brand_name(latest.join(previous, "brand_id", "left"), tables).select(
        "brand_id",
        "name",
        "line_count",
        "latest_rank",
        coalesce_zero("previous_line_count").alias("previous_line_count"),
        "previous_rank",
        (F.col("previous_rank") - F.col("latest_rank")).alias("rank_change"),
    )


def monthly_top_brands_without_late_scans(
    spark: SparkSession, data_dir: str, k: int = 5, late_days: int = LATE_SCAN_DAYS
) -> DataFrame:
    """Return each month's top ``k`` brands excluding late scans, with the excluded line counts."""
    tables = Tables(spark, data_dir)
    is_late = is_late_scan(late_days)
    monthly = (
        dated_branded_lines(tables)
        .groupBy(scan_month(), "brand_id")
        .agg(
            F.count_if(~is_late).alias("line_count"),
            F.count_if(is_late).alias("late_lines"),
        )
        .filter(F.col("line_count") > 0)
    )
    return with_brand_name(_top_k_per_month(monthly, k), tables).select(
        "scan_month", "place", "brand_id", "name", "line_count", "late_lines"
    )


def top_k_by_line_count(brands: DataFrame, k: int) -> DataFrame:
    return brands.orderBy(F.desc("line_count"), "brand_id").limit(k)


def _top_k_for_month(monthly: DataFrame, months_back: int, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``line_count`` for the month ``months_back`` before the latest.

    Querying the latest month first would run the joins upstream of ``monthly`` twice. The result
    is a subset of the top rows of the latest ``months_back + 1`` months, so only those are
    collected into an array.
    """
    return (
        _top_k_per_month(monthly, k)
        .orderBy(F.desc("scan_month"), "place")
        .limit(k * (months_back + 1))
        .agg(
            F.max("scan_month").alias("latest"),
            F.collect_list(F.struct("*")).alias("leaders"),
        )
        .select("latest", F.inline("leaders"))
        .filter(F.col("scan_month") == F.add_months("latest", -months_back))
    )


def _top_brands(tables: Tables, months_back: int, k: int) -> DataFrame:
    top_k = _top_k_for_month(
        _monthly_line_counts(tables, months_back + 1), months_back, k
    )
    top_k_with_names = top_k_by_line_count(with_brand_name(top_k, tables), k)
    return top_k_with_names.select("brand_id", "name", "last_scanned", "line_count")


def _monthly_line_counts(tables: Tables, months: int) -> DataFrame:
    return (
        recent_branded_lines(tables, months)
        .groupBy(scan_month(), "brand_id")
        .agg(
            F.count("*").alias("line_count"),
            F.max("date_scanned").alias("last_scanned"),
        )
    )


def _top_k_per_month(monthly: DataFrame, k: int) -> DataFrame:
    """Return each month's top ``k`` brands with their ``place``.

    Each task emits at most ``k`` rows per month.
    """
    row_number = F.row_number().over(
        _month_window().orderBy(F.desc("line_count"), "brand_id")
    )
    return monthly.withColumn("place", row_number).filter(F.col("place") <= k)


def _with_rank(monthly: DataFrame) -> DataFrame:
    """Add ``rank``, sorting only a month's distinct line counts instead of all its brands."""
    preceding_window = (
        _month_window()
        .orderBy(F.desc("line_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce_zero(F.sum("count").over(preceding_window)) + 1).cast("int")
    ranks = monthly.groupBy("scan_month", "line_count").count().withColumn("rank", rank)
    return monthly.join(ranks, ["scan_month", "line_count"])


def _month_window() -> WindowSpec:
    return Window.partitionBy("scan_month")
