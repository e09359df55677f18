"""Shopper reports: top brands among recent users, sign-up cohorts, and points balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_month, scan_month
from tillroll.functions.measures import (
    AMOUNT_TYPE,
    sum_money,
    coalesce_zero,
    safe_divide,
    total,
)
from tillroll.operators.joins import select_with_key_alias
from tillroll.operators.running import running_total
from tillroll.plans.star import item_brands_with_attributes
from tillroll.sources.tables import Tables


def top_brands_by_cohort_spend(
    spark: SparkSession, data_dir: str, months: int = 6, k: int = 5
) -> DataFrame:
    """Return the top ``k`` brand names by total spend among recently created users."""
    spend = F.sum("final_price")
    return _top_cohort_brands(Tables(spark, data_dir), spend, "total_spend", months, k)


def top_brands_by_cohort_transactions(
    spark: SparkSession, data_dir: str, months: int = 6, k: int = 5
) -> DataFrame:
    """Return the top ``k`` brand names by distinct receipt count among recently created users."""
    receipt_count = F.count_distinct("receipt_id")
    return _top_cohort_brands(
        Tables(spark, data_dir), receipt_count, "num_transactions", months, k
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users, receipts and spend per monthly cohort, by months since sign-up."""
    tables = Tables(spark, data_dir)
    user_cohorts = tables.users.filter(F.isnotnull("createddate")).select(
        F.col("_id").alias("user_id"),
        truncate_to_month("createddate").alias("cohort_month"),
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    activity = (
        tables.receipts.groupBy("user_id", scan_month())
        .agg(F.count("*").alias("receipts"), F.sum("total_spent").alias("spent"))
        .join(user_cohorts, "user_id")
        .withColumn(
            "months_since", F.months_between("scan_month", "cohort_month").cast("int")
        )
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_users"),
            total("receipts").alias("receipt_count"),
            sum_money("spent").alias("total_spent"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        "receipt_count",
        "total_spent",
        safe_divide("active_users", "cohort_users").alias("active_share"),
    )


def user_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running points balance, one row per receipt, accumulated by award date."""
    awards = (
        Tables(spark, data_dir)
        .receipts.dropna(subset=["user_id", "points_awarded_date"])
        .select(
            F.col("_id").alias("receipt_id"),
            "user_id",
            "points_awarded_date",
            coalesce_zero("points_earned").cast("decimal(10,2)").alias("points"),
        )
    )
    order_by = ["points_awarded_date", "receipt_id"]
    ledger = running_total(awards, ["user_id"], order_by, F.col("points"), "balance")
    return ledger.withColumn("balance", F.col("balance").cast(AMOUNT_TYPE))


def filter_recent_users(users: DataFrame, months: int) -> DataFrame:
    """Return users created at most ``months`` calendar months before the latest sign-up."""
    cutoff = users.select(
        F.max("createddate") - F.make_ym_interval(months=F.lit(months))
    )
    return users.filter(F.col("createddate") >= cutoff.scalar())


def _top_cohort_brands(
    tables: Tables, measure: Column, measure_name: str, months: int, k: int
) -> DataFrame:
    """Return the top ``k`` brand names by ``measure`` among recently created users.

    Brands that share a name are aggregated together. The cohort is small, so its filter is
    applied first.
    """
    cohort = select_with_key_alias(filter_recent_users(tables.users, months), "user_id")
    receipts = select_with_key_alias(
        tables.receipts.join(cohort, "user_id", "semi"), "receipt_id"
    )
    return (
        tables.lines.join(receipts, "receipt_id", "semi")
        .join(item_brands_with_attributes(tables, "name"), "item_id")
        .groupBy(F.col("name").alias("brand_name"))
        .agg(measure.alias(measure_name))
        .orderBy(F.desc_nulls_last(measure_name), "brand_name")
        .limit(k)
    )
