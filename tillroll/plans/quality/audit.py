"""Recurring data quality audit of the warehouse, with alerts on the same metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import LATE_SCAN_DAYS, is_late_scan
from tillroll.functions.measures import safe_divide, fraction_where
from tillroll.model import RECEIPT_USER
from tillroll.operators.frames import union_all
from tillroll.operators.joins import flag_present
from tillroll.plans.quality.keys import count_dangling_references
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Warehouse

ALERT_HISTORY_TABLE = "quality_alerts"
DEFAULT_MAX_SHARE = 0.05


def quality_audit(
    spark: SparkSession, data_dir: str, late_days: int = LATE_SCAN_DAYS
) -> DataFrame:
    """Return one row with the late scan count and null rates for login, brand code and item brand.

    Empty codes and dangling brand ids count as present. Rates are null for an empty table.
    """
    tables = Tables(spark, data_dir)
    metrics = union_all(
        [
            tables.users.agg(
                fraction_where(F.isnull("lastlogin")).alias("proportion_null_lastlogin")
            ),
            tables.brands.agg(
                fraction_where(F.isnull("brand_code")).alias(
                    "proportion_null_brand_code"
                )
            ),
            tables.receipts.agg(
                F.count_if(is_late_scan(late_days)).alias("late_scan_count")
            ),
            tables.items.agg(
                fraction_where(F.isnull("brand_id")).alias(
                    "proportion_of_brand_id_null"
                )
            ),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def quality_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compare each quality rule's failure rate with its threshold and log the result.

    ``max_shares`` overrides the default 5% threshold by rule name. Each run's results are appended
    to the ``quality_alerts`` table with a timestamp.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    counts_by_rule = {
        "missing_last_login": _count_failures(warehouse.users, F.isnull("lastlogin")),
        "missing_brand_code": _count_failures(warehouse.brands, F.isnull("brand_code")),
        "unlinked_item": _count_failures(warehouse.items, F.isnull("brand_id")),
        "late_scan": _count_failures(warehouse.receipts, is_late_scan()),
        "unknown_user": count_dangling_references(warehouse, RECEIPT_USER).selectExpr(
            "dangling_rows AS failing_rows", "child_rows AS total_rows"
        ),
    }
    thresholds = {
        **dict.fromkeys(counts_by_rule, DEFAULT_MAX_SHARE),
        **(max_shares or {}),
    }
    if unknown_rules := thresholds.keys() - counts_by_rule.keys():
        raise ValueError(f"no quality rule named {', '.join(sorted(unknown_rules))}")
    results = union_all(
        counts.select(
            F.lit(rule).alias("rule_name"),
            "*",
            safe_divide("failing_rows", "total_rows").alias("share"),
            F.lit(float(thresholds[rule])).alias("max_share"),
        )
        for rule, counts in counts_by_rule.items()
    ).withColumn("alert", exceeds_limit(F.col("share"), F.col("max_share")))
    history_rows = results.withColumn("checked_at", F.current_timestamp()).hint(
        "rebalance"
    )
    return warehouse.commit(Append(ALERT_HISTORY_TABLE, history_rows))[0].drop(
        "checked_at"
    )


def review_missing_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with no last login by sign-up source, and how many are active or have receipts."""
    tables = Tables(spark, data_dir)
    users_with_receipts = tables.receipts.select("user_id").distinct()
    is_missing_login = F.isnull("lastlogin")
    return (
        flag_present(tables.users, "_id", users_with_receipts, "has_receipts")
        .groupBy("sign_up_source")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if(is_missing_login).alias("missing_login"),
            F.count_if(is_missing_login & F.col("has_receipts")).alias(
                "missing_with_receipts"
            ),
            F.count_if(is_missing_login & F.col("active")).alias(
                "missing_marked_active"
            ),
            fraction_where(is_missing_login).alias("missing_share"),
        )
    )


def exceeds_limit(rate: Column, limit: Column | float) -> Column:
    """Return whether ``rate`` is strictly greater than ``limit``, or false if either is null."""
    return F.coalesce(rate > limit, F.lit(False))


def _count_failures(df: DataFrame, is_failure: Column) -> DataFrame:
    return df.agg(
        F.count_if(is_failure).alias("failing_rows"), F.count("*").alias("total_rows")
    )
