"""Reports comparing accepted and rejected receipts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import exact_mean
from tillroll.model import ACCEPTED, REJECTED
from tillroll.sources.tables import Tables

STATUS_COLUMN = "rewards_receipt_status"
FINAL_STATUSES = (ACCEPTED, REJECTED)


def avg_spend_by_status(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Return the average receipt total per status (accepted and rejected by default)."""
    receipts = filter_by_status(Tables(spark, data_dir).receipts, statuses)
    return receipts.groupBy(STATUS_COLUMN).agg(average_spent())


def items_by_status(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Sum the receipt-level item counts per status (accepted and rejected by default)."""
    receipts = filter_by_status(Tables(spark, data_dir).receipts, statuses)
    return receipts.groupBy(STATUS_COLUMN).agg(items_purchased())


def filter_by_status(
    receipts: DataFrame, statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Filter receipts to ``statuses``. Matching is case- and whitespace-sensitive."""
    return receipts.filter(F.col(STATUS_COLUMN).isin(*statuses))


def average_spent() -> Column:
    return exact_mean("total_spent").alias("average_spent")


def items_purchased() -> Column:
    return F.sum("purchased_item_count").alias("total_items_purchased")
