"""Date expressions over UTC ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A receipt scanned more than this many calendar days after the purchase is implausibly late.
LATE_SCAN_DAYS = 100


def date_literal(value: date | None) -> Column:
    """Return a date literal. ``lit`` alone fails before the year 1000, which occurs in bad data."""
    return F.lit(value and value.isoformat()).cast("date")


def is_in_months(timestamp_col: str, months: Sequence[date | None]) -> Column:
    """Check whether a timestamp is in one of ``months``, with range filters for data skipping."""
    sorted_months = sorted(filter(None, months))
    if not sorted_months:
        return F.lit(False)
    start = date_literal(sorted_months[0])
    stop = F.add_months(date_literal(sorted_months[-1]), 1)
    return (
        (F.col(timestamp_col) >= start.cast("timestamp_ntz"))
        & (F.col(timestamp_col) < stop.cast("timestamp_ntz"))
        & truncate_to_month(timestamp_col).isin(
            [date_literal(month) for month in sorted_months]
        )
    )


def subtract_months(month: date | None, num_months: int) -> date | None:
    """Return the start of the month ``num_months`` before ``month``, or None if there is none."""
    if month is None:
        return None
    year, month_index = divmod(month.year * 12 + month.month - 1 - num_months, 12)
    return date(year, month_index + 1, 1) if year > 0 else None


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def scan_month() -> Column:
    return truncate_to_month("date_scanned").alias("scan_month")


def scan_lag_days() -> Column:
    """Return the calendar days between a receipt's purchase and scan, ignoring the time of day."""
    return F.datediff(truncate_to_day("date_scanned"), truncate_to_day("purchase_date"))


def is_late_scan(max_lag_days: int = LATE_SCAN_DAYS) -> Column:
    """Check whether the scan lag exceeds ``max_lag_days``; false if either date is null."""
    return F.coalesce(scan_lag_days() > max_lag_days, F.lit(False))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from ``start_col`` to ``end_col``, truncated toward zero."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")


def latest_first_sort_key(timestamp_col: str) -> Column:
    """Return an ascending sort key that orders timestamps latest first, with nulls last."""
    interval_to_epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col(
        timestamp_col
    )
    return F.struct(F.isnull(timestamp_col), interval_to_epoch)
