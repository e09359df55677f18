"""Aggregates and ratios that follow the reports' conventions for nulls and types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce_zero(F.sum(value))


def sum_if(condition: Column, value_col: str) -> Column:
    return total(F.when(condition, F.col(value_col)))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return total(amount).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy ``condition``, or null if there are no rows."""
    return safe_divide(F.count_if(condition), F.count("*"))


def exact_mean(amount_col: str) -> Column:
    """Return the mean as a double, from the exact sum; ``avg`` would keep only six decimals."""
    return safe_divide(F.sum(amount_col), F.count(amount_col))


def signed_log(value: Column) -> Column:
    """Return ``sign(value) * ln(1 + |value|)``, which compresses long tails on both sides."""
    as_double = value.cast("double")
    return F.signum(as_double) * F.log1p(F.abs(as_double))
