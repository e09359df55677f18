"""Exact medians of monetary amounts for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup

# A decimal(10,2) has 2 * 10^5 buckets of this width, each with 10^5 possible values.
_BUCKET_WIDTH = 1000


def lower_median(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Return the lower ``median``, ``least``, ``greatest`` and non-null count ``rows`` per ``key``.

    Avoids sorting a group's rows by using a two-level histogram: bucket counts locate the bucket
    containing the median, and value counts within that bucket locate the median. Each window
    partition is bounded by the number of buckets in the column's type or of values in a bucket.
    """
    value_counts = (
        df.filter(F.isnotnull(amount_col))
        .groupBy(key, F.col(amount_col).alias("value"))
        .count()
        .withColumn("band", F.floor(F.col("value") / _BUCKET_WIDTH))
    )
    key_window = Window.partitionBy(key)
    median_rank = F.expr("(rows + 1) DIV 2")
    median_bucket = (
        value_counts.groupBy(key, "band")
        .agg(
            F.sum("count").alias("count"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .select(
            key,
            "band",
            F.col("count").alias("within"),
            (F.sum("count").over(key_window.orderBy("band")) - F.col("count")).alias(
                "below"
            ),
            F.sum("count").over(key_window).alias("rows"),
            F.min("lo").over(key_window).alias("least"),
            F.max("hi").over(key_window).alias("greatest"),
        )
        .filter(
            median_rank.between(F.col("below") + 1, F.col("below") + F.col("within"))
        )
    )
    cumulative_count = F.col("below") + F.sum("count").over(key_window.orderBy("value"))
    return (
        lookup(value_counts, median_bucket, [key, "band"], "inner")
        .withColumn("through", cumulative_count)
        .filter(
            median_rank.between(F.col("through") - F.col("count") + 1, F.col("through"))
        )
        .select(key, F.col("value").alias("median"), "least", "greatest", "rows")
    )
