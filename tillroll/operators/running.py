"""Running totals and row numbers over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.operators.joins import lookup
from tillroll.scratch import materialize


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` within each group of ``keys``.

    ``order`` must have no ties and ``value`` must not be null. A plain window would sort a whole
    group in one task. Instead, rows are range-partitioned, summed within each partition, and offset
    by their group's total from earlier partitions. The partitions are materialized because their
    boundaries are sampled and would differ if recomputed.
    """
    partitioned = materialize(
        rows.withColumn("_value", value)
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    # This window sees one row per range partition, even if all rows belong to one group.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum("_value").alias("_value"))
        .select(*keys, "_slice", F.sum("_value").over(offset_window).alias("_carried"))
        .filter(F.isnotnull("_carried"))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    return (
        lookup(partitioned, F.broadcast(offsets), [*keys, "_slice"])
        .withColumn(
            name, F.sum("_value").over(running_window) + coalesce_zero("_carried")
        )
        .drop("_value", "_slice", "_carried")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group of ``keys``."""
    return running_total(rows, keys, order, F.lit(1), name)
