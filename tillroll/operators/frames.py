"""Helpers for building and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# On-disk bytes per task: the minimum worth a task, and the size at which file splits suffice.
_LEAST_TASK_BYTES = 256 * 1024
_TARGET_TASK_BYTES = 16 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = (
        F.lit(None).cast(c.dataType).alias(c.name, metadata=c.metadata) for c in schema
    )
    return spark.range(1).select(*columns).filter(F.lit(False))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that expands each input row into ``rows`` of columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(v).alias(name) for name, v in row.items()))
                for row in rows
            )
        )
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan that is too small to use all cores; return a large one unchanged."""
    size_bytes = _scan_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < num_cores * _TARGET_TASK_BYTES
        else df
    )


def repartition_before_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before exploding each row into hundreds.

    Otherwise Spark would size the partitions by the much smaller pre-explode data.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def bytes_per_core(df: DataFrame) -> int:
    """Return the on-disk size of a file scan divided by the number of cores."""
    return _scan_size_bytes(df) // df.sparkSession.sparkContext.defaultParallelism


def _scan_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
