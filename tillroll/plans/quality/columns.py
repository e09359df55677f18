"""Profiling of missing and distinct values in warehouse columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import is_sampled
from tillroll.functions.measures import safe_divide, fraction_where, total, sum_if
from tillroll.model import LINES, RECEIPTS, TABLES, Table
from tillroll.operators.frames import union_all
from tillroll.sources.tables import Tables


def profile_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and exact distinct counts for every column in one scan per table."""
    tables = Tables(spark, data_dir)

    def count_values(table: Table) -> DataFrame:
        string_casts = (f"string({name}) AS {name}" for name in table.columns)
        df = tables.read(table.name).selectExpr("1 AS rows", *string_casts)
        # Add a zero-weight row so the columns of an empty table still report zero counts.
        padded = union_all([df, spark.range(1).selectExpr("0 AS rows")])
        return (
            padded.unpivot("rows", table.columns, "column_name", "value")
            .groupBy(F.lit(table.name).alias("table_name"), "column_name", "value")
            .agg(F.sum("rows").alias("rows"))
        )

    return (
        union_all(count_values(table) for table in TABLES.values())
        .groupBy("table_name", "column_name")
        .agg(
            total("rows").alias("row_count"),
            sum_if(F.isnull("value"), "rows").alias("null_count"),
            sum_if(F.col("value") == "", "rows").alias("empty_count"),
            F.count("value").alias("distinct_count"),
        )
        .withColumn("null_share", safe_divide("null_count", "row_count"))
    )


def sampled_missing_value_audit(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate each fact column's null rate from rows sampled by a hash of their id."""
    tables = Tables(spark, data_dir)

    def estimate_null_rates(table: Table) -> DataFrame:
        sample = tables.read(table.name).filter(
            is_sampled("_id", fraction, "audit sample")
        )
        null_rates = (
            fraction_where(F.isnull(name)).alias(name) for name in table.columns
        )
        return (
            sample.agg(F.count("*").alias("sample_rows"), *null_rates)
            .unpivot("sample_rows", table.columns, "column_name", "null_share")
            .withColumn("table_name", F.lit(table.name))
        )

    return union_all(estimate_null_rates(table) for table in (RECEIPTS, LINES)).select(
        "table_name", "column_name", "sample_rows", "null_share"
    )
