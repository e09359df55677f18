"""Checks for primary, unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import total, sum_if
from tillroll.model import (
    BRANDS,
    FOREIGN_KEYS,
    RECEIPTS,
    TABLES,
    USERS,
    ForeignKey,
    Table,
)
from tillroll.operators.frames import explode_rows, union_all
from tillroll.sources import exports
from tillroll.sources.tables import Tables

# Key columns that an export could duplicate, by check name.
_EXPORT_KEYS = {
    USERS: {"user_id": "_id"},
    BRANDS: {"brand_id": "_id", "brand_barcode": "barcode"},
    RECEIPTS: {"receipt_id": "_id"},
}


class IntegrityError(Exception):
    """Raised when the warehouse violates a declared key constraint."""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dangling references for each foreign key. Null keys are allowed."""
    tables = Tables(spark, data_dir)
    return union_all(count_dangling_references(tables, key) for key in FOREIGN_KEYS)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would be duplicated if the exports were appended as is."""
    tables = Tables(spark, data_dir)

    def select_key_values(table: Table, checks: dict[str, str]) -> DataFrame:
        fields = [field for field in table.fed_fields if field.name in checks.values()]
        incoming = exports.documents(tables.export(table), fields).filter(
            exports.has_id()
        )
        combined = union_all(
            [incoming.select("line_no", *checks.values()), tables.read(table.name)]
        )
        keys = explode_rows(
            {"check_name": name, "key_value": F.col(c)} for name, c in checks.items()
        )
        return combined.select("line_no", keys)

    return (
        union_all(
            select_key_values(table, checks) for table, checks in _EXPORT_KEYS.items()
        )
        .filter(F.isnotnull("key_value"))
        .groupBy("check_name", "key_value")
        .agg(
            F.count("line_no").alias("export_rows"),
            F.count_if(F.isnull("line_no")).alias("stored_rows"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.col("export_rows") + F.col("stored_rows") > 1)
    )


def short_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse keys that multiple distinct source ids map to, ignoring case."""
    return (
        exports.documents(Tables(spark, data_dir).all_exports())
        .filter(exports.has_id())
        .groupBy(
            "export_name",
            F.col("_id").alias("short_id"),
            F.lower("full_id").alias("full_id"),
        )
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
        .groupBy("export_name", "short_id")
        .agg(
            F.count("*").alias("full_ids"),
            total("copies").alias("documents"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("full_id", "line_no").alias("first_full_id"),
        )
        .filter(F.col("full_ids") > 1)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values in unique columns and dangling foreign key values."""
    return _count_key_violations(Tables(spark, data_dir))


def require_integrity(tables: Tables) -> None:
    """Raise ``IntegrityError`` if any unique or foreign key constraint is violated."""
    violations = (
        _count_key_violations(tables)
        .groupBy("table_name", "column_name", "violation")
        .count()
        .collect()
    )
    if violations:
        messages = (
            f"{table}.{column}: {count} {kind}"
            for table, column, kind, count in violations
        )
        raise IntegrityError("; ".join(sorted(messages)))


def count_dangling_references(tables: Tables, key: ForeignKey) -> DataFrame:
    """Return one summary row for a foreign key, pre-aggregating child rows to avoid join skew."""
    child_counts = (
        tables.read(key.child.name).groupBy(F.col(key.column).alias("value")).count()
    )
    parent_ids = tables.read(key.parent.name).select("_id")
    is_dangling = F.isnotnull("value") & F.isnull("_id")
    return child_counts.join(parent_ids, F.col("value") == F.col("_id"), "left").agg(
        F.lit(key.child.name).alias("child_table"),
        F.lit(key.column).alias("child_column"),
        total("count").alias("child_rows"),
        sum_if(F.isnull("value"), "count").alias("null_rows"),
        sum_if(is_dangling, "count").alias("dangling_rows"),
        F.count_if(is_dangling).alias("missing_parents"),
        (F.count_if(is_dangling) == 0).alias("passed"),
    )


def _count_key_violations(tables: Tables) -> DataFrame:
    def count_key_values(table: Table, column: str, violation: str) -> DataFrame:
        counts = (
            tables.read(table.name).filter(F.isnotnull(column)).groupBy(column).count()
        )
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"'{violation}' AS violation",
            f"{column} AS key_value",
            "count AS row_count",
        )

    duplicates = [
        count_key_values(table, column, "repeated").filter(F.col("row_count") > 1)
        for table in TABLES.values()
        for column in table.unique
    ]
    dangling = [
        count_key_values(key.child, key.column, "dangling").join(
            tables.read(key.parent.name), F.col("key_value") == F.col("_id"), "anti"
        )
        for key in FOREIGN_KEYS
    ]
    return union_all(duplicates + dangling)
