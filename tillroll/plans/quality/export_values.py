"""Profiling of export fields and validation against the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty
from tillroll.model import (
    BRANDS,
    ENTRY_BRAND_CODE_FIELD,
    ITEM_LIST,
    ITEMS,
    LINES,
    RECEIPTS,
    USERS,
)
from tillroll.operators.frames import explode_rows, union_all
from tillroll.sources import exports
from tillroll.sources.members import convert
from tillroll.sources.tables import Tables

_TOP_LEVEL_POSITION = -1


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields that violate their column constraints, in documents with an id and their entries.

    ``position`` is the entry index, or -1 for top-level fields. ``rule`` is missing, null_value,
    wrong_form, too_long or out_of_range.
    """
    tables = Tables(spark, data_dir)
    errors_by_export = {
        table.export: exports.documents(tables.export(table), table.fed_fields)
        .filter(exports.has_id())
        .select("line_no", F.lit(_TOP_LEVEL_POSITION).alias("position"), "faults")
        for table in (USERS, BRANDS)
    }
    errors_by_export[RECEIPTS.export] = _find_receipt_errors(tables.export(RECEIPTS))
    return (
        union_all(
            df.withColumn("export_name", F.lit(name))
            for name, df in errors_by_export.items()
        )
        .filter(F.isnotnull("faults"))
        .select("*", F.explode(F.str_to_map("faults")).alias("member", "rule"))
        .select("export_name", "line_no", "position", "member", "rule")
    )


def profile_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's fields by JSON type, including unknown fields, to detect schema drift.

    ``level`` is "document" for top-level fields and "item" for fields in a receipt's item list.
    """
    lines = Tables(spark, data_dir).all_exports()
    object_schema = "map<string, variant>"
    item_list = F.when(F.col("export_name") == RECEIPTS.export, F.col("doc")[ITEM_LIST])
    items = F.coalesce(item_list.try_cast(f"array<{object_schema}>"), F.array())
    level = F.when(F.col("index") == 0, "document").otherwise("item").alias("level")
    return (
        exports.parse_lines(lines, object_schema)
        .select(
            "*", F.posexplode(F.concat(F.array("doc"), items)).alias("index", "object")
        )
        .select(
            "export_name",
            "delivered_on",
            level,
            F.explode("object").alias("member", "json"),
        )
        .groupBy("export_name", "delivered_on", "level", "member", _json_type("json"))
        .agg(F.count("*").alias("occurrences"))
    )


def _find_receipt_errors(export: DataFrame) -> DataFrame:
    """Return ``faults`` per line and position. Only this check flags a non-array item list."""
    entry_fields = (*ITEMS.fed_fields, ENTRY_BRAND_CODE_FIELD, *LINES.fed_fields)
    item_list = F.col(f"doc.{ITEM_LIST}")
    item_list_error = F.when(
        F.is_variant_null(item_list), f"{ITEM_LIST}:null_value"
    ).when(item_list.isNotNull() & F.isnull("elements"), f"{ITEM_LIST}:wrong_form")
    document_errors = F.nullif(
        F.concat_ws(",", "own_faults", item_list_error), F.lit("")
    )
    is_first_entry = F.coalesce("index", F.lit(0)) == 0
    error_rows = [
        {
            "position": _TOP_LEVEL_POSITION,
            "faults": F.when(is_first_entry, F.col("own_faults")),
        },
        {
            "position": F.col("index"),
            "faults": F.when(is_non_empty("barcode"), F.col("entry_faults")),
        },
    ]
    return (
        exports.parse_with_ids(export, RECEIPTS.fed_fields, item_list="variant")
        .filter(exports.has_id())
        .transform(convert, "doc", RECEIPTS.fed_fields, "own_faults")
        .withColumn(
            "elements", item_list.try_cast(exports.item_list_type(entry_fields))
        )
        .select("line_no", document_errors.alias("own_faults"), "elements")
        .select(
            "line_no",
            "own_faults",
            F.posexplode_outer("elements").alias("index", "entry"),
        )
        .transform(convert, "entry", entry_fields, "entry_faults")
        .select("line_no", explode_rows(error_rows))
    )


def _json_type(variant_column: str) -> Column:
    schema = F.schema_of_variant(variant_column)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
        .alias("json_type")
    )
