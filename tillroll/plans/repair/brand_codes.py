"""Resolve the brand codes on raw receipts to brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty
from tillroll.model import ENTRY_BRAND_CODE_FIELD, RECEIPTS
from tillroll.operators.joins import select_with_key_alias, lookup
from tillroll.operators.periods import resolve_as_of
from tillroll.operators.string_matching import find_closest_names
from tillroll.plans.quality.brand_links import get_entries_with_brand_code
from tillroll.scratch import materialize
from tillroll.sources import exports
from tillroll.sources.tables import Tables


def resolve_brand_codes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the brand codes on valid receipts' entries to brands as of the scan time.

    If validity periods overlap, the one with the latest start is used, and ``candidates`` counts
    the matching brands.
    """
    tables = Tables(spark, data_dir)
    entries = exports.entries(
        tables.export(RECEIPTS),
        document_fields=RECEIPTS.fed_fields,
        item_fields=[ENTRY_BRAND_CODE_FIELD],
    )
    coded_entries = entries.filter(
        exports.is_valid() & is_non_empty("brand_code")
    ).select("line_no", "position", "brand_code", "date_scanned")
    history = tables.read("brand_code_history")
    return resolve_as_of(
        coded_entries, history, "brand_code", "date_scanned", "brand_id"
    )


def suggest_brands_for_unknown_codes(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """For each unknown brand code, suggest the brand whose name is closest by edit distance.

    Matching ignores case and surrounding spaces. Codes with no match within ``max_distance`` get
    a null suggestion.
    """
    tables = Tables(spark, data_dir)
    unknown_codes = materialize(
        get_entries_with_brand_code(tables)
        .groupBy("brand_code")
        .agg(F.count("*").alias("entries"))
        .filter(is_non_empty("brand_code"))
        .join(tables.brands, "brand_code", "anti")
        .withColumn("text", F.lower(F.trim("brand_code")))
    )
    brand_names = tables.brands.selectExpr(
        "_id AS name_id", "lower(trim(name)) AS name"
    )
    matches = find_closest_names(
        unknown_codes.select("text").distinct(), brand_names, max_distance
    )
    suggestions = matches.join(
        select_with_key_alias(tables.brands, "name_id", "name"), "name_id"
    )
    return lookup(unknown_codes, suggestions, "text").selectExpr(
        "brand_code", "entries", "name_id AS brand_id", "name AS brand_name", "distance"
    )
