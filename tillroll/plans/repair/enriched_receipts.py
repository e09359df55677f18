"""Enrich raw receipt entries with brand ids so that consumers can skip the brand code lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.json_edit import set_field_in_json_array
from tillroll.functions.text import is_non_empty
from tillroll.model import ENTRY_BRAND_CODE_FIELD, ITEM_LIST, RECEIPTS
from tillroll.operators.joins import lookup
from tillroll.plans.loading.rules import build_brand_code_lookup
from tillroll.scratch import materialize, new_scratch_path
from tillroll.sources import exports
from tillroll.sources.ndjson import replace_line_breaks
from tillroll.sources.tables import Tables

BRAND_ID_JSON_KEY = "brandId"


def add_brand_ids_to_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set ``brandId`` on each entry whose own code resolves to a brand, in all receipts with an id.

    Writes the documents as newline-delimited JSON to ``output_dir``, which must not exist yet.
    Returns them with their entries' ``brand_ids`` and the number of ``linked_entries``.
    """
    tables = Tables(spark, data_dir)
    enriched = materialize(with_brand_ids(tables.export(RECEIPTS), tables.brands))
    enriched.select(replace_line_breaks("document")).write.text(
        output_dir or new_scratch_path(spark, "receipts")
    )
    return enriched


def with_brand_ids(export: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one enriched row per document with an id. Those with no linked entry are unchanged."""
    elements = F.sort_array(
        F.collect_list(F.struct("position", "is_entry", "brand_id"))
    )
    links = (
        exports.elements(export, (), [ENTRY_BRAND_CODE_FIELD], ())
        .filter(exports.has_id())
        .select(
            "line_no",
            "position",
            "brand_code",
            is_non_empty("barcode").alias("is_entry"),
        )
        .withColumn("brand_code", F.when(F.col("is_entry"), F.col("brand_code")))
        .transform(lookup, build_brand_code_lookup(brands), "brand_code")
        .groupBy("line_no")
        .agg(
            elements.alias("elements"),
            F.count("brand_id").cast("int").alias("linked_entries"),
        )
    )
    enriched_json = set_field_in_json_array(
        "raw_line", ITEM_LIST, BRAND_ID_JSON_KEY, F.col("elements.brand_id")
    )
    return export.join(links, "line_no").select(
        "line_no",
        F.expr("filter(elements, element -> element.is_entry).brand_id AS brand_ids"),
        "linked_entries",
        F.when(F.col("linked_entries") > 0, enriched_json)
        .otherwise(F.col("raw_line"))
        .alias("document"),
    )
