"""Backfill missing brand codes and brand links from other sources, preserving existing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import latest_first_sort_key
from tillroll.functions.text import is_non_empty
from tillroll.model import BRANDS, ITEMS, Table
from tillroll.operators.dedup import first_per_key, majority_per_key
from tillroll.operators.frames import union_all
from tillroll.operators.joins import flag_present, select_with_key_alias, lookup
from tillroll.plans.loading.rules import build_brand_code_lookup
from tillroll.plans.quality.brand_links import get_entries_with_brand_code
from tillroll.plans.repair.descriptions import find_brands_in_descriptions
from tillroll.scratch import materialize
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Replace, Warehouse

REPAIRED_LINKS_TABLE = "repaired_brand_links"


def backfill_brand_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill null brand codes with each brand's latest historical code, even if it has expired.

    Returns all brands, with ``filled`` set on those updated by this run.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    brands = fill_nulls(warehouse, BRANDS, _get_historical_codes(source))
    return brands.select("_id", "name", "brand_code", "filled")


def backfill_item_brands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill each unlinked item from its latest catalog listing that resolves to a brand.

    Returns all items, with ``filled`` set on those updated by this run.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    links = _infer_links_from_catalog(source, warehouse.brands)
    return fill_nulls(warehouse, ITEMS, links).select(
        "_id", "barcode", "brand_id", "filled"
    )


def relink_items_from_receipts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill each unlinked item by majority vote over the known brand codes in its raw entries.

    Loading uses only a barcode's first entry, which often has no code. This job also counts later
    entries and requires more than half of those with a known code to agree. Returns all items,
    with ``filled`` set on those updated by this run.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    links = _infer_links_from_receipts(source, warehouse.brands)
    return fill_nulls(warehouse, ITEMS, links).select(
        "_id", "barcode", "brand_id", "filled"
    )


def repair_brand_links(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill brand codes, then link items using receipts, the catalog and descriptions.

    Each source applies only to items that earlier sources left unlinked. Both tables are updated
    in one commit, and new links are logged to ``repaired_brand_links``. Returns all items with
    their ``link_source``: stored, receipts, catalog, description or none.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    with warehouse.transaction():
        fill_nulls(warehouse, BRANDS, _get_historical_codes(source))
        brands, unlinked, link_dfs = warehouse.brands, warehouse.items, []
        strategies = {
            "receipts": lambda _: _infer_links_from_receipts(source, brands),
            "catalog": lambda _: _infer_links_from_catalog(source, brands),
            "description": lambda items: _infer_links_from_descriptions(items, brands),
        }
        for link_source, infer_links in strategies.items():
            fill_values = _find_fill_values(unlinked, infer_links(unlinked))
            link_dfs.append(
                materialize(fill_values.withColumn("link_source", F.lit(link_source)))
            )
            unlinked = unlinked.join(link_dfs[-1], "_id", "anti")
        if not (links := union_all(link_dfs)).isEmpty():
            items = _apply_fill_values(warehouse.items, links.drop("link_source"))
            warehouse.commit(
                Replace(ITEMS.name, items), Append(REPAIRED_LINKS_TABLE, links)
            )

    default_link_source = F.when(F.isnull("brand_id"), "none").otherwise("stored")
    return (
        warehouse.items.join(links.drop("brand_id"), "_id", "left")
        .join(
            select_with_key_alias(brands, "brand_id", "brand_code"), "brand_id", "left"
        )
        .withColumn("link_source", F.coalesce("link_source", default_link_source))
        .selectExpr(
            "_id AS item_id", "barcode", "brand_id", "brand_code", "link_source"
        )
    )


def fill_nulls(warehouse: Warehouse, table: Table, mapping: DataFrame) -> DataFrame:
    """Fill nulls in one column of ``table`` from ``mapping``.

    ``mapping`` must have two columns, a unique key and a value, named as in ``table``. Returns the
    updated table with a ``filled`` flag. The write is skipped if there is nothing to fill.
    """
    fill_values = materialize(_find_fill_values(warehouse.read(table.name), mapping))
    if not fill_values.isEmpty():
        warehouse.commit(
            Replace(
                table.name, _apply_fill_values(warehouse.read(table.name), fill_values)
            )
        )
    return flag_present(
        warehouse.read(table.name), "_id", fill_values.select("_id"), "filled"
    )


def _find_fill_values(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the ``_id`` and fill value for each row with a null that ``mapping`` can fill."""
    key, column = mapping.columns
    null_rows = df.filter(F.isnull(column)).drop(column)
    return lookup(null_rows, mapping, key, "inner").select("_id", column)


def _apply_fill_values(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    column = fill_values.columns[1]
    joined = df.join(fill_values.toDF("_id", "offered"), "_id", "left")
    return joined.withColumn(column, F.coalesce(column, "offered"))


def _get_historical_codes(source: Tables) -> DataFrame:
    history = source.read("brand_code_history").filter(is_non_empty("brand_code"))
    latest = first_per_key(
        history, ["brand_id"], latest_first_sort_key("valid_from"), "brand_code"
    )
    return latest.selectExpr("brand_id AS _id", "brand_code")


def _infer_links_from_receipts(source: Tables, brands: DataFrame) -> DataFrame:
    grouped = (
        get_entries_with_brand_code(source)
        .filter(is_non_empty("brand_code"))
        .groupBy("barcode", "brand_code")
    )
    votes = lookup(
        grouped.count(), build_brand_code_lookup(brands), "brand_code", "inner"
    )
    return majority_per_key(votes, "barcode", "brand_id", "count")


def _infer_links_from_catalog(source: Tables, brands: DataFrame) -> DataFrame:
    code_lookup = _build_code_lookup(brands, source.read("brand_code_history"))
    listings = lookup(
        source.read("barcode_catalog"), code_lookup, "brand_code", "inner"
    )
    latest_brand_id = F.min_by(
        "brand_id", F.struct(latest_first_sort_key("listed_at"), "brand_id")
    )
    return listings.groupBy("barcode").agg(latest_brand_id.alias("brand_id"))


def _infer_links_from_descriptions(items: DataFrame, brands: DataFrame) -> DataFrame:
    return find_brands_in_descriptions(items, brands).selectExpr(
        "item_id AS _id", "brand_id"
    )


def _build_code_lookup(brands: DataFrame, history: DataFrame) -> DataFrame:
    """Map each brand code to a stored brand, preferring current codes over historical ones."""
    current = select_with_key_alias(brands, "brand_id", "brand_code").withColumn(
        "former", F.lit(False)
    )
    historical = history.join(current, "brand_id", "semi").select(
        "brand_id", "brand_code", F.lit(True)
    )
    candidates = current.union(historical).filter(is_non_empty("brand_code"))
    return first_per_key(candidates, ["brand_code"], "former", "brand_id").drop(
        "former"
    )
