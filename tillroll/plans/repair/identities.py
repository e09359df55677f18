"""Entity resolution: merge duplicate brands and apply barcode corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.functions.text import is_non_empty
from tillroll.model import BRANDS, ITEMS, LINES
from tillroll.operators.dedup import majority_per_key
from tillroll.operators.graphs import connected_components, resolve_chains
from tillroll.operators.joins import select_with_key_alias, lookup
from tillroll.plans.quality.lines import has_barcode_correction
from tillroll.scratch import materialize
from tillroll.sources import exports
from tillroll.sources.tables import Tables, collect_scan_months
from tillroll.sources.warehouse import Append, Replace, Rewrite, Warehouse

MERGED_BRANDS_TABLE = "merged_brands"
MOVED_LINES_TABLE = "moved_lines"

_MATCH_KEYS = ["barcode", "brand_code"]


def brand_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brand documents connected, directly or transitively, by a shared id, barcode or code.

    Each group is identified by its smallest line number and includes its document count and
    distinct brand count.
    """
    documents = _with_component(
        materialize(_read_brand_documents(Tables(spark, data_dir)))
    )
    group_stats = documents.groupBy("component").agg(
        F.min("line_no").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("brand_id").alias("group_brands"),
    )
    return lookup(documents, group_stats, "component").drop("component", *_MATCH_KEYS)


def merge_duplicate_brands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the stored brands in each duplicate group into the one with the smallest id.

    Groups are computed over both stored brands and brand documents. The surviving brand inherits
    the duplicates' items and, if it has no code, their smallest code. Merges are logged to
    ``merged_brands``. Returns each original brand with its survivor and its item counts before
    and after the merge.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    snapshot = warehouse.snapshot()
    survivor_map = materialize(_select_surviving_brands(source, snapshot.brands))
    merged = survivor_map.filter("brand_id <> survivor_id").select(
        "brand_id", "survivor_id"
    )
    if not merged.isEmpty():
        codes = survivor_map.filter("brand_id = survivor_id").selectExpr(
            "brand_id AS _id", "survivor_code"
        )
        brands = snapshot.brands.join(codes, "_id").withColumn(
            "brand_code", F.col("survivor_code")
        )
        items = snapshot.items.join(merged, "brand_id", "left")
        items = items.withColumn("brand_id", F.coalesce("survivor_id", "brand_id"))
        warehouse.commit(
            Replace(BRANDS.name, brands),
            Replace(ITEMS.name, items),
            Append(MERGED_BRANDS_TABLE, merged),
        )
    for column, tables in (("items_before", snapshot), ("items_after", warehouse)):
        counts = tables.items.groupBy("brand_id").agg(F.count("*").alias(column))
        survivor_map = survivor_map.join(counts, "brand_id", "left").withColumn(
            column, coalesce_zero(column)
        )
    return survivor_map


def resolve_barcode_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick each barcode's correction by majority vote and follow the chain to its final barcode.

    If the chain runs into a cycle, ``loops`` is true and the final barcode is null.
    """
    return _resolve_final_barcodes(Tables(spark, data_dir))


def apply_barcode_corrections(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reassign all lines of a corrected item to the stored item that has its final barcode.

    The flagged barcode is cleared on moved lines so that it isn't counted as a correction to the
    new item. Only the affected scan month partitions are rewritten. Returns the moves, as logged
    to ``moved_lines``.
    """
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    items_by_barcode = warehouse.items.groupBy(F.col("barcode").alias("final_barcode"))
    item_map = materialize(
        _resolve_final_barcodes(warehouse)
        .join(items_by_barcode.agg(F.min("_id").alias("new_item_id")), "final_barcode")
        .join(select_with_key_alias(warehouse.items, "item_id", "barcode"), "barcode")
        .selectExpr("item_id", "new_item_id", "final_barcode AS new_barcode", "hops")
    )
    affected_lines = warehouse.read_filed(LINES.name).join(item_map, "item_id")
    move_log = affected_lines.selectExpr(
        *(
            "_id AS line_id",
            "item_id AS old_item_id",
            "new_item_id",
            "new_barcode",
            "hops",
        ),
        "user_flagged_barcode AS old_flagged_barcode",
    )
    if not (months := collect_scan_months(affected_lines)):
        return move_log.limit(0)
    updates = {
        "item_id": F.coalesce("new_item_id", "item_id"),
        "user_flagged_barcode": F.when(
            F.isnull("new_item_id"), F.col("user_flagged_barcode")
        ),
    }
    lines = warehouse.read_filed(LINES.name, months).join(item_map, "item_id", "left")
    rewrite = Rewrite.of_months(
        warehouse, LINES.name, months, lines.withColumns(updates)
    )
    return warehouse.commit(Append(MOVED_LINES_TABLE, move_log), rewrite)[0]


def _read_brand_documents(source: Tables) -> DataFrame:
    documents = exports.documents(
        source.export(BRANDS), [BRANDS[name] for name in _MATCH_KEYS]
    )
    return documents.filter(exports.has_id()).selectExpr(
        "line_no", "_id AS brand_id", *_MATCH_KEYS
    )


def _with_component(records: DataFrame) -> DataFrame:
    # Link each brand to the smallest brand id sharing a key value: one edge each, not all pairs.
    key_values = records.unpivot("brand_id", _MATCH_KEYS, "tie", "value").filter(
        is_non_empty("value")
    )
    min_brand_ids = key_values.groupBy("tie", "value").agg(
        F.min("brand_id").alias("first_user")
    )
    edges = lookup(key_values, min_brand_ids, ["tie", "value"]).select(
        "brand_id", "first_user"
    )
    joined = lookup(
        records, connected_components(edges).toDF("brand_id", "component"), "brand_id"
    )
    return joined.withColumn("component", F.coalesce("component", "brand_id"))


def _select_surviving_brands(source: Tables, brands: DataFrame) -> DataFrame:
    """Map each stored ``brand_id`` to its ``survivor_id`` and post-merge ``survivor_code``."""
    stored = select_with_key_alias(brands, "brand_id", *_MATCH_KEYS)
    records = materialize(
        stored.unionByName(_read_brand_documents(source), allowMissingColumns=True)
    )
    members = _with_component(records).filter(F.isnull("line_no"))
    code = F.nullif("brand_code", F.lit(""))
    survivor_code = F.min_by(code, "brand_id")
    raw_survivor_code = F.min_by("brand_code", "brand_id")
    survivors = members.groupBy("component").agg(
        F.min("brand_id").alias("survivor_id"),
        F.coalesce(survivor_code, F.min(code), raw_survivor_code).alias(
            "survivor_code"
        ),
    )
    return lookup(members.select("brand_id", "component"), survivors, "component").drop(
        "component"
    )


def _resolve_final_barcodes(tables: Tables) -> DataFrame:
    votes = (
        tables.lines.filter(is_non_empty("user_flagged_barcode"))
        .groupBy("item_id", "user_flagged_barcode")
        .count()
        .join(select_with_key_alias(tables.items, "item_id", "barcode"), "item_id")
        .filter(has_barcode_correction())
    )
    corrections = majority_per_key(votes, "barcode", "user_flagged_barcode", "count")
    return resolve_chains(corrections).selectExpr(
        "node AS barcode",
        "successor AS corrected_to",
        "end AS final_barcode",
        "int(hops) AS hops",
        "end IS NULL AS loops",
    )
