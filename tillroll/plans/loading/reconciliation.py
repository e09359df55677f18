"""Reconciliation of export line counts by load outcome."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import BRANDS, DOCUMENT_TABLES, RECEIPTS, Table
from tillroll.operators.dedup import first_per_key
from tillroll.operators.frames import explode_rows, union_all
from tillroll.operators.joins import flag_present
from tillroll.plans.loading import rules
from tillroll.scratch import materialize
from tillroll.session import run_in_parallel
from tillroll.sources import exports
from tillroll.sources.tables import Tables


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's export lines by load outcome, as a dry run.

    The outcome is the first match among: malformed, no_key, repeat, invalid, orphan, stored,
    barcode_taken, collision and inserted.
    """
    tables = Tables(spark, data_dir)
    return union_all(
        run_in_parallel(
            spark, *(partial(_count_outcomes, tables, t) for t in DOCUMENT_TABLES)
        )
    )


def _count_outcomes(tables: Tables, table: Table) -> DataFrame:
    """Count every keyed line as ``repeat``, then reclassify lines that pass each rule.

    Summing +1/-1 deltas avoids joining the validation results back to each record's duplicates.
    """
    documents = exports.documents(tables.export(table), table.fed_fields)
    required_columns = {*exports.LINE_COLUMNS, "barcode", "user_id"} - {"raw_line"}
    documents = materialize(
        documents.select([c for c in documents.columns if c in required_columns])
    )
    has_keys = rules.has_brand_keys() if table == BRANDS else exports.has_id()
    parse_outcome = F.when(~exports.is_document(), "malformed").when(
        ~has_keys, "no_key"
    )
    validated = _validate_documents(documents, tables, table).select(
        "_id", "line_no", "delivered_on", "refusal"
    )
    outcome = F.coalesce(
        "refusal", F.when(F.col("stored"), "stored").otherwise("collision")
    )
    deduplicated = flag_present(
        validated, "_id", tables.read(table.name).select("_id"), "stored"
    )
    deduplicated = materialize(deduplicated.withColumn("outcome", outcome))
    inserted = first_per_key(
        deduplicated.filter(F.col("outcome") == "collision"), ["_id"], "line_no"
    )
    deltas = [
        _outcome_deltas(documents, to=parse_outcome.otherwise("repeat")),
        _outcome_deltas(deduplicated, to=F.col("outcome"), away_from="repeat"),
        _outcome_deltas(inserted, to=F.lit("inserted"), away_from="collision"),
    ]
    return (
        union_all(deltas)
        .groupBy(F.lit(table.export).alias("export_name"), "delivered_on", "outcome")
        .agg(F.sum("lines").alias("line_count"))
        .filter(F.col("line_count") > 0)
    )


def _validate_documents(
    documents: DataFrame, tables: Tables, table: Table
) -> DataFrame:
    if table == BRANDS:
        return rules.validate_brands(rules.first_brands(documents), tables.brands)
    if table == RECEIPTS:
        return rules.validate_receipts(documents, tables.users)
    return rules.validate_by_id(documents)


def _outcome_deltas(
    lines: DataFrame, to: Column, away_from: str | None = None
) -> DataFrame:
    deltas = [{"outcome": to, "lines": 1}]
    if away_from:
        deltas.append({"outcome": away_from, "lines": -1})
    return lines.select("delivered_on", explode_rows(deltas))
