"""Reprocess quarantined lines using submitted corrections."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.measures import AMOUNT_TYPE, sum_money, coalesce_zero
from tillroll.model import (
    BRANDS,
    DOCUMENT_TABLES,
    ENTRY_BRAND_CODE_FIELD,
    ITEMS,
    LINES,
    CORRECTION_TABLES,
    MENDED,
    QUARANTINE,
    RECEIPTS,
    SKIPPED,
    USERS,
    Table,
)
from tillroll.operators.dedup import last_per_key
from tillroll.operators.frames import union_all
from tillroll.plans.loading import rejects, rules
from tillroll.plans.loading.run import load_exports
from tillroll.scratch import Materializer, TemporaryTables
from tillroll.session import run_in_parallel
from tillroll.sources import exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Change, Warehouse

_LINE_KEY = ["export_name", "line_no"]
_CORRECTED_LINES_SCHEMA = f"""export_name string, line_no bigint, mend_id bigint, outcome string,
    record_id string, appended_lines bigint, appended_spend {AMOUNT_TYPE}"""


def reload_mended_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the exports, then load each invalid line's latest correction if it is valid.

    A valid correction resolves its line: ``mended_lines`` records whether it was inserted or
    skipped, and the original text stays in quarantine. Line items are added only for inserted
    receipts. Returns every invalid line with its ``outcome``, which is ``unmended`` or
    ``still_bad`` for unresolved lines.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    load_exports(source, warehouse, retry_held=False)
    with TemporaryTables(spark) as temp_tables:

        def get_valid_corrections(table: Table) -> DataFrame:
            corrected_lines = get_unresolved_lines(warehouse).join(
                _get_latest_corrections(source, table), _LINE_KEY
            )
            documents = exports.documents(corrected_lines, table.fed_fields)
            return temp_tables.keep(documents.filter(exports.is_valid()))

        corrections = run_in_parallel(
            spark, *(partial(get_valid_corrections, table) for table in DOCUMENT_TABLES)
        )
        if not all(df.isEmpty() for df in corrections):
            warehouse.commit(
                *_build_correction_changes(
                    warehouse, dict(zip(DOCUMENT_TABLES, corrections)), temp_tables.keep
                )
            )

    latest_corrections = union_all(
        _get_latest_corrections(source, table) for table in DOCUMENT_TABLES
    )
    unresolved = get_unresolved_lines(warehouse).join(
        latest_corrections, _LINE_KEY, "left"
    )
    return _read_resolved_lines(warehouse).union(
        unresolved.selectExpr(
            *(*_LINE_KEY, "mend_id", "IF(mend_id IS NULL, 'unmended', 'still_bad')"),
            *("NULL", "0L", f"cast(0 AS {AMOUNT_TYPE})"),
        )
    )


def get_unresolved_lines(tables: Tables) -> DataFrame:
    """Return the lines quarantined as invalid documents that no correction has resolved."""
    quarantine = tables.read_or_empty(
        QUARANTINE, StructType.fromDDL(rejects.QUARANTINE_SCHEMA)
    )
    invalid_lines = quarantine.filter(F.col("reason").isin(*exports.PROBLEM_TYPES))
    return invalid_lines.join(_read_resolved_lines(tables), _LINE_KEY, "anti").select(
        *_LINE_KEY, "delivered_on"
    )


def _read_resolved_lines(tables: Tables) -> DataFrame:
    return tables.read_or_empty(MENDED, StructType.fromDDL(_CORRECTED_LINES_SCHEMA))


def _get_latest_corrections(source: Tables, table: Table) -> DataFrame:
    corrections = source.read(CORRECTION_TABLES[table]).dropna(
        subset=["line_no", "raw_line"]
    )
    latest = last_per_key(corrections, ["line_no"], "mend_id")
    return latest.withColumn("export_name", F.lit(table.export))


def _build_correction_changes(
    stored: Tables, corrections: dict[Table, DataFrame], materialize: Materializer
) -> list[Change]:
    """Build the changes that load corrections into all five tables and mark them resolved."""
    deduplicated_brands = rules.first_brands(corrections[BRANDS], keep=materialize)
    entries = materialize(
        exports.entries(
            corrections[RECEIPTS].select("line_no", "delivered_on", "raw_line"),
            item_fields=(*ITEMS.fed_fields, ENTRY_BRAND_CODE_FIELD),
            line_fields=LINES.fed_fields,
        ).drop("raw_line")
    )
    new_rows = {
        USERS: materialize(
            rules.select_new_rows(
                rules.validate_by_id(corrections[USERS]), stored.users
            )
        ),
        BRANDS: materialize(
            rules.select_new_rows(
                rules.validate_brands(deduplicated_brands, stored.brands), stored.brands
            )
        ),
    }

    def with_new_rows(table: Table) -> DataFrame:
        return stored.read(table.name).union(new_rows[table].select(table.columns))

    new_rows[ITEMS] = materialize(
        rules.select_new_items(
            rules.deduplicate_entries(entries), stored.items, with_new_rows(BRANDS)
        )
    )
    validated_receipts = rules.validate_receipts(
        corrections[RECEIPTS], with_new_rows(USERS)
    )
    new_rows[RECEIPTS] = receipts = materialize(
        rules.select_new_receipts(validated_receipts, stored.receipts)
    )
    entries = entries.join(receipts, "line_no", "semi")
    new_rows[LINES] = materialize(
        rules.select_new_lines(
            entries, receipts, with_new_rows(ITEMS), uuid.uuid4().hex
        )
    )

    changes: list[Change] = [
        Append(table.name, rows) for table, rows in new_rows.items()
    ]
    changes.append(Append(MENDED, _build_resolution_records(corrections, new_rows)))
    if stored.has_committed(SKIPPED):
        # Otherwise a retry would also load the invalid original's line items, now that the
        # receipt exists.
        resolved_keys = receipts.selectExpr(
            "_id AS missing_id", f"'{LINES.name}' AS target_table"
        )
        changes.append(rejects.release_skipped_documents(stored, resolved_keys))
    return changes


def _build_resolution_records(
    corrections: dict[Table, DataFrame], new_rows: dict[Table, DataFrame]
) -> DataFrame:
    def export_name_col(table: Table) -> Column:
        return F.lit(table.export).alias("export_name")

    inserted = union_all(
        new_rows[table].select(
            export_name_col(table), "line_no", F.lit("inserted").alias("outcome")
        )
        for table in DOCUMENT_TABLES
    )
    line_totals = new_rows[LINES].groupBy(export_name_col(LINES), "line_no")
    line_totals = line_totals.agg(
        F.count("*").alias("lines"), sum_money("final_price").alias("spend")
    )
    return (
        union_all(
            df.select(*_LINE_KEY, "mend_id", "_id") for df in corrections.values()
        )
        .join(inserted, _LINE_KEY, "left")
        .join(line_totals, _LINE_KEY, "left")
        .select(
            *(*_LINE_KEY, "mend_id"),
            F.coalesce("outcome", F.lit("skipped")).alias("outcome"),
            F.col("_id").alias("record_id"),
            coalesce_zero("lines").alias("appended_lines"),
            coalesce_zero("spend").cast(AMOUNT_TYPE).alias("appended_spend"),
        )
    )
