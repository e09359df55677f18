"""The two tables that track records rejected by a load.

``quarantine`` stores invalid input with its raw text, so it can be corrected and resubmitted.
``skipped_documents`` tracks valid input that is deferred until its missing parent row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import QUARANTINE, SKIPPED, Table
from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Replace

QUARANTINE_SCHEMA = """export_name string, target_table string, line_no bigint, delivered_on date,
    position int, reason string, faults string, raw_text string"""

_QUARANTINE_KEY = ["export_name", "delivered_on", "line_no", "position"]


def select_invalid_lines(
    documents: DataFrame, reason_column: str = "problem"
) -> DataFrame:
    """Return quarantine rows for the export lines where ``reason_column`` is not null."""
    return documents.filter(F.isnotnull(reason_column)).selectExpr(
        "line_no",
        "delivered_on",
        "cast(NULL AS int) AS position",
        f"{reason_column} AS reason",
        "faults",
        "raw_line AS raw_text",
    )


def select_invalid_entries(entries: DataFrame, errors_column: str) -> DataFrame:
    """Return quarantine rows for the entries where ``errors_column`` is not null."""
    return entries.filter(F.isnotnull(errors_column)).selectExpr(
        "line_no",
        "delivered_on",
        "position",
        "'invalid_entry' AS reason",
        f"{errors_column} AS faults",
        "raw_entry AS raw_text",
    )


def append_to_quarantine(
    tables: Tables, target: Table, *invalid_dfs: DataFrame
) -> Append:
    """Build an append of ``target``'s invalid lines and entries that aren't already quarantined."""
    rows = _with_lineage(target, union_all(invalid_dfs))
    if tables.has_committed(QUARANTINE):
        rows = lookup(
            rows,
            tables.read(QUARANTINE).select(_QUARANTINE_KEY),
            _QUARANTINE_KEY,
            "anti",
        )
    return _rebalanced_append(QUARANTINE, rows)


def append_skipped_documents(
    target: Table, documents: DataFrame, reason: str, foreign_key: str
) -> Append:
    """Build an append of ``target``'s documents skipped due to an unmatched ``foreign_key``."""
    skipped = documents.select(
        "line_no",
        "delivered_on",
        F.lit(reason).alias("reason"),
        F.col(foreign_key).alias("missing_id"),
    )
    return _rebalanced_append(SKIPPED, _with_lineage(target, skipped))


def release_skipped_documents(
    tables: Tables, processed: DataFrame, *newly_skipped: Append
) -> Replace:
    """Drop skipped documents matching ``processed`` on all its columns; add ``newly_skipped``."""
    skipped = tables.read(SKIPPED)
    remaining = skipped.join(processed, processed.columns, "anti").select(
        skipped.columns
    )
    return Replace(
        SKIPPED,
        union_all([remaining, *(change.rows for change in newly_skipped)]).hint(
            "rebalance"
        ),
    )


def _with_lineage(target: Table, rows: DataFrame) -> DataFrame:
    lineage = F.lit(target.export).alias("export_name"), F.lit(target.name).alias(
        "target_table"
    )
    return rows.select(*lineage, "*")


def _rebalanced_append(table_name: str, rows: DataFrame) -> Append:
    # Rejected rows are sparse; rebalance to avoid writing one small file per input split.
    return Append(table_name, rows.hint("rebalance"))
