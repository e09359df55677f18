"""Staging of parsed exports. Parsing dominates the cost of a load, so each line is parsed once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty
from tillroll.model import (
    BRANDS,
    ENTRY_BRAND_CODE_FIELD,
    ITEMS,
    LINES,
    RECEIPTS,
    TABLES,
    Field,
    Table,
)
from tillroll.plans.loading import rules
from tillroll.plans.loading.ledger import Backlog
from tillroll.scratch import TemporaryTables
from tillroll.sources import exports
from tillroll.sources.tables import Tables


class StagedExports:
    """Stages each export as a typed temporary table, materialized on first access.

    Only the lines in ``backlog`` are parsed, and only the fields its tables need are converted.
    With ``per_delivery``, the tables are partitioned so each delivery can be read independently.
    """

    def __init__(
        self,
        source: Tables,
        backlog: Backlog,
        scratch: TemporaryTables,
        per_delivery: bool = False,
    ):
        self._source = source
        self._backlog = backlog
        self._scratch = scratch
        self._per_delivery = per_delivery
        self._staged: dict[Table, DataFrame] = {}

    def documents(self, table: Table) -> DataFrame:
        """Return one row per line of the users, brands or receipts export."""
        rows = self._stage(table)
        if "position" in rows.columns:
            rows = rows.filter(_is_first_row_of_line())
        return rows.select(
            *exports.LINE_COLUMNS, *(field.name for field in self._fields(table))
        )

    def entries(self) -> DataFrame:
        return self._stage(RECEIPTS).filter(is_non_empty("barcode"))

    @cached_property
    def first_brands(self) -> DataFrame:
        """Deduplicated brands, computed once for all deliveries as this takes multiple passes."""
        materializer = self._scratch.keep
        deduplicated = rules.first_brands(
            self.documents(BRANDS), self._per_delivery, materializer
        )
        return materializer(deduplicated) if self._per_delivery else deduplicated

    def _stage(self, table: Table) -> DataFrame:
        if table not in self._staged:
            target_names = [
                name for name, target in TABLES.items() if target.export == table.export
            ]
            export = self._backlog.lines_for(target_names, self._source.export(table))
            partition_by = "delivered_on" if self._per_delivery else None
            self._staged[table] = self._scratch.keep(
                self._parse(export, table), partition_by
            )
        return self._staged[table]

    def _parse(self, export: DataFrame, table: Table) -> DataFrame:
        fields = self._fields(table)
        if table == BRANDS:
            # Keep all raw text: even a valid brand may be quarantined for a barcode conflict.
            return exports.documents(export, fields)
        if table == RECEIPTS and (self._fields(ITEMS) or self._fields(LINES)):
            item_fields = (*self._fields(ITEMS), ENTRY_BRAND_CODE_FIELD)
            rows = exports.elements(export, fields, item_fields, self._fields(LINES))
            first_row_raw_line = F.when(_is_first_row_of_line(), F.col("raw_line"))
            return drop_valid_raw_lines(rows.withColumn("raw_line", first_row_raw_line))
        return drop_valid_raw_lines(exports.documents(export, fields))

    def _fields(self, table: Table) -> tuple[Field, ...]:
        return table.fed_fields if self._backlog.is_due(table.name) else ()


def drop_valid_raw_lines(documents: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for valid documents, as it is only needed for quarantine."""
    return documents.withColumn(
        "raw_line", F.when(~exports.is_valid(), F.col("raw_line"))
    )


def _is_first_row_of_line() -> Column:
    return F.isnull("position") | (F.col("position") == 0)
