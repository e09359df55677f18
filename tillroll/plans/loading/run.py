"""Incremental load of the exports into a warehouse, table by table.

Each table's new rows, rejected rows and record of processed export lines are committed atomically.
Loads are therefore idempotent: a rerun processes only the remaining work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import BRANDS, ITEMS, LINES, RECEIPTS, TABLES, USERS, Table
from tillroll.plans.loading import ledger, rejects, rules
from tillroll.plans.loading.ledger import Backlog
from tillroll.plans.loading.staging import StagedExports
from tillroll.scratch import TemporaryTables, materialize
from tillroll.session import run_in_parallel
from tillroll.sources import exports
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Change, Warehouse

ALL_TABLES = tuple(TABLES.values())
RECEIPT_TABLES = (ITEMS, RECEIPTS, LINES)


def get_backlog(
    source: Tables, warehouse: Tables, tables: Collection[Table]
) -> Backlog:
    return Backlog.of(source, warehouse, {table.name: table.export for table in tables})


def load_exports(
    source: Tables,
    warehouse: Warehouse,
    tables: Collection[Table] = ALL_TABLES,
    *,
    retry_held: bool = True,
    trace_lines: bool = False,
) -> dict[Table, DataFrame]:
    """Load unprocessed export lines into ``tables`` and return the rows inserted by this call.

    Deduplication is scoped to those export lines. With ``retry_held``, previously skipped receipts
    and receipt lines are also loaded if their parent user or receipt has since arrived.
    """
    backlog = get_backlog(source, warehouse, tables)
    backlog = backlog.with_retries(warehouse) if retry_held else backlog
    with TemporaryTables(source.spark) as scratch:
        staged = StagedExports(source, backlog, scratch)
        return IncrementalLoad(
            staged, warehouse, backlog, scratch, trace_lines=trace_lines
        ).run()


@dataclass(frozen=True)
class IncrementalLoad:
    """Loads a backlog of export lines into the warehouse.

    With ``admit_orphans``, a placeholder row is inserted for each unknown user. With
    ``trace_lines``, inserted receipt lines are returned with their source export line and position.
    """

    staged: StagedExports
    warehouse: Warehouse
    backlog: Backlog
    scratch: TemporaryTables
    admit_orphans: bool = False
    trace_lines: bool = False
    inserted: dict[Table, DataFrame] = field(default_factory=dict)

    def run(self) -> dict[Table, DataFrame]:
        """Load tables in dependency order: users and brands, then items and receipts, then lines."""
        first_stage = self._due({USERS: self._load_users, BRANDS: self._load_brands})
        second_stage = self._due(
            {ITEMS: self._load_items, RECEIPTS: self._load_receipts}
        )
        third_stage = self._due({LINES: self._load_lines})
        if second_stage or third_stage:
            first_stage.append(partial(self.staged.documents, RECEIPTS))
        for loaders in (first_stage, second_stage, third_stage):
            run_in_parallel(self.warehouse.spark, *loaders)
        return self.inserted

    def _load_users(self) -> None:
        documents = self._for(USERS, self.staged.documents(USERS))
        users = rules.select_new_rows(
            rules.validate_by_id(documents), self.warehouse.users
        )
        self._commit(USERS, users, [rejects.select_invalid_lines(documents)])

    def _load_brands(self) -> None:
        documents = self._for(BRANDS, self.staged.documents(BRANDS))
        deduplicated = self._for(BRANDS, self.staged.first_brands)
        existing = self.warehouse.brands
        validated = self.scratch.keep(rules.validate_brands(deduplicated, existing))
        conflicts = validated.filter(F.col("refusal") == "barcode_taken")
        invalid_dfs = [
            rejects.select_invalid_lines(documents),
            rejects.select_invalid_lines(conflicts, "refusal"),
        ]
        self._commit(BRANDS, rules.select_new_rows(validated, existing), invalid_dfs)

    def _load_items(self) -> None:
        deduplicated = self.scratch.keep(
            rules.deduplicate_entries(self._for(ITEMS, self.staged.entries()))
        )
        items = rules.select_new_items(
            deduplicated, self.warehouse.items, self.warehouse.brands
        )
        invalid_dfs = [rejects.select_invalid_entries(deduplicated, "item_faults")]
        if not self.backlog.is_due(RECEIPTS.name):
            export_lines = self._for(ITEMS, self.staged.documents(RECEIPTS))
            invalid_dfs.append(
                rejects.select_invalid_lines(
                    export_lines.filter(~exports.is_document())
                )
            )
        self._commit(ITEMS, items, invalid_dfs)

    def _load_receipts(self) -> None:
        documents = self._for(RECEIPTS, self.staged.documents(RECEIPTS))
        users = self.warehouse.users
        if self.admit_orphans:
            validated = self.scratch.keep(rules.validate_by_id(documents))
        else:
            validated = self.scratch.keep(rules.validate_receipts(documents, users))
        receipts = rules.select_new_receipts(validated, self.warehouse.receipts)
        orphans = validated.filter(F.col("refusal") == "orphan")
        extra_changes = [
            self._hold(RECEIPTS, documents, orphans, "unknown_user", "user_id")
        ]
        if self.admit_orphans:
            extra_changes.append(
                Append(USERS.name, rules.build_placeholder_users(receipts, users))
            )
        self._commit(
            RECEIPTS,
            receipts,
            [rejects.select_invalid_lines(documents)],
            *extra_changes,
        )

    def _load_lines(self) -> None:
        receipts = self.warehouse.receipts
        has_id = exports.has_id()
        documents = self._for(LINES, self.staged.documents(RECEIPTS)).filter(has_id)
        entries = self._for(LINES, self.staged.entries()).filter(has_id)
        lines = rules.select_new_lines(
            entries, receipts, self.warehouse.items, uuid.uuid4().hex
        )
        lines = materialize(lines) if self.trace_lines else lines
        unmatched = documents.join(receipts, "_id", "anti")
        skipped = self._hold(LINES, documents, unmatched, "unknown_receipt", "_id")
        self._commit(
            LINES,
            lines,
            [rejects.select_invalid_entries(entries, "line_faults")],
            skipped,
        )
        if self.trace_lines:
            self.inserted[LINES] = lines

    def _due(self, loaders: dict[Table, Callable]) -> list[Callable]:
        return [
            loader
            for table, loader in loaders.items()
            if self.backlog.is_due(table.name)
        ]

    def _for(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.backlog.lines_for([table.name], rows)

    def _hold(
        self,
        table: Table,
        documents: DataFrame,
        unmatched: DataFrame,
        reason: str,
        foreign_key: str,
    ) -> Change:
        skipped = rejects.append_skipped_documents(
            table, unmatched, reason, foreign_key
        )
        if table.name not in self.backlog.retried:
            return skipped
        processed = documents.select(
            "delivered_on", "line_no", F.lit(table.name).alias("target_table")
        )
        return rejects.release_skipped_documents(self.warehouse, processed, skipped)

    def _commit(
        self,
        table: Table,
        rows: DataFrame,
        invalid_dfs: list[DataFrame],
        *extra_changes: Change,
    ) -> None:
        self.inserted[table] = self.warehouse.commit(
            Append(table.name, rows),
            rejects.append_to_quarantine(self.warehouse, table, *invalid_dfs),
            *extra_changes,
            loaded=self.backlog.record(self.warehouse, table.name),
            **ledger.parent_checked_step(self.warehouse, table),
        )[0]
