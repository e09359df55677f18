"""Load state shared by all loaders: which export lines each table has already processed.

Progress is tracked by delivery and ``line_no``, never by file. An export can therefore be copied,
touched or appended to, and loaders can run in any order, without loading a line twice.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.model import LINES, RECEIPTS, SKIPPED, USERS, Table
from tillroll.operators.frames import union_all
from tillroll.sources.tables import Extents, Tables
from tillroll.sources.warehouse import Warehouse

# Maps child tables to their parents. A child document is skipped while its parent row is missing.
PARENT_TABLES = {RECEIPTS: USERS, LINES: RECEIPTS}


class ExportChangedError(Exception):
    """Raised when a delivery has new lines inside a line range that was already loaded."""


@dataclass(frozen=True)
class Backlog:
    """The export lines still to be loaded, relative to the warehouse snapshot ``before``.

    ``new`` maps each table name to its pending line ranges. Tables in ``retried`` also reprocess
    their previously skipped documents.
    """

    before: Tables
    new: dict[str, Extents]
    retried: frozenset[str] = field(default_factory=frozenset)

    @classmethod
    def of(
        cls, source: Tables, warehouse: Tables, exports: Mapping[str, str]
    ) -> Backlog:
        """Compare each table's load state with its export, reading only dates and line numbers."""
        line_stats = union_all(
            source.read(export)
            .groupBy(
                _delivery_key(),
                _is_within_extents(warehouse.loaded(name)).alias("is_loaded"),
            )
            .agg(
                F.min("line_no"),
                F.max("line_no"),
                F.count("*"),
                F.lit(name).alias("name"),
            )
            for name, export in _deduplicate_by_load_state(warehouse, exports).items()
        )
        pending: dict[str, Extents] = {name: {} for name in exports}
        for (
            day,
            is_loaded,
            first_line,
            last_line,
            line_count,
            name,
        ) in line_stats.collect():
            if not is_loaded:
                pending[name][day] = [[first_line, last_line, line_count]]
            elif line_count > _count_lines_per_delivery(warehouse.loaded(name))[day]:
                raise ExportChangedError(
                    f"{exports[name]} of {day}: number new lines after {last_line}"
                )
        representatives = {
            name: _representative_table(warehouse, exports, name) for name in exports
        }
        return cls(
            warehouse.snapshot(),
            {name: pending[representatives[name]] for name in exports},
        )

    def with_retries(self, warehouse: Warehouse) -> Backlog:
        """Retry skipped documents whose parent table is due to load or changed since last checked."""
        backlog = self
        for table, parent in PARENT_TABLES.items():
            if table.name in self.new and warehouse.has_committed(SKIPPED):
                is_parent_checked = warehouse.has_finished(
                    **parent_checked_step(warehouse, table)
                )
                if backlog.is_due(parent.name) or not is_parent_checked:
                    backlog = replace(backlog, retried=backlog.retried | {table.name})
        return backlog

    def of_delivery(self, day: str) -> Backlog:
        pending = {
            name: {day: extents[day]}
            for name, extents in self.new.items()
            if day in extents
        }
        return Backlog(self.before, pending)

    @property
    def deliveries(self) -> list[str]:
        return sorted({day for extents in self.new.values() for day in extents})

    def is_due(self, table_name: str) -> bool:
        return bool(self.new.get(table_name)) or table_name in self.retried

    def lines_for(self, table_names: Collection[str], lines: DataFrame) -> DataFrame:
        """Filter raw or parsed export ``lines`` to those pending for any of the given tables."""
        is_new = reduce(or_, map(self._is_new, table_names), F.lit(False))
        if not (retried := self.retried.intersection(table_names)):
            return lines.filter(is_new)
        skipped = self.before.read(SKIPPED).filter(F.col("target_table").isin(*retried))
        retry_lines = lines.filter(~is_new).join(
            skipped, ["delivered_on", "line_no"], "semi"
        )
        return lines.filter(is_new).unionByName(retry_lines)

    def record(self, warehouse: Tables, table_name: str) -> dict[str, Extents]:
        """Return the updated load state to commit as ``loaded`` with the table's new rows."""
        loaded = warehouse.loaded(table_name)
        updated = {
            day: loaded.get(day, []) + ranges
            for day, ranges in self.new.get(table_name, {}).items()
        }
        return {table_name: loaded | updated}

    def _is_new(self, table_name: str) -> Column:
        pending = self.new.get(table_name, {})
        loaded = self.before.loaded(table_name)
        is_pending_delivery = F.col("delivered_on").isin(
            [F.lit(day).cast("date") for day in pending]
        )
        return is_pending_delivery & ~_is_within_extents(
            {day: loaded[day] for day in pending if day in loaded}
        )


def parent_checked_step(warehouse: Tables, table: Table) -> dict:
    """Return the step marking skipped documents as checked against the parent's current version."""
    if table not in PARENT_TABLES:
        return {}
    return {
        "step": f"held/{table.name}",
        "batch": warehouse.listing(PARENT_TABLES[table].name).version,
    }


def _representative_table(
    warehouse: Tables, exports: Mapping[str, str], table_name: str
) -> str:
    """Return the first table with the same export and load state as ``table_name``."""
    state = exports[table_name], warehouse.loaded(table_name)
    return next(
        other for other in exports if (exports[other], warehouse.loaded(other)) == state
    )


def _deduplicate_by_load_state(
    warehouse: Tables, exports: Mapping[str, str]
) -> dict[str, str]:
    return {
        _representative_table(warehouse, exports, name): export
        for name, export in exports.items()
    }


def _count_lines_per_delivery(extents: Extents) -> Counter:
    return Counter(
        {day: sum(count for _, _, count in ranges) for day, ranges in extents.items()}
    )


def _delivery_key() -> Column:
    return F.col("delivered_on").cast("string")


def _is_within_extents(extents: Extents) -> Column:
    if not extents:
        return F.lit(False)
    ranges = F.from_json(
        F.lit(json.dumps(extents)), "map<string, array<array<bigint>>>"
    )
    is_within = F.exists(
        ranges[_delivery_key()], lambda r: F.col("line_no").between(r[0], r[1])
    )
    return F.coalesce(is_within, F.lit(False))
