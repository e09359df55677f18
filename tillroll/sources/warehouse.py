"""Atomic commits across multiple Parquet tables.

Every write goes to a new folder. A commit then publishes one small manifest that lists each
table's folders and the completed steps. Readers use the latest manifest, so uncommitted files from
a failed job are never visible, and a restarted job can skip completed work. Files are never
overwritten, and a run deletes only files it wrote. Concurrency control is optimistic: if two
writers start from the same version, the second to commit fails.
"""

from __future__ import annotations

import posixpath
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.files import Location
from tillroll.model import FACT_KEYS, INPUT_SCHEMAS, LOAD_RECORDS, TABLES
from tillroll.scratch import new_scratch_path
from tillroll.session import run_in_parallel
from tillroll.sources.tables import Extents, TableListing, Manifest, Months, Tables

# Lookups read whole row groups, so use a smaller size than Parquet's default.
_FACT_ROW_GROUP_BYTES = 16 * 1024 * 1024
# Hex IDs make up most of the stored bytes, and Spark's default codec can't compress them.
_COMPRESSION = "zstd"


@dataclass(frozen=True, eq=False)
class Change(ABC):
    """A pending write to one table, limited to the declared columns if it has a declared schema.

    Fact rows with a ``scan_month`` column are partitioned by it. They are rebalanced into a few
    files per month unless ``distributed`` marks them as already repartitioned for writing.
    """

    table: str
    rows: DataFrame
    partition_by: str | None = None
    distributed: bool = False

    @property
    def is_filed(self) -> bool:
        return self.table in FACT_KEYS and "scan_month" in self.rows.columns

    @abstractmethod
    def surviving(self, old_folders: list[str], new_folders: list[str]) -> list[str]:
        """Return the ``old_folders`` to retain when ``new_folders`` are committed."""


class Append(Change):
    def surviving(self, old_folders: list[str], new_folders: list[str]) -> list[str]:
        return old_folders


class Replace(Change):
    def surviving(self, old_folders: list[str], new_folders: list[str]) -> list[str]:
        return []


class ReplacePartitions(Change):
    """Overwrite only the partitions present in the rows (dynamic partition overwrite)."""

    def surviving(self, old_folders: list[str], new_folders: list[str]) -> list[str]:
        replaced = {posixpath.basename(folder) for folder in new_folders}
        return [
            folder
            for folder in old_folders
            if posixpath.basename(folder) not in replaced
        ]


@dataclass(frozen=True, eq=False)
class Rewrite(Change):
    """Replace only the given ``folders`` of the table."""

    folders: Collection[str] = ()

    @classmethod
    def of_months(
        cls,
        tables: Tables,
        name: str,
        months: Months,
        df: DataFrame,
        distributed: bool = False,
    ) -> Rewrite:
        """Build a change that replaces ``read_filed(name, months)`` with the derived ``df``."""
        df = df if any(months) else df.drop("scan_month")
        return cls(
            name, df, distributed=distributed, folders=tables.folders(name, months)
        )

    def surviving(self, old_folders: list[str], new_folders: list[str]) -> list[str]:
        replaced = set(self.folders)
        return [folder for folder in old_folders if folder not in replaced]


class Warehouse(Tables):
    """Writable tables, stored by default in a new folder under the shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: object | None = None):
        super().__init__(spark, folder or new_scratch_path(spark, "warehouse"))
        self._publishing = threading.Lock()
        self._open_version: int | None = None
        self._own_folders: set[str] = set()

    @classmethod
    def working_copy(cls, source: Tables, folder: object | None = None) -> Warehouse:
        """Open the warehouse in ``folder``, or initialize it as a shallow clone of ``source``.

        The clone references the source's files without copying data and inherits its load history.
        """
        warehouse = cls(source.spark, folder)
        manifest, table_names = warehouse.manifest, list(TABLES)
        if manifest.tables.keys().isdisjoint(TABLES):
            table_names += filter(source.has_committed, LOAD_RECORDS)
            manifest = replace(
                manifest, loaded={name: source.loaded(name) for name in TABLES}
            )
        inherited = {
            name: replace(source.listing(name), folders=source.paths(name), version=0)
            for name in table_names
        }
        warehouse.manifest = replace(manifest, tables={**inherited, **manifest.tables})
        return warehouse

    def has_finished(self, step: str, batch: int = 0) -> bool:
        return self.manifest.steps.get(step, -1) >= batch

    def commit(
        self,
        *changes: Change,
        step: str | None = None,
        batch: int = 0,
        loaded: dict[str, Extents] | None = None,
    ) -> list[DataFrame]:
        """Write the changes in parallel, commit atomically, and return the rows written by each.

        The same manifest marks ``step`` as completed through ``batch`` and records which export
        lines have been ingested into the tables named in ``loaded``.
        """
        written = run_in_parallel(
            self.spark, *(partial(self.write, change) for change in changes)
        )
        with self._publishing:
            manifest = replace(
                self.manifest,
                version=self._open_version or self.manifest.version + 1,
                steps={**self.manifest.steps, **({step: batch} if step else {})},
                loaded={**self.manifest.loaded, **(loaded or {})},
            )
            for change, folders in zip(changes, written):
                manifest = self._with_change(manifest, change, folders)
            if not self._open_version:
                manifest.publish(self.folder)
            self.manifest = manifest
        return [
            self.read_folders(c.table, folders) for c, folders in zip(changes, written)
        ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Publish the block's commits atomically on exit, or roll them back on failure."""
        snapshot, self._open_version = self.manifest, self.manifest.version + 1
        try:
            yield
            if self.manifest.version > snapshot.version:
                self.manifest.publish(self.folder)
        except BaseException:
            self.manifest = snapshot
            raise
        finally:
            self._open_version = None

    def write(self, change: Change) -> list[str]:
        """Stage a change's rows in new folders, which are invisible to readers until committed."""
        folder = f"{change.table}/{uuid.uuid4().hex}"
        _build_writer(change).parquet(
            f"{self.folder}/{folder}", compression=_COMPRESSION
        )
        folders = [folder]
        if change.partition_by or change.is_filed:
            folders = [
                f"{folder}/{partition}" for partition in (self.folder / folder).names()
            ]
        self._own_folders.update(folders)
        return folders

    def catch_up(self) -> bool:
        """Refresh the manifest with other writers' commits and return whether it was stale."""
        latest = Manifest.load(self.folder)
        if was_stale := latest.version > self.manifest.version:
            inherited = {
                name: t for name, t in self.manifest.tables.items() if name in TABLES
            }
            self.manifest = replace(latest, tables={**inherited, **latest.tables})
        return was_stale

    def remove_superseded(self) -> None:
        """Delete folders written by this instance that no table references any more."""
        referenced = {
            folder
            for table in self.manifest.tables.values()
            for folder in table.folders
        }
        for folder in self._own_folders - referenced:
            path = self.folder / folder
            path.file_system.delete(path.hadoop_path, True)
        self._own_folders &= referenced

    def start_over(self) -> None:
        """Reset all progress and drop all tables except imported inputs, as of the next commit."""
        inputs = {
            name: t for name, t in self.manifest.tables.items() if name in INPUT_SCHEMAS
        }
        generation = self.manifest.generation + 1
        self.manifest = Manifest(self.manifest.version, inputs, generation=generation)

    def progress_folder(self, name: str) -> Location:
        """Return a stream's progress folder, which is valid until the warehouse is reset."""
        return self.folder / f"progress/{self.manifest.generation}/{name}"

    def _with_change(
        self, manifest: Manifest, change: Change, new_folders: list[str]
    ) -> Manifest:
        if change.table in manifest.tables:
            old_folders = manifest.tables[change.table].folders
        else:
            old_folders = [
                f
                for f in self.listing(change.table).folders
                if (self.folder / f).exists()
            ]
        listing = TableListing(
            folders=change.surviving(old_folders, new_folders) + new_folders,
            version=manifest.version,
            schema=None if change.table in TABLES else change.rows.schema.jsonValue(),
            partitioned=change.partition_by is not None,
        )
        return replace(manifest, tables={**manifest.tables, change.table: listing})


def _build_writer(change: Change) -> DataFrameWriter:
    """Build a writer. Partitioned facts get a per-file receipt sort and Bloom filters on keys."""
    if change.table not in TABLES:
        writer = change.rows.write
        return (
            writer.partitionBy(change.partition_by) if change.partition_by else writer
        )
    _require_declared_columns(change)
    columns = TABLES[change.table].columns
    if not change.is_filed:
        return change.rows.select(columns).write
    lookup_keys = FACT_KEYS[change.table]
    df = change.rows.select(*columns, "scan_month")
    df = df if change.distributed else df.hint("rebalance", "scan_month")
    options = {
        "parquet.block.size": _FACT_ROW_GROUP_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{f"parquet.bloom.filter.enabled#{key}": True for key in lookup_keys},
    }
    writer = df.sortWithinPartitions("scan_month", lookup_keys[0]).write
    return writer.options(**options).partitionBy("scan_month")


def _require_declared_columns(change: Change) -> None:
    actual_types = {column.name: column.dataType for column in change.rows.schema}
    mismatched = [
        c.name
        for c in TABLES[change.table].schema
        if actual_types.get(c.name) != c.dataType
    ]
    if mismatched:
        raise TypeError(
            f"rows for {change.table} lack or mistype {', '.join(mismatched)}"
        )
