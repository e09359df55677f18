"""Read tables from a directory that holds either plain Parquet tables or a warehouse.

A warehouse partitions its fact tables by scan month. Rows in a month's partition always belong to
that month. Rows in the ``None`` partition may belong to any month: undated receipts, lines that
arrived before their receipt, and imported tables. All other tables use only the ``None`` partition.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.files import Location
from tillroll.model import (
    BRANDS,
    DOCUMENT_TABLES,
    INPUT_SCHEMAS,
    ITEMS,
    LINES,
    RECEIPTS,
    TABLES,
    USERS,
    Table,
)
from tillroll.operators.frames import empty, repartition_small_scan, union_all
from tillroll.session import apply_plan_settings

Months = Collection[date | None]

# Export line ranges keyed by ISO delivery date, each as [first line_no, last line_no, line count].
Extents = dict[str, list[list[int]]]

_MONTH_PARTITION_PATTERN = r"/scan_month=(\d{4}-\d\d-01)"


@dataclass(frozen=True)
class TableListing:
    """The Parquet directories that make up one table."""

    folders: list[str]  # relative to the warehouse, or fully qualified if external
    version: int = 0  # the commit that last wrote the table
    schema: dict | None = None  # for tables that the model doesn't declare
    partitioned: bool = False  # whether each directory is one column=value partition


@dataclass(frozen=True)
class Manifest:
    """The state of a warehouse after one commit."""

    version: int = 0
    tables: dict[str, TableListing] = field(default_factory=dict)
    steps: dict[str, int] = field(
        default_factory=dict
    )  # completed steps and their last batch
    generation: int = 0  # number of times the warehouse has been reset
    loaded: dict[str, Extents] = field(
        default_factory=dict
    )  # export line ranges loaded per table

    @staticmethod
    def path(version: int) -> str:
        return f"_commits/{version:012d}.json"

    @classmethod
    def load(cls, folder: Location, version: int | None = None) -> Manifest:
        """Load the manifest at ``version`` (default: latest); empty if there are no commits."""
        if version is None:
            file_names = (folder / "_commits").names()
            version = int(file_names[-1].removesuffix(".json")) if file_names else 0
        if version == 0:
            return cls()
        payload = json.loads((folder / cls.path(version)).read_text())
        tables = {
            name: TableListing(**listing) for name, listing in payload["tables"].items()
        }
        return cls(**{**payload, "tables": tables})

    def publish(self, folder: Location) -> None:
        (folder / self.path(self.version)).publish_text(json.dumps(asdict(self)))


class Tables:
    """Reader for the tables in ``folder``, all as of the same commit.

    A table that isn't in the manifest is read from ``<folder>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: object, version: int | None = None):
        apply_plan_settings(spark)
        self.spark = spark
        self.folder = Location(spark, folder)
        self.manifest = Manifest.load(self.folder, version)

    @property
    def users(self) -> DataFrame:
        return self.read(USERS.name)

    @property
    def brands(self) -> DataFrame:
        return self.read(BRANDS.name)

    @property
    def items(self) -> DataFrame:
        return self.read(ITEMS.name)

    @property
    def receipts(self) -> DataFrame:
        return self.read(RECEIPTS.name)

    @property
    def lines(self) -> DataFrame:
        return self.read(LINES.name)

    def export(self, table: Table) -> DataFrame:
        """Read the raw export lines for ``table``, with enough partitions to parse on all cores."""
        return repartition_small_scan(self.read(table.export), "line_no")

    def all_exports(self) -> DataFrame:
        """Union the raw lines of all three exports, tagged with ``export_name``."""
        return union_all(
            self.export(table).withColumn("export_name", F.lit(table.export))
            for table in DOCUMENT_TABLES
        )

    def snapshot(self) -> Tables:
        """Return a snapshot of the current tables that is unaffected by later commits."""
        snapshot = Tables(self.spark, self.folder, version=0)
        snapshot.manifest = self.manifest
        return snapshot

    def loaded(self, name: str) -> Extents:
        return self.manifest.loaded.get(name, {})

    def has_committed(self, name: str) -> bool:
        return name in self.manifest.tables

    def exists(self, name: str) -> bool:
        return self.has_committed(name) or (self.folder / f"{name}.parquet").exists()

    def listing(self, name: str) -> TableListing:
        return self.manifest.tables.get(name) or TableListing([f"{name}.parquet"])

    def sections(self, name: str) -> dict[date | None, list[str]]:
        """Group a table's directories by scan month partition."""
        partitions = defaultdict(list)
        for folder in self.listing(name).folders:
            month_match = re.search(f"{_MONTH_PARTITION_PATTERN}$", folder)
            partitions[month_match and date.fromisoformat(month_match[1])].append(
                folder
            )
        return dict(partitions)

    def folders(self, name: str, months: Months | None = None) -> list[str]:
        partitions = self.sections(name)
        selected_months = (
            month for month in partitions if months is None or month in months
        )
        return [folder for month in selected_months for folder in partitions[month]]

    def paths(self, name: str) -> list[str]:
        return self._qualified(self.folders(name))

    def file_sizes(self, folders: Iterable[str]) -> list[int]:
        directories = (Location(self.spark, path) for path in self._qualified(folders))
        return [size for directory in directories for size in directory.file_sizes()]

    def read(self, name: str, months: Months | None = None) -> DataFrame:
        """Read a table, optionally limited to the partitions for ``months``."""
        return self.read_folders(name, self.folders(name, months))

    def read_filed(
        self, name: str, months: Months | None = None, file_column: str | None = None
    ) -> DataFrame:
        """Read a table like ``read``, adding each row's ``scan_month`` partition value.

        If ``file_column`` is given, also add each row's source file path under that name.
        """
        folders = self.folders(name, months)
        file_path = F.col("_metadata.file_path") if folders else F.lit("")
        month = F.regexp_extract(file_path, f"{_MONTH_PARTITION_PATTERN}/[^/]*$", 1)
        month = month if any(self.sections(name)) else F.lit(None)
        extra_columns = {"scan_month": month.try_cast("date")}
        if file_column:
            extra_columns[file_column] = file_path
        return self.read_folders(name, folders).withColumns(extra_columns)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it has no commit yet."""
        return (
            self.read(name) if self.has_committed(name) else empty(self.spark, schema)
        )

    def appended_since(self, snapshot: Tables, name: str) -> DataFrame | None:
        """Return the rows appended to a table since ``snapshot``, or None if it was rewritten."""
        previous = set(snapshot.paths(name))
        current = set(self.paths(name))
        return (
            self.read_folders(name, sorted(current - previous))
            if previous <= current
            else None
        )

    def read_folders(self, name: str, folders: Iterable[str]) -> DataFrame:
        schema = self._schema(name)
        paths = self._qualified(folders)
        if not paths:
            return empty(self.spark, schema)
        if not self.listing(name).partitioned:
            return self.spark.read.schema(schema).parquet(*paths)
        return union_all(
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partitions)
            for base_path, partitions in groupby(sorted(paths), posixpath.dirname)
        ).select(schema.fieldNames())

    def superseded_folders(self) -> list[str]:
        """Return the table directories that this commit doesn't reference.

        They are safe to delete if no job is running and no warehouse was cloned from this one.
        """
        unreferenced = []
        for name in self.manifest.tables:
            referenced = set(self.paths(name))
            parent_dirs = {posixpath.dirname(path) for path in referenced}
            for write_dir in (
                self.folder / name / child for child in (self.folder / name).names()
            ):
                is_partitioned = str(write_dir) in parent_dirs
                folders = (
                    [write_dir / child for child in write_dir.names()]
                    if is_partitioned
                    else [write_dir]
                )
                unreferenced += [
                    str(folder) for folder in folders if str(folder) not in referenced
                ]
        return unreferenced

    def _qualified(self, folders: Iterable[str]) -> list[str]:
        return [
            folder if ":/" in folder else f"{self.folder}/{folder}"
            for folder in folders
        ]

    def _schema(self, name: str) -> StructType:
        if name in TABLES:
            return TABLES[name].schema
        if name in INPUT_SCHEMAS:
            return StructType.fromDDL(INPUT_SCHEMAS[name])
        if not self.has_committed(name):
            raise LookupError(f"no table {name} in {self.folder}")
        return StructType.fromJson(self.listing(name).schema)


def collect_scan_months(df: DataFrame) -> set[date | None]:
    """Collect the distinct ``scan_month`` values. Their low cardinality keeps the result small."""
    return {month for (month,) in df.select("scan_month").distinct().collect()}
