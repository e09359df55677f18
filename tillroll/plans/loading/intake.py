"""Raw data ingestion: import text files and quarantine unusable lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.measures import coalesce_zero
from tillroll.model import IMPORTED_FILES, INPUT_SCHEMAS
from tillroll.operators.dedup import last_per_key
from tillroll.operators.joins import lookup
from tillroll.scratch import TemporaryTables
from tillroll.sources import exports, ndjson
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Replace, Warehouse

SORTED_LINES_TABLE = "sorted_export_lines"

_FILE_KEY = ["delivered_on", "file"]


def import_export(
    warehouse: Warehouse, export_name: str, path: str, delivered_on: date | None = None
) -> DataFrame:
    """Append the text files under ``path`` to an export table, and return the appended lines.

    ``path`` must contain ``delivered_on=<date>`` partition directories, unless ``delivered_on``
    sets the date for all files. A file whose content was already imported for the same delivery is
    skipped, regardless of its name. If a file has been appended to, only its new lines are
    imported. Any other file is imported in full.
    """
    spark = warehouse.spark
    schema = StructType.fromDDL(INPUT_SCHEMAS[IMPORTED_FILES])
    imported_files = warehouse.read_or_empty(IMPORTED_FILES, schema)
    imported_files = imported_files.filter(F.col("export_name") == export_name)
    last_line_no = F.lit(0)
    if warehouse.exists(export_name):
        last_line_no = (
            warehouse.read(export_name).select(coalesce_zero(F.max("line_no"))).scalar()
        )
    # Safe to collect: one stamp per file is no larger than the file listing used to plan the scan.
    stamps = [stamp for (stamp,) in imported_files.select("stamp").collect()]
    lines = ndjson.number_lines(
        ndjson.read_lines(spark, path, delivered_on, skip=stamps)
    )
    with TemporaryTables(spark) as temp_tables:
        files = temp_tables.keep(_compare_files(lines, imported_files))
        new_lines = lookup(lines, files.select(*_FILE_KEY, "known_through"), _FILE_KEY)
        new_lines = new_lines.filter("read_order > known_through").select(
            (last_line_no + F.col("read_order")).alias("line_no"),
            "delivered_on",
            "raw_line",
        )
        file_records = files.withColumn("export_name", F.lit(export_name)).select(
            schema.fieldNames()
        )
        return warehouse.commit(
            Append(export_name, new_lines), Append(IMPORTED_FILES, file_records)
        )[0]


def index_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Number the lines of an export's text files in read order and extract each ``full_id``."""
    lines = ndjson.read_lines(spark, export_dir)
    lines_with_ids = exports.parse_with_ids(lines, ()).drop("raw_line", "doc", "_id")
    return ndjson.number_lines(lines_with_ids).select(
        "delivered_on", "line_in_delivery", "read_order", "full_id"
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the export lines whose reason is blank, malformed or bad_id.

    All lines are written in a single pass to ``sorted_export_lines``, which is partitioned into
    ``verdict=quarantined`` and ``verdict=keyed`` (the lines available for loading).
    """
    source = Tables(spark, data_dir)
    verdict = F.when(exports.has_id(), "keyed").otherwise("quarantined")
    lines = exports.documents(source.all_exports()).select(
        "export_name",
        "line_no",
        "delivered_on",
        F.col("problem").alias("reason"),
        "raw_line",
        verdict.alias("verdict"),
    )
    warehouse = Warehouse.working_copy(source, warehouse_dir)
    (written,) = warehouse.commit(
        Replace(SORTED_LINES_TABLE, lines, partition_by="verdict")
    )
    return written.filter(F.col("verdict") == "quarantined").drop("verdict")


def _compare_files(lines: DataFrame, imported_files: DataFrame) -> DataFrame:
    """Return each file's line count, digest and last imported ``read_order`` (``known_through``)."""
    offsets = lines.groupBy(_FILE_KEY).agg((F.min("read_order") - 1).alias("start"))
    longest_imports = last_per_key(
        imported_files.select(*_FILE_KEY, "lines", "digest"), _FILE_KEY, "lines"
    )
    offsets = offsets.join(
        longest_imports.toDF(*_FILE_KEY, "old_lines", "old_digest"), _FILE_KEY, "left"
    )
    line_in_file = F.col("read_order") - F.col("start")
    line_hash = F.xxhash64(line_in_file, "raw_line")
    content_key = ["delivered_on", "lines", "digest"]
    return (
        lookup(lines, offsets, _FILE_KEY)
        .groupBy(*offsets.columns, "stamp")
        .agg(
            F.count("*").alias("lines"),
            F.bit_xor(line_hash).alias("digest"),
            F.bit_xor(F.when(line_in_file <= F.col("old_lines"), line_hash)).alias(
                "head_digest"
            ),
        )
        .join(
            imported_files.select(
                *content_key, F.lit(True).alias("is_copy")
            ).distinct(),
            content_key,
            "left",
        )
        .selectExpr(
            "*",
            """start + CASE WHEN is_copy THEN lines WHEN head_digest = old_digest THEN old_lines
                            ELSE 0 END AS known_through""",
        )
    )
