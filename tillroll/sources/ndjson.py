"""Exports as newline-delimited JSON files, one ``delivered_on=<date>`` folder per delivery.

"The first copy wins" needs the order of the lines, which Spark doesn't keep: it cuts files into
splits and packs those by size. Reading therefore notes each line's file, split and place in the
split, and turns them into line numbers afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.operators.running import running_total
from tillroll.scratch import materialize

# Spark pads part file numbers to five digits; beyond that, names sort out of order.
_MAX_ORDERED_FILES = 100_000

_SPLIT_KEY = ["delivered_on", "file", "_split_start"]


def replace_line_breaks(column: str) -> Column:
    """Replace each carriage return or line feed with a space."""
    return F.regexp_replace(column, "[\r\n]", " ")


def write_deliveries(
    export: DataFrame, path: str, num_files: int | None = None
) -> None:
    """Write an export so that each partition's files, sorted by name, preserve line order."""
    num_files = num_files or int(
        export.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    (
        export.repartitionByRange(
            min(num_files, _MAX_ORDERED_FILES), "delivered_on", "line_no"
        )
        .sortWithinPartitions("delivered_on", "line_no")
        .select("delivered_on", replace_line_breaks("raw_line").alias("value"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("delivered_on")
        .text(path)
    )


def read_lines(
    spark: SparkSession,
    path: str,
    delivered_on: date | None = None,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Read ``raw_line`` and ``delivered_on``, plus the position columns ``number_lines`` needs.

    ``path`` holds one partition per delivery, or a single delivery if ``delivered_on`` is given.
    Each row also has its source ``file`` and a ``stamp``, a fingerprint of the file's delivery,
    path, size and modification time. Files with a stamp in ``skip`` aren't opened.
    """
    raw_lines = spark.read.text(path)
    if delivered_on is None and "delivered_on" in raw_lines.columns:
        delivery_date = F.col("delivered_on").cast("date")
    elif delivered_on or raw_lines.isEmpty():
        delivery_date = F.lit(delivered_on).cast("date")
    else:
        raise ValueError(
            f"{path} has no delivered_on=<date> folders; give the delivery's date"
        )
    metadata_fields = "file_path", "file_size", "file_modification_time"
    file, size, mtime = (F.col("_metadata")[name] for name in metadata_fields)
    fingerprint = F.concat_ws(
        " ", F.lit(str(delivered_on or "")), file, size, F.unix_millis(mtime)
    )
    return raw_lines.filter(~fingerprint.isin(list(skip))).select(
        file.alias("file"),
        fingerprint.alias("stamp"),
        F.col("value").alias("raw_line"),
        delivery_date.alias("delivered_on"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_row"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Derive ``line_in_delivery`` and ``read_order`` from the positions ``read_lines`` recorded.

    Both are consecutive and start at 1. Only one row per split is sorted and summed. The lines are
    materialized first because a second scan might produce different splits.
    """
    lines = materialize(lines)
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("_lines"), F.max("_row").alias("_last")
    )
    splits = running_total(splits, [], _SPLIT_KEY, F.col("_lines"), "_through")
    delivery_offsets = splits.groupBy("delivered_on").agg(
        F.min(F.col("_through") - F.col("_lines")).alias("_before_delivery")
    )
    read_order = F.col("_through") - (F.col("_last") - F.col("_row"))
    return lookup(
        lines, materialize(lookup(splits, delivery_offsets, "delivered_on")), _SPLIT_KEY
    ).select(
        *(name for name in lines.columns if name not in ("_split_start", "_row")),
        (read_order - F.col("_before_delivery")).alias("line_in_delivery"),
        read_order.alias("read_order"),
    )
