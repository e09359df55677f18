"""Test helpers for inspecting Spark physical plans and execution metrics."""

from __future__ import annotations

import io
from collections.abc import Callable
from contextlib import redirect_stdout, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain``. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the DataFrame's only Parquet scan, after data skipping."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    (scan,) = (
        leaf for leaf in leaf_nodes if leaf.nodeName().startswith("Scan parquet")
    )
    scan.executeColumnar().count()
    return scan.metrics().apply("numOutputRows").value()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size of the new shuffle files. Local mode only."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
