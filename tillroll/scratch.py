"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, allows column
pruning for each reader, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Location

# A function that writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, in a folder of this application's own."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/tillroll-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to the checkpoint directory and read it back."""
    return _write_and_read(
        frame.sparkSession, frame, new_scratch_path(frame.sparkSession, "table")
    )


class TemporaryTables:
    """Context manager that stores intermediate tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = Location(spark, new_scratch_path(spark, "temporary"))
        self._paths: dict[DataFrame, Location] = {}

    def __enter__(self) -> TemporaryTables:
        return self

    def __exit__(self, *_: object) -> None:
        self._own_folder.file_system.delete(self._own_folder.hadoop_path, True)

    def keep(
        self,
        frame: DataFrame,
        partition_by: str | None = None,
        instead_of: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize ``frame`` for the duration of the ``with`` block.

        In a loop, pass the previous iteration's table as ``instead_of`` to delete it as soon as
        the new one is written.
        """
        path = self._own_folder / uuid.uuid4().hex
        materialized = _write_and_read(self._spark, frame, str(path), partition_by)
        self._paths[materialized] = path
        if previous_path := self._paths.pop(instead_of, None):
            previous_path.file_system.delete(previous_path.hadoop_path, True)
        return materialized


def _write_and_read(
    spark: SparkSession, frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()
