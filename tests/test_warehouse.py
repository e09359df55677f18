"""Tests for warehouse commits, snapshots and the scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from tillroll import jobs, scratch
from tillroll.model import TABLES
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Append, Replace, ReplacePartitions, Warehouse


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.commit(Replace("a", spark.range(2)))
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("int").alias("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.commit(
            Append("a", spark.range(5)), Append("b", failing_df), step="both"
        )

    reopened = Warehouse(spark, warehouse_dir)
    assert reopened.read("a").count() == 2
    assert not reopened.has_committed("b") and not reopened.has_finished("both")


def test_snapshot_isolation_and_incremental_reads(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.commit(Append("a", spark.range(2)))
    snapshot = Tables(spark, warehouse_dir)

    warehouse.commit(Append("a", spark.range(2, 3)))
    assert collect_sorted_tuples(warehouse.appended_since(snapshot, "a")) == [(2,)]
    warehouse.commit(Replace("a", spark.range(9)))
    assert warehouse.appended_since(snapshot, "a") is None
    assert collect_sorted_tuples(snapshot.read("a")) == [(0,), (1,)]


def test_append_to_plain_parquet_table_preserves_existing_rows(spark, make_data):
    warehouse = Warehouse(spark, make_data(dim_users=[{"_id": "old"}]))
    warehouse.commit(
        Append("dim_users", warehouse.users.withColumn("_id", F.lit("new")))
    )
    assert collect_sorted_tuples(warehouse.users, "_id") == [("new",), ("old",)]


def test_transaction_is_atomic(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction():
        warehouse.commit(Append("a", spark.range(1)))
        warehouse.commit(Append("a", warehouse.read("a")))
        assert not Tables(spark, warehouse_dir).has_committed("a")
    with pytest.raises(OSError), warehouse.transaction():
        warehouse.commit(Replace("a", spark.range(9)))
        raise OSError("made-up failure")
    assert Tables(spark, warehouse_dir).manifest == warehouse.manifest
    assert (warehouse.manifest.version, warehouse.read("a").count()) == (1, 2)


def test_remove_superseded_deletes_only_folders_written_by_current_run(
    spark, warehouse_dir
):
    previous_writer = Warehouse(spark, warehouse_dir)
    previous_writer.commit(Replace("a", spark.range(1)))
    warehouse = Warehouse(spark, warehouse_dir)
    for row_count in (2, 3):
        warehouse.commit(Replace("a", spark.range(row_count)))
    assert len(warehouse.superseded_folders()) == 2
    warehouse.remove_superseded()
    assert warehouse.superseded_folders() == previous_writer.paths("a")
    assert (previous_writer.read("a").count(), warehouse.read("a").count()) == (1, 3)


def test_rejects_commit_from_stale_writer(spark, warehouse_dir):
    writer = Warehouse(spark, warehouse_dir)
    stale_writer = Warehouse(spark, warehouse_dir)
    writer.commit(Append("a", spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Append("a", spark.range(7)))
    assert Tables(spark, warehouse_dir).read("a").count() == 1


def test_replace_partitions_preserves_other_partitions(spark, warehouse_dir):
    def make_df(*data):
        return spark.createDataFrame(data, "part int, value string")

    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.commit(
        Replace("t", make_df((1, "old"), (2, "old"), (None, "old")), "part")
    )
    warehouse.commit(ReplacePartitions("t", make_df((2, "new"), (3, "new")), "part"))
    assert collect_sorted_tuples(warehouse.read("t")) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_commit_enforces_declared_schema(spark, warehouse_dir):
    with pytest.raises(TypeError, match="lack or mistype _id, state"):
        Warehouse(spark, warehouse_dir).commit(
            Append("dim_users", spark.range(1).toDF("_id"))
        )


def test_reset_creates_five_empty_tables_and_is_idempotent(
    spark, sample_dir, warehouse_dir
):
    expected = sorted(
        (name, column, position, data_type, 0)
        for name in TABLES
        for position, (column, data_type) in enumerate(
            spark.read.parquet(f"{sample_dir}/{name}.parquet").dtypes, 1
        )
    )
    assert len(expected) == 47
    assert (
        collect_sorted_tuples(jobs.reset_warehouse(spark, sample_dir, warehouse_dir))
        == expected
    )
    assert (
        collect_sorted_tuples(jobs.reset_warehouse(spark, warehouse_dir, warehouse_dir))
        == expected
    )
    assert (
        collect_sorted_tuples(jobs.reset_warehouse(spark, f"{warehouse_dir}-absent"))
        == expected
    )

    items_schema = spark.read.parquet(
        *Tables(spark, warehouse_dir).paths("dim_items")
    ).schema
    assert items_schema["barcode"].metadata == {"unique": True, "max_length": 50}
    assert items_schema["brand_id"].metadata == {
        "parent_table": "dim_brands",
        "on_delete": "set_null",
    }


def test_cleanup_deletes_temporary_tables_and_keeps_materialized_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    materialized_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.TemporaryTables(spark) as temp_tables:
        superseded_file = get_first_input_file(
            first_df := temp_tables.keep(spark.range(3))
        )
        temp_file = get_first_input_file(
            temp_tables.keep(first_df, instead_of=first_df)
        )
        assert temp_file.exists() and not superseded_file.exists()
    assert materialized_file.exists() and not temp_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_on_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=spark_context
    )
    assert scratch.new_scratch_path(configured_session, "table").startswith(
        "hdfs:/shared/tillroll-app/table-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
