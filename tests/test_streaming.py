"""Tests that streaming jobs are fault tolerant and independent of micro-batch boundaries."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    document,
    export,
    full_id,
    rows,
    make_short_id,
    collect_sorted_tuples,
)
from tillroll import jobs
from tillroll.model import EXPORT_SCHEMA
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import receipts
from tillroll.streaming.runtime import read_file_stream

STREAMING_JOB_NAMES = [name for name in jobs.__all__ if name.startswith("stream_")]


def test_resumed_replay_ingests_new_delivery(spark, make_data, warehouse_dir):
    first_delivery = export(["{}"] * 3)
    second_delivery = export(["{}"] * 2, date(2024, 10, 1), start=4)
    counts = [
        collect_sorted_tuples(
            jobs.stream_quality_alerts(spark, data_dir, warehouse_dir, batches=1),
            "line_count",
        )
        for data_dir in (
            make_data(brand_export=first_delivery),
            *[make_data(brand_export=first_delivery + second_delivery)] * 2,
        )
    ]
    assert counts == [[(3,)], [(2,), (3,)], [(2,), (3,)]]


def test_receipt_loader_sees_users_loaded_between_and_during_batches(
    spark, make_data, monkeypatch, tmp_path, warehouse_dir
):
    (input_dir := tmp_path / "inbox").mkdir()
    warehouse = Warehouse.working_copy(Tables(spark, make_data()), warehouse_dir)
    query = receipts.receipt_loader(
        read_file_stream(spark, input_dir, EXPORT_SCHEMA), warehouse
    ).start()

    def load_user(user_number):
        users = export([document(full_id("a", user_number))], start=user_number)
        jobs.load_users(spark, make_data(user_export=users), warehouse_dir)

    def ingest_receipt_for_user(user_number):
        line = document(full_id("c", user_number), userId=full_id("a", user_number))
        spark.createDataFrame(export([line]), EXPORT_SCHEMA).write.parquet(
            str(tmp_path / "next")
        )
        (tmp_path / "next").rename(input_dir / str(user_number))
        query.processAllAvailable()

    def commit_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        load_user(3)
        warehouse.commit(*args, **kwargs)

    try:
        ingest_receipt_for_user(1)
        load_user(2)
        ingest_receipt_for_user(2)
        monkeypatch.setattr(warehouse, "commit", commit_after_concurrent_write)
        ingest_receipt_for_user(3)
    finally:
        query.stop()
    loaded_ids = collect_sorted_tuples(Tables(spark, warehouse_dir).receipts, "_id")
    assert loaded_ids == [(make_short_id("c", 2),), (make_short_id("c", 3),)]


def test_replay_keeps_all_lines_when_line_numbers_exceed_double_precision(
    spark, make_data
):
    data_dir = make_data(brand_export=export(["{}"] * 3, start=2**60))
    assert collect_sorted_tuples(
        jobs.stream_quality_alerts(spark, data_dir, batches=2), "line_count"
    ) == [(3,)]


def test_small_state_uses_two_partitions_and_restores_session_config(
    spark, empty_dir, tmp_path
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_quality_alerts(spark, empty_dir, str(tmp_path), batches=1)
    assert len(list(tmp_path.glob("progress/*/*/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_stream_reprocesses_input_after_warehouse_reset(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(brand_export=export([document(full_id("b", 1))]))
    before_reset = collect_sorted_tuples(
        jobs.stream_quality_alerts(spark, data_dir, warehouse_dir, batches=1)
    )
    jobs.reset_warehouse(spark, data_dir, warehouse_dir)
    assert (
        collect_sorted_tuples(
            jobs.stream_quality_alerts(spark, data_dir, warehouse_dir, batches=1)
        )
        == before_reset
    )


def test_user_matcher_keeps_receipt_pending_until_user_arrives(
    spark, tmp_path, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    input_dirs = receipts_dir, users_dir = tmp_path / "receipts", tmp_path / "users"
    for input_dir in input_dirs:
        input_dir.mkdir()
    streams = (
        read_file_stream(spark, input_dir, EXPORT_SCHEMA) for input_dir in input_dirs
    )
    query = receipts.user_matcher(*streams, warehouse).start()

    def ingest_line(input_dir, line):
        spark.createDataFrame(export([line]), EXPORT_SCHEMA).write.parquet(
            str(tmp_path / "next")
        )
        (tmp_path / "next").rename(input_dir / "delivery")
        query.processAllAvailable()
        pending_and_matched = receipts.get_pending_receipts(warehouse), warehouse.read(
            receipts.MATCHED_RECEIPTS_TABLE
        )
        return [collect_sorted_tuples(df, "line_no") for df in pending_and_matched]

    receipt = document(full_id("c", 1), userId=full_id("a", 1))
    try:
        assert ingest_line(receipts_dir, receipt) == [[(1,)], []]
        pending_snapshot = warehouse.snapshot()
        assert ingest_line(users_dir, document(full_id("a", 1, "ffffffff"))) == [
            [],
            [(1,)],
        ]
        assert warehouse.appended_since(
            pending_snapshot, receipts.PENDING_RECEIPTS_TABLE
        ).isEmpty()
    finally:
        query.stop()
