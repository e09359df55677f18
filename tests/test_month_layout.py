"""Tests that loads partition facts by scan month and other jobs access only required partitions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.plans import measure_shuffle_bytes, count_scanned_rows
from tests.support import (
    assert_same_rows,
    document,
    export,
    full_id,
    read_table,
    rows,
    make_short_id,
    collect_sorted_tuples,
    write_tables,
)
from tillroll import jobs
from tillroll.model import FACT_KEYS, LINES, RECEIPTS, TABLES
from tillroll.plans.marts import compaction
from tillroll.plans.marts.layout import filter_facts_by_key, lookup_receipts
from tillroll.plans.quality.keys import IntegrityError
from tillroll.plans.repair.deletes import CASCADING_TABLES, apply_delete_requests
from tillroll.plans.reports import brand_rankings
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Replace, Warehouse

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


def make_receipt(
    number: int, *barcodes: str, month: int | None = None, **fields: object
) -> str:
    """Build a receipt document with a purchased item count of 1. `month` defaults to `number`."""
    scanned_ms = (
        datetime(2024, month or number, 9, tzinfo=timezone.utc).timestamp() * 1000
    )
    return document(
        full_id("c", number),
        dateScanned={"$date": int(scanned_ms)},
        purchasedItemCount=1,
        rewardsReceiptItemList=[
            {"barcode": code, "brandCode": code} for code in barcodes
        ],
        **fields,
    )


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(file).path) for file in df.inputFiles()}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    """Build a warehouse with January-May line items. February's is duplicated; May's has no brand."""
    base_dir = tmp_path_factory.mktemp("built")
    data_dir = write_tables(
        base_dir / "input",
        brand_export=export(
            [document(full_id("b", 1), barcode="b", name="Acme", brandCode="A")]
        ),
        receipt_export=export(
            [*(make_receipt(n, "A") for n in (1, 2, 2, 3, 4)), make_receipt(5, "X")]
        ),
    )
    jobs.build_warehouse(spark, data_dir, str(base_dir / "warehouse"))
    return str(base_dir / "warehouse")


@pytest.fixture
def rewritten_by(spark, built, make_data, warehouse_dir):
    """Run a job with extra input on a warehouse copy and return each fact table's changed months."""

    def run_job(job, **inputs) -> list[set[date]]:
        before = Warehouse.working_copy(Tables(spark, built), warehouse_dir)
        before.commit()
        job(spark, make_data(**inputs), warehouse_dir).collect()
        after = Tables(spark, warehouse_dir)
        for name, table in TABLES.items():
            assert all(
                pq.read_schema(f).names == table.columns
                for f in get_input_files(after.read(name))
            )
        partitions = (
            (before.sections(name), after.sections(name)) for name in FACT_KEYS
        )
        return [
            {m for m in old | new if old.get(m) != new.get(m)}
            for old, new in partitions
        ]

    return run_job


@pytest.mark.parametrize(
    "job, months",
    [
        (jobs.top_brands_latest_month, [APRIL, MAY]),
        (jobs.top_brands_previous_month, [MARCH, APRIL, MAY]),
        (jobs.brand_rank_change, [MARCH, APRIL, MAY]),
    ],
)
def test_ranking_scans_only_required_partitions(
    spark, settings, monkeypatch, built, job, months
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(brand_rankings, "materialize", lambda df: df)
    ranking_df = job(spark, built)
    files = (file for file in get_input_files(ranking_df) if LINES.name in file.parts)
    scanned_partitions = {
        file.parent.name for file in files if pq.read_metadata(file).num_rows
    }
    assert scanned_partitions == {f"scan_month={month}" for month in months}
    assert collect_sorted_tuples(ranking_df, "name", "line_count") == [("Acme", 1)]


def test_delete_rewrites_only_affected_partitions(rewritten_by):
    request = {"request_id": 1, "entity": "receipt", "target_id": make_short_id("c", 3)}
    assert rewritten_by(jobs.cascade_delete, delete_requests=[request]) == [
        {MARCH},
        {MARCH},
    ]
    assert rewritten_by(jobs.cascade_delete, delete_requests=[request]) == [
        set(),
        set(),
    ]


def test_removing_reloaded_lines_rewrites_only_their_partition(rewritten_by):
    assert rewritten_by(jobs.remove_reloaded_lines) == [set(), {FEBRUARY}]


def test_lines_move_partition_when_receipt_scan_date_changes(
    spark, rewritten_by, warehouse_dir
):
    revised_export = export([make_receipt(1, month=5, modifyDate={"$date": 1})])
    changed_months = rewritten_by(
        jobs.upsert_latest_receipts, receipt_export=revised_export
    )
    assert changed_months == [{JANUARY, MAY}, {JANUARY, MAY}]
    latest_df = jobs.top_brands_latest_month(spark, warehouse_dir)
    assert collect_sorted_tuples(latest_df, "last_scanned", "line_count") == [
        (datetime(2024, 5, 9), 1)
    ]


def test_early_arriving_line_counts_in_its_receipt_month(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(
        dim_items=[{"_id": "i", "barcode": "A", "brand_id": "b"}],
        fact_receipt_items=[
            {"_id": "early", "receipt_id": make_short_id("c", 4), "item_id": "i"}
        ],
        receipt_export=export([make_receipt(3, "A"), make_receipt(4)]),
    )
    jobs.look_up_facts(spark, data_dir, warehouse_dir)
    latest_df = jobs.top_brands_latest_month(spark, warehouse_dir)
    assert collect_sorted_tuples(latest_df, "last_scanned") == [(datetime(2024, 4, 9),)]
    compaction.compact(warehouse := Warehouse(spark, warehouse_dir))
    assert set(warehouse.sections(LINES.name)) == {MARCH, APRIL}


def test_rare_key_lookup_scans_few_rows_after_incremental_load(
    spark, sample_dir, warehouse_dir
):
    jobs.partition_facts(spark, sample_dir, warehouse_dir)
    partitioned_tables = Tables(spark, warehouse_dir)
    assert_same_rows(rows(partitioned_tables.lines), read_table(sample_dir, LINES.name))
    new_line = jobs.load_receipt_items(spark, sample_dir, warehouse_dir).first()
    tables = Tables(spark, warehouse_dir)
    assert get_input_files(partitioned_tables.lines) < get_input_files(tables.lines)

    for name, keys in FACT_KEYS.items():
        facts_df = tables.read(name)
        for key in keys:
            rarest_value, count = (
                facts_df.groupBy(key).count().dropna().orderBy("count", key).first()
            )
            matched_df = filter_facts_by_key(
                facts_df, key, spark.createDataFrame([(rarest_value,)])
            )
            assert (
                count
                == matched_df.count()
                <= count_scanned_rows(matched_df)
                < facts_df.count() / 5
            )
    requests_df = spark.createDataFrame(
        [("receipt", new_line.receipt_id)], ["entity", "target_id"]
    )
    expected_count = tables.lines.filter(
        f"receipt_id = '{new_line.receipt_id}'"
    ).count()
    assert collect_sorted_tuples(
        lookup_receipts(tables, requests_df), "line_count"
    ) == [(expected_count,)]


def test_lookup_report_covers_every_key(spark, built):
    assert collect_sorted_tuples(jobs.index_facts_for_lookup(spark, built)) == [
        (LINES.name, "item_id", 6, 2, 5, 2.5),
        (LINES.name, "receipt_id", 6, 5, 2, 1),
        (RECEIPTS.name, "_id", 5, 5, 1, 1),
        (RECEIPTS.name, "user_id", 5, 0, 5, 5),
    ]


def test_compaction_preserves_rows_and_leaves_no_orphan_files(
    spark, monkeypatch, awkward_dir, warehouse_dir
):
    input_paths = sorted(Path(awkward_dir).iterdir())
    original_compact = compaction.compact
    rows_before = {}

    def snapshot_and_compact(warehouse):
        rows_before.update({name: rows(warehouse.read(name)) for name in TABLES})
        original_compact(warehouse)

    monkeypatch.setattr(compaction, "compact", snapshot_and_compact)
    report = collect_sorted_tuples(
        jobs.compact_warehouse(spark, awkward_dir, warehouse_dir)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    partition_report = collect_sorted_tuples(jobs.partition_facts(spark, warehouse_dir))
    assert [row[:4] for row in report[3:]] == partition_report and {
        row[4] for row in report
    } == {1}
    for name in TABLES:
        assert_same_rows(rows(warehouse.read(name)), rows_before[name])
        assert set(Path(warehouse_dir, name).rglob("*.parquet")) == get_input_files(
            warehouse.read(name)
        )
    assert sorted(Path(awkward_dir).iterdir()) == input_paths

    compacted_manifest = warehouse.manifest
    original_compact(warehouse)
    assert Tables(spark, warehouse_dir).manifest == compacted_manifest


def test_large_partition_is_compacted_into_multiple_files(
    spark, settings, monkeypatch, sample_dir
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(compaction, "_SMALL_FILE_BYTES", 8_000)
    monkeypatch.setattr(compaction, "_TARGET_FILE_BYTES", 16_000)
    warehouse = Warehouse.working_copy(Tables(spark, sample_dir))
    warehouse.commit(Replace("dim_items", warehouse.items.repartition(40)))
    compaction.compact(warehouse)
    for name in ("dim_items", LINES.name):
        sizes_by_partition = [
            warehouse.file_sizes(folders)
            for folders in warehouse.sections(name).values()
        ]
        assert (
            all(len(sizes) <= 1 + sum(sizes) // 8_000 for sizes in sizes_by_partition)
            and max(map(len, sizes_by_partition)) > 1
        )


def test_delete_and_compaction_shuffle_lines_only_once(spark, settings, make_data):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    receipts = [
        {"_id": f"r{n}", "date_scanned": datetime(2024, n % 3 + 1, 9)}
        for n in range(100)
    ]
    lines = [{"_id": str(uuid4()), "receipt_id": f"r{n % 100}"} for n in range(20_000)]
    data_dir = make_data(fact_receipts=receipts, fact_receipt_items=lines)
    id_bytes = 36 * len(lines)
    warehouse = Warehouse.working_copy(Tables(spark, data_dir))
    assert (
        measure_shuffle_bytes(spark, lambda: compaction.compact(warehouse))
        < 2 * id_bytes
    )

    requests_df = spark.sql("SELECT 'receipt' AS entity, 'r7' AS target_id")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: apply_delete_requests(warehouse, requests_df, CASCADING_TABLES)
    )
    assert shuffle_bytes < id_bytes / 4
    remaining_ids = [(line["_id"],) for line in lines if line["receipt_id"] != "r7"]
    assert collect_sorted_tuples(warehouse.lines, "_id") == sorted(remaining_ids)


def test_compaction_that_loses_rows_is_not_committed(
    spark, monkeypatch, make_data, warehouse_dir
):
    data_dir = make_data(dim_users=[{"_id": f"u{n}"} for n in range(9)])
    original_merged = compaction._merged
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), warehouse_dir)
    (users_df,) = warehouse.commit(Replace("dim_users", warehouse.users.repartition(3)))
    monkeypatch.setattr(
        compaction,
        "_merged",
        lambda *args: replace(original_merged(*args), rows=users_df.limit(8)),
    )
    with pytest.raises(IntegrityError):
        compaction.compact(warehouse)
    assert get_input_files(Tables(spark, warehouse_dir).users) == get_input_files(
        users_df
    )
