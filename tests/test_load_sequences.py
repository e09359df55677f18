"""Tests that successive loads into the same warehouse neither duplicate nor drop rows.

All export lines are synthetic.
"""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    document,
    export,
    full_id,
    rows,
    run_sql,
    make_short_id,
    collect_sorted_tuples,
)
from tillroll import jobs
from tillroll.check_sql import load_check_sql
from tillroll.model import QUARANTINE, SKIPPED
from tillroll.operators import frames
from tillroll.plans.loading import whole_warehouse
from tillroll.plans.loading.ledger import ExportChangedError
from tillroll.plans.loading.mends import get_unresolved_lines
from tillroll.plans.quality.keys import IntegrityError, require_integrity
from tillroll.sources.tables import Tables

USER_JSON = document(full_id("a", 1))


def make_receipt(
    number: int, user: int | None = None, prices=(1,), **fields: object
) -> str:
    entries = [{"barcode": "1", "finalPrice": price} for price in prices]
    user_id = user and full_id("a", user)
    return document(
        full_id("c", number), userId=user_id, rewardsReceiptItemList=entries, **fields
    )


def collect_fact_rows(tables: Tables) -> list[list[tuple]]:
    return [
        collect_sorted_tuples(tables.receipts),
        collect_sorted_tuples(tables.lines.drop("_id")),
    ]


def test_incremental_load_appends_only_new_export_lines(
    spark, make_data, tmp_path, warehouse_dir
):
    original_dir = make_data(
        receipt_export=export([make_receipt(1), make_receipt(1)], start=10)
    )
    copied_dir = str(
        shutil.copytree(original_dir, tmp_path / "copy", copy_function=shutil.copy)
    )
    extended_dir = make_data(
        receipt_export=export([make_receipt(2), *[make_receipt(1)] * 3], start=9)
    )
    appended = [
        collect_sorted_tuples(
            jobs.load_receipt_items(spark, data_dir, warehouse_dir), "line_no"
        )
        for data_dir in (
            original_dir,
            copied_dir,
            extended_dir,
            extended_dir,
            original_dir,
        )
    ]
    assert appended == [[(10,), (11,)], [], [(9,), (12,)], [], []]
    require_integrity(Tables(spark, warehouse_dir))


def test_new_line_within_loaded_range_raises_export_changed_error(
    spark, make_data, warehouse_dir
):
    export_with_gap = export([USER_JSON]) + export([USER_JSON], start=3)
    jobs.load_users(spark, make_data(user_export=export_with_gap), warehouse_dir)
    with pytest.raises(ExportChangedError, match="user_export of 2024-09-15"):
        jobs.load_users(
            spark, make_data(user_export=export([USER_JSON] * 3)), warehouse_dir
        )


def test_full_build_marks_all_deliveries_as_loaded(spark, make_data, warehouse_dir):
    lines = export([make_receipt(1)]) + export(
        [make_receipt(1)], date(2024, 10, 1), start=2
    )
    jobs.build_warehouse(spark, make_data(receipt_export=lines), warehouse_dir)
    extended_dir = make_data(
        receipt_export=lines + export([make_receipt(1)], date(2024, 11, 1), start=3)
    )
    load_log_df = jobs.load_deliveries_in_order(
        spark, extended_dir, warehouse_dir
    ).filter("inserted_rows > 0")
    assert collect_sorted_tuples(load_log_df) == [
        (date(2024, 11, 1), "fact_receipt_items", 1, 3)
    ]


@pytest.mark.parametrize("first", [jobs.load_receipts, jobs.load_receipt_items])
def test_loading_receipts_before_users_matches_single_run(
    spark, awkward_dir, warehouse_dir, first
):
    first(spark, awkward_dir, warehouse_dir)
    totals = rows(jobs.update_warehouse(spark, awkward_dir, warehouse_dir))
    single_run_totals = run_sql(awkward_dir, load_check_sql(jobs.update_warehouse))
    for measure in ("receipt_count", "line_count", "line_spend"):
        assert sum(row[measure] for row in totals) == sum(
            row[measure] for row in single_run_totals
        )
    quarantine_df = Tables(spark, warehouse_dir).read(QUARANTINE)
    quarantine_keys = collect_sorted_tuples(
        quarantine_df, "export_name", "line_no", "position"
    )
    assert len(quarantine_keys) == len(set(quarantine_keys)) > 0


def test_next_load_backfills_line_items_for_admitted_orphans(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(
        receipt_export=export([make_receipt(1), make_receipt(2, user=9, prices=[2, 3])])
    )
    jobs.update_warehouse(spark, data_dir, warehouse_dir)
    jobs.admit_orphan_receipts(spark, data_dir, warehouse_dir)
    for expected in ([(2,), (3,)], []):
        assert (
            collect_sorted_tuples(
                jobs.load_receipt_items(spark, data_dir, warehouse_dir), "final_price"
            )
            == expected
        )


def test_orphan_recovery_matches_loading_users_first(
    spark, make_data, tmp_path, warehouse_dir
):
    lines = export(
        [
            make_receipt(1),
            make_receipt(2, 1, [2]),
            make_receipt(2, 1, [3]),
            make_receipt(3, 2, [4, 5]),
        ]
    )
    data_dir = make_data(user_export=export([USER_JSON]), receipt_export=lines)
    all_users = export([USER_JSON, document(full_id("a", 2))])
    jobs.update_warehouse(
        spark, make_data(user_export=all_users, receipt_export=lines), tmp_path
    )

    actual = collect_sorted_tuples(
        jobs.recover_orphan_receipts(spark, data_dir, warehouse_dir)
    )
    assert [(row[2], *row[4:]) for row in actual] == [
        ("loaded", 1, 1),
        ("released", 2, 5),
        ("admitted", 2, 9),
    ]
    recovered_tables = Tables(spark, warehouse_dir)
    assert collect_fact_rows(recovered_tables) == collect_fact_rows(
        Tables(spark, tmp_path)
    )
    assert recovered_tables.read(SKIPPED).isEmpty()
    require_integrity(recovered_tables)
    assert (
        collect_sorted_tuples(
            jobs.recover_orphan_receipts(spark, data_dir, warehouse_dir)
        )
        == actual
    )
    assert Tables(spark, warehouse_dir).manifest == recovered_tables.manifest


def test_corrections_resolve_quarantined_lines_idempotently(
    spark, make_data, warehouse_dir
):
    original_lines = [
        make_receipt(1, 1, totalSpent="many"),
        "{",
        "",
        "cut off",
        make_receipt(5, 1),
    ]
    corrections = [
        *[(1, 1, make_receipt(1, 1, [2, 3])), (9, 1, None)],
        (2, 2, make_receipt(1, 1, [50])),
        *[(3, 3, make_receipt(3)), (4, 3, "still no JSON")],
        (5, 5, make_receipt(6)),
    ]
    data_dir = make_data(
        user_export=export(["{"]),
        user_mends=[{"mend_id": 7, "line_no": 1, "raw_line": USER_JSON}],
        receipt_export=export(original_lines),
        receipt_mends=[
            dict(zip(("mend_id", "line_no", "raw_line"), correction))
            for correction in corrections * 2
        ],
    )
    expected = [
        ("receipt_export", 1, 1, "inserted", make_short_id("c", 1), 2, 5),
        ("receipt_export", 2, 2, "skipped", make_short_id("c", 1), 0, 0),
        ("receipt_export", 3, 4, "still_bad", None, 0, 0),
        ("receipt_export", 4, None, "unmended", None, 0, 0),
        ("user_export", 1, 7, "inserted", make_short_id("a", 1), 0, 0),
    ]
    assert (
        collect_sorted_tuples(jobs.reload_mended_lines(spark, data_dir, warehouse_dir))
        == expected
    )
    corrected_tables = Tables(spark, warehouse_dir)
    assert collect_sorted_tuples(get_unresolved_lines(corrected_tables), "line_no") == [
        (3,),
        (4,),
    ]
    assert (original_lines[0],) in collect_sorted_tuples(
        corrected_tables.read(QUARANTINE), "raw_text"
    )
    assert (
        collect_sorted_tuples(jobs.reload_mended_lines(spark, data_dir, warehouse_dir))
        == expected
    )
    assert Tables(spark, warehouse_dir).manifest == corrected_tables.manifest

    # The corrected user unblocks receipt 5; the invalid original of receipt 1 adds no line items.
    appended_df = jobs.load_receipt_items(spark, data_dir, warehouse_dir)
    assert collect_sorted_tuples(appended_df, "receipt_id") == [
        (make_short_id("c", 5),)
    ]


def test_brand_history_handles_out_of_order_deliveries(spark, make_data, warehouse_dir):
    delivery_dates = [date(2024, 9, day) for day in (1, 2, 3)]

    def make_delivery(date_index: int, *names: str | None) -> list[dict]:
        lines = [document(full_id("b", 1), barcode="7", name=name) for name in names]
        return export(lines, delivery_dates[date_index], start=10 * date_index)

    existing_brands = [
        {
            "_id": make_short_id("b", 1),
            "barcode": "7",
            "top_brand": False,
            "name": "Old",
        }
    ]
    initial_export = make_delivery(0, "Passing", "Old", None) + make_delivery(2, "Old")
    exports = initial_export, initial_export + make_delivery(1, "New")
    data_dirs = [
        make_data(dim_brands=existing_brands, brand_export=lines) for lines in exports
    ]
    histories = [
        collect_sorted_tuples(history_df, "version", "name", "valid_from", "valid_to")
        for history_df in (
            jobs.track_brand_history(spark, d, warehouse_dir)
            for d in (*data_dirs, data_dirs[1])
        )
    ]
    final_history = [
        (1, "Old", None, delivery_dates[1]),
        (2, "New", *delivery_dates[1:]),
        (3, "Old", delivery_dates[2], None),
    ]
    assert histories == [[(1, "Old", None, None)], final_history, final_history]
    assert collect_sorted_tuples(
        Tables(spark, warehouse_dir).read(QUARANTINE), "line_no"
    ) == [(2,)]


def test_failed_rebuild_leaves_live_tables_unchanged(
    spark, make_data, warehouse_dir, monkeypatch
):
    jobs.load_users(spark, make_data(user_export=export([USER_JSON])), warehouse_dir)
    users_before = rows(Tables(spark, warehouse_dir).users)

    def raise_integrity_error(_):
        raise IntegrityError("made-up failure")

    monkeypatch.setattr(whole_warehouse, "require_integrity", raise_integrity_error)
    with pytest.raises(IntegrityError):
        jobs.build_warehouse(spark, make_data(), warehouse_dir)
    assert_same_rows(rows(Tables(spark, warehouse_dir).users), users_before)


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, monkeypatch, make_data, warehouse_dir
):
    monkeypatch.setattr(frames, "_LEAST_TASK_BYTES", 100)
    monkeypatch.setattr(whole_warehouse, "_LEAST_TASK_BYTES", 100)
    data_dir = make_data(
        receipt_export=export(make_receipt(n, prices=range(5)) for n in range(200))
    )
    jobs.load_deliveries_in_order(spark, data_dir, warehouse_dir)
    lines_df = Tables(spark, warehouse_dir).lines
    assert lines_df.count() == 1_000 and len(lines_df.inputFiles()) > 1
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )
