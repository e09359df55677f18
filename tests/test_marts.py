"""Tests that the brand summary refreshes incrementally and serves reports without extra I/O."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import (
    document,
    export,
    full_id,
    make_short_id,
    collect_sorted_tuples,
)
from tillroll import jobs
from tillroll.model import ITEM_LIST
from tillroll.plans.marts.brand_months import SUMMARY_TABLE
from tillroll.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def three_months(make_data):
    """January and February line items, plus an export adding a February line and a March receipt."""
    return make_data(
        dim_brands=[{"_id": "b", "name": "Acme"}],
        dim_items=[{"_id": "i", "barcode": "1", "brand_id": "b"}],
        fact_receipts=[
            {"_id": make_short_id("c", n), "date_scanned": datetime(2024, n, 5)}
            for n in (1, 2)
        ],
        fact_receipt_items=[
            {"_id": str(n), "receipt_id": make_short_id("c", n), "item_id": "i"}
            for n in (1, 2, 3)
        ],
        receipt_export=export(
            [
                document(full_id("c", 2), rewardsReceiptItemList=[{"barcode": "1"}]),
                document(full_id("c", 3), dateScanned={"$date": 1710000000000}),
            ]
        ),
        delete_requests=[
            {"request_id": 1, "entity": "receipt", "target_id": make_short_id("c", 1)}
        ],
    )


def test_refresh_rewrites_only_partitions_with_new_lines(
    spark, three_months, warehouse_dir
):
    files_before = set(
        jobs.brand_month_summary(spark, three_months, warehouse_dir).inputFiles()
    )
    summary_df = jobs.refresh_brand_month_summary(spark, three_months, warehouse_dir)

    expected = [(JANUARY, 1, False), (FEBRUARY, 2, True), (MARCH, 1, True)]
    assert (
        collect_sorted_tuples(summary_df, "scan_month", "line_count", "refreshed")
        == expected
    )
    (unchanged_file,) = files_before & set(summary_df.inputFiles())
    assert f"scan_month={JANUARY}" in unchanged_file

    rerun_df = jobs.refresh_brand_month_summary(spark, three_months, warehouse_dir)
    assert set(rerun_df.inputFiles()) == set(summary_df.inputFiles())


def test_refresh_handles_scan_date_in_year_one(spark, make_data):
    fields = {"dateScanned": {"$date": -62135596800000}, ITEM_LIST: [{"barcode": "1"}]}
    data_dir = make_data(
        dim_items=[{"_id": "i", "barcode": "1", "brand_id": "b"}],
        receipt_export=export([document(full_id("c", 1), **fields)]),
    )
    summary_df = jobs.refresh_brand_month_summary(spark, data_dir)
    assert collect_sorted_tuples(summary_df, "scan_month", "refreshed") == [
        (date.min, True)
    ]


def test_summary_is_rebuilt_after_delete(spark, three_months, warehouse_dir):
    jobs.brand_month_summary(spark, three_months, warehouse_dir)
    jobs.cascade_delete(spark, three_months, warehouse_dir)
    summary_df = jobs.brand_month_summary(spark, three_months, warehouse_dir)
    assert collect_sorted_tuples(summary_df, "scan_month") == [(FEBRUARY,)]


def test_monthly_report_reads_only_summary_when_up_to_date(
    spark, monkeypatch, awkward_dir, warehouse_dir
):
    jobs.brand_month_summary(spark, awkward_dir, warehouse_dir)
    monkeypatch.delattr(Warehouse, "write")
    top_brands_df = jobs.top_brands_from_summary(spark, warehouse_dir, months_back=1)

    assert (
        top_brands_df.collect()
        == jobs.top_brands_previous_month(spark, awkward_dir).collect()
    )
    assert all(
        f"{warehouse_dir}/{SUMMARY_TABLE}" in path
        for path in top_brands_df.inputFiles()
    )
