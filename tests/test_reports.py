"""Tests for report reference dates and parameters, using handcrafted rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import rows, collect_sorted_tuples
from tillroll import jobs
from tillroll.sources.tables import Tables


@pytest.fixture(params=["as given", "filed by month"])
def scans(request, spark, make_data, warehouse_dir):
    """Return a factory for a data directory with one single-line receipt per (scan time, brand)."""

    def make_scan_data(*scan_events: tuple[datetime, str | None]) -> str:
        receipt_ids = [f"r{index}" for index in range(len(scan_events))]
        data_dir = make_data(
            dim_items=[
                {"_id": brand, "barcode": brand, "brand_id": brand} for brand in "abc"
            ],
            fact_receipts=[
                {"_id": i, "date_scanned": scanned_at}
                for i, (scanned_at, _) in zip(receipt_ids, scan_events)
            ],
            fact_receipt_items=[
                {"_id": i, "receipt_id": i, "item_id": brand}
                for i, (_, brand) in zip(receipt_ids, scan_events)
            ],
        )
        if request.param == "as given":
            return data_dir
        jobs.partition_facts(spark, data_dir, warehouse_dir)
        return warehouse_dir

    return make_scan_data


def test_latest_month_ignores_months_without_branded_lines(spark, scans):
    december = datetime(2022, 12, 31, 23, 59, 59)
    january = datetime(2023, 1, 1)
    unbranded_scans = [(datetime(2024, month, 1), None) for month in range(1, 6)]
    data_dir = scans(
        (december, "a"),
        (december, "a"),
        (december, "b"),
        (january, "b"),
        *unbranded_scans,
    )

    assert collect_sorted_tuples(jobs.top_brands_latest_month(spark, data_dir)) == [
        ("b", None, january, 1)
    ]
    assert collect_sorted_tuples(
        jobs.top_brands_previous_month(spark, data_dir, k=1)
    ) == [("a", None, december, 2)]
    assert collect_sorted_tuples(jobs.brand_rank_change(spark, data_dir)) == [
        ("b", None, 1, 1, 1, 2, 1)
    ]


def test_previous_month_is_prior_calendar_month_even_if_empty(spark, scans):
    data_dir = scans((datetime(2024, 1, 5), "a"), (datetime(2024, 3, 5), "a"))
    assert jobs.top_brands_previous_month(spark, data_dir).isEmpty()
    assert collect_sorted_tuples(jobs.brand_rank_change(spark, data_dir)) == [
        ("a", None, 1, 1, 0, None, None)
    ]


def test_quality_alerts_use_per_rule_thresholds_and_are_logged(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(
        dim_users=[{"_id": "u"}, {"_id": "v", "lastlogin": datetime(2024, 1, 1)}]
    )
    for threshold in (0.49, 0.5):
        jobs.quality_alerts(
            spark, data_dir, warehouse_dir, {"missing_last_login": threshold}
        )

    alerts_df = (
        Tables(spark, warehouse_dir).read("quality_alerts").filter("share IS NOT NULL")
    )
    assert collect_sorted_tuples(alerts_df, "max_share", "alert") == [
        (0.49, True),
        (0.5, False),
    ]
    with pytest.raises(ValueError, match="no quality rule named typo"):
        jobs.quality_alerts(spark, data_dir, max_shares={"typo": 0.1})
