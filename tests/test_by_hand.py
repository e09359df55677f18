"""Edge-case tests for reports and checks, using synthetic rows and hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    FIRST_DELIVERY_DATE,
    document,
    export,
    full_id,
    make_short_id,
    collect_sorted_tuples,
    write_tables,
)
from tillroll import jobs

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
END_OF_JANUARY = datetime(2024, 1, 31, 23, 59, 59)
START_OF_FEBRUARY = datetime(2024, 2, 1)
KNOWN = make_short_id("a", 1)
UNKNOWN = make_short_id("a", 9)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_receipt(
    number: int, user: int | None = None, tail: str = "00000000", **fields
) -> str:
    return document(
        full_id("c", number, tail), userId=user and full_id("a", user), **fields
    )


def listing(*entries: tuple) -> str:
    """Build a receipt document with no ID from (barcode, optional brand code) tuples."""
    return json.dumps({"rewardsReceiptItemList": table("barcode brandCode", *entries)})


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Three receipts and seven line items, covering null and dangling foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        dim_users=table(
            "_id state createddate lastlogin active sign_up_source",
            ("u1", "WI", END_OF_JANUARY, None, True, "Email"),
            ("u2", "", datetime(2024, 1, 1), None, None, "Email"),
            ("u3", None, datetime(2024, 3, 1), START_OF_FEBRUARY, True, None),
        ),
        dim_brands=table(
            "_id name category cpg",
            ("b1", "Acme", "Tea", "m1"),
            ("b2", "Bolt", "Tea", None),
        ),
        dim_items=table(
            "_id barcode brand_id",
            *[
                ("i1", "1", "b1"),
                ("i2", "2", "b2"),
                ("i3", "3", None),
                ("i4", "4", "gone"),
            ],
        ),
        fact_receipts=table(
            "_id user_id date_scanned total_spent purchased_item_count",
            ("r1", "u1", END_OF_JANUARY, Decimal(7), 4),
            ("r2", "u1", START_OF_FEBRUARY, Decimal("8.01"), None),
            ("r3", "u3", START_OF_FEBRUARY, None, 2),
        ),
        fact_receipt_items=table(
            "_id receipt_id item_id final_price quantity_purchased",
            ("l1", "r1", "i1", Decimal(1), 2),
            ("l2", "r1", "i2", Decimal(2), 1),
            ("l3", "r1", "i3", Decimal(4), 1),
            ("l4", "r2", "i1", Decimal(8), None),
            ("l5", "r2", "i4", None, None),
            ("l6", "gone", "i1", Decimal(16), 1),
            ("l7", "gone", None, Decimal(32), 1),
        ),
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    """Export lines covering every possible load outcome."""
    scanned_in_january = {"dateScanned": {"$date": 1706745599000}}
    return write_tables(
        tmp_path_factory.mktemp("delivery"),
        dim_users=[{"_id": KNOWN}],
        dim_brands=table(
            "_id barcode name", ("b", "7", "Old"), ("c", None, "C"), ("d", None, "D")
        ),
        fact_receipts=[{"_id": make_short_id("c", 5)}],
        brand_export=export(
            [
                document(full_id("b", 1), barcode="7", name="N"),
                document(full_id("b", 2), name="N"),
            ]
        ),
        receipt_export=export(
            [
                make_receipt(1, 1, totalSpent=6, **scanned_in_january),
                make_receipt(2, 9, totalSpent="1.50", **scanned_in_january),
                make_receipt(
                    2, 1
                ),  # A later duplicate is ignored even if its user exists
                make_receipt(3, 9, totalSpent=0.5, **scanned_in_january),
                make_receipt(4, 9, totalSpent="many"),
                make_receipt(5),
                make_receipt(1, 1, tail="ffffffff"),
                document(full_id("C", 1, "FFFFFFFF")),
                "{}",
                "{",
            ]
        ),
    )


def test_orphan_receipts(spark, delivery):
    assert collect_sorted_tuples(jobs.orphan_receipts(spark, delivery)) == [
        (2, make_short_id("c", 2), UNKNOWN, END_OF_JANUARY, Decimal("1.5"), None, 2, 2),
        (4, make_short_id("c", 3), UNKNOWN, END_OF_JANUARY, Decimal("0.5"), None, 2, 2),
    ]


def test_underreported_spend_by_month(spark, delivery):
    assert collect_sorted_tuples(
        jobs.underreported_spend_by_month(spark, delivery)
    ) == [
        (None, 3, 0, 0, 0, 0, None),
        (JANUARY, 3, 8, 2, 2, 1, 0.25),
    ]


def test_load_reconciliation(spark, delivery):
    actual = collect_sorted_tuples(
        jobs.load_reconciliation(spark, delivery).drop("delivered_on")
    )
    assert actual[:2] == [
        ("brand_export", "barcode_taken", 1),
        ("brand_export", "no_key", 1),
    ]
    single_counts = dict.fromkeys(
        ["inserted", "repeat", "invalid", "stored", "no_key", "malformed"], 1
    )
    assert {outcome: n for _, outcome, n in actual[2:]} == {
        **single_counts,
        "orphan": 2,
        "collision": 2,
    }


def test_check_unique_keys(spark, delivery):
    assert collect_sorted_tuples(jobs.check_unique_keys(spark, delivery)) == [
        ("brand_barcode", "7", 1, 1, 1),
        ("receipt_id", make_short_id("c", 1), 3, 0, 1),
        ("receipt_id", make_short_id("c", 2), 2, 0, 2),
        ("receipt_id", make_short_id("c", 5), 1, 1, 6),
    ]


def test_short_id_collisions(spark, delivery):
    assert collect_sorted_tuples(jobs.short_id_collisions(spark, delivery)) == [
        ("receipt_export", make_short_id("c", 1), 2, 3, 1, full_id("c", 1))
    ]


def test_signup_cohort_activity(spark, shop):
    assert collect_sorted_tuples(jobs.signup_cohort_activity(spark, shop)) == [
        (JANUARY, 0, 2, 1, 1, 7, 0.5),
        (JANUARY, 1, 2, 1, 1, Decimal("8.01"), 0.5),
    ]


def test_review_missing_logins(spark, shop):
    actual = collect_sorted_tuples(jobs.review_missing_logins(spark, shop))
    assert actual == [(None, 1, 0, 0, 0, 0), ("Email", 2, 2, 1, 1, 1)]


def test_brand_link_coverage(spark, shop):
    assert collect_sorted_tuples(jobs.brand_link_coverage(spark, shop)) == [
        (None, "linked", 1, 16, 1 / 2),
        (None, "no_item", 1, 32, 1 / 2),
        (JANUARY, "linked", 2, 3, 2 / 3),
        (JANUARY, "no_brand", 1, 4, 1 / 3),
        (FEBRUARY, "linked", 1, 8, 1 / 2),
        (FEBRUARY, "unknown_brand", 1, 0, 1 / 2),
    ]


def test_profile_warehouse_columns(spark, shop):
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(jobs.profile_warehouse_columns(spark, shop))
    }
    assert len(profiles) == 47
    assert profiles["dim_users", "state"] == (3, 1, 1, 2, 1 / 3)
    assert profiles["dim_users", "role"] == (3, 3, 0, 0, 1)
    assert profiles["fact_receipt_items", "quantity_purchased"] == (7, 2, 0, 2, 2 / 7)


def test_check_foreign_keys(spark, shop):
    assert collect_sorted_tuples(jobs.check_foreign_keys(spark, shop)) == [
        ("dim_items", "brand_id", 4, 1, 1, 1, False),
        ("fact_receipt_items", "item_id", 7, 1, 0, 0, True),
        ("fact_receipt_items", "receipt_id", 7, 0, 2, 1, False),
        ("fact_receipts", "user_id", 3, 0, 0, 0, True),
    ]


def test_reconcile_receipt_totals(spark, shop):
    actual = collect_sorted_tuples(jobs.reconcile_receipt_totals(spark, shop))
    assert actual == [("r2", 2, 8, 0, Decimal("0.01"), 0), ("r3", 0, 0, 0, 0, 2)]


def test_receipt_line_mart(spark, shop):
    columns = "receipt_id", "line_id", "user_state", "barcode", "brand_id", "brand_name"
    assert collect_sorted_tuples(jobs.receipt_line_mart(spark, shop), *columns) == [
        ("r1", "l1", "WI", "1", "b1", "Acme"),
        ("r1", "l2", "WI", "2", "b2", "Bolt"),
        ("r1", "l3", "WI", "3", None, None),
        ("r2", "l4", "WI", "1", "b1", "Acme"),
        ("r2", "l5", "WI", "4", "gone", None),
        ("r3", None, None, None, None, None),
    ]


def test_category_spend_rollup(spark, shop):
    assert collect_sorted_tuples(jobs.category_spend_rollup(spark, shop)) == [
        ("category", "Tea", None, 3, 2, 11),
        ("manufacturer", "Tea", None, 1, 1, 2),
        ("manufacturer", "Tea", "m1", 2, 2, 9),
        ("total", None, None, 3, 2, 11),
    ]


def test_flag_scan_lag(spark, make_data):
    bands = {
        -1: "negative",
        0: "normal",
        100: "normal",
        101: "over_100",
        150: "over_100",
    }
    bands |= {151: "over_150", 1000: "over_150", 1001: "over_1000"}
    # Purchase at 23:59:59 and scan at midnight to verify that lag is counted in calendar days.
    lagged_receipts = [
        (str(n), END_OF_JANUARY, START_OF_FEBRUARY + timedelta(n - 1)) for n in bands
    ]
    rows = table(
        "_id purchase_date date_scanned",
        *lagged_receipts,
        ("undated", END_OF_JANUARY, None),
    )
    actual = collect_sorted_tuples(
        jobs.flag_scan_lag(spark, make_data(fact_receipts=rows)), "lag_days", "lag_band"
    )
    assert actual == [(None, "unknown"), *bands.items()]


def test_monthly_top_brands_without_late_scans(spark, make_data):
    purchase_dates = {
        "100": datetime(2023, 10, 24),
        "101": datetime(2023, 10, 23, 23, 59),
        "none": None,
    }
    lines = [("100", "b"), ("101", "b"), ("101", "b"), ("none", "a"), ("101", "c")]
    data_dir = make_data(
        dim_items=table("_id barcode brand_id", *((brand,) * 3 for brand in "abc")),
        fact_receipts=table(
            "_id purchase_date date_scanned",
            *((*row, START_OF_FEBRUARY) for row in purchase_dates.items()),
        ),
        fact_receipt_items=table("receipt_id item_id", *lines),
    )
    assert collect_sorted_tuples(
        jobs.monthly_top_brands_without_late_scans(spark, data_dir)
    ) == [
        (FEBRUARY, 1, "a", None, 1, 0),
        (FEBRUARY, 2, "b", None, 1, 2),
    ]


def test_check_receipt_timeline(spark, make_data):
    now = START_OF_FEBRUARY
    just_before = START_OF_FEBRUARY - timedelta(milliseconds=1)
    rows = table(
        "_id purchase_date date_scanned create_date modify_date finished_date points_awarded_date",
        ("equal", *[now] * 6),
        ("nulls", now, None, None, END_OF_JANUARY, END_OF_JANUARY, END_OF_JANUARY),
        (
            "wrong",
            now + timedelta(seconds=2.9),
            now,
            now,
            just_before,
            END_OF_JANUARY,
            just_before,
        ),
    )
    assert collect_sorted_tuples(
        jobs.check_receipt_timeline(spark, make_data(fact_receipts=rows))
    ) == [
        ("wrong", "awarded_before_scanned", 0),
        ("wrong", "finished_before_scanned", 1),
        ("wrong", "modified_before_created", 0),
        ("wrong", "scanned_before_purchase", 2),
    ]


def test_duplicate_scans(spark, make_data):
    scans = {
        "a": (None, None, "xy"),
        "b": ("u", END_OF_JANUARY, "yx"),
        "c": ("u", END_OF_JANUARY, "xxy"),
        "d": ("u", START_OF_FEBRUARY, "x"),
        "e": ("u", START_OF_FEBRUARY, [None]),
        "f": ("u", START_OF_FEBRUARY, [None]),
    }
    data_dir = make_data(
        fact_receipts=table(
            "_id user_id date_scanned purchase_date total_spent",
            *(
                (receipt_id, *scan[:2], END_OF_JANUARY, Decimal(5))
                for receipt_id, scan in scans.items()
            ),
        ),
        fact_receipt_items=table(
            "receipt_id item_id",
            *(
                (receipt_id, item_id)
                for receipt_id in scans
                for item_id in scans[receipt_id][2]
            ),
        ),
    )
    actual = collect_sorted_tuples(jobs.duplicate_scans(spark, data_dir))
    assert actual == [("a", "b", False, None), ("c", "b", True, None)]


def test_flagged_item_review_queue(spark, make_data):
    low_price, high_price = Decimal(1), Decimal(2)
    lines = table(
        "item_id needs_review user_flagged_new_item user_flagged_barcode user_flagged_price "
        "final_price",
        ("flagged", True, True, None, None, low_price),
        ("flagged", None, None, "01", high_price, low_price),
        ("flagged", False, False, "1", low_price, low_price),
        ("quiet", None, False, "", high_price, None),
        ("gone", True, True, None, None, None),
    )
    items = table("_id barcode", ("flagged", "1"), ("quiet", "2"))
    data_dir = make_data(dim_items=items, fact_receipt_items=lines)
    actual = collect_sorted_tuples(jobs.flagged_item_review_queue(spark, data_dir))
    assert actual == [("flagged", "1", 3, 2, 1, 1, 1, 1)]


@pytest.fixture(scope="module")
def coded(tmp_path_factory) -> str:
    """Barcode 1 has no brand code at first, 2 has tied codes, and 3 has one valid code."""
    lines = [
        listing(("1",), ("1", "A"), ("1", "A"), ("1", "B"), ("1", "a"), ("", "A")),
        listing(("2", "B"), ("2", "A"), ("2", ""), ("3", "B"), ("3", 7)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("coded"),
        dim_brands=table("_id brand_code", ("b1", "A"), ("b3", "B"), ("b2", "B")),
        dim_items=table("_id barcode", ("i1", "1"), ("i2", "2"), ("i3", "3")),
        receipt_export=export(lines),
    )


def test_brand_code_match_report(spark, coded):
    assert collect_sorted_tuples(jobs.brand_code_match_report(spark, coded)) == [
        (None, 2, 2, 0, "missing"),
        ("", 1, 1, 0, "unknown"),
        ("A", 3, 2, 1, "matched"),
        ("B", 3, 3, 2, "ambiguous"),
        ("a", 1, 1, 0, "unknown"),
    ]


def test_barcode_conflicts(spark, coded):
    actual = collect_sorted_tuples(jobs.barcode_conflicts(spark, coded))
    assert actual == [("1", 5, 3, None, "A", 2), ("2", 3, 2, "B", "A", 1)]


def test_relink_items_from_receipts(spark, coded):
    actual = collect_sorted_tuples(
        jobs.relink_items_from_receipts(spark, coded), "_id", "brand_id", "filled"
    )
    assert actual == [("i1", "b1", True), ("i2", None, False), ("i3", "b2", True)]


def test_approx_frequent_unlinked_barcodes(spark, make_data):
    barcodes = (
        ["linked"] * 50 + ["unlinked"] * 5 + ["unknown"] * 6 + [*map(str, range(1989))]
    )
    data_dir = make_data(
        dim_items=table(
            "_id barcode brand_id", ("i1", "linked", "b"), ("i2", "unlinked", None)
        ),
        receipt_export=export([listing(*zip(barcodes))]),
    )
    actual = collect_sorted_tuples(
        jobs.approx_frequent_unlinked_barcodes(spark, data_dir)
    )
    assert actual == [("unknown", 6, 2000), ("unlinked", 5, 2000)]


def test_profile_export_fields(spark, make_data):
    lines = [r'{"a": "1", "rewardsReceiptItemList": [{"a": null, "b": {"c": 1}}, 7]}']
    data_dir = make_data(
        receipt_export=export([*lines, '{"a": "x", "A": true}', '{"a": 1'])
    )
    actual = collect_sorted_tuples(jobs.profile_export_fields(spark, data_dir))
    assert {row[:2] for row in actual} == {("receipt_export", FIRST_DELIVERY_DATE)}
    assert [row[2:] for row in actual] == [
        ("document", "A", "boolean", 1),
        ("document", "a", "string", 2),
        ("document", "rewardsReceiptItemList", "array", 1),
        ("item", "a", "null", 1),
        ("item", "b", "object", 1),
    ]
