"""End-to-end CLI tests that run three small synthetic exports from text files to final reports.

The expected values were calculated by hand.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import document, full_id, make_short_id, collect_sorted_tuples
from tillroll import cli, jobs
from tillroll.sources.tables import Tables

COHORT_START_MS = (
    1614506400000  # 2021-02-28 10:00, six months before the latest signup (31 August)
)
OCTOBER_START_MS = 1633046400000
MS_PER_DAY = 86_400_000


def make_json_date(epoch_ms):
    return {"$date": epoch_ms}


def make_user(number, id_suffix="00000000", **fields):
    return document(full_id("a", number, id_suffix), **fields)


def make_brand(number, barcode, name, **fields):
    return document(full_id("b", number), barcode=barcode, name=name, **fields)


def make_receipt(number, user_number, *items, **fields):
    user_id = user_number and full_id("a", user_number)
    return document(
        full_id("c", number), userId=user_id, rewardsReceiptItemList=items, **fields
    )


def make_receipt_item(barcode, brand_code=None, price=0):
    return {"barcode": barcode, "brandCode": brand_code, "finalPrice": price}


EXPORTS = {
    "user_export": [
        make_user(
            1,
            state="WI",
            createdDate=make_json_date(1630404000000),
            lastLogin=make_json_date(OCTOBER_START_MS),
            active=True,
        ),
        make_user(1, state="ZZ"),
        make_user(1, "ffffffff", state="YY"),
        make_user(2, createdDate=make_json_date(COHORT_START_MS)),
        make_user(
            3,
            createdDate=make_json_date(COHORT_START_MS - 1),
            role="staff",
            active=None,
        ),
        make_user(4, lastLogin=make_json_date(0)),
        '{"_id":',
    ],
    "brand_export": [
        make_brand(1, "1", "Alpha", brandCode="ALPHA"),
        make_brand(2, "1", "Lost to a barcode"),
        make_brand(2, "2", "Beta", brandCode="BETA"),
        make_brand(1, "3", "Lost to an id"),
        make_brand(3, "3", "Alpha", brandCode="ALPHA2"),
        make_brand(4, "4", "No Code"),
        make_brand(5, "5", "Late Beta", brandCode="BETA"),
    ],
    "receipt_export": [
        make_receipt(
            *(
                1,
                1,
                make_receipt_item("001", "ALPHA", "2.675"),
                make_receipt_item("001", "BETA", 1),
            ),
            *(
                make_receipt_item("002", "BETA", "4.00"),
                make_receipt_item(None, price="9.00"),
                make_receipt_item(""),
            ),
            dateScanned=make_json_date(OCTOBER_START_MS),
            purchaseDate=make_json_date(OCTOBER_START_MS - 101 * MS_PER_DAY),
            rewardsReceiptStatus="FINISHED",
            totalSpent="10.00",
            purchasedItemCount=3,
        ),
        make_receipt(
            *(
                2,
                2,
                make_receipt_item("003", "ALPHA2", "5.00"),
                make_receipt_item("002"),
                make_receipt_item("004", price="1.00"),
            ),
            dateScanned=make_json_date(OCTOBER_START_MS - 1),
            purchaseDate=make_json_date(OCTOBER_START_MS - 101 * MS_PER_DAY),
            rewardsReceiptStatus="FINISHED",
        ),
        make_receipt(
            *(
                3,
                3,
                make_receipt_item("002", price="3.50"),
                make_receipt_item("004", "ALPHA", "4.00"),
            ),
            dateScanned=make_json_date(OCTOBER_START_MS + MS_PER_DAY),
            rewardsReceiptStatus="REJECTED",
            totalSpent=7.5,
            purchasedItemCount="2",
        ),
        make_receipt(4, 9, make_receipt_item("005", "BETA", "8.00")),
        make_receipt(4, 1),
        make_receipt(
            5,
            None,
            dateScanned=make_json_date(OCTOBER_START_MS + 31 * MS_PER_DAY),
            rewardsReceiptStatus="SUBMITTED",
        ),
        make_receipt(1, None, make_receipt_item("001", price="1.00")),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    warehouse_dir = str(folder / "warehouse")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        for name, lines in EXPORTS.items():
            (folder / name).write_text("\n".join(lines))
            cli.main(
                [
                    "import",
                    name,
                    str(folder / name),
                    warehouse_dir,
                    "--delivered-on",
                    "2021-11-02",
                ]
            )
        output_args = ["--output", str(folder / "answers")]
        cli.main(
            [
                "run",
                "exports_to_answers",
                warehouse_dir,
                "--warehouse",
                warehouse_dir,
                *output_args,
            ]
        )
        yield folder


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder / "warehouse")


def test_user_load_keeps_first_duplicate_and_defaults_missing_fields(tables):
    assert collect_sorted_tuples(
        tables.users, "_id", "state", "role", "active", "lastlogin"
    ) == [
        (make_short_id("a", 1), "WI", "CONSUMER", True, datetime(2021, 10, 1)),
        (make_short_id("a", 2), None, "CONSUMER", False, None),
        (make_short_id("a", 3), None, "STAFF", None, None),
        (make_short_id("a", 4), None, "CONSUMER", False, None),
    ]


def test_dropped_brand_does_not_reserve_its_id_or_barcode(tables):
    assert collect_sorted_tuples(tables.brands, "_id", "barcode") == [
        (make_short_id("b", n), str(n)) for n in range(1, 6)
    ]


def test_item_brand_comes_from_first_entry_even_on_dropped_receipt(tables):
    expected_brand_ids = [
        number and make_short_id("b", number) for number in (1, 2, 3, None, 2)
    ]
    assert [
        brand_id
        for _, brand_id in collect_sorted_tuples(tables.items, "barcode", "brand_id")
    ] == expected_brand_ids


def test_duplicate_receipt_appends_lines_unless_first_copy_is_orphaned(tables):
    assert collect_sorted_tuples(tables.receipts, "_id") == [
        (make_short_id("c", n),) for n in (1, 2, 3, 5)
    ]
    assert [
        count
        for _, count in collect_sorted_tuples(
            tables.lines.groupBy("receipt_id").count()
        )
    ] == [4, 3, 2]


def test_rejected_records_are_quarantined_or_logged_as_skipped(tables):
    quarantined = collect_sorted_tuples(
        tables.read("quarantine"), "export_name", "line_no", "reason", "raw_text"
    )
    assert quarantined == [("user_export", 7, "malformed", '{"_id":')]
    assert collect_sorted_tuples(
        tables.read("skipped_documents"), "reason", "line_no", "missing_id"
    ) == [
        ("unknown_receipt", 4, make_short_id("c", 4)),
        ("unknown_receipt", 5, make_short_id("c", 4)),
        ("unknown_user", 4, make_short_id("a", 9)),
    ]


def test_warehouse_build_preserves_imported_exports(tables):
    assert tables.all_exports().count() == 21


def test_report_output_matches_expected_values(spark, folder):
    assert collect_sorted_tuples(spark.read.parquet(str(folder / "answers"))) == [
        ("avg_spend_by_status", "FINISHED", 5),
        ("avg_spend_by_status", "REJECTED", 7.5),
        ("items_by_status", "FINISHED", 3),
        ("items_by_status", "REJECTED", 2),
        ("quality_audit", "late_scan_count", 1),
        ("quality_audit", "proportion_null_brand_code", 0.2),
        ("quality_audit", "proportion_null_lastlogin", 0.75),
        ("quality_audit", "proportion_of_brand_id_null", 0.2),
        ("top_brands_by_cohort_spend", "Alpha", 9.68),
        ("top_brands_by_cohort_spend", "Beta", 4),
        ("top_brands_by_cohort_transactions", "Alpha", 2),
        ("top_brands_by_cohort_transactions", "Beta", 2),
        ("top_brands_latest_month", make_short_id("b", 1), 3),
        ("top_brands_latest_month", make_short_id("b", 2), 2),
        ("top_brands_previous_month", make_short_id("b", 2), 1),
        ("top_brands_previous_month", make_short_id("b", 3), 1),
    ]


def test_cli_prints_report_with_given_parameters(folder, capsys):
    cli.main(
        ["run", "top_brands_latest_month", str(folder / "warehouse"), "--set", "k=1"]
    )
    stdout = capsys.readouterr().out
    assert "Alpha" in stdout and "Beta" not in stdout


def test_cli_rejects_unknown_job_parameter():
    with pytest.raises(SystemExit, match="takes no warehouse_dir"):
        cli.main(["run", "quality_audit", "somewhere", "--warehouse", "elsewhere"])


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [
        name for name, description in listed_jobs if description.endswith(".")
    ] == jobs.__all__
