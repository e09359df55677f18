"""Tests for incremental loads: deliveries, retries, failures and strict mode, on synthetic data."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    document,
    export,
    full_id,
    read_table,
    rows,
    run_sql,
    collect_sorted_tuples,
)
from tillroll import jobs
from tillroll.check_sql import load_check_sql, expand_includes
from tillroll.model import LINES, TABLES
from tillroll.plans.loading.gate import DeliveryRejectedError
from tillroll.plans.quality.keys import IntegrityError, require_integrity
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse


def compute_reference_delivery_log(data_dir: str) -> list[tuple]:
    """Compute the expected delivery log by loading records sequentially and checking their keys."""
    parsed_ctes = expand_includes("WITH\n-- include sources/sql/parsed_exports.sql\n")
    users, brands, receipts, entries = (
        run_sql(data_dir, f"{parsed_ctes} FROM {name} ORDER BY ALL")
        for name in (
            "user_documents",
            "brand_documents",
            "receipt_documents",
            "entries",
        )
    )
    stored = {name: read_table(data_dir, name) for name in TABLES}

    def key_exists(table, column, value):
        return value is not None and any(row[column] == value for row in stored[table])

    def deduplicate(records, *keys):
        unique_records = []
        for record in records:
            if not any(
                record[key] == other[key] for key in keys for other in unique_records
            ):
                unique_records.append(record)
        return unique_records

    def insert_if_absent(table, record, allowed=True):
        if allowed and record["valid"] and not key_exists(table, "_id", record["_id"]):
            stored[table].append(record)

    lines_with_barcode = run_sql(
        data_dir,
        f"{parsed_ctes} SELECT line_no FROM brand_documents "
        "WHERE json_type(doc, '/barcode') IN ('VARCHAR', 'NULL')",
    )
    log = []
    for day in sorted({record["delivered_on"] for record in users + brands + receipts}):
        counts_before = {name: len(table) for name, table in stored.items()}
        keyed_users, keyed_brands, keyed_receipts = (
            [
                record
                for record in records
                if record["delivered_on"] == day and record["full_id"]
            ]
            for records in (users, brands, receipts)
        )
        receipt_id_by_line = {
            r["line_no"]: r["_id"] for r in receipts if r["delivered_on"] == day
        }
        delivered_entries = [
            entry for entry in entries if entry["line_no"] in receipt_id_by_line
        ]

        for user in deduplicate(keyed_users, "full_id"):
            insert_if_absent("dim_users", user)
        keyed_brands = [
            brand
            for brand in keyed_brands
            if {"line_no": brand["line_no"]} in lines_with_barcode
        ]
        for brand in deduplicate(keyed_brands, "full_id", "barcode"):
            insert_if_absent(
                "dim_brands",
                brand,
                not key_exists("dim_brands", "barcode", brand["barcode"]),
            )
        for entry in deduplicate(delivered_entries, "barcode"):
            if not entry["bad_item_members"] and not key_exists(
                "dim_items", "barcode", entry["barcode"]
            ):
                stored["dim_items"].append(entry)
        for receipt in deduplicate(keyed_receipts, "full_id"):
            user_id = receipt["user_id"]
            insert_if_absent(
                "fact_receipts",
                receipt,
                user_id is None or key_exists("dim_users", "_id", user_id),
            )
        for entry in delivered_entries:
            if entry["valid_line"] and key_exists(
                "fact_receipts", "_id", receipt_id_by_line[entry["line_no"]]
            ):
                stored["fact_receipt_items"].append(entry)
        log += [
            (day, name, len(table) - counts_before[name], len(table))
            for name, table in stored.items()
        ]
    return sorted(log)


def version(spark, warehouse_dir):
    return Tables(spark, warehouse_dir).manifest.version


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_delivery_load_matches_reference_and_is_idempotent(
    spark, request, data, warehouse_dir
):
    data_dir = request.getfixturevalue(data)
    expected = compute_reference_delivery_log(data_dir)
    assert (
        collect_sorted_tuples(
            jobs.load_deliveries_in_order(spark, data_dir, warehouse_dir)
        )
        == expected
    )

    loaded_version = version(spark, warehouse_dir)
    assert (
        collect_sorted_tuples(
            jobs.load_deliveries_in_order(spark, data_dir, warehouse_dir)
        )
        == expected
    )
    assert version(spark, warehouse_dir) == loaded_version


def test_load_resumes_after_failed_line_item_write(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    original_write = Warehouse.write

    def write_then_fail(warehouse, change):
        folder = original_write(warehouse, change)
        if change.table == LINES.name:
            raise OSError("made-up failure")
        return folder

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Warehouse, "write", write_then_fail)
        jobs.update_warehouse(spark, awkward_dir, warehouse_dir)
    after_failure = Tables(spark, warehouse_dir)
    assert after_failure.lines.count() == len(read_table(awkward_dir, LINES.name))
    assert after_failure.receipts.count() > len(
        read_table(awkward_dir, "fact_receipts")
    )

    expected = run_sql(awkward_dir, load_check_sql(jobs.update_warehouse))
    for _ in range(2):
        assert_same_rows(
            rows(jobs.update_warehouse(spark, awkward_dir, warehouse_dir)), expected
        )
        assert version(spark, warehouse_dir) == after_failure.manifest.version + 1


def test_strict_load_stops_before_delivery_with_invalid_value(
    spark, make_data, warehouse_dir
):
    accepted_export = export(
        [document(full_id("a", 1)), "not JSON, which is only skipped"]
    )
    rejected_lines = [document(full_id("a", 2)), document(full_id("a", 3), state="WIS")]
    data_dir = make_data(
        user_export=accepted_export
        + export(rejected_lines, date(2024, 10, 1), start=10)
    )
    with pytest.raises(
        DeliveryRejectedError,
        match="2024-10-01: user_export has 1 blocking lines from 11",
    ):
        jobs.load_deliveries_in_order(spark, data_dir, warehouse_dir, strict=True)
    assert Tables(spark, warehouse_dir).users.count() == 1


@pytest.mark.parametrize("job", [jobs.upsert_latest_receipts, jobs.upsert_user_logins])
def test_upsert_is_idempotent(spark, awkward_dir, warehouse_dir, job):
    first_run_df = job(spark, awkward_dir, warehouse_dir)
    quarantined_count = Tables(spark, warehouse_dir).read("quarantine").count()
    rerun_df = job(spark, awkward_dir, warehouse_dir)

    assert collect_sorted_tuples(rerun_df.select("action").distinct()) == [("kept",)]
    assert collect_sorted_tuples(rerun_df.drop("action")) == collect_sorted_tuples(
        first_run_df.drop("action")
    )
    assert (
        Tables(spark, warehouse_dir).read("quarantine").count() == quarantined_count > 0
    )


def test_admitting_orphan_receipts_preserves_referential_integrity(
    spark, make_data, warehouse_dir
):
    lines = [document(full_id("c", n), userId=full_id("a", 1)) for n in range(2)]
    data_dir = make_data(receipt_export=export(lines))
    placeholder_counts = [
        jobs.admit_orphan_receipts(spark, data_dir, warehouse_dir).count()
        for _ in range(2)
    ]

    tables = Tables(spark, warehouse_dir)
    assert placeholder_counts == [1, 0]
    assert collect_sorted_tuples(tables.users.drop("_id")) == [
        (None, None, None, "CONSUMER", None, None)
    ]
    require_integrity(tables)


def test_parked_receipts_preserve_raw_line(spark, awkward_dir, warehouse_dir):
    parked_df = jobs.replay_parked_receipts(spark, awkward_dir, warehouse_dir)
    raw_lines = {
        line["line_no"]: line["raw_line"]
        for line in read_table(awkward_dir, "receipt_export")
    }
    pending = [
        (line_no, raw_lines[line_no])
        for (line_no,) in collect_sorted_tuples(
            parked_df.filter("released_on IS NULL"), "line_no"
        )
    ]

    tables = Tables(spark, warehouse_dir)
    assert (
        collect_sorted_tuples(tables.read("parked_receipts"), "line_no", "raw_line")
        == pending
    )
    assert tables.read("released_receipts").count() == parked_df.count() - len(pending)


def test_every_line_is_either_quarantined_or_keyed(spark, awkward_dir, warehouse_dir):
    quarantined_df = jobs.quarantine_malformed_lines(spark, awkward_dir, warehouse_dir)
    keyed_df = (
        Tables(spark, warehouse_dir)
        .read("sorted_export_lines")
        .filter("verdict = 'keyed'")
    )
    combined_df = quarantined_df.union(keyed_df.drop("verdict")).drop("reason")
    assert collect_sorted_tuples(combined_df) == collect_sorted_tuples(
        Tables(spark, awkward_dir).all_exports(), *combined_df.columns
    )


def test_new_brand_with_existing_barcode_is_quarantined(
    spark, make_data, warehouse_dir
):
    line = document(full_id("b", 2), barcode="7", name="Newcomer")
    data_dir = make_data(
        dim_brands=[{"_id": "b", "barcode": "7", "name": "Old"}],
        brand_export=export([line]),
    )
    assert jobs.load_brands(spark, data_dir, warehouse_dir).count() == 1
    quarantine_df = Tables(spark, warehouse_dir).read("quarantine")
    assert collect_sorted_tuples(quarantine_df, "reason", "raw_text") == [
        ("barcode_taken", line)
    ]


def test_duplicate_and_dangling_keys_fail_integrity_check(spark, awkward_dir):
    with pytest.raises(
        IntegrityError, match="dim_items.barcode: 2 repeated.*user_id: 2 dangling"
    ):
        require_integrity(Tables(spark, awkward_dir))
