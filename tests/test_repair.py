"""Tests for repair job writes and for the two jobs whose results can't be verified in SQL."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_table,
    rows,
    run_sql,
    collect_sorted_tuples,
)
from tillroll import jobs
from tillroll.check_sql import load_check_sql
from tillroll.functions.json_edit import set_field_in_json_array
from tillroll.model import ITEM_LIST, TABLES
from tillroll.sources.tables import Tables


def test_cascade_delete_removes_only_reported_rows_and_creates_no_orphans(
    spark, awkward_dir, warehouse_dir
):
    deleted_keys = set(
        collect_sorted_tuples(
            jobs.cascade_delete(spark, awkward_dir, warehouse_dir), "table_name", "_id"
        )
    )
    tables = Tables(spark, warehouse_dir)

    assert tables.manifest.version == 1
    for name in TABLES:
        expected = [
            row
            for row in read_table(awkward_dir, name)
            if (name, row["_id"]) not in deleted_keys
        ]
        assert_same_rows(rows(tables.read(name)), expected)
    violations_before, violations_after = (
        set(
            collect_sorted_tuples(
                jobs.key_violations(spark, data_dir).drop("row_count")
            )
        )
        for data_dir in (awkward_dir, warehouse_dir)
    )
    assert violations_after <= violations_before
    assert jobs.cascade_delete(spark, awkward_dir, warehouse_dir).isEmpty()


@pytest.mark.parametrize(
    "job, table, flag",
    [
        (jobs.detach_deleted_brands, "dim_items", "detached"),
        (jobs.backfill_item_brands, "dim_items", "filled"),
        (jobs.backfill_brand_codes, "dim_brands", "filled"),
    ],
)
def test_repair_updates_one_column_and_is_idempotent(
    spark, awkward_dir, warehouse_dir, job, table, flag
):
    result_df = job(spark, awkward_dir, warehouse_dir)
    results_by_id = {row["_id"]: row for row in rows(result_df.drop(flag))}
    expected = [
        {**row, **results_by_id[row["_id"]]} for row in read_table(awkward_dir, table)
    ]

    assert not result_df.filter(flag).isEmpty()
    assert job(spark, awkward_dir, warehouse_dir).filter(flag).isEmpty()
    assert_same_rows(rows(Tables(spark, warehouse_dir).read(table)), expected)


@pytest.mark.parametrize(
    "job, log, changed",
    [
        (jobs.repair_brand_links, "repaired_brand_links", ["dim_brands", "dim_items"]),
        (jobs.merge_duplicate_brands, "merged_brands", ["dim_brands", "dim_items"]),
        (jobs.apply_barcode_corrections, "moved_lines", ["fact_receipt_items"]),
    ],
)
def test_logged_repair_commits_once_and_is_idempotent(
    spark, sample_dir, warehouse_dir, job, log, changed
):
    for _ in range(2):
        job(spark, sample_dir, warehouse_dir).collect()
        manifest_entries = Tables(spark, warehouse_dir).manifest.tables.items()
        versions = {
            name: table.version for name, table in manifest_entries if table.version
        }
        assert versions == dict.fromkeys([*changed, log], 1)


def test_barcode_corrections_follow_chains_and_skip_cycles(
    spark, make_data, warehouse_dir
):
    corrections = [
        ("a", "b"),
        ("a", None),
        ("b", "c"),
        ("x", "y"),
        ("y", "x"),
        ("z", "unknown"),
    ]
    data_dir = make_data(
        dim_items=[{"_id": item_id, "barcode": item_id} for item_id in "abcxyz"],
        fact_receipt_items=[
            {"_id": str(n), "item_id": item_id, "user_flagged_barcode": flagged_barcode}
            for n, (item_id, flagged_barcode) in enumerate(corrections)
        ],
    )
    moved_lines_df = jobs.apply_barcode_corrections(spark, data_dir, warehouse_dir)
    assert collect_sorted_tuples(moved_lines_df, "line_id", "hops") == [
        ("0", 2),
        ("1", 2),
        ("2", 1),
    ]
    lines = collect_sorted_tuples(
        Tables(spark, warehouse_dir).lines, "item_id", "user_flagged_barcode"
    )
    assert lines == [("c", None)] * 3 + corrections[3:]


def test_canonical_brand_inherits_items_and_brand_code_from_duplicates(
    spark, make_data, warehouse_dir
):
    brands = [
        ("1", "7", ""),
        ("2", "7", "Z"),
        ("3", "8", "Z"),
        ("4", "8", "M"),
        ("5", None, ""),
    ]
    data_dir = make_data(
        dim_brands=[
            dict(zip(("_id", "barcode", "brand_code"), brand)) for brand in brands
        ],
        dim_items=[{"_id": brand_id, "brand_id": brand_id} for brand_id in "459"],
    )
    jobs.merge_duplicate_brands(spark, data_dir, warehouse_dir)
    tables = Tables(spark, warehouse_dir)
    assert collect_sorted_tuples(tables.brands, "_id", "brand_code") == [
        ("1", "M"),
        ("5", ""),
    ]
    assert collect_sorted_tuples(tables.items, "_id", "brand_id") == [
        ("4", "1"),
        ("5", "5"),
        ("9", "9"),
    ]


def test_removes_brands_with_delete_requests(spark, make_data, warehouse_dir):
    data_dir = make_data(
        dim_brands=[{"_id": "gone", "name": "Gone"}, {"_id": "kept", "name": "Kept"}],
        delete_requests=[
            {"request_id": 1, "entity": "brand", "target_id": "gone"},
            {"request_id": 2, "entity": "item", "target_id": "kept"},
        ],
    )
    jobs.detach_deleted_brands(spark, data_dir, warehouse_dir)
    assert collect_sorted_tuples(Tables(spark, warehouse_dir).brands, "_id") == [
        ("kept",)
    ]


def test_removes_reloaded_lines_and_keeps_repeat_purchases(
    spark, make_data, warehouse_dir
):
    duplicated_item_ids = ["tea", "tea", "rice"] * 2
    data_dir = make_data(
        fact_receipts=[{"_id": "r", "purchased_item_count": 3}],
        fact_receipt_items=[
            {
                "_id": str(n),
                "receipt_id": "r",
                "item_id": item_id,
                "quantity_purchased": 1,
            }
            for n, item_id in enumerate(duplicated_item_ids)
        ],
    )
    removed_counts = [
        jobs.remove_reloaded_lines(spark, data_dir, warehouse_dir).count()
        for _ in range(2)
    ]
    assert removed_counts == [3, 0]
    assert collect_sorted_tuples(Tables(spark, warehouse_dir).lines, "_id") == [
        ("0",),
        ("1",),
        ("2",),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_nearest_branded_item_approximates_brute_force_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    items = {item["_id"]: item for item in read_table(data_dir, "dim_items")}
    tokens = {
        item_id: set(item["description"].lower().split(" ")) - {""}
        for item_id, item in items.items()
        if item["description"] not in (None, "UNKNOWN")
        and item["description"].strip(" ")
    }
    branded_ids = [item_id for item_id in tokens if items[item_id]["brand_id"]]

    def jaccard_similarity(a, b):
        return len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b])

    max_similarity = {
        item_id: max(jaccard_similarity(item_id, other_id) for other_id in branded_ids)
        for item_id in tokens.keys() - branded_ids
    }
    matches = jobs.nearest_branded_item(spark, data_dir).collect()
    best_match_ids = {
        row.item_id for row in matches if row.similarity == max_similarity[row.item_id]
    }
    assert len(best_match_ids) >= 0.95 * sum(
        value >= 0.6 for value in max_similarity.values()
    )
    for item_id, neighbour_id, brand_id, similarity in matches:
        assert similarity == jaccard_similarity(item_id, neighbour_id) >= 0.6
        assert brand_id == items[neighbour_id]["brand_id"]


def test_nearest_branded_item_matches_descriptions_of_different_lengths(
    spark, make_data
):
    token_counts = {
        "a": (7, 11),
        "b": (11, 7),
        "c": (6, 10),
        "d": (12, 20),
        "e": (6, 11),
    }
    items = [
        {
            "_id": f"{prefix}{count}",
            "brand_id": brand_id,
            "description": " ".join(f"{prefix}{i}" for i in range(count)),
        }
        for prefix, pair in token_counts.items()
        for count, brand_id in zip(pair, (None, "brand"))
    ]
    assert sorted(
        jobs.nearest_branded_item(spark, make_data(dim_items=items)).collect()
    ) == [
        ("a7", "a11", "brand", 7 / 11),
        ("b11", "b7", "brand", 7 / 11),
        ("c6", "c10", "brand", 0.6),
        ("d12", "d20", "brand", 0.6),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_receipt_enrichment_only_adds_brand_ids(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    brands = sorted(
        read_table(data_dir, "dim_brands"), key=lambda brand: brand["_id"], reverse=True
    )
    brand_id_by_code = {
        json.dumps(b["brand_code"]): b["_id"]
        for b in brands
        if b["brand_code"] is not None
    }
    raw_lines = {
        line["line_no"]: line["raw_line"]
        for line in read_table(data_dir, "receipt_export")
    }
    for quarantined_row in run_sql(
        data_dir, load_check_sql(jobs.quarantine_malformed_lines)
    ):
        if quarantined_row["export_name"] == "receipt_export":
            del raw_lines[quarantined_row["line_no"]]

    enriched_rows = jobs.add_brand_ids_to_receipts(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    for row in enriched_rows:
        expected = json.loads(raw_lines.pop(row.line_no), parse_float=Decimal)
        brand_ids = []
        for entry in (
            expected[ITEM_LIST] if isinstance(expected.get(ITEM_LIST), list) else []
        ):
            if (
                isinstance(entry, dict)
                and isinstance(entry.get("barcode"), str)
                and entry["barcode"]
            ):
                brand_ids.append(
                    brand_id_by_code.get(
                        json.dumps(entry.get("brandCode"), default=float)
                    )
                )
                entry.update({"brandId": brand_ids[-1]} if brand_ids[-1] else {})
        assert json.loads(row.document, parse_float=Decimal) == expected
        assert (row.brand_ids, row.linked_entries) == (
            brand_ids,
            sum(map(bool, brand_ids)),
        )
    assert not raw_lines
    output_lines = collect_sorted_tuples(spark.read.text(str(tmp_path / "out")))
    assert output_lines == sorted(
        (row.document.replace("\r", " "),) for row in enriched_rows
    )


JSON_OBJECT_STRATEGY = st.dictionaries(
    st.sampled_from(["id", "list", '"', "é"]),
    st.recursive(
        st.none() | st.integers() | st.text('id:,"]} \\é'),
        lambda children: st.lists(children)
        | st.dictionaries(st.sampled_from(["id", "list"]), children),
        max_leaves=4,
    ),
)
ELEMENTS_STRATEGY = st.lists(
    st.tuples(JSON_OBJECT_STRATEGY, st.none() | st.text()), max_size=3
)


def set_ids(spark, cases: list[tuple[str, list]]) -> list[str]:
    df = spark.createDataFrame(cases, "text string, ids array<string>").coalesce(1)
    edited_df = df.select(set_field_in_json_array("text", "list", "id", F.col("ids")))
    return [text for (text,) in edited_df.collect()]


@given(
    st.lists(
        st.tuples(JSON_OBJECT_STRATEGY, ELEMENTS_STRATEGY), min_size=10, max_size=10
    ),
    st.none() | st.just(1),
)
@settings(deadline=None, database=None, derandomize=True, max_examples=10)
def test_set_field_in_json_array_matches_editing_parsed_json(spark, cases, indent):
    inputs, expected = [], []
    for other_fields, elements in cases:
        text = json.dumps(
            {**other_fields, "list": [element for element, _ in elements]},
            indent=indent,
        )
        inputs.append((text, [value for _, value in elements]))
        updated_elements = [
            element if value is None else {**element, "id": value}
            for element, value in elements
        ]
        expected.append({**other_fields, "list": updated_elements})
    assert list(map(json.loads, set_ids(spark, inputs))) == expected


def test_set_field_in_json_array_preserves_numeric_precision_in_large_documents(spark):
    escaped_quotes = ",".join([json.dumps('"')] * 50_000)
    array_json = f'[{"9" * 60},0.{"1" * 60},1e999,"7",{escaped_quotes},-0.0]'
    edited = set_ids(spark, [(f'{{"list": [{{"n": {array_json}}}, 5]}}', ["x", None])])
    assert edited == [f'{{"list":[{{"id":"x","n":{array_json}}},5]}}']
