"""Tests for writing, importing and indexing NDJSON export files."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import document, full_id, read_table, collect_sorted_tuples
from tillroll.plans.loading.intake import import_export, index_export_files
from tillroll.sources import ndjson
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse


@pytest.mark.parametrize("files, split_bytes", [(1, "128m"), (5, "20k")])
def test_round_trip_preserves_line_order_across_files_and_splits(
    spark, settings, awkward_dir, tmp_path, files, split_bytes
):
    export_dir = str(tmp_path / "text files")
    ndjson.write_deliveries(
        Tables(spark, awkward_dir).read("receipt_export"), export_dir, files
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    numbered_df = ndjson.number_lines(ndjson.read_lines(spark, export_dir))

    lines = sorted(
        tuple(line[c] for c in ("delivered_on", "line_no", "raw_line"))
        for line in read_table(awkward_dir, "receipt_export")
    )
    days = [day for day, _, _ in lines]
    assert collect_sorted_tuples(
        numbered_df, "read_order", "delivered_on", "line_in_delivery", "raw_line"
    ) == [
        (read_order, day, read_order - days.index(day), text.replace("\r", " "))
        for read_order, (day, _, text) in enumerate(lines, 1)
    ]


def test_incremental_import_appends_only_new_deliveries(spark, tmp_path, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    for day, text in (("2024-09-15", "a\r\n\nb"), ("2024-09-29", "c\n")):
        (tmp_path / "inbox" / f"delivered_on={day}").mkdir(parents=True)
        (tmp_path / "inbox" / f"delivered_on={day}" / "users.json").write_text(text)
        import_export(warehouse, "user_export", str(tmp_path / "inbox"))

    first_day = date(2024, 9, 15)
    second_day = date(2024, 9, 29)
    expected = [
        (1, first_day, "a"),
        (2, first_day, ""),
        (3, first_day, "b"),
        (4, second_day, "c"),
    ]
    assert collect_sorted_tuples(warehouse.read("user_export")) == expected


def test_import_deduplicates_files_by_content(spark, tmp_path, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)

    def import_file(name: str, text: str, day: int = 15) -> list[str]:
        (tmp_path / name).write_text(text)
        lines_df = import_export(
            warehouse, "user_export", str(tmp_path / name), date(2024, 9, day)
        )
        return [
            line for _, line in collect_sorted_tuples(lines_df, "line_no", "raw_line")
        ]

    assert import_file("first", "a\nb\n") == ["a", "b"]
    assert import_file("second", "b\na\n") == ["b", "a"]
    assert import_file("first", "a\nb\n") == import_file("copy", "a\nb\n") == []
    assert import_file("first", "a\nb\nc\n") == ["c"]
    assert import_file("copy", "a\nb\n", day=16) == ["a", "b"]
    assert [
        line for _, _, line in collect_sorted_tuples(warehouse.read("user_export"))
    ] == list("abbacab")


def test_indexing_numbers_every_line_and_extracts_source_ids(spark, tmp_path):
    first_day = date(2024, 9, 15)
    second_day = date(2024, 9, 29)
    source_id = full_id("A", 1)
    files = {
        (second_day, "a"): "{}\n",
        (first_day, "b"): document(source_id),
        (first_day, "a"): "\n{\n",
    }
    for (day, name), text in files.items():
        (tmp_path / f"delivered_on={day}").mkdir(exist_ok=True)
        (tmp_path / f"delivered_on={day}" / name).write_text(text)
    assert collect_sorted_tuples(index_export_files(spark, str(tmp_path))) == [
        (first_day, 1, 1, None),
        (first_day, 2, 2, None),
        (first_day, 3, 3, source_id),
        (second_day, 1, 4, None),
    ]
