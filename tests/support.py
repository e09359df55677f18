"""Test helpers for writing small input datasets and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.model import DOCUMENT_TABLES, CORRECTION_TABLES, TABLES

FIRST_DELIVERY_DATE = date(2024, 9, 15)

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_EXPORT_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "delivered_on": pa.date32(), "raw_line": _TEXT}
)
_CORRECTIONS_SCHEMA = pa.schema(
    {"mend_id": pa.int64(), "line_no": pa.int64(), "raw_line": _TEXT}
)
SCHEMAS = {
    **{name: to_arrow_schema(table.schema) for name, table in TABLES.items()},
    **{table.export: _EXPORT_SCHEMA for table in DOCUMENT_TABLES},
    **dict.fromkeys(CORRECTION_TABLES.values(), _CORRECTIONS_SCHEMA),
    "brand_code_history": pa.schema(
        {"brand_code": _TEXT, "brand_id": _TEXT, "valid_from": _TIME, "valid_to": _TIME}
    ),
    "barcode_catalog": pa.schema(
        {"barcode": _TEXT, "brand_code": _TEXT, "provider": _TEXT, "listed_at": _TIME}
    ),
    "delete_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "entity": _TEXT,
            "target_id": _TEXT,
            "requested_at": _TIME,
        }
    ),
}


def full_id(kind: str, number: int, suffix: str = "00000000") -> str:
    """Build a synthetic source ID. ``kind`` is one hex digit; the short ID drops ``suffix``."""
    return f"{kind}{number:015x}{suffix}"


def make_short_id(kind: str, number: int) -> str:
    return f"00000000-0000-0000-{kind}000-{number:012x}"


def document(source_id: str, **fields: object) -> str:
    return json.dumps({"_id": {"$oid": source_id}, **fields})


def export(
    lines: Iterable[str], delivered_on: date = FIRST_DELIVERY_DATE, start: int = 1
) -> list[dict]:
    return [
        {"line_no": line_no, "delivered_on": delivered_on, "raw_line": line}
        for line_no, line in enumerate(lines, start)
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    assert tables.keys() <= SCHEMAS.keys()
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert equal rows and column order, ignoring row order. Floats use ``rel_tol=1e-9``."""
    actual, expected = (
        sorted(r, key=lambda row: _sort_key(row.values())) for r in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"\n{got}\nis not\n{wanted}"
    assert len(actual) == len(expected)


def _sort_key(values: Iterable) -> list[tuple]:
    def to_comparable(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return _sort_key(value) if isinstance(value, list) else value

    return [(value is not None, to_comparable(value)) for value in values]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
