"""Tests for parsing and validating export lines, using synthetic and deliberately corrupt input."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    document,
    export,
    full_id,
    make_short_id,
    collect_sorted_tuples,
)
from tillroll.functions import forms
from tillroll.model import EXPORT_SCHEMA, ITEM_LIST, LINES, USERS, Field
from tillroll.sources import exports

SOURCE_ID = full_id("a", 1)
ABSENT = None

FIELDS = [
    Field("money", forms.MONEY, "money", default="0"),
    Field("whole", forms.INTEGER, "whole", default="1"),
    Field("instant", forms.TIMESTAMP, "instant"),
    Field("flag", forms.FLAG, "flag", default="false"),
    Field("truth", forms.BOOLEAN, "truth", default="false"),
    Field("pair", forms.text(2), "pair"),
    Field("owner", forms.ID, "owner"),
    Field("maker", forms.REFERENCE_ID, "maker"),
    USERS["role"],
]

CONVERSION_CASES = [
    ("money", ABSENT, Decimal("0.00")),
    ("money", '"2.675"', Decimal("2.68")),
    ("money", "-2.675", Decimal("-2.68")),
    ("money", '" +1.5e2 "', Decimal("150.00")),
    ("money", '"1e-999999999"', Decimal("0.00")),
    ("money", '"0e99"', Decimal("0.00")),
    ("money", "99999999.994", Decimal("99999999.99")),
    ("whole", ABSENT, 1),
    ("whole", "-2.9", -2),
    ("whole", '" 3 "', 3),
    ("whole", "1e3", 1000),
    ("instant", '{"$date": 1710037800001}', datetime(2024, 3, 10, 2, 30, 0, 1000)),
    ("instant", '{"$date": -62135596800000}', datetime(1, 1, 1)),
    ("instant", '{"$date": 0}', None),
    ("instant", '{"$date": null}', None),
    *(
        ("flag", text, False)
        for text in (ABSENT, "null", "false", "0.00", "-0e1", '""', "[]", "{ }")
    ),
    *(
        ("flag", text, True)
        for text in ('"false"', '"0"', '"[]"', "0.1", "[0]", "true")
    ),
    ("truth", ABSENT, False),
    ("truth", "null", None),
    ("pair", '"\\u00e9😀"', "é😀"),
    ("owner", f'"{full_id("A", 255, "ffffffff")}"', make_short_id("a", 255)),
    ("maker", f'{{"$id": {{"$oid": "{SOURCE_ID}"}}}}', make_short_id("a", 1)),
    ("maker", '{"$ref": "makers"}', None),
    ("role", ABSENT, "CONSUMER"),
    ("role", '"straße"', "STRASSE"),
]

INVALID_VALUE_CASES = [
    *(
        (member, "null", "null_value")
        for member in ("money", "whole", "instant", "maker", "role")
    ),
    *(
        ("money", text, "wrong_form")
        for text in ('"1,5"', '""', '"NaN"', "true", '"1\\n"', '"1d"')
    ),
    *(
        ("money", text, "out_of_range")
        for text in ("99999999.995", "1e400", '"1e2147483647"')
    ),
    ("whole", '"2.0"', "wrong_form"),
    ("whole", "2147483648", "out_of_range"),
    *(
        ("instant", text, "wrong_form")
        for text in ("{}", "17", '{"$date": "17"}', '{"$date": 1.5}')
    ),
    ("instant", '{"$date": 253402300800000}', "out_of_range"),
    ("truth", '"true"', "wrong_form"),
    ("pair", '"WI "', "too_long"),
    ("pair", "12", "wrong_form"),
    *(("owner", text, "wrong_form") for text in ('""', "1" * 24, f'"{"g" * 24}"')),
    *(
        ("maker", text, "wrong_form")
        for text in (f'"{SOURCE_ID}"', '{"$id": null}', '{"$id": {"$oid": ""}}')
    ),
    ("role", f'"{"ß" * 11}"', "too_long"),
]


def parse_and_collect(spark, lines, fields=()):
    parsed_df = exports.documents(
        spark.createDataFrame(export(lines), EXPORT_SCHEMA), fields
    )
    return sorted(parsed_df.collect(), key=lambda row: row.line_no)


@pytest.fixture(scope="module")
def parsed(spark):
    """Parsed rows for the conversion and invalid-value cases, keyed by (field name, JSON text)."""
    cases = [case[:2] for case in CONVERSION_CASES + INVALID_VALUE_CASES]
    lines = [
        (
            document(SOURCE_ID)
            if text is ABSENT
            else f'{document(SOURCE_ID)[:-1]}, "{member}": {text}}}'
        )
        for member, text in cases
    ]
    return dict(zip(cases, parse_and_collect(spark, lines, FIELDS)))


@pytest.mark.parametrize("member, text, value", CONVERSION_CASES)
def test_converts_valid_field_values(parsed, member, text, value):
    assert (parsed[member, text][member], parsed[member, text].problem) == (value, None)


@pytest.mark.parametrize("member, text, rule", INVALID_VALUE_CASES)
def test_invalid_field_value_reports_violated_rule(parsed, member, text, rule):
    assert parsed[member, text].problem == "invalid"
    assert parsed[member, text].faults == f"{member}:{rule}"


def test_line_must_be_single_json_object_with_valid_id(spark):
    line = document(SOURCE_ID)
    expected_problems = {
        f" \t{line}\r": None,
        **dict.fromkeys(["", " \t "], "blank"),
        **dict.fromkeys(
            [line + suffix for suffix in (line, f",{line}", ",", "]", ",1]", " x")],
            "malformed",
        ),
        **dict.fromkeys(
            [line[:-1], f"[{line}]", "null", "7", line.replace('"', "'")], "malformed"
        ),
        **dict.fromkeys(
            [
                "{}",
                document(SOURCE_ID[1:]),
                json.dumps({"_id": SOURCE_ID}),
                line.upper(),
            ],
            "bad_id",
        ),
    }
    assert [row.problem for row in parse_and_collect(spark, expected_problems)] == list(
        expected_problems.values()
    )


JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    " ",
    "1",
    "null",
    "{}",
    '"',
    '{"a":',
    '{"b":[]}',
    "\\",
]


@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join), min_size=150
    )
)
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
def test_object_detection_matches_strict_json_parser(spark, lines):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    assert [row.problem == "bad_id" for row in parse_and_collect(spark, lines)] == list(
        map(is_json_object, lines)
    )


def test_entries_preserve_original_array_position(spark):
    elements = [
        None,
        {"barcode": ""},
        {"barcode": " "},
        5,
        {"barcode": 5},
        {"barcode": "01", "itemPrice": "x"},
    ]
    lines = [
        json.dumps({ITEM_LIST: value})
        for value in (elements, None, {"barcode": "1"}, [])
    ]
    export_df = spark.createDataFrame(export(lines), EXPORT_SCHEMA)
    entries = exports.entries(export_df, line_fields=LINES.fed_fields).collect()
    assert [(e.position, e.barcode, e.line_faults, e.raw_entry) for e in entries] == [
        (2, " ", None, None),
        (5, "01", "itemPrice:wrong_form", '{"barcode":"01","itemPrice":"x"}'),
    ]


@pytest.mark.parametrize("size, problem", [(900, None), (1100, "malformed")])
def test_lines_exceeding_parser_limits_are_malformed(spark, size, problem):
    json_prefix = document(full_id("a", 1))[:-1]
    lines = [
        f'{json_prefix}, "x": {value}}}'
        for value in ("9" * size, "[" * size + "]" * size)
    ]
    parsed_df = exports.documents(spark.createDataFrame(export(lines), EXPORT_SCHEMA))
    assert collect_sorted_tuples(parsed_df, "problem") == [(problem,)] * 2
