"""Parse export lines into typed documents and entries.

A *document* is a line that is exactly one JSON object. It is *keyed* if ``_id.$oid`` holds a
source id (its ``full_id``), and *valid* if it is keyed and all requested members pass validation.
An *entry* is an object in a receipt's item list whose barcode is a non-empty string.

Each line is parsed once, inside the JVM, into a struct with one variant per declared member.
Unlike ``from_json``, this distinguishes missing members from nulls and numbers from strings, and an
invalid member doesn't affect the rest of its line. Nothing here shuffles, so it also works on
streaming DataFrames. Spark's parser rejects numbers of over 1,000 digits and nesting about 1,000
levels deep, so a line with either is malformed, even if it occurs in an undeclared member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import is_id_sql, short_id_sql
from tillroll.functions.text import is_non_empty
from tillroll.model import ITEM_LIST, ITEMS, Field
from tillroll.sources.members import convert, evaluate_once

# Columns that ``documents`` always returns, regardless of which fields are converted.
LINE_COLUMNS = (
    "line_no",
    "delivered_on",
    "raw_line",
    "full_id",
    "_id",
    "problem",
    "faults",
)
PROBLEM_TYPES = ("blank", "malformed", "bad_id", "invalid")


def is_document() -> Column:
    return F.isnull("problem") | ~F.col("problem").isin("blank", "malformed")


def has_id() -> Column:
    return F.isnotnull("full_id")


def is_valid() -> Column:
    return F.isnull("problem")


def has_violation(field: Field, rule: str) -> Column:
    """Check whether a document's ``faults`` lists a violation of ``rule`` for ``field``."""
    position = F.find_in_set(F.lit(f"{field.member}:{rule}"), "faults")
    return F.coalesce(position > 0, F.lit(False))


def parse_lines(export: DataFrame, schema: str) -> DataFrame:
    """Add ``doc``: the line parsed as ``schema`` (a struct or map type), or null if not a document.

    Spark's parser stops after the first value and would accept two concatenated objects. To detect
    this, the line is parsed as the array ``[line, hash of line]``: the hash is the second element
    only if the line holds a single value.
    """
    wrapped_sql = "try_parse_json(concat('[', raw_line, ',', xxhash64(raw_line), ']'))"
    doc_sql = f"""CASE WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(raw_line)
              THEN try_variant_get(_sealed, '$[0]', '{schema}') END"""
    return (
        export.selectExpr("*", evaluate_once(wrapped_sql, "_sealed"))
        .selectExpr("*", evaluate_once(doc_sql, "doc"))
        .drop("_sealed")
    )


def parse_with_ids(
    export: DataFrame, fields: Sequence[Field], item_list: str | None = None
) -> DataFrame:
    """Add ``doc`` with the members of ``fields``, ``full_id`` and the short id ``_id``.

    To parse the item list as well, pass its DDL type as ``item_list``.
    """
    members = [
        "_id: struct<`$oid`: variant>",
        *(f"{field.member}: variant" for field in fields),
    ]
    if item_list:
        members.append(f"{ITEM_LIST}: {item_list}")
    full_id_sql = f"IF(_id_kind = 'STRING' AND {is_id_sql('_id_text')}, _id_text, NULL)"
    return (
        parse_lines(export, f"struct<{', '.join(members)}>")
        .selectExpr(
            "*",
            "schema_of_variant(doc._id.`$oid`) AS _id_kind",
            "try_cast(doc._id.`$oid` AS string) AS _id_text",
        )
        .selectExpr(
            "* EXCEPT (_id_kind, _id_text)", evaluate_once(full_id_sql, "full_id")
        )
        .selectExpr("*", f"{short_id_sql('full_id')} AS _id")
    )


def item_list_type(fields: Sequence[Field]) -> str:
    """Return the DDL type of an item list: an array of structs with one variant per field."""
    return f"array<struct<{', '.join(f'{field.member}: variant' for field in fields)}>>"


def documents(export: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Return one row per export line, with its ids, converted ``fields`` and validation results.

    ``problem`` is blank, malformed, bad_id, invalid, or null for a valid document. ``faults`` is a
    comma-separated list of violations, each formatted as ``member:rule``.
    """
    return _judge(parse_with_ids(export, fields), fields).drop("doc")


def entries(
    export: DataFrame,
    *,
    document_fields: Sequence[Field] = (),
    item_fields: Sequence[Field] = (),
    line_fields: Sequence[Field] = (),
) -> DataFrame:
    """Return one row per entry of any document, keyed or not, with the schema of ``elements``."""
    return elements(export, document_fields, item_fields, line_fields).filter(
        is_non_empty("barcode")
    )


def elements(
    export: DataFrame,
    document_fields: Sequence[Field],
    item_fields: Sequence[Field],
    line_fields: Sequence[Field],
) -> DataFrame:
    """Explode item lists into one row per element, entry or not. Lines without any get one row.

    Returns the columns of ``documents`` plus ``position``, ``barcode``, the converted item and line
    fields, their violations in ``item_faults`` and ``line_faults``, and ``raw_entry``, which holds
    those members as JSON if any of them fails validation.
    """
    item_fields = list(dict.fromkeys([ITEMS["barcode"], *item_fields]))
    parsed = parse_with_ids(
        export, document_fields, item_list_type([*item_fields, *line_fields])
    )
    exploded = (
        _judge(parsed, document_fields)
        .selectExpr("* EXCEPT (doc)", f"doc.{ITEM_LIST} AS _list")
        .selectExpr("* EXCEPT (_list)", "posexplode_outer(_list) AS (position, entry)")
    )
    with_item_fields = convert(exploded, "entry", item_fields, "item_faults")
    return convert(with_item_fields, "entry", line_fields, "line_faults").selectExpr(
        "* EXCEPT (entry)",
        "IF(coalesce(item_faults, line_faults) IS NULL, NULL, to_json(entry)) AS raw_entry",
    )


def _judge(parsed: DataFrame, fields: Sequence[Field]) -> DataFrame:
    problem_sql = r"""CASE WHEN doc IS NULL THEN IF(raw_line RLIKE r'\A[ \t]*\z', 'blank', 'malformed')
                       WHEN full_id IS NULL THEN 'bad_id'
                       WHEN faults IS NOT NULL THEN 'invalid' END AS problem"""
    return convert(parsed, "doc", fields, "faults").selectExpr("*", problem_sql)
