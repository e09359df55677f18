"""Field types that define how JSON fields are validated and converted to column values.

Each ``FieldType`` is a set of SQL templates for a single field, with these placeholders:

``{json}``   the field as a variant
``{kind}``   its variant type, such as ``STRING``; ``VOID`` for JSON null and null if missing
``{text}``   the field as a string
``{number}`` that string cast to a double
``{value}``  the converted value, available in ``misfit`` only
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from tillroll.functions.ids import is_id_sql, short_id_sql


@dataclass(frozen=True)
class FieldType:
    data_type: DataType
    accepts: str  # SQL predicate: a non-null field has a valid type and format
    value: str  # SQL expression that converts a valid field
    nullable: bool = True  # whether the field may be JSON null
    null_value: str = "NULL"
    misfit: str = (
        "false"  # SQL predicate: a valid field overflows the column's range or length
    )
    misfit_rule: str = "out_of_range"
    wrapper: str | None = (
        None  # if set, the templates apply to this key of a wrapper object
    )
    max_length: int | None = None


_IS_STRING_SQL = "{kind} = 'STRING'"
_IS_NUMBER_SQL = "({kind} IN ('BIGINT', 'DOUBLE') OR {kind} LIKE 'DECIMAL%')"
_IS_INTEGER_TEXT_SQL = r"{text} RLIKE r'\A *+[+-]?\d++ *\z'"
_IS_DECIMAL_TEXT_SQL = (
    r"{text} RLIKE r'\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z'"
)

# Epoch millisecond range covering the years 1 to 9999, inclusive.
_VALID_EPOCH_MS_RANGE_SQL = "BETWEEN -62135596800000 AND 253402300799999"

TEXT = FieldType(StringType(), accepts=_IS_STRING_SQL, value="{text}")

BOOLEAN = FieldType(
    BooleanType(), accepts="{kind} = 'BOOLEAN'", value="{text} = 'true'"
)

ID = FieldType(
    StringType(),
    accepts=f"{_IS_STRING_SQL} AND {is_id_sql('{text}')}",
    value=short_id_sql("{text}"),
)

INTEGER = FieldType(
    IntegerType(),
    accepts=f"{_IS_NUMBER_SQL} OR {_IS_STRING_SQL} AND {_IS_INTEGER_TEXT_SQL}",
    value="coalesce(try_cast({text} AS int), try_cast({json} AS int))",
    nullable=False,
    misfit="{value} IS NULL",
)

# Check the magnitude as a double first: a decimal cast would expand an exponent like 1e-99999.
MONEY = FieldType(
    DecimalType(10, 2),
    accepts=f"{_IS_NUMBER_SQL} OR {_IS_STRING_SQL} AND {_IS_DECIMAL_TEXT_SQL}",
    value="""CASE WHEN abs({number}) < 1e-3 THEN cast(0 AS decimal(10, 2))
                  WHEN abs({number}) < 1e9 THEN try_cast({text} AS decimal(10, 2)) END""",
    nullable=False,
    misfit="{value} IS NULL",
)

# {"$date": integer epoch milliseconds}, where both 0 and null mean the date is missing.
TIMESTAMP = FieldType(
    TimestampNTZType(),
    wrapper="$date",
    accepts=f"{{kind}} IN ('BIGINT', 'VOID') OR {_IS_NUMBER_SQL} AND rint({{number}}) = {{number}}",
    value=f"""CASE WHEN {{number}} <> 0 AND {{number}} {_VALID_EPOCH_MS_RANGE_SQL} THEN timestampadd(
              MILLISECOND, bigint({{number}}), TIMESTAMP_NTZ '1970-01-01 00:00:00') END""",
    nullable=False,
    misfit="{value} IS NULL AND {number} <> 0",
)

# Any JSON value, converted by truthiness: true unless it is null, false, zero or empty.
FLAG = FieldType(
    BooleanType(),
    accepts="true",
    value="""IF({kind} = 'STRING', {text} <> '',
                {text} NOT IN ('false', '0', '0.0', '-0.0', '[]', '{{}}'))""",
    null_value="false",
)

_REF_TYPE_SQL = (
    "coalesce(schema_of_variant(try_variant_get({json}, '$.$id')), 'OBJECT')"
)
_REF_OID_TYPE_SQL = (
    "coalesce(schema_of_variant(try_variant_get({json}, '$.$id.$oid')), 'VOID')"
)
_REF_OID_TEXT_SQL = "try_variant_get({json}, '$.$id.$oid', 'string')"

# {"$id": {"$oid": id}}, a reference to a record in another collection. Either key may be missing.
REFERENCE_ID = FieldType(
    StringType(),
    accepts=f"""{{kind}} LIKE 'OBJECT%' AND {_REF_TYPE_SQL} LIKE 'OBJECT%' AND (
                {_REF_OID_TYPE_SQL} = 'VOID' OR {_REF_OID_TYPE_SQL} = 'STRING' AND {is_id_sql(_REF_OID_TEXT_SQL)}
                )""",
    value=short_id_sql(_REF_OID_TEXT_SQL),
    nullable=False,
)


def text(
    max_length: int, *, nullable: bool = True, upper_case: bool = False
) -> FieldType:
    """Return a string type limited to ``max_length`` characters, counted after any upper-casing."""
    return replace(
        TEXT,
        value="upper({text})" if upper_case else "{text}",
        nullable=nullable,
        misfit=f"length({{value}}) > {max_length}",
        misfit_rule="too_long",
        max_length=max_length,
    )
