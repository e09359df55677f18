"""Set a field in a JSON string while preserving all other values exactly.

Parsing a document would round high-precision numbers to doubles. To avoid this, each number is
wrapped in a marker-prefixed string during the edit, then restored to its original literal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
_JSON_OBJECT_TYPE = "map<string, variant>"


def set_field_in_json_array(
    json_col: Column | str, array_name: str, field_name: str, values: Column
) -> Column:
    """Set ``field_name`` on each object in ``array_name`` whose entry in ``values`` is non-null.

    ``json_col`` holds a JSON object, and ``values`` has a string or null for each array element.
    """
    marker = uuid.uuid4().hex

    def update_element(element: Column, value: Column) -> Column:
        other_fields = F.map_filter(
            element.cast(_JSON_OBJECT_TYPE), lambda name, _: name != field_name
        )
        updated = F.map_concat(
            other_fields, F.create_map(F.lit(field_name), value.cast("variant"))
        )
        return F.when(value.isNull(), element).otherwise(F.to_variant_object(updated))

    def update_field(name: Column, field_value: Column) -> Column:
        updated = F.zip_with(field_value.cast("array<variant>"), values, update_element)
        return F.when(name == array_name, F.to_variant_object(updated)).otherwise(
            field_value
        )

    escaped_json = F.regexp_replace(json_col, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    fields = F.transform_values(
        F.parse_json(escaped_json).cast(_JSON_OBJECT_TYPE), update_field
    )
    return F.regexp_replace(F.to_json(fields), f'"{marker}([^"]*)"', "$1")
