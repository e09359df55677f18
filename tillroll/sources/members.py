"""Convert JSON members to columns of their declared types and record rule violations.

Expressions are built as SQL strings because the Column API would need thousands of JVM calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.model import Field

# Converting more fields in one step generates a method too long for the JVM to compile.
_FIELDS_PER_STEP = 3


def convert(
    frame: DataFrame, source: str, fields: Sequence[Field], faults: str
) -> DataFrame:
    """Add a typed column per field from ``source``, a struct of variants.

    Rule violations are listed in the column named by ``faults``.
    """
    fault_columns = []
    for start in range(0, len(fields), _FIELDS_PER_STEP):
        batch = [
            _Conversion(field, source)
            for field in fields[start : start + _FIELDS_PER_STEP]
        ]
        helpers = {
            name: sql
            for conversion in batch
            for name, sql in conversion.helpers().items()
        }
        fault_columns.append(f"_{faults}_{start}")
        frame = (
            frame.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in helpers.items())
            )
            .selectExpr("*", *(conversion.value() for conversion in batch))
            .selectExpr(
                f"* EXCEPT ({', '.join(helpers)})",
                evaluate_once(
                    f"concat_ws('', {', '.join(c.fault() for c in batch)})",
                    fault_columns[-1],
                ),
            )
        )
    if not fault_columns:
        return frame.selectExpr("*", f"cast(NULL AS string) AS {faults}")
    columns_sql = ", ".join(fault_columns)
    return frame.selectExpr(
        f"* EXCEPT ({columns_sql})",
        f"nullif(substr(concat({columns_sql}), 2), '') AS {faults}",
    )


def evaluate_once(expression: str, alias: str) -> str:
    """Return SQL that aliases an expensive expression and evaluates it only once per row.

    Predicate pushdown copies a projected expression into the filter, but Spark can't do that with
    the output of a generator. The expression must not access struct fields: nested column pruning
    under stacked generators makes Spark fail to resolve their columns.
    """
    return f"explode(array({expression})) AS {alias}"


class _Conversion:
    """Builds the conversion and validation SQL for one member from its ``field.form`` templates."""

    def __init__(self, field: Field, source: str):
        member = f"{source}.{field.member}"
        wrapper = field.form.wrapper
        variant_sql = f"try_variant_get({member}, '$.{wrapper}')" if wrapper else member
        self.field = field
        self.member = self._name("member")
        self.parts = {
            "member": member,
            "json": variant_sql,
            "kind": f"schema_of_variant({variant_sql})",
            "text": f"try_cast({variant_sql} AS string)",
            "number": f"try_cast(try_cast({variant_sql} AS string) AS double)",
        }

    def helpers(self) -> dict[str, str]:
        """Map each helper column that ``value`` or ``fault`` references to its SQL expression."""
        sql = self.value() + self.fault()
        columns = {
            self._name(part): expression for part, expression in self.parts.items()
        }
        return {name: expression for name, expression in columns.items() if name in sql}

    def value(self) -> str:
        field = self.field
        form = self.field.form
        member = self.member
        default = f"cast({field.default} AS {form.data_type.simpleString()})"
        return self._fill(f"""CASE WHEN {member} IS NULL THEN {default}
                     WHEN is_variant_null({member}) THEN {form.null_value}
                     WHEN {form.accepts} THEN {form.value} END AS {field.name}""")

    def fault(self) -> str:
        """Return SQL that yields ``,member:rule`` for the first violated rule, or null if none."""
        field = self.field
        form = self.field.form
        member = self.member

        def format_violation(rule: str, applies: bool = True) -> str:
            return f"',{field.member}:{rule}'" if applies else "NULL"

        return self._fill(
            f"""CASE WHEN {member} IS NULL THEN {format_violation("missing", field.required)}
                     WHEN is_variant_null({member}) THEN {format_violation("null_value", not form.nullable)}
                     WHEN {field.name} IS NULL AND ({form.accepts}) IS NOT TRUE
                     THEN {format_violation("wrong_form")}
                     WHEN {form.misfit} THEN {format_violation(form.misfit_rule)} END"""
        )

    def _fill(self, template: str) -> str:
        return template.format(
            value=self.field.name, **{p: self._name(p) for p in self.parts}
        )

    def _name(self, part: str) -> str:
        return f"_{self.field.name}_{part}"
