"""Expressions for source ID validation, warehouse keys, deterministic UUIDs and hash sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_id_sql(id_expr: str) -> str:
    """Return a SQL predicate that checks whether ``id_expr`` is a source ID (24 hex digits)."""
    return rf"(length({id_expr}) = 24 AND {id_expr} RLIKE r'\A[0-9a-fA-F]+\z')"


def short_id_sql(id_expr: str) -> str:
    """Return SQL for the warehouse key: a UUID whose low half is the ID's first 16 hex digits."""
    return f"lower('00000000-0000-0000-' || substr({id_expr}, 1, 4) || '-' || substr({id_expr}, 5, 12))"


def deterministic_uuid(*cols: Column | str) -> Column:
    """Build a name-based UUID from non-null values, so that task retries produce the same IDs."""
    digest = F.md5(F.concat_ws("/", *cols))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def is_sampled(key_col: str, fraction: float, salt: str) -> Column:
    """Return true for about ``fraction`` of keys, deterministically across runs and row orders."""
    return F.xxhash64(F.lit(salt), key_col).cast("double") / 2.0**64 + 0.5 <= fraction
