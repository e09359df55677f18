"""Skew-tolerant many-to-one joins that split a hot key across many tasks.

No side of unknown size is forced to broadcast. Spark broadcasts a side it has measured as small;
otherwise it shuffles both, and adaptive query execution (AQE) splits skewed partitions. AQE can
only do so when both sides come directly from the join's own shuffles, which ``lookup`` ensures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bitmap size in 64-bit words. Gives a 3% false positive rate for one million values.
_BITMAP_WORDS = 2**19


def lookup(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame grouped by ``on``, using null-safe equality as grouping does.

    A plain join would reuse the aggregation's partitioning, so a hot key in ``rows`` could not be
    split. A null-safe join hashes its keys differently, which forces a shuffle on both sides.
    """
    key_aliases = {
        key: f"_sought_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(per_key.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def flag_present(
    rows: DataFrame, column: str, values: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether ``column`` is in ``values``, a single distinct column.

    Nulls never match.
    """
    present = values.toDF(column).dropna().withColumn(flag, F.lit(True))
    return lookup(rows, present, column).withColumn(flag, F.isnotnull(flag))


def flag_maybe_present(
    rows: DataFrame, column: str, values: DataFrame, flag: str
) -> DataFrame:
    """Approximate ``flag_present`` without shuffling ``rows``; false positives are possible.

    Only a bounded bitmap of hashes (a Bloom filter) is broadcast, however many values there are.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64({column}), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({column}) & 63))")
    bitmap = (
        values.toDF(column)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return (
        rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn(flag, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0)
        .drop("_word", "_bits")
    )


def select_with_key_alias(table: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select a warehouse table's ``columns`` with ``_id`` aliased to the foreign key ``key``."""
    return table.select(F.col("_id").alias(key), *columns)
