"""Deduplication by key: keep the first row, the last row, or the majority value."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.scratch import Materializer, materialize

_SIDES = ("a", "b")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first.

    Partial aggregation leaves only one candidate per key and task before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def majority_per_key(
    df: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Return each ``key`` and its ``value_col`` with over half the total ``weight_col``, if any."""
    return (
        df.groupBy(key, value_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .groupBy(key)
        .agg(
            F.max_by(value_col, weight_col).alias(value_col),
            (F.max(weight_col) * 2 > F.sum(weight_col)).alias("_won"),
        )
        .filter("_won")
        .drop("_won")
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduped.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def deduplicate_on_either_key(
    df: DataFrame,
    keys: tuple[str, str],
    order_col: str,
    *,
    block_rows: int = 500_000,
    keep: Materializer = materialize,
) -> DataFrame:
    """Keep each row unless an earlier kept row has the same value in either of two keys.

    A dropped row does not exclude later rows, so whether a row is kept can depend on a chain of
    others, and deduplicating on each key in turn gives a different result. Nulls compare equal.
    ``order_col`` must be a unique bigint, and ``df`` is read several times.

    Joins resolve most rows: a row that is first for both keys is kept, and the rows that conflict
    with it are dropped. Only rows inside dependency chains remain. These are range-partitioned by
    ``order_col`` into blocks of about ``block_rows``, each scanned by one task. An iteration
    resolves the first block and all rows that don't depend on an earlier block, so even a single
    chain needs only one iteration per block. ``keep`` materializes the state between iterations.
    """
    pairs = df.select(order_col, *keys).toDF("order", *_SIDES)
    first_for_b = pairs.groupBy("b").agg(F.min("order").alias("order"))
    first_for_both = keep(
        first_per_key(pairs, ["a"], "order").join(first_for_b, "order", "semi")
    )
    unresolved = first_per_key(
        _drop_conflicting_pairs(pairs, first_for_both), _SIDES, "order"
    )
    kept_dfs = [first_for_both]

    while num_blocks := math.ceil(
        (unresolved := keep(unresolved)).count() / block_rows
    ):
        flagged = (
            _assign_blocks(unresolved, num_blocks, keep)
            .withColumn("kept", F.lit(None).cast("boolean"))
            .transform(
                lambda blocks: blocks.groupBy("block").applyInArrow(
                    _deduplicate_block, blocks.schema
                )
            )
            .transform(keep)
        )
        kept_dfs.append(flagged.filter("kept"))
        if num_blocks == 1:
            break
        unresolved = _drop_conflicting_pairs(
            flagged.filter(F.isnull("kept")), kept_dfs[-1]
        )
        unresolved = unresolved.select("order", *_SIDES)

    kept_ids = union_all(
        kept_df.select(F.col("order").alias(order_col)) for kept_df in kept_dfs
    )
    return df.join(kept_ids, order_col, "semi").select(df.columns)


def _drop_conflicting_pairs(pairs: DataFrame, kept_pairs: DataFrame) -> DataFrame:
    for key in _SIDES:
        pairs = lookup(pairs, kept_pairs.select(key), key, "anti")
    return pairs


def _assign_blocks(pairs: DataFrame, num_blocks: int, keep: Materializer) -> DataFrame:
    """Add ``block`` and, for each key, a flag for whether its value occurs in an earlier block."""
    partitioned = pairs.repartitionByRange(num_blocks, "order").withColumn(
        "block", F.spark_partition_id()
    )
    if num_blocks == 1:
        return partitioned.withColumns(
            {f"{key}_earlier": F.lit(False) for key in _SIDES}
        )
    flagged = partitioned = keep(partitioned)
    for key in _SIDES:
        flag = f"{key}_earlier"
        first_block = partitioned.groupBy(key).agg(F.min("block").alias(flag))
        flagged = lookup(flagged, first_block, key).withColumn(
            flag, F.col(flag) < F.col("block")
        )
    return flagged


def _deduplicate_block(block: pa.Table) -> pa.Table:
    """Populate ``kept``, leaving it null where it depends on the result of an earlier block."""
    block = block.sort_by("order")
    columns = (block[name].to_pylist() for name in ("a", "b", "a_earlier", "b_earlier"))
    kept_keys = set()
    unresolved_keys = set()
    kept_flags = []
    for a, b, a_earlier, b_earlier in zip(*columns):
        row_keys = {("a", a), ("b", b)}
        if row_keys & kept_keys:
            kept_flags.append(False)
        elif a_earlier or b_earlier or row_keys & unresolved_keys:
            kept_flags.append(None)
            unresolved_keys |= row_keys
        else:
            kept_flags.append(True)
            kept_keys |= row_keys
    return block.drop_columns("kept").append_column(
        "kept", pa.array(kept_flags, pa.bool_())
    )
