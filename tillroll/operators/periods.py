"""As-of joins against validity periods that may overlap or have gaps.

The boundaries of a key's periods split time into *spans* with a constant set of active periods.
Overlaps are resolved once per span, so a row matches at most one span however many periods apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import explode_rows, union_all
from tillroll.operators.joins import lookup
from tillroll.operators.running import with_row_number, running_total
from tillroll.scratch import materialize


def resolve_as_of(
    df: DataFrame, periods: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add the ``value_col`` valid for each row's ``key`` as of ``time_col``; null times never match.

    A period is the half-open interval [``valid_from``, ``valid_to``), where null means unbounded.
    Among overlapping periods, the latest start takes precedence, then the smallest value;
    ``candidates`` counts their distinct values.

    Rows and boundaries are range-partitioned together, so a key may have any number of either.
    """
    periods = (
        periods.select(key, F.col(value_col).alias("value"), "valid_from", "valid_to")
        .filter("(valid_from >= valid_to) IS NOT TRUE")
        .dropna(subset=[key, "value"])
        .distinct()
    )
    return _with_span_index(df, periods, key, time_col).select(
        *df.columns,
        F.col("value").alias(value_col),
        F.expr("int(coalesce(candidates, 0)) AS candidates"),
    )


def _span_starts(periods: DataFrame, key: str) -> DataFrame:
    ends = periods.select(key, "valid_to").filter(F.isnotnull("valid_to"))
    return (
        periods.select(key, F.col("valid_from").alias("start")).union(ends).distinct()
    )


def _with_span_index(
    df: DataFrame, periods: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each row to its span, whose 1-based index is the count of starts at or before it."""
    df = materialize(df)
    starts = materialize(
        with_row_number(_span_starts(periods, key), [key], ["start"], "span")
    )
    max_level = starts.count().bit_length()
    ranges = materialize(
        periods.transform(
            lookup, starts.toDF(key, "valid_from", "first"), [key, "valid_from"]
        )
        .transform(
            lookup, starts.dropna().toDF(key, "valid_to", "stop"), [key, "valid_to"]
        )
        .fillna({"stop": 2**max_level})
    )
    spans = _resolve_span_values(ranges, starts, key, max_level).join(
        _distinct_span_values(ranges, key), [key, "span"]
    )

    lookup_times = (
        df.select(key, time_col).dropna().distinct().withColumn("opens", F.lit(0))
    )
    events = union_all(
        [lookup_times, starts.selectExpr(key, f"start AS {time_col}", "1 AS opens")]
    )
    indexed_events = running_total(
        events, [key], [time_col, F.desc("opens")], F.col("opens"), "span"
    )
    return lookup(
        df,
        lookup(indexed_events.filter("opens = 0"), spans, [key, "span"]),
        [key, time_col],
    )


def _resolve_span_values(
    ranges: DataFrame, starts: DataFrame, key: str, max_level: int
) -> DataFrame:
    """Resolve each span's ``value`` by joining on aligned blocks of 1, 2, 4, ... spans.

    As in a segment tree, the first and last full block of each size cover a period's range, and a
    span lies in exactly one block of each size. Both sides of the join therefore expand by only a
    logarithmic factor.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level")
    best_per_block = (
        ranges.select("*", level)
        .selectExpr(
            "*", "((first - 1) >> level) + 1 AS low", "(stop >> level) - 1 AS high"
        )
        .filter("low <= high")
        .withColumn("block", F.explode(F.array("low", "high")))
        .groupBy(key, "level", "block")
        .agg(F.min(F.struct(-F.col("first"), "value")).alias("best"))
    )
    span_blocks = starts.select("*", level).selectExpr("*", "span >> level AS block")
    return (
        lookup(span_blocks, best_per_block, [key, "level", "block"], "inner")
        .groupBy(key, "span")
        .agg(F.min("best").getField("value").alias("value"))
    )


def _distinct_span_values(ranges: DataFrame, key: str) -> DataFrame:
    """Count each span's distinct active values with a running total over start and end events."""
    boundary_events = explode_rows(
        [{"span": F.col("first"), "step": 1}, {"span": F.col("stop"), "step": -1}]
    )
    distinct_delta = F.expr("int(in_force > 0) - int(in_force - step > 0)")
    return (
        ranges.select(key, "value", boundary_events)
        .groupBy(key, "value", "span")
        .agg(F.sum("step").alias("step"))
        .transform(running_total, [key, "value"], ["span"], F.col("step"), "in_force")
        .groupBy(key, "span")
        .agg(F.sum(distinct_delta).alias("change"))
        .transform(running_total, [key], ["span"], F.col("change"), "candidates")
    )
