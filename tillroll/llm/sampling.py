"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1 << 52


def sample_per_label(df: DataFrame, sample_size: int, max_labels: int) -> DataFrame:
    """Sample the ``sample_size`` distinct ``example`` values with the lowest hashes per ``label``.

    Labels are strings, and rows with a null label or example are ignored. Adds ``labelled``, the
    label's row count. Examples are counted first so that only about twice the sample size is
    shuffled per label, regardless of skew. Raises ``ValueError`` if there are more than
    ``max_labels`` labels, since the trained models must fit in memory on every executor.
    """
    df = df.select("label", "example").dropna()
    count_exprs = F.count("*").alias("rows"), F.approx_count_distinct("example").alias(
        "examples"
    )
    label_counts = df.groupBy("label").agg(*count_exprs).limit(max_labels + 1).collect()
    if len(label_counts) > max_labels:
        raise ValueError(f"more than {max_labels} labels")

    def lookup_count(count_col: str) -> Column:
        entries = (
            F.lit(row[column])
            for row in label_counts
            for column in ("label", count_col)
        )
        return F.create_map(*entries).cast("map<string, bigint>")[F.col("label")]

    hash_fraction = (
        F.pmod(F.xxhash64(F.lit("sample"), "example"), F.lit(_NUM_HASH_BUCKETS))
        / _NUM_HASH_BUCKETS
    )
    return (
        df.filter(hash_fraction * lookup_count("examples") < 2 * sample_size + 32)
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy(hash_fraction)),
        )
        .filter(F.col("place") <= sample_size)
        .select("label", "example", lookup_count("rows").alias("labelled"))
    )
