"""Fuzzy name and exact phrase matching using equi-joins instead of a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import first_per_key
from tillroll.operators.frames import repartition_before_explode
from tillroll.operators.joins import lookup


def find_closest_names(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest name within ``max_distance`` edits of each distinct ``text``, if any.

    ``names`` has ``name_id`` and ``name``; the result has ``text``, ``name_id`` and ``distance``,
    with ties broken by smallest ID. Uses symmetric deletion: two strings within that distance
    become equal after at most that many deletions from each, so they are joined on a shared
    deletion variant. Names that produce the same variant from the same deletion positions are
    equivalent through it, so only the first is kept. This bounds the join fan-out per text however
    many names are similar.
    """
    index = _init_deletion_variants(
        _filter_by_similar_length(names, "name", texts, "text", max_distance), "name"
    )
    probes = _init_deletion_variants(
        _filter_by_similar_length(texts, "text", names, "name", max_distance), "text"
    )
    for _ in range(max_distance):
        index = _expand_deletion_variants(index)
        probes = _expand_deletion_variants(probes)
    index = first_per_key(index.drop("cut"), ["remainder", "cuts"], "name_id")
    distance = F.levenshtein("text", "name", max_distance).alias("distance")
    matches = probes.join(index, "remainder").select("text", "name_id", distance)
    return first_per_key(
        matches.filter(F.col("distance") >= 0), ["text"], "distance", "name_id"
    )


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find every occurrence of each ``phrase``, a distinct non-empty word array, in ``words``.

    Returns the other columns of both inputs, ``phrase`` and its 1-based ``start`` position. Only
    n-grams with the same length as some phrase are generated.
    """
    phrase_lengths = phrases.select(F.collect_set(F.size("phrase"))).scalar()
    ngrams = (
        texts.withColumn("lengths", phrase_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.size("words"))
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .withColumn("phrase", F.slice("words", "start", "length"))
        .drop("words", "lengths", "length")
    )
    return lookup(ngrams, phrases, "phrase", "inner")


def _filter_by_similar_length(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str, tolerance: int
) -> DataFrame:
    length_range = F.sequence(
        F.length(other_column) - tolerance, F.length(other_column) + tolerance
    )
    allowed_lengths = other_df.select(
        F.explode(length_range).alias("length")
    ).distinct()
    with_length = df.withColumn("length", F.length(column))
    return lookup(with_length, allowed_lengths, "length", "semi").drop("length")


def _init_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    repartitioned = repartition_before_explode(df, column)
    return repartitioned.selectExpr(
        "*", f"{column} AS remainder", "'' AS cuts", "1 AS cut"
    )


def _expand_deletion_variants(df: DataFrame) -> DataFrame:
    """Delete one more character at or after the last deletion. Deleting past the end is a no-op."""
    return df.withColumn(
        "cut", F.explode(F.expr("sequence(cut, length(remainder) + 1)"))
    ).withColumns(
        {
            "cuts": F.expr("IF(cut > length(remainder), cuts, concat(cuts, ' ', cut))"),
            "remainder": F.expr("overlay(remainder PLACING '' FROM cut FOR 1)"),
        }
    )
