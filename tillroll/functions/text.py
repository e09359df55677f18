"""Column expressions for text fields such as descriptions, names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text_col: str) -> Column:
    """Split on spaces into lowercase, non-empty words, in order. Null gives an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text_col, F.lit(""))), " "), "")


def word_set(text_col: str) -> Column:
    """Return the distinct words of a text, sorted so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(words(text_col)))


def is_non_empty(text_col: str) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as non-empty."""
    return F.isnotnull(text_col) & (F.col(text_col) != "")
