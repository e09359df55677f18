"""Holdout split: rows reserved for model evaluation and excluded from training."""

from __future__ import annotations

from pyspark.sql import Column

from tillroll.functions.ids import is_sampled

HOLDOUT_FRACTION = 0.2


def held_out(key: str, is_labelled: Column) -> Column:
    """Flag 20% of the labelled rows as holdout, sampled deterministically by ``key``."""
    return (is_labelled & is_sampled(key, HOLDOUT_FRACTION, "held out")).alias(
        "held_out"
    )
