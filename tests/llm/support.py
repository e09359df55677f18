"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Straße İstanbul ΟΔΟΣ cafe\u0301 \u00a0\u2003\u0085 日本語のテキスト 🙂🙂",
    "nul\x00byte \x1c\x1f\x7f it's I'LL don't 12.5% <|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
]

_SYLLABLES = {
    "north": "sk vik orn ald tj fjo rym eg ul dra".split(),
    "south": "la mi ño que sa ri to ba ce pu".split(),
    "east": "ко жи ра но ве шу ли да мо пе".split(),
}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def add_decoy_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one whose name needs escaping."""
    return df.select(
        "*", *(F.lit("decoy").alias(name) for name in (*names, "odd.na`me"))
    )


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    word_syllables = (
        rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def compute_reference_components(nodes: Iterable[Hashable], edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids
