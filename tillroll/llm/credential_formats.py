"""Synthetic examples of publicly documented credential formats, used for grammar inference."""

from __future__ import annotations

import random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BASE32 = ascii_uppercase + "234567"
_BASE62 = ascii_letters + digits
_BASE64_URL = _BASE62 + "-_"
_HEX = digits + "abcdef"

# Each format is a sequence of literal strings and (choices, count) tuples to sample from.
_CREDENTIAL_FORMATS = {
    "aws_key": [(["AKIA", "ASIA"], 1), (_BASE32, 16)],
    "github_token": ["gh", ("oprsu", 1), "_", (_BASE62, 36)],
    "gitlab_token": ["glpat-", (_BASE64_URL, 20)],
    "google_key": ["AIza", (_BASE64_URL, 35)],
    "hex_key": [(_HEX, 32)],
    "jwt": [
        "eyJ",
        (_BASE64_URL, 17),
        ".eyJ",
        (_BASE64_URL, 24),
        ".",
        (_BASE64_URL, 43),
    ],
    "npm_token": ["npm_", (_BASE62, 36)],
    "secret_key": ["sk-", (_BASE62, 32)],
    "slack_token": [
        "xox",
        ("bp", 1),
        "-",
        (digits, 11),
        "-",
        (digits, 11),
        "-",
        (_BASE62, 24),
    ],
    "stripe_key": [("rs", 1), "k_", (["live", "test"], 1), "_", (_BASE62, 24)],
    "upper_hex_key": [(_HEX.upper(), 32)],
}


def generate_example_credentials(
    spark: SparkSession, per_kind: int = 512, seed: int = 0
) -> DataFrame:
    """Generate random ``kind`` and ``credential`` rows for each format. None are real secrets."""
    rng = random.Random(seed)

    def sample_part(part: str | tuple) -> str:
        return (
            part if isinstance(part, str) else "".join(rng.choices(part[0], k=part[1]))
        )

    kinds = [kind for kind in _CREDENTIAL_FORMATS for _ in range(per_kind)]
    credentials = [
        "".join(map(sample_part, _CREDENTIAL_FORMATS[kind])) for kind in kinds
    ]
    return spark.createDataFrame(pa.table({"kind": kinds, "credential": credentials}))
