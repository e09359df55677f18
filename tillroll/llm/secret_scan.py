"""Detect credentials with regex rules and likelihood tests against learned formats.

Each kind of labelled credential is generalised into a probabilistic automaton. Every run of token
characters at least as long as a format's shortest example is a candidate. A candidate is a secret
if it is much more likely under some format than under both the corpus bigram model and a uniform
random baseline.

A random key without a prefix cannot outscore the uniform baseline. Such unprefixed keys are
modelled by the length and character distributions of their labelled examples, and only need to
outscore the bigram model. As a result, any random string with the same length and alphabet is also
flagged.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    make_arrow_udf,
    limit_arrow_batch_size,
    flatten_strings,
    broadcast_model,
    sanitize_text,
    expand_struct,
)
from tillroll.llm.credential_formats import generate_example_credentials
from tillroll.llm.grammar_inference import Automaton, infer_automaton
from tillroll.llm.sampling import sample_per_label
from tillroll.scratch import TemporaryTables

# Maps each kind to (regex whose last group captures the secret value, minimum value length).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PLACEHOLDER = "[REDACTED]"

_TOKEN_CHARS = ascii_letters + digits + "+/_.-"
_NUM_SYMBOLS = len(_TOKEN_CHARS) + 1  # all other characters map to symbol 0
_BYTE_TO_SYMBOL = bytes(_TOKEN_CHARS.find(chr(byte)) + 1 for byte in range(256))
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_.-")
# Examples below this length are often plain words, so they are fitted separately from longer ones.
_LONG_CREDENTIAL_LENGTH = 20
# Adapting to a random key's character class mix saves this many bits with probability <= 1/256.
_UNEVEN_MIX_BITS = 8
_SECRETS_SCHEMA = """secrets array<struct<
    start: bigint, end: bigint, kind: string, evidence: double, label_length: bigint>>"""


class Secret(NamedTuple):
    """The span of a detected secret, in code points.

    ``evidence`` is a learned format's log-likelihood ratio in bits, or None for a rule match. The
    full match begins ``label_length`` code points earlier, with a label such as ``token = ``.
    """

    start: int
    end: int
    kind: str
    evidence: float | None = None
    label_length: int = 0


class UnprefixedKeyModel(NamedTuple):
    """Model of random keys without a prefix: the cost in bits of each length and character."""

    length_bits: dict[int, float]
    char_bits: dict[str, float]

    def bits(self, token: str) -> float:
        """Return the token's cost, or infinity if its character mix is skewed like an identifier's."""
        if len(token) not in self.length_bits:
            return math.inf
        char_cost = sum(self.char_bits.get(char, math.inf) for char in token)
        is_skewed = char_cost - _adaptive_cost_bits(token) > _UNEVEN_MIX_BITS
        return math.inf if is_skewed else self.length_bits[len(token)] + char_cost


class CredentialFormat(NamedTuple):
    """A learned format for one kind of credential.

    Loops in the automaton lose the length distribution of the examples. ``savings`` corrects for
    this by mapping each length to the excess bits to subtract.
    """

    kind: str
    shortest: int
    automaton: Automaton
    savings: dict[int, float]
    bare: UnprefixedKeyModel = UnprefixedKeyModel({}, {})

    def bits(self, token: str, limit: float) -> float:
        """Return the token's cost, or any value above ``limit`` if the cost exceeds it."""
        length_correction = self.savings.get(len(token), 0.0)
        return self.automaton.bits(token, limit + length_correction) - length_correction

    def fits(self, token: str) -> bool:
        """Check that the token is long enough and in the examples' length class (short or long)."""
        return len(token) >= self.shortest and (
            len(token) < _LONG_CREDENTIAL_LENGTH
        ) == (self.shortest < _LONG_CREDENTIAL_LENGTH)


@dataclass(frozen=True)
class SecretModel:
    """Learned formats, corpus bigram costs, and the minimum log-likelihood ratio in bits.

    Without formats, only the regex rules apply.
    """

    formats: list[CredentialFormat] = field(default_factory=list)
    spelling_bits: np.ndarray | None = None
    min_evidence: float = 12.0

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        """Return the secrets in each non-null text, sorted by start offset.

        On ties, rule matches come first, in ``RULES`` order.
        """
        secrets_by_row: list[list[Secret]] = [[] for _ in texts]
        for kind, (pattern, min_length) in RULES.items():
            for row, matches in _iter_matches(texts, pattern):
                for match in matches:
                    start, end = match.span(match.lastindex)
                    if end - start >= min_length:
                        secrets_by_row[row].append(
                            Secret(start, end, kind, None, start - match.start())
                        )
        min_length = min(
            (fmt.shortest for fmt in self.formats), default=_LONG_CREDENTIAL_LENGTH
        )
        classify_cached = cache(lambda token: list(self._judge(token, min_length)))
        for row, candidates in (
            _iter_matches(texts, _build_candidate_pattern(min_length))
            if self.formats
            else ()
        ):
            format_matches = [
                Secret(candidate.start() + start, candidate.start() + end, *prediction)
                for candidate in candidates
                for start, end, *prediction in classify_cached(candidate[0])
            ]
            secrets_by_row[row] += _drop_contained_spans(
                format_matches, secrets_by_row[row]
            )
        return [
            sorted(secrets, key=lambda secret: secret.start)
            for secrets in secrets_by_row
        ]

    def classify(self, token: str) -> tuple[str, float] | None:
        """Return the most likely kind and its evidence, or None if below ``min_evidence``."""
        bigram_bits = _bigram_cost_bits(token, self.spelling_bits)
        baseline_bits = min(bigram_bits, _uniform_cost_bits(token))
        limit = baseline_bits - self.min_evidence
        eligible_formats = [fmt for fmt in self.formats if fmt.fits(token)]
        costs = ((fmt.bits(token, limit), fmt.kind) for fmt in eligible_formats)
        bits, kind = min(costs, default=(math.inf, ""))
        if bits <= limit:
            return kind, baseline_bits - bits
        costs = ((fmt.bare.bits(token), fmt.kind) for fmt in eligible_formats)
        bits, kind = min(costs, default=(math.inf, ""))
        return (
            (kind, bigram_bits - bits)
            if bigram_bits - bits >= self.min_evidence
            else None
        )

    def _judge(self, candidate: str, min_length: int) -> Iterator[Secret]:
        """Classify the whole candidate, or else its URL-style segments between slashes and dots."""
        if prediction := self.classify(candidate):
            yield Secret(0, len(candidate), *prediction)
        elif "/" in candidate or "." in candidate:
            for segment in re.finditer(rf"[^/.]{{{min_length},}}", candidate):
                if prediction := self.classify(segment[0]):
                    yield Secret(*segment.span(), *prediction)


def train_secret_model(
    docs: DataFrame, credentials: DataFrame | None = None, *, text_col: str = "text"
) -> SecretModel:
    """Train a secret detection model in two full passes over the corpus.

    Formats are learned from ``credentials`` (by default ``generate_example_credentials``) and from
    the values that the rules match in the corpus. An in-house format seen after ``token =`` is
    therefore also detected without that label, as the kind ``like_assign``.
    """
    spark = docs.sparkSession
    seed_credentials = (
        generate_example_credentials(spark) if credentials is None else credentials
    )
    texts = docs.select(sanitize_text(text_col).alias("text"))
    rule_values_udf = make_arrow_udf(
        spark, _extract_rule_values, "array<struct<kind: string, credential: string>>"
    )
    bigram_costs = compute_bigram_costs(texts)
    with TemporaryTables(spark) as temp_tables:
        labelled = texts.select(F.inline(rule_values_udf("text"))).union(
            seed_credentials.select("kind", "credential")
        )
        formats = learn_credential_formats(
            temp_tables.keep(labelled.distinct()), bigram_costs
        )
    return SecretModel(formats, bigram_costs)


def learn_credential_formats(
    credentials: DataFrame,
    bigram_costs: np.ndarray | None = None,
    *,
    sample_rows: int = 512,
    max_example_length: int = 256,
    min_examples: int = 32,
    max_kinds: int = 1024,
) -> list[CredentialFormat]:
    """Fit one format to the long and one to the short ``credential`` values of each ``kind``.

    Each format is fitted within one task on a bounded sample: ``sample_rows`` examples of up to
    ``max_example_length`` characters. Nulls and examples that do not match the candidate pattern
    are ignored, duplicates count once, and groups with fewer than ``min_examples`` produce no
    format. The corpus's ``bigram_costs`` distinguish random keys from words: when they are given,
    unprefixed keys are learned and short words produce no format.
    """
    examples = credentials.selectExpr(
        "kind", "trim(TRAILING '.=' FROM credential) AS example"
    )
    is_token = F.col("example").rlike(rf"\A{_build_candidate_pattern(2)}\z")
    examples = examples.filter(
        (F.length("example") <= max_example_length) & is_token
    ).selectExpr(
        f"concat(IF(length(example) < {_LONG_CREDENTIAL_LENGTH}, 'short:', 'long:'), kind) AS label",
        "example",
    )
    fitted = (
        sample_per_label(examples, sample_rows, 2 * max_kinds)
        .groupBy("label")
        .applyInArrow(
            lambda sample: _fit_credential_format(sample, bigram_costs, min_examples),
            "kind string, shortest bigint, model string, usable boolean",
        )
        .filter("usable")
    )
    return [
        CredentialFormat(
            kind,
            min_length,
            Automaton(*automaton),
            dict(savings),
            UnprefixedKeyModel(*map(dict, unprefixed_costs)),
        )
        for kind, min_length, model_json, _ in sorted(fitted.collect())
        for automaton, savings, *unprefixed_costs in [json.loads(model_json)]
    ]


def compute_bigram_costs(docs: DataFrame, *, text_col: str = "text") -> np.ndarray:
    """Compute the cost in bits of each token character given the previous one, over all texts."""
    limit_arrow_batch_size(docs.sparkSession)
    bigram_counts = (
        docs.select(F.concat(F.lit(" "), sanitize_text(text_col), F.lit(" ")))
        .mapInArrow(_count_bigrams, "pair bigint, count bigint")
        .groupBy("pair")
        .sum("count")
    )
    counts = np.ones((_NUM_SYMBOLS, _NUM_SYMBOLS))
    for pair, count in bigram_counts.collect():
        counts.flat[pair] += count
    return -np.log2(counts / counts.sum(axis=1, keepdims=True))


def find_secrets(
    docs: DataFrame, model: SecretModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``Secret`` spans in each row's full text, sorted by start.

    Each rule's matches are leftmost and non-overlapping. An ``assign`` span covers the value after
    a label of length ``label_length``. A learned span is reported unless a rule's span contains it,
    and ties between formats are broken by name. A null or empty text has no secrets. No shuffle is
    needed. Other columns are preserved, except an existing ``secrets`` column.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: list(zip(model_broadcast.value.scan(texts))),
        _SECRETS_SCHEMA,
    )
    return expand_struct(docs, scan_udf(sanitize_text(text_col)))


def redact_secrets(
    docs: DataFrame, model: SecretModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace each secret value in the texts with ``PLACEHOLDER``, merging overlapping spans.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def redact(texts: pa.Array) -> list[str | None]:
        scan_results = zip(texts, model_broadcast.value.scan(texts))
        return [
            _redact_text(text.as_py(), secrets) if secrets else None
            for text, secrets in scan_results
        ]

    redacted = make_arrow_udf(docs.sparkSession, redact, "string")(
        sanitize_text(text_col)
    )
    return docs.withColumn(text_col, F.coalesce(redacted, text_col))


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row index, matches) per matching text, prefiltering with Arrow's much faster regex."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, compiled.finditer(texts[row].as_py())


def _drop_contained_spans(secrets: list[Secret], others: list[Secret]) -> list[Secret]:
    spans = sorted((other.start, other.end) for other in others)
    starts = [start for start, _ in spans]
    max_ends = [0, *accumulate((end for _, end in spans), max)]
    return [
        secret
        for secret in secrets
        if max_ends[bisect_right(starts, secret.start)] < secret.end
    ]


def _redact_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_rule_values(texts: pa.Array) -> list[list[tuple[str, str]]]:
    scan_results = zip(texts.to_pylist(), SecretModel().scan(texts))
    return [
        [(f"like_{s.kind}", text[s.start : s.end]) for s in secrets]
        for text, secrets in scan_results
    ]


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
    for batch in batches:
        symbol_bytes = flatten_strings(batch[0])[0].tobytes().translate(_BYTE_TO_SYMBOL)
        symbols = np.frombuffer(symbol_bytes, np.uint8).astype(np.uint16)
        counts += np.bincount(
            symbols[:-1] * _NUM_SYMBOLS + symbols[1:], minlength=len(counts)
        )
    counts[0] = 0  # ignore pairs of separator characters between tokens
    pairs = np.flatnonzero(counts)
    yield pa.record_batch([pairs, counts[pairs]], ["pair", "count"])


def _build_candidate_pattern(min_length: int) -> str:
    return rf"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{{{min_length - 2},}}[A-Za-z0-9+/_-]"


def _bigram_cost_bits(token: str, bigram_costs: np.ndarray) -> float:
    symbols = np.frombuffer(f" {token} ".encode().translate(_BYTE_TO_SYMBOL), np.uint8)
    return float(bigram_costs[symbols[:-1], symbols[1:]].sum())


def _uniform_cost_bits(token: str) -> float:
    return (len(token) + 1) * math.log2(_NUM_SYMBOLS)


def _adaptive_cost_bits(token: str) -> float:
    """Return the token's cost under an adaptive code that estimates character class frequencies."""
    bits, class_counts = 0.0, Counter()
    for position, char in enumerate(token):
        char_class = next((chars for chars in _CHAR_CLASSES if char in chars), char)
        bits += math.log2(
            len(char_class)
            * (position + len(_CHAR_CLASSES) / 2)
            / (class_counts[char_class] + 0.5)
        )
        class_counts[char_class] += 1
    return bits


def _compute_value_costs(values: Iterable) -> list[tuple]:
    counts = Counter(values)
    return [
        (value, math.log2(counts.total() / count))
        for value, count in sorted(counts.items())
    ]


def _fit_credential_format(
    sample: pa.Table, bigram_costs: np.ndarray | None, min_examples: int
) -> pa.Table:
    examples = set(sample["example"].to_pylist())
    kind = sample["label"][0].as_py().partition(":")[2]
    automaton = infer_automaton(examples)
    lengths = list(map(len, examples))
    length_probs = automaton.length_chances(max(lengths))
    savings = [
        (n, max(-math.log2(length_probs[n]) - bits, 0.0))
        for n, bits in _compute_value_costs(lengths)
    ]
    fmt = CredentialFormat(kind, min(lengths), automaton, dict(savings))
    usable = len(examples) >= min_examples
    unprefixed_keys = []
    if bigram_costs is not None:
        model = SecretModel([fmt], bigram_costs)
        min_support = min(min_examples, len(examples) / 2)
        undetected = [token for token in examples if not model.classify(token)]
        random_keys = [
            token
            for token in undetected
            if _bigram_cost_bits(token, bigram_costs) > _uniform_cost_bits(token)
        ]
        if len(random_keys) >= min_support:
            unprefixed_keys = random_keys
        elif (
            fmt.shortest < _LONG_CREDENTIAL_LENGTH
            and len(examples) - len(undetected) < min_support
        ):
            usable = False
    model_json = json.dumps(
        [
            automaton,
            savings,
            _compute_value_costs(map(len, unprefixed_keys)),
            _compute_value_costs("".join(unprefixed_keys)),
        ]
    )
    return pa.table(
        {
            "kind": [kind],
            "shortest": [fmt.shortest],
            "model": [model_json],
            "usable": [usable],
        }
    )
