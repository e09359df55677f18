"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases found in a language's training
text. Encoding a phrase costs log2 of the training text's length in bits, so the phrase count times
that cost estimates the cross entropy regardless of training set size. The language with the lowest
cost is predicted.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    broadcast_model,
    sanitize_text,
    expand_struct,
)
from tillroll.llm.sampling import sample_per_label
from tillroll.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Segment size for vectorised parsing. Phrases never cross segment boundaries.
SEGMENT_BYTES = 256

# A language's cost limit is this multiple of the 90th percentile of its held-out costs.
_COST_MARGIN = 1.25
# Short texts have noisier costs, so allow a tolerance of this many bits times sqrt(length).
_SCATTER_BITS = 12
# Held-out texts with at least this mean phrase length are near-duplicates and unrepresentative.
_COPIED_PHRASE_BYTES = 16

_PADDING = b"\xff"  # never occurs in valid UTF-8
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton of one language's training text, packed into a single array.

    The transition from ``state`` on ``byte`` is ``table[state + byte]``. Its high bits hold the
    next state, and its low byte equals ``byte`` only if the transition exists. The root is 0, and
    the last 256 slots form a state with no transitions. Text that costs more than ``cost_limit``
    bits per byte is treated as another language.
    """

    name: str
    text_bytes: int
    table: np.ndarray
    cost_limit: float = math.inf

    @property
    def phrase_bits(self) -> float:
        """Bits to encode a phrase as a training text offset or, failing that, a literal byte."""
        return math.log2(self.text_bytes + 256)

    def continuations(self, segments: np.ndarray) -> np.ndarray:
        """Count the bytes in each column that extend a phrase. All other bytes start a new one."""
        dead_state = len(self.table) - 256
        root_edges = self.table[:256]
        start_states = np.where(
            root_edges & 255 == np.arange(256), root_edges >> 8, dead_state
        )
        state = np.full(segments.shape[1], dead_state, np.int32)
        counts = np.zeros(segments.shape[1], np.int32)
        for symbols in segments:
            edge = self.table.take(state + symbols)
            has_edge = edge.astype(np.uint8) == symbols
            state = np.where(has_edge, edge >> 8, start_states.take(symbols))
            counts += has_edge
        return counts


def train_language_models(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    sample_rows: int = 512,
    excerpt_chars: int = 512,
    max_languages: int = 128,
    calibrate: bool = False,
) -> list[LanguageModel]:
    """Train one automaton per label, each in its own task, and return the most frequent first.

    Each model is fitted on a bounded sample of ``sample_rows`` rows, taking ``excerpt_chars``
    characters from a pseudo-random offset in each. The defaults produce about 3 MB per language.
    Rows with no label or no letters are ignored, duplicate texts count once, and empty input yields
    no models. Raises ``ValueError`` if there are more than ``max_languages`` labels.

    With ``calibrate``, each ``cost_limit`` is estimated by holding out a quarter of the excerpts
    and parsing them with an automaton built from the rest. No limit is set unless at least two
    held-out excerpts are not near-duplicates of the rest.
    """
    examples = labelled.select(F.col(label_col).cast("string"), sanitize_text(text_col))
    examples = examples.toDF("label", "example").filter(
        F.col("example").rlike(LETTER_PATTERN)
    )
    num_offsets = F.greatest(F.length("example") - excerpt_chars + 1, F.lit(1))
    start = F.pmod(F.xxhash64("example"), num_offsets).cast("int") + 1
    model_rows = (
        sample_per_label(examples, sample_rows, max_languages)
        .select(
            "label",
            "labelled",
            F.substring("example", start, excerpt_chars).alias("text"),
        )
        .groupBy("label")
        .applyInArrow(
            lambda sample: _fit_language_model(sample, calibrate),
            "label string, labelled bigint, text_bytes bigint, table binary, cost_limit double",
        )
        .collect()
    )
    return [
        LanguageModel(
            row.label,
            row.text_bytes,
            np.frombuffer(row.table, np.int32),
            row.cost_limit,
        )
        for row in sorted(model_rows, key=lambda row: (-row.labelled, row.label))
    ]


def identify_languages(
    docs: DataFrame, models: Sequence[LanguageModel], *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full text.

    ``score`` is the predicted language's probability, normalised over all models plus a baseline
    that encodes each byte literally, so it is low for ambiguous text, gibberish and unknown
    scripts. It is 0 for text that exceeds the models' cost limits, such as prose in a language not
    seen in training. Ties go to the earlier model. If the text is null or has no letters, or there
    are no models, the values are ``und``, 0 and null. Existing columns are preserved unless they
    share a name with an output column.
    """
    broadcast_models = broadcast_model(docs.sparkSession, list(models))
    identify_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _identify_batch(texts, broadcast_models.value),
        "lang_pred string, score double, bits_per_byte double",
    )
    return expand_struct(docs, identify_udf(sanitize_text(text_col)))


def normalise_text(text: str) -> bytes:
    """Return lowercase UTF-8 for parsing, with a single space around and between words."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )


def count_phrases(
    texts: Sequence[bytes], models: Sequence[LanguageModel]
) -> np.ndarray:
    """Return phrase counts indexed by model and normalised text. Texts must be non-empty."""
    lengths = np.array([len(text) for text in texts])
    padded = b"".join(text + _PADDING * (-len(text) % SEGMENT_BYTES) for text in texts)
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))[:-1]
    continuation_counts = [
        np.add.reduceat(model.continuations(segments), offsets) for model in models
    ]
    return lengths - np.array(continuation_counts)


def _identify_batch(texts: pa.Array, models: list[LanguageModel]) -> list[tuple]:
    undetermined = (UNDETERMINED, 0.0, None)
    if not models or not len(texts):
        return [undetermined] * len(texts)
    normalised_texts = [normalise_text(text) for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in normalised_texts])
    costs = _compute_cost_bits(normalised_texts, models)
    min_costs = costs.min(axis=0)
    scores = np.exp2(
        -min_costs - np.logaddexp2.reduce(-np.vstack([costs, 8 * lengths]), axis=0)
    )
    limits = np.array([model.cost_limit for model in models])[costs.argmin(0)]
    if len(over_limit := np.flatnonzero(min_costs > limits * lengths)):
        scores[
            over_limit[
                _exceeds_cost_limits(
                    [normalised_texts[row] for row in over_limit], models
                )
            ]
        ] = 0
    letter_mask = pc.match_substring_regex(texts, LETTER_PATTERN).to_pylist()
    return [
        (models[best_idx].name, score, bits_per_byte) if has_letter else undetermined
        for has_letter, best_idx, score, bits_per_byte in zip(
            letter_mask, costs.argmin(0), scores, min_costs / lengths
        )
    ]


def _compute_cost_bits(
    texts: Sequence[bytes], models: Sequence[LanguageModel]
) -> np.ndarray:
    return count_phrases(texts, models) * [[model.phrase_bits] for model in models]


def _exceeds_cost_limits(texts: list[bytes], models: list[LanguageModel]) -> np.ndarray:
    """Flag texts over the limit, using each segment's best model so mixed known languages pass."""
    lengths = np.array([len(text) for text in texts])
    segments = [
        text[start : start + SEGMENT_BYTES]
        for text in texts
        for start in range(0, len(text), SEGMENT_BYTES)
    ]
    allowed_bits = np.outer(
        [model.cost_limit for model in models], list(map(len, segments))
    )
    excess_bits = (_compute_cost_bits(segments, models) - allowed_bits).min(axis=0)
    offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))[:-1]
    return np.add.reduceat(excess_bits, offsets) > _SCATTER_BITS * np.sqrt(lengths)


def _fit_language_model(sample: pa.Table, calibrate: bool) -> pa.Table:
    excerpts = sorted({normalise_text(text) for text in sample["text"].to_pylist()})
    model = _build_language_model(excerpts)
    return pa.table(
        {
            "label": sample["label"][:1],
            "labelled": sample["labelled"][:1],
            "text_bytes": [model.text_bytes],
            "table": [model.table.tobytes()],
            "cost_limit": [_compute_cost_limit(excerpts) if calibrate else math.inf],
        }
    )


def _build_language_model(excerpts: list[bytes]) -> LanguageModel:
    automaton = SuffixAutomaton()
    for excerpt in excerpts:
        automaton.add(excerpt)
    return LanguageModel(
        UNDETERMINED, sum(map(len, excerpts)), _pack_transition_table(automaton)
    )


def _compute_cost_limit(excerpts: list[bytes]) -> float:
    held_out = excerpts[3::4]
    if not held_out:
        return math.inf
    model = _build_language_model(sorted(set(excerpts) - set(held_out)))
    mean_phrase_bytes = (
        np.array(list(map(len, held_out))) / count_phrases(held_out, [model])[0]
    )
    costs = (
        model.phrase_bits / mean_phrase_bytes[mean_phrase_bytes < _COPIED_PHRASE_BYTES]
    )
    return _COST_MARGIN * float(np.quantile(costs, 0.9)) if len(costs) > 1 else math.inf


def _pack_transition_table(automaton: SuffixAutomaton) -> np.ndarray:
    """Pack transitions by row displacement: shift each state until its edges fit in free slots."""
    offsets, offset, occupied_mask = array("i"), 0, 0
    for state in range(len(automaton)):
        edge_mask = sum(1 << byte for byte, _ in automaton.edges(state))
        while occupied_mask & edge_mask:
            occupied_mask = occupied_mask >> 1
            offset = offset + 1
        offsets.append(offset)
        occupied_mask = (occupied_mask | edge_mask) >> 1
        offset = offset + 1
    if offset >= 1 << 23:
        raise ValueError("the sample is too large: lower sample_rows or excerpt_chars")
    table = np.zeros(offset + 512, np.int32)
    for state, offset in enumerate(offsets):
        for byte, target in automaton.edges(state):
            table[offset + byte] = offsets[target] << 8 | byte
    return table
