"""Licence detection using a word-level generalised suffix automaton.

All templates share one automaton. Streaming a text through it yields the longest template match
ending at each word. Long matches are then chained in both text and template order, so a notice is
recognised despite inserted names, typos and omitted clauses.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.batches import (
    make_arrow_udf,
    unflatten_strings,
    flatten_strings,
    broadcast_model,
    split_words,
    sanitize_text,
    expand_struct,
)
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate
from tillroll.llm.suffix_automaton import SuffixAutomaton

# Words consist of lowercased ASCII letters, digits and any non-ASCII characters.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_RESULT_SCHEMA = """n_words bigint, licenses array<struct<
    first_word: bigint, last_word: bigint, template: int, label: string, coverage: double>>"""


class LicenseSpan(NamedTuple):
    first_word: int
    last_word: int
    template: int
    label: str
    coverage: float


class _Match(NamedTuple):
    """An exact match of ``length`` words, with exclusive end offsets in the text and template."""

    text_end: int
    template_end: int
    length: int


class LicenseMatcher:
    """Finds all exact phrase matches, and spans covering ``min_coverage`` of any other template.

    A span is a chain of matches of at least ``min_match`` words each, separated by at most
    ``max_gap`` words. If two spans mostly overlap, only the one with higher coverage is reported.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        *,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.5,
    ):
        self.templates = list(templates)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words, offsets = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:end] for start, end in pairwise(offsets)]
        if not all(sequences):
            raise ValueError("a template has no words")
        self._lengths = [len(sequence) for sequence in sequences]

        self._automaton = SuffixAutomaton()
        prefix_states = [self._automaton.add(sequence) for sequence in sequences]
        self._phrases_at = defaultdict(list)
        self._ends_at = defaultdict(list)
        for template_idx, states in enumerate(prefix_states):
            if templates[template_idx].is_phrase:
                self._phrases_at[states[-1]].append(template_idx)
                continue
            for end, prefix_state in enumerate(states, 1):
                for state in self._long_suffixes(prefix_state):
                    self._ends_at[state].append((template_idx, end))
        bigrams = {a << 32 | b for sequence in sequences for a, b in pairwise(sequence)}
        self._pairs = pa.array(bigrams, pa.int64())
        self._lone_words = [sequence[0] for sequence in sequences if len(sequence) == 1]

    def scan(self, texts: pa.Array) -> list[tuple[int, list[LicenseSpan]]]:
        """Return the word count and sorted spans for each text. Texts must be non-null."""
        words, offsets = _tokenize(texts)
        tokens = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        positions = np.flatnonzero(self._can_match(tokens))
        positions_by_text = np.split(
            positions, np.searchsorted(positions, offsets[1:-1])
        )
        return [
            (
                end - start,
                self._spans(
                    (text_positions - start).tolist(), tokens[text_positions].tolist()
                ),
            )
            for text_positions, (start, end) in zip(
                positions_by_text, pairwise(offsets)
            )
        ]

    def _can_match(self, tokens: np.ndarray) -> np.ndarray:
        """Flag tokens in a template bigram or one-word template; the rest skip the automaton."""
        is_template_bigram = pc.is_in(tokens[:-1] << 32 | tokens[1:], self._pairs)
        is_template_bigram = is_template_bigram.to_numpy(zero_copy_only=False)
        is_candidate = np.isin(tokens, self._lone_words)
        is_candidate[1:] |= is_template_bigram
        is_candidate[:-1] |= is_template_bigram
        return is_candidate

    def _spans(self, positions: list[int], tokens: list[int]) -> list[LicenseSpan]:
        phrase_spans = []
        matches_by_template = defaultdict(list)
        for end, state, length, is_maximal in self._statistics(positions, tokens):
            for suffix in self._automaton.suffixes(state):
                for template_idx in self._phrases_at.get(suffix, ()):
                    if (num_words := self._lengths[template_idx]) <= length:
                        phrase_spans.append(
                            self._span(template_idx, end - num_words, end, num_words)
                        )
            if is_maximal and length >= self._min_match:
                for suffix in self._long_suffixes(state):
                    num_words = min(length, self._automaton.depth[suffix])
                    for template_idx, template_end in self._ends_at.get(suffix, ()):
                        matches_by_template[template_idx].append(
                            _Match(end, template_end, num_words)
                        )
        chained_spans = [
            span
            for idx, matches in matches_by_template.items()
            for span in self._chains(idx, matches)
        ]
        return sorted(phrase_spans + _resolve_overlapping_spans(chained_spans))

    def _statistics(self, positions: list[int], tokens: list[int]) -> Iterator[tuple]:
        """Yield each word's match end, state and length, and whether the match is right-maximal."""
        breaks = [
            i for i in range(1, len(positions)) if positions[i] != positions[i - 1] + 1
        ]
        for start, end in pairwise([0, *breaks, len(positions)]):
            stats = [*self._automaton.matching_statistics(tokens[start:end]), (None, 0)]
            for i, ((state, length), (_, next_length)) in enumerate(
                pairwise(stats), start
            ):
                yield positions[i] + 1, state, length, next_length <= length

    def _long_suffixes(self, state: int) -> Iterator[int]:
        depth = self._automaton.depth
        return takewhile(
            lambda s: depth[s] >= self._min_match, self._automaton.suffixes(state)
        )

    def _chains(
        self, template_idx: int, matches: list[_Match]
    ) -> Iterator[LicenseSpan]:
        """Chain matches into spans; each extends the chain that maximises template coverage."""
        chains: list[tuple[int, int]] = (
            []
        )  # (covered word count, start) of each match's best chain
        best_by_start: dict[int, tuple[int, int]] = {}
        for i, match in enumerate(matches):
            start = match.text_end - match.length
            chain = match.length, start
            for j in reversed(range(i)):
                previous = matches[j]
                if start - previous.text_end > self._max_gap:
                    break
                end_deltas = (
                    match.text_end - previous.text_end,
                    match.template_end - previous.template_end,
                )
                if (gain := min(match.length, *end_deltas)) > 0:
                    chain = max(chain, (chains[j][0] + gain, chains[j][1]))
            chains.append(chain)
            covered_words, start = chain
            if covered_words > best_by_start.get(start, (0, 0))[0]:
                best_by_start[start] = covered_words, match.text_end
        for start, (covered_words, end) in best_by_start.items():
            if covered_words >= self._min_coverage * self._lengths[template_idx]:
                yield self._span(template_idx, start, end, covered_words)

    def _span(
        self, template_idx: int, start: int, end: int, covered_words: int
    ) -> LicenseSpan:
        coverage = covered_words / self._lengths[template_idx]
        return LicenseSpan(
            start, end - 1, template_idx, self.templates[template_idx].label, coverage
        )


def scan_licenses(
    docs: DataFrame, matcher: LicenseMatcher | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the spans found in the full text, to every row.

    Each span has a zero-based ``first_word`` and ``last_word``, a ``template`` index into the
    matcher's list, that template's ``label``, and the fraction of the template covered. Spans are
    sorted by position, and ties between overlapping spans go to the earlier one. Null or empty text
    has no words or spans. No shuffle is required. Existing columns are preserved unless they share
    a name with an output column.
    """
    broadcast_matcher = broadcast_model(docs.sparkSession, matcher or LicenseMatcher())
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: broadcast_matcher.value.scan(texts),
        _RESULT_SCHEMA,
    )
    return expand_struct(docs, scan_udf(sanitize_text(text_col)))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_strings(texts)
    normalised = np.frombuffer(
        data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8
    )
    return split_words(unflatten_strings(normalised, offsets).cast(pa.large_string()))


def _resolve_overlapping_spans(spans: list[LicenseSpan]) -> list[LicenseSpan]:
    resolved: list[LicenseSpan] = []
    for span in sorted(spans):
        if not resolved or not _mostly_overlap(resolved[-1], span):
            resolved.append(span)
        elif span.coverage > resolved[-1].coverage:
            resolved[-1] = span
    return resolved


def _mostly_overlap(earlier: LicenseSpan, later: LicenseSpan) -> bool:
    overlap = min(earlier.last_word, later.last_word) - later.first_word
    return 2 * overlap > min(
        span.last_word - span.first_word for span in (earlier, later)
    )
