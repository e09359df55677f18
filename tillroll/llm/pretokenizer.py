"""Normalise and split text into the pre-tokens that a byte-level BPE model applies merges to."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillroll.llm.batches import unflatten_strings, flatten_strings

# Tokenizer files map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(n): b for n, b in enumerate(_NON_PRINTABLE_BYTES, 256)
}

# The split pattern implied by a ByteLevel pre-tokenizer with use_regex enabled.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin text is already in NFC, and its letters and case mappings match across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x09-\x0d\x20-\x7e\x{a1}-\x{24f}]"

_ADDED_TOKEN_MARKER = b"\xff"  # Never occurs in valid UTF-8


def bytes_of(letters: str) -> bytes:
    return bytes(map(CHAR_TO_BYTE.__getitem__, letters))


class Pretokenizer:
    """Applies the tokenizer stages before the model: added tokens, normalisation and splitting."""

    def __init__(self, spec: dict):
        normalizer_types = [
            step["type"] for step in _get_stage_steps(spec["normalizer"], "normalizers")
        ]
        self._lower = "Lowercase" in normalizer_types
        self._split = regex.compile(
            _get_split_pattern(_get_stage_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        self._drops_spaces = not self._split.search(" \t\r\n")
        _validate_word_independence(spec, self._drops_spaces)

        added_tokens = [token["content"] for token in spec["added_tokens"]]
        self.added_pieces = pa.array(
            [_ADDED_TOKEN_MARKER + t.encode() for t in added_tokens], pa.large_binary()
        )
        escaped_tokens = [
            re.escape(token) for token in sorted(added_tokens, key=len, reverse=True)
        ]
        self._added = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._unusual = "|".join([_NON_LATIN_PATTERN, *escaped_tokens])
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(
            json.dumps(
                {
                    **spec,
                    "added_tokens": [],
                    "post_processor": None,
                    "model": empty_model,
                }
            )
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words before whitespace, at boundaries that no tokenizer stage crosses.

        Returns the flattened words and the offsets that delimit each text's words.
        """
        data, text_offsets = flatten_strings(texts)
        is_word_start = np.append(data == ord(" "), True)
        if self._drops_spaces:
            is_word_start[:-1] |= data == ord("\n")
        else:
            is_word_start[1:] &= (data > ord(" ")) & (data < 0x7F)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return unflatten_strings(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def pieces(self, words: pa.Array) -> pa.LargeListArray:
        """Split each word into UTF-8 pre-tokens. Added tokens are encoded as in ``added_pieces``."""
        words = words.cast(pa.large_string())
        fallback_mask = pc.match_substring_regex(words, self._unusual).to_numpy(
            zero_copy_only=False
        )
        split = self._split.findall
        normalize = str.lower if self._lower else str
        pieces = [
            self._unusual_pieces(word) if needs_fallback else split(normalize(word))
            for word, needs_fallback in zip(
                words.to_numpy(zero_copy_only=False), fallback_mask.tolist()
            )
        ]
        return pa.array(pieces, pa.large_list(pa.large_binary()))

    def _unusual_pieces(self, word: str) -> list[bytes]:
        """Pre-tokenize a word that contains non-Latin characters or added tokens.

        Falls back to the tokenizers library, whose Unicode tables differ from Python's.
        """
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pieces = []
        for index, part in enumerate(self._added.split(word)):
            if index % 2:
                pieces.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                part = normalizer.normalize_str(part) if normalizer else part
                pieces += [
                    bytes_of(piece) for piece, _ in pre_tokenizer.pre_tokenize_str(part)
                ]
        return pieces


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _validate_word_independence(spec: dict, drops_spaces: bool) -> None:
    """Raise ``ValueError`` for settings that could make token ids depend on adjacent words."""
    supported = [{"type": "NFC"}, {"type": "Lowercase"}]
    if drops_spaces:
        supported.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    unsupported = [
        step
        for step in _get_stage_steps(spec["normalizer"], "normalizers")
        if step not in supported
    ]
    unsupported += [
        s
        for s in _get_stage_steps(spec["decoder"], "decoders")
        if s["type"] != "ByteLevel"
    ]
    for token in spec["added_tokens"]:
        flags = (
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(flags) or re.search(r"\s", token["content"]):
            unsupported.append(token)
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {unsupported}")
