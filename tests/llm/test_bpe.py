from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_decoy_columns,
)
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.bpe import Vocabulary, decode_ids, encode_texts


def read_tokenizer_json(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(read_tokenizer_json(request.param)), Tokenizer.from_str(
        read_tokenizer_json(request.param)
    )


def assert_matches_reference_tokenizer(
    tokenizer_pair: tuple[Vocabulary, Tokenizer], texts: list[str]
) -> None:
    vocabulary, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded) == [
        reference.decode(ids, False) for ids in expected
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text()
        | st.text("aA 's\n\t1é\u0301\u00a0!")
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, [*texts, "".join(texts)])


def test_latin_characters_and_long_words_match_reference(both):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    latin_texts = [f"a{c} {c}'s 1{c}{c}  {c}" for c in map(chr, range(0x400))]
    assert_matches_reference_tokenizer(
        both, [*latin_texts, long_word, "a" * 100_001, "!" * 9_999, "ha" * 9_999]
    )
    assert_matches_reference_tokenizer(both, [])


def test_long_fragments_with_random_merges_match_reference():
    spec = json.loads(read_tokenizer_json("byte_bpe_50k.json"))
    alphabet = [token for token in spec["model"]["vocab"] if len(token) == 1]
    for seed in range(60):
        rng, tokens, merges = random.Random(seed), list("abc"), []
        for _ in range(rng.randint(2, 40)):
            left, right = rng.choices(tokens, k=2)
            if len(left + right) <= 4 and left + right not in tokens:
                tokens.append(left + right)
                merges.append([left, right])
        token_ids = {
            token: token_id for token_id, token in enumerate(alphabet + tokens[3:])
        }
        model = {**spec["model"], "vocab": token_ids, "merges": merges}
        tokenizer_json = json.dumps({**spec, "model": model, "added_tokens": []})
        runs = [rng.choice("abc") * rng.choice([1, 1, 1, 2, 3, 25]) for _ in range(600)]
        texts = ["".join(runs), "".join(rng.choices("abc", k=2_000))]
        assert_matches_reference_tokenizer(
            (Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)), texts
        )


def test_forced_boundaries_split_byte_pairs_absent_from_all_tokens():
    vocabulary = Vocabulary(read_tokenizer_json("byte_bpe_50k.json"))
    tokens = "\n".join(
        json.loads(read_tokenizer_json("byte_bpe_50k.json"))["model"]["vocab"]
    )
    text = "".join(random.Random(2).choices("qxzjQXZ0;the", k=500))
    boundaries = vocabulary.forced_boundaries(np.frombuffer(text.encode(), np.uint8))
    assert boundaries[:-1].tolist() == [
        text[i : i + 2] not in tokens for i in range(499)
    ]
    assert 50 < boundaries.sum() < 450


def test_rejects_unsupported_tokenizers():
    spec = json.loads(read_tokenizer_json(queries.TOKENIZER_FILE))
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(json.dumps({**spec, "normalizer": {"type": "Strip"}}))


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary.read(spark, "byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A long  text,\n" * 400_000]
    docs = add_decoy_columns(documents(spark, texts), "ids", "decoded")
    decoded_df = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == list(
        enumerate(text or "" for text in texts)
    )
    assert decoded_df.limit(0).collect() == []
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 10**9],)], "ids array<int>"
    )
    assert collect_sorted_tuples(decode_ids(invalid_ids_df, vocabulary), "decoded") == [
        ("",),
        ("a",),
    ]


def test_sample_data_matches_reference(spark, sample_dir):
    reference = Tokenizer.from_str(read_tokenizer_json(queries.TOKENIZER_FILE))
    actual = collect_by_id(queries.token_round_trips(spark, sample_dir))
    for doc in read_table(sample_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)
