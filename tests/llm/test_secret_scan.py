"""Tests for secret detection and redaction. All credentials in this file are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_decoy_columns,
)
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.credential_formats import generate_example_credentials
from tillroll.llm.grammar_inference import infer_automaton
from tillroll.llm.secret_scan import (
    find_secrets,
    learn_credential_formats,
    train_secret_model,
    redact_secrets,
)


def generate_custom_key(rng: random.Random) -> str:
    return "zq9_" + "".join(rng.choices(ascii_uppercase, k=22))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [
        f"{generate_text(rng, 300)} token = {generate_custom_key(rng)}"
        for _ in range(200)
    ]
    return train_secret_model(
        add_decoy_columns(documents(spark, texts + EDGE_CASE_TEXTS), "kind")
    )


def test_automaton_preserves_prefix_and_merges_random_suffix_into_loop():
    rng = random.Random(1)
    automaton = infer_automaton(generate_custom_key(rng) for _ in range(300))
    assert [set(step) for step in automaton.steps[:4]] == [{"z"}, {"q"}, {"9"}, {"_"}]
    assert len(automaton.steps) < 8  # The unmerged prefix tree has over 6,000 states
    unseen_key = generate_custom_key(rng)
    assert automaton.bits(unseen_key) < 115 < automaton.bits("A" + unseen_key) - 50


def test_recognises_held_out_credentials(spark, model):
    held_out = generate_example_credentials(spark, per_kind=100, seed=99).collect()
    is_correct = [
        (model.classify(token) or [None])[0] == kind for kind, token in held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_detects_rule_labelled_format_without_keyword(model):
    key = generate_custom_key(random.Random(77))
    results = model.scan(
        pa.array([f"🙂 {key}.", f"https://example.org/hooks/{key}/send"])
    )
    assert [[(s.kind, s.start, s.end) for s in secrets] for secrets in results] == [
        [("like_assign", 2, 28)],
        [("like_assign", 26, 52)],
    ]


@pytest.mark.parametrize(
    "prefix, chars, length",
    [
        ("", ascii_letters + digits, 40),
        ("", ascii_letters + digits + "+/", 40),
        ("zq9_", ascii_uppercase, 8),
    ],
    ids=["base62", "base64", "short"],
)
def test_redacts_unprefixed_and_short_keys_without_keyword(
    spark, prefix, chars, length
):
    rng = random.Random(4)
    # Randomly generated test keys, not real credentials.
    keys = [prefix + "".join(rng.choices(chars, k=length)) for _ in range(300)]
    texts = [f"{generate_text(rng, 300)} token = {key}" for key in keys[:200]]
    model = train_secret_model(documents(spark, texts))
    benign_text = f"""AbstractSingletonProxyFactoryBeanCreator /usr/local/lib/python3/site/packages/abc
        {generate_text(rng, 2_000)}"""
    docs = documents(spark, [benign_text, *(f"é {key}." for key in keys[200:])])
    expected = [benign_text, *["é [REDACTED]."] * 100]
    assert collect_sorted_tuples(redact_secrets(docs, model)) == list(
        enumerate(expected)
    )


def test_learns_no_format_from_plain_word_assignments(spark):
    rng = random.Random(6)
    texts = [
        f"{generate_text(rng, 300)} token = {generate_text(rng, 1)}" for _ in range(200)
    ]
    model = train_secret_model(documents(spark, texts))
    assert model.scan(pa.array([generate_text(rng, 5_000)])) == [[]]


def test_ignores_benign_long_tokens(model):
    text = """AbstractSingletonProxyFactoryBean internationalisation_and_localisation
        /usr/local/lib/python3/site-packages SOME_VERY_LONG_CONSTANT_NAME one.12@mail.example.com
        123e4567-e89b-12d3-a456-426614174000 2024-09-15T10-30-00.000Z ------------------------"""
    assert model.scan(
        pa.array([text, generate_text(random.Random(3), 9).replace(" ", "")])
    ) == [[], []]


def test_learns_no_format_from_invalid_examples(spark):
    rows = [
        (None, "a" * 30),
        ("k", None),
        ("k", ""),
        ("k", "b" * 9_999),
        *[("k", "c" * 30)] * 50,
    ]
    credentials_df = spark.createDataFrame(rows, "kind string, credential string")
    assert (
        learn_credential_formats(credentials_df)
        == learn_credential_formats(credentials_df.limit(0))
        == []
    )


def test_redacts_secrets_and_handles_edge_case_rows(spark, model):
    hex_key = "0123456789abcdef" * 2
    long_text = "word " * 300_000
    expected = {
        None: None,
        "": "",
        "token: short": "token: short",
        f'é token = "x{hex_key}y" and {hex_key}': 'é token = "[REDACTED]" and [REDACTED]',
        long_text + generate_custom_key(random.Random(5)): long_text + "[REDACTED]",
    }
    docs = add_decoy_columns(documents(spark, [*expected] * 2), "secrets")
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate([*expected.values()] * 2)
    )
    assert (
        collect_sorted_tuples(find_secrets(redacted_df, model), "secrets")
        == [([],)] * 10
    )
    assert find_secrets(docs.limit(0), model).collect() == []


def test_query_matches_reference_regexes(spark, sample_dir, tmp_path):
    texts = [
        doc["text"] for doc in read_table(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "🙂 API_KEY' : 'abc/def+ password=12345 secret=token=abcdef",
        "to\u212aen=abcdef token=\tabcdef",
        f"AKIA{'B' * 15} xAKIA{'0' * 30}x {'a' * 23} passwd:{'f' * 24} apikey={'AKIA' * 5}",
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    rows_by_id = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    docs_with_extra_spans = 0
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    for doc_id, text in enumerate(text or "" for text in texts):
        spans_by_kind = {
            "assign": [
                m.span() for m in re.finditer(assign_pattern, text) if len(m[2]) >= 6
            ],
            "access": [
                m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [
                m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
            ],
        }
        matches = sorted(
            ((k, *span) for k in spans_by_kind for span in spans_by_kind[k]),
            key=lambda m: m[1],
        )
        spans = ["%s:%d:%d" % match for match in matches]
        row = rows_by_id[doc_id]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == (*map(len, spans_by_kind.values()), digest)
        assert set(spans) <= set(row.spans.split(","))
        docs_with_extra_spans += row.spans != ",".join(spans)
    assert docs_with_extra_spans <= 1


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # In the second text the keyword's "a" is also the last digit of the hex run.
    texts = ["🙂 Token = 'abcdef'", f"{'0' * 23}api_key={'f' * 24}"]
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts}), tmp_path / "documents.parquet"
    )
    expected = ["assign:2:17", "hex:0:24,assign:23:55,hex:31:55"]
    secrets_df = queries.document_secrets(spark, str(tmp_path))
    assert collect_sorted_tuples(secrets_df, "spans", "base_sha256") == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]
