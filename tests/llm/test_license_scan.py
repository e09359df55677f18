from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_decoy_columns,
)
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.license_scan import LicenseMatcher, scan_licenses
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate
from tillroll.llm.suffix_automaton import SuffixAutomaton

NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.is_phrase
}


def find_notice_spans(text: str) -> list:
    [(_, spans)] = LicenseMatcher().scan(pa.array([text]))
    return [span for span in spans if not TEMPLATES[span.template].is_phrase]


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_agree_with_substring_search(corpus, text):
    automaton = SuffixAutomaton()
    for sequence in corpus:
        automaton.add(sequence.encode())
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if text[start:end] in "|".join(corpus)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text.encode())
    ] == expected


@given(
    st.lists(st.text("abc", min_size=1, max_size=4), max_size=4),
    st.lists(st.text("abcd")),
)
def test_finds_all_phrase_occurrences(phrases, texts):
    matcher = LicenseMatcher([LicenseTemplate(p, " ".join(p), True) for p in phrases])
    results = matcher.scan(pa.array([", ".join(text) for text in texts], pa.string()))
    assert len(results) == len(texts)
    for text, (n_words, spans) in zip(texts, results):
        expected = [
            (i, p) for p in phrases for i in range(len(text)) if text.startswith(p, i)
        ]
        assert n_words == len(text)
        assert sorted((span.first_word, span.label) for span in spans) == sorted(
            expected
        )


@pytest.mark.parametrize("label", NOTICES)
def test_distinguishes_similar_license_notices(label):
    [span] = find_notice_spans(f"Two words\n# {NOTICES[label].upper()} and more")
    assert (span.label, span.first_word, span.coverage) == (label, 2, 1.0)


def test_matches_are_chained_across_edits_but_only_in_order():
    words = NOTICES["mit"].split()
    with_typos = " ".join(
        "typo" if n % 12 == 11 else word for n, word in enumerate(words)
    )
    first, second = find_notice_spans(with_typos + " filler" * 40 + " " + with_typos)
    assert (
        first.label == second.label == "mit"
        and 0.85 < first.coverage == second.coverage < 0.95
    )
    assert first.last_word < second.first_word
    chunks = [" ".join(words[start : start + 32]) for start in (0, 32, 64)]
    assert find_notice_spans(" ".join(reversed(chunks))) == []
    assert find_notice_spans((" filler" * 40 + " ").join(chunks)) == []


def test_handles_edge_case_rows(spark):
    docs = add_decoy_columns(
        documents(spark, [None, "", "of the " * 200_000 + "MIT license"]), "n_words"
    )
    actual = collect_sorted_tuples(
        scan_licenses(docs.union(docs)), "doc_id", "n_words", "licenses.first_word"
    )
    assert (
        actual[::2] == actual[1::2] == [(0, 0, []), (1, 0, []), (2, 400_002, [400_000])]
    )
    assert scan_licenses(docs.limit(0)).collect() == []


def test_query_matches_reference_implementation(spark, sample_dir, tmp_path):
    texts = [
        doc["text"] for doc in read_table(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += ["CC-BY cc_by cc by-nc", "mit licenses émit license mit\u00a0license"]
    texts += NOTICES.values()
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    rows_by_id = collect_by_id(queries.document_licenses(spark, str(tmp_path)))
    phrases = dict(zip(["gpl", "apache", "cc-by", "mit"], queries.BASE_PHRASES))
    phrases = {
        label: phrase.lower().encode().split() for label, phrase in phrases.items()
    }
    for doc_id, text in enumerate(texts):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        labels = sorted(set(matches.values()))
        row = rows_by_id[doc_id]
        position_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
    assert rows_by_id[len(texts) - 1].labels == "unlicense"
