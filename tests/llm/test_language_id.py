from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_decoy_columns,
)
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.language_id import (
    SEGMENT_BYTES,
    count_phrases,
    identify_languages,
    train_language_models,
    normalise_text,
)
from tillroll.llm.sampling import sample_per_label

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def taught() -> list[tuple]:
    rng = random.Random(2)
    labels = ["north"] * 60 + ["south"] * 20 + ["east"] * 8
    return [(n, generate_text(rng, 30, label), label) for n, label in enumerate(labels)]


@pytest.fixture(scope="module")
def languages(spark, taught):
    invalid_rows = [
        (None, None, "none"),
        (100, "12 + 3", "digits"),
        (101, "unlabelled", None),
    ]
    return train_language_models(
        add_decoy_columns(
            spark.createDataFrame(taught + invalid_rows, LABELLED_SCHEMA), "label"
        )
    )


def test_phrase_counts_match_substring_search(taught, languages):
    rng = random.Random(4)
    texts = [
        generate_text(rng, n, name)
        for n in (1, 40, 300)
        for name in ("north", "south", "east")
    ]
    normalised_texts = [normalise_text(text or "") for text in texts + EDGE_CASE_TEXTS]
    assert [language.name for language in languages] == ["north", "south", "east"]
    for language, counts in zip(languages, count_phrases(normalised_texts, languages)):
        corpus = b"\0".join(
            normalise_text(text) for _, text, label in taught if label == language.name
        )
        for text, count in zip(normalised_texts, counts):
            expected_count, start = 1, 0
            for end in range(1, len(text)):
                if end % SEGMENT_BYTES == 0 or text[start : end + 1] not in corpus:
                    expected_count, start = expected_count + 1, end
            assert count == expected_count


def test_handles_edge_case_rows(spark, languages):
    rng = random.Random(6)
    mostly_south = (
        generate_text(rng, 5_000, "north") + " " + generate_text(rng, 200_000, "south")
    )
    texts = [
        None,
        "",
        "12 ± 3 🙂",
        mostly_south,
        generate_text(rng, 9, "east").upper(),
        "日本語のテキスト",
    ]
    docs = add_decoy_columns(documents(spark, texts), "SCORE", "lang")
    predictions_df = identify_languages(docs.union(docs), languages)
    assert predictions_df.columns[2:] == [
        "lang",
        "odd.na`me",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    actual = collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", F.round("score", 2)
    )
    assert actual[::2] == actual[1::2]
    assert actual[:6:2] == [(0, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert actual[6:10:2] == [(3, "south", 1), (4, "east", 1)] and actual[10][2] == 0


def test_breaks_ties_by_language_frequency(spark):
    same_text_rows = [
        (1, "one text", "rare"),
        (2, "one text", "usual"),
        (3, "one text", "usual"),
    ]
    docs = spark.createDataFrame(same_text_rows, LABELLED_SCHEMA)
    predictions_df = identify_languages(docs, train_language_models(docs))
    assert set(
        collect_sorted_tuples(predictions_df, "lang_pred", F.round("score", 2))
    ) == {("usual", 0.5)}


def test_handles_empty_tables(spark, languages):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert identify_languages(empty_df, languages).collect() == []
    predictions_df = identify_languages(
        documents(spark, ["text"]), train_language_models(empty_df)
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_samples_are_bounded_and_deterministic(spark):
    input_df = spark.range(9_000).selectExpr(
        "IF(id < 3000, 'copied', 'varied') AS label",
        "IF(id < 3000, id % 5, id) AS example",
    )
    sample = collect_sorted_tuples(sample_per_label(input_df, 20, 2))
    expected = [("copied", 3000)] * 5 + [("varied", 6000)] * 20
    assert [(label, row_count) for label, _, row_count in sample] == expected
    assert (
        collect_sorted_tuples(sample_per_label(input_df.repartition(3), 20, 2))
        == sample
    )
    with pytest.raises(ValueError):
        sample_per_label(input_df, 20, 1)


def test_held_out_accuracy(spark, sample_dir):
    rows_by_id = collect_by_id(queries.document_languages(spark, sample_dir))
    is_correct = []
    for doc in read_table(sample_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert (
            row.held_out == (zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2)
            and 0 <= row.score <= 1
        )
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
