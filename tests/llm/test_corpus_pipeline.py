from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.support import generate_text, add_decoy_columns
from tests.support import read_table, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    labels = ["north", "south"] * 10
    clean_rows = [
        (n, generate_text(rng, 150, label), label) for n, label in enumerate(labels)
    ]
    clean_rows += [
        (20, generate_text(rng, 100_000), "north"),
        (None, generate_text(rng, 50), "north"),
    ]
    unlabelled_text = generate_text(rng, 50, "south")
    text_before_secret = generate_text(rng, 50)
    input_rows = [
        *clean_rows,
        clean_rows[0],
        (30, unlabelled_text, None),
        (31, f"{text_before_secret} password=made-up-for-the-test", "north"),
        *[
            (40, None, "north"),
            (41, "", None),
            (42, "1 2 3", "north"),
            (43, "日本語 " * 9, None),
        ],
        *[(50, clean_rows[1][1], "south"), (51, clean_rows[2][1] + " vik", "north")],
    ]
    docs = spark.createDataFrame(
        [(*row, None, len(row[1] or "")) for row in input_rows], DOCUMENTS_SCHEMA
    )
    docs = input_df = add_decoy_columns(
        docs, "score", "lang_pred", "rest", "component_id", "length"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(docs := spark.read.parquet(str(tmp_path / name)))
    filtered_df, deduplicated_df, redacted_df, packed_df = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    expected_ids = [(doc_id,) for doc_id in (None, *range(21), 30, 31)]
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        *expected_ids[:2],
        *expected_ids[1:],
        (50,),
        (51,),
    ]
    assert (
        collect_sorted_tuples(deduplicated_df, "doc_id")
        == collect_sorted_tuples(packed_df.filter("piece = 0"), "doc_id")
        == expected_ids
    )
    expected = [
        *clean_rows,
        (30, unlabelled_text, "south"),
        (31, f"{text_before_secret} password=[REDACTED]", "north"),
    ]
    assert set(
        collect_sorted_tuples(redacted_df, "doc_id", "text", "lang", "n_chars", "score")
    ) == {(*row, len(row[1]), "decoy") for row in expected}


def test_rejects_unlabelled_language_in_known_script(spark, sample_dir):
    sample = read_table(sample_dir, "documents")
    known_language_rows = [
        (doc["text"], doc["lang"])
        for doc in sample
        if doc["lang"] in ("en", "de", "es")
    ]
    french_texts = [
        doc["text"] for doc in sample if doc["lang"] == "fr" and len(doc["text"]) > 300
    ]
    longest_by_lang = {
        lang: text
        for text, lang in sorted(known_language_rows, key=lambda row: len(row[0]))
    }
    known_language_rows += [
        (longest_by_lang["en"][:40], None),
        (longest_by_lang["en"][:900] + longest_by_lang["de"][:700], None),
    ]
    input_rows = known_language_rows + [(text, None) for text in french_texts]
    docs = spark.createDataFrame(
        [(n, *row, None, None) for n, row in enumerate(input_rows)], DOCUMENTS_SCHEMA
    )
    accepted_ids = {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    }
    assert accepted_ids >= set(range(len(known_language_rows)))
    # A few of the French documents are largely written in one of the other languages.
    assert len(accepted_ids) - len(known_language_rows) <= 0.03 * len(french_texts)


def test_rejects_only_letterless_texts_without_labels(spark):
    docs = spark.createDataFrame(
        [(1, "word", *[None] * 3), (2, "?", *[None] * 3)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ) == [(1,)]


def test_empty_input_returns_empty_output(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
