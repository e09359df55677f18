"""Four-stage pipeline that turns raw documents into a training sequence layout.

Each stage consumes the previous stage's output. All but the last preserve the input schema,
including extra columns, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.language_id import (
    LETTER_PATTERN,
    identify_languages,
    train_language_models,
)
from tillroll.llm.queries import build_packing_layout
from tillroll.llm.secret_scan import train_secret_model, redact_secrets
from tillroll.operators.frames import repartition_small_scan
from tillroll.scratch import TemporaryTables, materialize
from tillroll.session import apply_plan_settings

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where one corpus language is more likely than all alternatives combined.

    Drops null and letterless texts, gibberish, unlabelled scripts and prose that the models fit far
    worse than held-out text in the labelled languages. Texts that mix labelled languages are kept.
    A null ``lang`` is filled with the prediction. Duplicate rows are kept or dropped together. If
    no document has a label, no model can be trained, so every text containing a letter is kept.
    """
    docs = repartition_small_scan(docs, "doc_id")
    language_models = train_language_models(docs, calibrate=True)
    if not language_models:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    scored_df = identify_languages(_pack_other_columns(docs), language_models)
    accepted_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(
        accepted_df, docs, lang=F.coalesce("rest.lang", "lang_pred")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Rows sharing an id are reduced to one. Rows with no id or no words are not grouped and are kept.
    """
    apply_plan_settings(spark)
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust ``n_chars`` to match.

    No rows are dropped. Rows whose text is null or contains no secret are unchanged.
    """
    docs = repartition_small_scan(docs, "doc_id")
    with_length_df = _pack_other_columns(docs).withColumn("before", F.length("text"))
    redacted_df = redact_secrets(with_length_df, train_secret_model(docs))
    length_delta = F.coalesce(F.length("text") - F.col("before"), F.lit(0))
    return _restore_columns(
        redacted_df, docs, n_chars=F.col("rest.n_chars") + length_delta
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence id and offset in that sequence.

    Every row is packed; a null or empty text becomes a single end token. Extra columns are dropped.
    """
    return build_packing_layout(repartition_small_scan(docs, "doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with TemporaryTables(spark) as temp_tables:
        for stage in intermediate_stages:
            docs = temp_tables.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator output cannot overwrite them."""
    return docs.select("text", F.struct("*").dropFields("text").alias("rest"))


def _restore_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    return packed_df.select(
        *(column.alias(name) for name, column in (columns | overrides).items())
    )
