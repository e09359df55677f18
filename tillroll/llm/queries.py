"""Queries that run each operator on a full table in a data directory and summarise its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import Vocabulary, decode_ids, encode_texts
from tillroll.llm.embedding_dedup import find_embedding_duplicates
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.jaccard_join import find_jaccard_components
from tillroll.llm.language_id import identify_languages, train_language_models
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.license_templates import TEMPLATES
from tillroll.llm.packing import chunk_documents, pack_pieces
from tillroll.llm.secret_scan import RULES, find_secrets, train_secret_model
from tillroll.llm.url_filter import ALLOW, BLOCK, extract_url_aliases, filter_urls
from tillroll.operators.frames import repartition_small_scan, explode_rows
from tillroll.session import apply_plan_settings

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)

# Licence names whose match counts and positions are reported separately from other matches.
BASE_PHRASES = ("GNU General Public License", "Apache License", "CC BY", "MIT License")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a corpus table, repartitioning small scans to use all cores."""
    apply_plan_settings(spark)
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), partition_key
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules that match its URL or its URL aliases."""
    pages = read_table(spark, data_dir, "pages", "page_id")
    return filter_urls(
        pages,
        spark.range(1).select(explode_rows(URL_RULES)),
        extract_url_aliases(pages),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages", "page_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return find_jaccard_components(read_table(spark, data_dir, "documents", "doc_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings", "vec_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but a 25% holdout set."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    language_models = train_language_models(docs.filter(~F.col("held_out")))
    return identify_languages(docs, language_models).drop("text", "lang")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document names or quotes, with the highest coverage as ``score``."""
    docs = read_table(spark, data_dir, "documents", "doc_id")
    base_template_ids = [
        i for i, template in enumerate(TEMPLATES) if template.text in BASE_PHRASES
    ]
    matches = F.col("licenses")
    base_matches = F.filter(
        matches, lambda span: span["template"].isin(base_template_ids)
    )

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using fixed rules and learned formats.

    Each span covers the full match, so the span of an assignment starts at its keyword.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column, index: Column) -> Column:
        start = secret["start"] - secret["label_length"]
        span = F.concat_ws(":", secret["kind"], start, secret["end"])
        return F.struct(start, -secret["label_length"], index, span.alias("span"))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return find_secrets(docs, train_secret_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return build_packing_layout(read_table(spark, data_dir, "documents", "doc_id"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's tokens with their CRC32 checksum."""
    chunks_df = chunk_documents(
        docs, Vocabulary.read(docs.sparkSession, TOKENIZER_FILE)
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents", "doc_id")
    vocabulary = Vocabulary.read(spark, TOKENIZER_FILE)
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
