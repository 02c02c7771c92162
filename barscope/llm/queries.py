"""Queries that run each operator on a full corpus table with the production settings."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.llm import bpe, language, mixing, top_k, toxicity, url_filter, warc
from barscope.llm.exact_dedup import find_exact_duplicates
from barscope.llm.licenses import scan_licenses
from barscope.llm.simhash import find_near_duplicates
from barscope.llm.url_rules import Rule
from barscope.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, max_copies=MAX_COPIES).drop("row_key")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its own URL and its alias URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = url_filter.extract_page_links(pages)
    return url_filter.classify_urls(
        pages.select("page_id", "url"), URL_RULES, links
    ).drop("url")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, along with the most restrictive one."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_exact_duplicates(docs).drop("row_key")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip_tokens(docs).drop("token_ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read each one back through its index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = warc.write_archive(
        pages, create_scratch_folder(spark, "archive"), dt.datetime.now(dt.UTC)
    )
    return archive.captures(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    clusters = find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    model = toxicity.train_on_labels(docs.filter(~held_out), labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each text. The rank file's directory defaults to ``$TOKENIZER_DIR``."""
    ranks = bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
    decoded = bpe.encode_and_decode(docs, ranks)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
