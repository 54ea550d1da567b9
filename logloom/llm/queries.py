"""Training-data queries over a folder of tables (documents, pages, benchmark, labels)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (collocations, decontaminate, html_text, minhash, nearest, packing, pii, quality, sharding,
                         simhash, token_alignment, toxicity, url_filter)
from logloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GOOD_QUALITY = 0.7


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept aside for measuring the quality model: a quarter of all, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of each kind of abuse in every document."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = read_table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.train_span_model(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in pii.KINDS],
                        F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, compared."""
    return minhash.edited_fingerprints(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside benchmark passages."""
    found = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.extract_main_text("html").alias("text")).select(
        "*", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned without the held-out quarter of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = is_held_out(F.col("doc_id"))
    model = quality.train_quality_model(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score")).select(
        "*", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents spread over 16 shards of equal numbers of rows."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the address of every page."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_score")


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies link up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), *files)


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of two or three words in every language."""
    return collocations.set_phrases(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
