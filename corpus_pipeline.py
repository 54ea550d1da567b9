"""A training corpus from raw documents: filtered, deduplicated, cleaned and packed.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one returns token sequences.  Between
stages the documents are written as Parquet, so a lost executor or a failed
stage costs only that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm import decontaminate, packing, pii, quality, queries, simhash
from logloom.llm.common import text_or_empty
from logloom.session import scratch_path
from logloom.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality model accepts."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels").where(
        ~queries.is_held_out(F.col("doc_id"))))
    return docs.where(quality.quality_score(model) >= queries.GOOD_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64(text_or_empty("text")).alias("text_hash"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_text")))
    # Rows with the same id and text are told apart by their number only.
    copy = Window.partitionBy("kept_id", "kept_text").orderBy("id")
    return kept.withColumn("copy", F.row_number().over(copy)).where("copy = 1").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes the documents that hold benchmark passages."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and counts their characters anew."""
    clean = pii.redact(docs, pii.train_span_model(docs))
    return clean.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c
                          for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens, with the token ids of each piece."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``, writing the result of each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
