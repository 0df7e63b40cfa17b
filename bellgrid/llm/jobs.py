"""Jobs of this package over a folder of tables, each ``job(spark, folder)``, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid.llm import (
    lexical, metric_search, mixing, negatives, packing, quality_classifier, quality_rules, repeats, sharding, similar, warc)
from bellgrid.llm.storage import documents
from bellgrid.session import new_output_dir


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight equal shards, and where each would go with a ninth."""
    return sharding.shard_documents(
        documents(spark, folder), dict.fromkeys(range(8), 1.0), dict.fromkeys(range(9), 1.0))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs learned from the labelled ones."""
    return quality_rules.judge_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the mix: topic, tokens, inclusion probability and whether it is kept."""
    return mixing.mix_documents(documents(spark, folder)).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a classifier trained on the labelled ones that are not held out."""
    docs = documents(spark, folder)
    model = quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_classifier.score_documents(docs, model).select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of packed training sequences of 2048 tokens, with a checksum of the ids at their place."""
    sequences = packing.fill_sequences(packing.pack_documents(documents(spark, folder), tokenizer_file()))
    ids = F.substring("ids", 4 * F.col("_p.offset") + 1, 4 * F.col("_p.length"))
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("_p")).select(
        "_p.doc_id", "_p.piece", "_p.start", "_p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "_p.offset")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to earlier ones, and a checksum of the words it keeps."""
    docs = documents(spark, folder)
    word = F.lit(r"[^\x20\x09-\x0D]+")
    cut = repeats.remove_repeats(docs.withColumn("n_words", F.coalesce(F.regexp_count("text", word), F.lit(0)).cast("long")))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "spans")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return similar.similar_groups(documents(spark, folder), words=3, percent=90)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return metric_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back: each record's type, payload size and digest, and what it refers to."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    archives = new_output_dir(spark, "web-archives")
    warc.write_archives(pages, archives)
    return warc.read_archives(spark, archives).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def mine_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has its label moved by one, as mislabelled rows would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, label)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return lexical.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
