"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the columns of
documents. Between stages the documents are written as Parquet and read again, so a stage never repeats the
work before it. Columns that no stage reads pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid.llm import jobs, mixing, packing, quality_classifier, repeats, similar
from bellgrid.llm.storage import documents, written

# Columns that the stages read or write; all others are carried along.
USED = ("doc_id", "text", "lang", "source", "n_chars")


def beside_others(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` with the columns of ``docs``; those not in ``USED`` are packed away, so that new columns replace none."""
    others = [c for c in docs.columns if c not in USED]
    if others:
        docs_used = docs.select(*(c for c in docs.columns if c in USED), F.struct(*others).alias("_others"))
        return step(docs_used).select(*(F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns))
    return step(docs).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return beside_others(docs, lambda d: quality_classifier.score_documents(d, model).where("predicted = 1"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of nearly equal documents keep the one with the smallest id, and of rows that repeat an id one."""
    groups = similar.similar_groups(docs)
    others = written(groups.where("component_id != doc_id").select("doc_id").distinct(), "similar-others")
    # Rows without an id are not repeats of each other.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    left = docs.join(others, "doc_id", "left_anti").withColumn("_own", own)
    return left.dropDuplicates(["doc_id", "_own"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already has; what is left of a text stays, even if it is empty."""
    return beside_others(docs, lambda d: repeats.remove_repeats(d).withColumn("n_chars", F.length("text").cast("long")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents to even out sources, languages and topics."""
    return beside_others(docs, lambda d: mixing.mix_documents(d).where("kept"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, which hold the token ids."""
    return packing.fill_sequences(packing.pack_documents(docs, jobs.tokenizer_file()))


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
