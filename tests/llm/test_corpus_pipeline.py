"""Stages of the corpus pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "predicted", "topic", "tokens", "probability", "kept", "n_removed", "spans"]


@pytest.fixture(scope="module")
def corpus(spark, small):
    """Real documents with further columns that are named like those the stages add."""
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    return docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})


def unchanged(found, columns):
    """Whether every clashing column still has its own value."""
    return found.columns == columns and not found.where(" OR ".join(f"NOT {c} <=> concat('{c}', doc_id)" for c in CLASHING)).count()


def test_rejected_documents_go_and_good_ones_stay(spark, small, corpus):
    kept = corpus_pipeline.keep_good(spark, corpus, small)
    assert unchanged(kept, corpus.columns)
    labels = spark.read.parquet(os.path.join(small, "labels.parquet")).where("quality IS NOT NULL")
    marks = {r["quality"]: r["share"] for r in labels.join(kept.select("doc_id", F.lit(1).alias("here")), "doc_id", "left").groupBy("quality").agg(
        F.avg(F.coalesce("here", F.lit(0))).alias("share")).collect()}
    assert marks[1] > 0.95 and marks[0] < 0.3


def test_passages_are_cut_and_lengths_follow(spark, small, corpus):
    cut = corpus_pipeline.cut_repeats(spark, corpus, small)
    assert unchanged(cut, corpus.columns)
    assert cut.count() == corpus.count() and not cut.where("NOT n_chars <=> length(text)").count()
    assert cut.agg(F.sum("n_chars")).first()[0] < corpus.agg(F.sum("n_chars")).first()[0]


def test_the_mix_samples_whole_documents(spark, small, corpus):
    mixed = corpus_pipeline.mix(spark, corpus, small)
    assert unchanged(mixed, corpus.columns)
    assert 0 < mixed.count() < corpus.count() and not mixed.exceptAll(corpus).count()


def test_packed_sequences_hold_every_document(spark, small, corpus):
    packed = corpus_pipeline.pack(spark, corpus, small)
    pieces = packed.select(F.explode("pieces").alias("p")).select("p.*")
    assert pieces.select("doc_id").distinct().count() == corpus.count()
    assert not packed.where("length(ids) > 4 * 2048").count()


def test_an_empty_corpus_gives_no_sequences(spark, small, corpus):
    docs = corpus.limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, small)
    assert docs.count() == 0


def test_repeated_rows_are_kept_once(spark):
    # These texts are made up for the test.
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "some other words that are not alike"), (None, "a b"), (None, "c d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 2]
