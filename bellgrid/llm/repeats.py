"""Remove passages that an earlier document already has, found as repeated paths of word windows.

Every window of consecutive words is an edge of a de Bruijn graph: it leads from its first words to its last.
Edges are dealt to tasks by the smallest hash among their short inner windows, which neighbouring edges
mostly share, so a task sees whole stretches of a path. There an edge that several documents hold is tied to
its source, the first place of the document with the smallest id, and stretches that run on without branching
are compacted: next edge, same source, next place. Joining the stretches to their documents compacts them
further into long repeated spans, whose coordinates in document and source run in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellgrid.llm import hashing
from bellgrid.llm.storage import groups_for

WINDOW = 13
INNER = 3
# Words whose edges a task holds at a time; long texts are always taken whole.
WORDS_AT_A_TIME = 1_000_000

RUN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])
COPY = np.dtype([("doc", "<i8"), ("start", "<i4"), ("count", "<i4"), ("source", "<i8"), ("source_start", "<i4")])

EDGES = "bucket int, runs binary, hashes binary, copies binary"
SPANS = "doc_id bigint, start int, count int, source bigint, source_start int"


def _sources(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each edge the smallest document that holds its hash, and the first place there."""
    order = np.argsort(hashes)
    first = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    sizes = np.diff(np.r_[first, len(order)])
    least = np.repeat(np.minimum.reduceat(doc[order], first), sizes) if len(order) else doc
    at = np.where(doc[order] == least, place[order], np.iinfo(np.int32).max)
    start = np.repeat(np.minimum.reduceat(at, first), sizes) if len(order) else place
    source, source_start = np.empty_like(doc), np.empty_like(place)
    source[order], source_start[order] = least, start
    return source, source_start


def _compact(doc, place, source, source_start) -> np.ndarray:
    """Copied edges, in order of place, as stretches that run in parallel to their source."""
    if not len(doc):
        return np.empty(0, COPY)
    breaks = np.flatnonzero(np.r_[
        True, (np.diff(doc) != 0) | (np.diff(place) != 1) | (np.diff(source) != 0) | (np.diff(source_start) != 1)])
    out = np.empty(len(breaks), COPY)
    out["doc"], out["start"], out["count"] = doc[breaks], place[breaks], np.diff(np.r_[breaks, len(doc)])
    out["source"], out["source_start"] = source[breaks], source_start[breaks]
    return out


def _edges(ids: list[int], texts: list[np.ndarray], width: int, buckets: int) -> pa.RecordBatch:
    """The edges of some documents, packed by bucket; copies among these documents are settled here.

    Only the edges of each hash's smallest document go on, so an edge that very many documents share is
    sent once for each such group of documents and not once for each document.
    """
    lengths = np.array([len(t) for t in texts])
    words = np.concatenate(texts)
    edges = hashing.windows(words, width)
    inner = hashing.windows(words, INNER)
    span, reach = 1, width - INNER + 1
    while span < reach:
        step = min(span, reach - span)
        inner = np.minimum(inner[:-step], inner[step:])
        span += step
    inner = inner[: len(edges)]
    owner = np.repeat(np.arange(len(ids)), lengths)
    place = (np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    whole = owner[: len(edges)] == owner[width - 1 :]
    edges, bucket = edges[whole], (hashing.mixed(inner[whole]) % np.uint64(buckets)).astype(np.int32)
    doc, place = np.array(ids, np.int64)[owner[: len(whole)][whole]], place[: len(whole)][whole]
    source, source_start = _sources(edges, doc, place)
    copied = source < doc
    copies = _compact(doc[copied], place[copied], source[copied], source_start[copied])

    order = np.flatnonzero(~copied)
    order = order[np.argsort(bucket[order], kind="stable")]
    edges, bucket, doc, place = edges[order], bucket[order], doc[order], place[order]
    starts = np.flatnonzero(np.r_[len(order) > 0, (np.diff(bucket) != 0) | (np.diff(doc) != 0) | (np.diff(place) != 1)])
    runs = np.empty(len(starts), RUN)
    runs["doc"], runs["start"], runs["count"] = doc[starts], place[starts], np.diff(np.r_[starts, len(order)])
    used = np.unique(bucket)
    edge_ends, run_ends = np.searchsorted(bucket, used, "right"), np.searchsorted(bucket[starts], used, "right")
    rows = [
        (int(b), runs[r0:r1].tobytes(), edges[e0:e1].tobytes(), None)
        for b, r0, r1, e0, e1 in zip(used, np.r_[0, run_ends], run_ends, np.r_[0, edge_ends], edge_ends)
    ]
    if len(copies):
        rows.append((int(ids[0]) % buckets, None, None, copies.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
        names=["bucket", "runs", "hashes", "copies"])


def repeated_spans(documents: DataFrame, width: int = WINDOW, buckets: int | None = None) -> DataFrame:
    """Stretches of windows that also start in a document with a smaller id.

    Returns ``doc_id, start, count, source, source_start``: ``count`` windows of ``width`` words from word
    ``start`` on equal those from ``source_start`` on in document ``source``. Every repeated window is in
    exactly one stretch. ``buckets`` is the number of groups that edges are dealt to; by default it follows from
    the size of the texts.
    """
    buckets = buckets or groups_for(documents)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hashing.WordHashes()
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                if len(words) < width:
                    continue
                ids.append(doc_id)
                texts.append(known.of(words))
                held += len(words)
                if held >= WORDS_AT_A_TIME:
                    yield _edges(ids, texts, width, buckets)
                    ids, texts, held = [], [], 0
        if ids:
            yield _edges(ids, texts, width, buckets)

    def join(table: pa.Table) -> pa.Table:
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).drop_null().to_pylist()), kind)

        runs, hashes = column("runs", RUN), column("hashes", "<u8")
        counts = runs["count"]
        doc = np.repeat(runs["doc"], counts)
        ahead = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = (np.repeat(runs["start"], counts) + ahead).astype(np.int32)
        source, source_start = _sources(hashes, doc, place)
        copied = source < doc
        found = np.concatenate([
            column("copies", COPY), _compact(doc[copied], place[copied], source[copied], source_start[copied])])
        return pa.table({
            "doc_id": found["doc"], "start": found["start"], "count": found["count"],
            "source": found["source"], "source_start": found["source_start"]})

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(split, EDGES).groupBy("bucket").applyInArrow(join, SPANS)


def _cut(text: str, start, count, source, source_start, width: int) -> tuple[str, int, list[dict]]:
    """The text without the words that its stretches cover, their number, and the stretches compacted."""
    pieces = re.findall(rb"\s*\S+", text.encode())
    found = np.empty(len(start), COPY)
    found["doc"], found["start"], found["count"], found["source"], found["source_start"] = 0, start, count, source, source_start
    found = np.unique(found)
    covered = np.zeros(len(pieces) + 1, np.int32)
    np.add.at(covered, found["start"], 1)
    np.add.at(covered, found["start"] + found["count"] + width - 1, -1)
    kept = np.cumsum(covered[:-1]) == 0
    goes_on = (found["source"][1:] == found["source"][:-1]) & (
        found["start"][1:] == found["start"][:-1] + found["count"][:-1]) & (
        found["source_start"][1:] == found["source_start"][:-1] + found["count"][:-1])
    heads = np.flatnonzero(np.r_[True, ~goes_on])
    paths = [
        {"start": int(found["start"][h]), "count": int(n), "source": int(found["source"][h]), "source_start": int(found["source_start"][h])}
        for h, n in zip(heads, np.add.reduceat(found["count"], heads))
    ]
    return b"".join(compress(pieces, kept)).strip().decode(), int((~kept).sum()), paths


def remove_repeats(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """``documents`` with a shorter ``text``, the number of words ``n_removed``, and the removed ``spans``.

    A word goes when a window over it also starts in a document with a smaller doc_id, judged on the texts as
    they come in. White space between kept words stays. ``spans`` lists for each repeated path its first
    window, its number of windows and where its source has it. Null texts stay null, texts shorter than a
    window stay whole, and rows without a doc_id are left alone. Equal rows lose the same words; rows that
    share a doc_id must be equal. Other columns pass through, but for any named like the two new ones.
    """
    parts = ("start", "count", "source", "source_start")
    found = repeated_spans(documents, width).groupBy(F.col("doc_id").alias("_found")).agg(
        F.collect_list(F.struct(*parts)).alias("_spans"))

    @F.pandas_udf("text string, n_removed bigint, spans array<struct<start:int,count:int,source:bigint,source_start:int>>")
    def cut(text: pd.Series, start: pd.Series, count: pd.Series, source: pd.Series, source_start: pd.Series) -> pd.DataFrame:
        rows = [
            (None, 0, []) if t is None else _cut(t, *spans, width)
            for t, *spans in zip(text, start, count, source, source_start)
        ]
        return pd.DataFrame(rows, columns=["text", "n_removed", "spans"])

    touched = F.col("_spans").isNotNull()
    return (
        documents.join(found, F.col("doc_id") == F.col("_found"), "left")
        .withColumn("_cut", cut(F.when(touched, F.col("text")), *(F.col(f"_spans.{p}") for p in parts)))
        .withColumns({
            "text": F.when(touched, F.col("_cut.text")).otherwise(F.col("text")),
            "n_removed": F.col("_cut.n_removed"),
            "spans": F.col("_cut.spans"),
        })
        .drop("_found", "_spans", "_cut")
    )
