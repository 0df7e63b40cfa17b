"""Exact ranked search for words, with bit-sliced Bloom signatures that rule most documents out.

Documents are held in blocks. A document's signature is a Bloom filter of its terms, and a block keeps the filters
by bit: one bitmap over its documents for each bit. The bitmaps of a term's bits, combined by AND, show every document
that has the term and a few that do not. A term that occurs more often is also entered under levels of frequency,
so weighted sums of such bitmaps are upper bounds of the scores, and close ones. The documents with the highest
bounds are scored first; their scores set the threshold that all others must be able to reach to be scored at all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm import hashing
from bellgrid.llm.storage import written

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# A term that occurs tf times in a document is entered at each level up to tf.
LEVELS = (1, 2, 3, 4, 6, 9, 17, 65)
BITS_PER_ENTRY, HASHES = 12, 4
# Documents in a block, and how much more entries its longest may have than its shortest.
BLOCK_DOCUMENTS, SPREAD = 1024, 1.5
# Queries searched for at a time; only their terms are sent to every task.
BLOCK_QUERIES = 256

BLOCKS = pa.schema([
    ("documents", pa.int64()), ("terms", pa.int64()), ("held", pa.list_(pa.int32())), ("holders", pa.list_(pa.int64())),
    ("doc_ids", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())), ("most", pa.list_(pa.int64())), ("slices", pa.binary())])
BLOCKS_DDL = ("documents bigint, terms bigint, held array<int>, holders array<bigint>, doc_ids array<bigint>, "
              "n_terms array<bigint>, most array<bigint>, slices binary")


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def bits(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The numbers of the ``HASHES`` bits under which each term is entered at a level."""
    seed = hashing.mixed(hashes + np.uint64(level) * hashing.STEP)
    step = (seed >> np.uint64(32)) | np.uint64(1)
    return ((seed[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(width)).astype(np.int64)


def signature_block(rows: list[tuple]) -> pa.RecordBatch:
    """One row of ``BLOCKS`` from rows of ``(entries, doc_id, n_terms, highest frequency, hashes by level, terms searched for)``."""
    width = max(64, BITS_PER_ENTRY * max(r[0] for r in rows))
    filters = np.zeros((width, -(-len(rows) // 8) * 8), bool)
    for place, row in enumerate(rows):
        for level, hashes in zip(LEVELS, row[4]):
            filters[bits(hashes, level, width), place] = True
    held, holders = np.unique(np.array([t for r in rows for t in r[5]], np.int32), return_counts=True)
    _, doc_ids, n_terms, most, _, _ = zip(*rows)
    values = (np.count_nonzero(n_terms), sum(n_terms), held, holders, doc_ids, n_terms, most, np.packbits(filters, axis=1).tobytes())
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, BLOCKS)], schema=BLOCKS)


def signatures(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """All documents in blocks of similar length, with the number of holders of each term of ``vocabulary``."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = sent.value, hashing.WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(terms(text.as_py()))
                hashes, often = known.of(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
                levels = [hashes[often >= level] for level in LEVELS]
                found = [vocabulary[t] for t in counts.keys() & vocabulary.keys()]
                rows.append((sum(map(len, levels)), doc_id, int(often.sum()), int(often.max(initial=0)), levels, found))
            rows.sort(key=lambda r: r[0])
            start = 0
            for end in range(1, len(rows) + 1):
                if end == len(rows) or end - start == BLOCK_DOCUMENTS or rows[end][0] > max(64, SPREAD * rows[start][0]):
                    yield signature_block(rows[start:end])
                    start = end

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, BLOCKS_DDL)


class Scorer:
    """Scores of documents for a block of queries, exact or bounded from above.

    ``queries`` has the numbers of each query's distinct terms, ``weights`` every term's weight.
    """

    def __init__(self, queries: list[list[int]], vocabulary: dict[bytes, int], weights: list[int], documents: int, total: int):
        self.queries, self.vocabulary, self.weights, self.documents, self.total = queries, vocabulary, weights, documents, total
        self.hashes = hashing.WordHashes().of(list(vocabulary))

    def length(self, n_terms):
        """A document's length, where 100 is the mean, drawn halfway to the mean."""
        return 50 + 50 * n_terms * self.documents // max(1, self.total)

    def exact(self, text: str | None, queries: list[int]) -> list[int]:
        words = terms(text)
        length = self.length(len(words))
        parts = {self.vocabulary[t]: 10**9 * tf // (1000 * tf + 20 * length) for t, tf in Counter(words).items() if t in self.vocabulary}
        return [sum(self.weights[t] * parts[t] for t in self.queries[q] if t in parts) for q in queries]

    def bounds(self, n_terms: np.ndarray, most: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bounds ``[query, document]`` of the scores of a block's documents."""
        slices = np.frombuffer(slices, np.uint8).reshape(-1, -(-len(n_terms) // 8))
        length, reached = self.length(n_terms), np.zeros(len(n_terms))
        values = np.zeros((len(self.weights), len(n_terms)))
        for level, following in zip(LEVELS, (*LEVELS[1:], None)):
            # A term seen at this level occurs less often than the next one says.
            often = np.minimum(most, following - 1) if following else most
            share = 1e9 * often / (1000 * often + 20 * length)
            maps = np.bitwise_and.reduce(slices[bits(self.hashes, level, len(slices))], axis=1)
            some = np.flatnonzero(maps.any(1))
            values[some] += np.unpackbits(maps[some], axis=1, count=len(n_terms)) * np.maximum(share - reached, 0)
            reached = np.maximum(share, reached)
        weighted = np.zeros((len(self.queries), len(self.weights)))
        for row, query in zip(weighted, self.queries):
            row[query] = [self.weights[t] for t in query]
        return (weighted @ values) * (1 + 1e-9)


def _candidates(blocks: DataFrame, scorer: Scorer, k: int, least: list[int] | None) -> DataFrame:
    """Pairs ``doc_id, query`` that may reach the score ``least`` of their query, or else each task's ``k`` best bounds."""
    sent = blocks.sparkSession.sparkContext.broadcast((scorer, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, least = sent.value
        best_bounds, best_ids = np.zeros((len(scorer.queries), 0)), np.zeros((len(scorer.queries), 0), np.int64)

        def pairs(query, doc_id, bound):
            return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(query.astype(np.int32)), pa.array(bound)], names=["doc_id", "query", "bound"])

        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_terms, most = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in range(3))
                bound = scorer.bounds(n_terms, most, batch.column(3)[row].as_py())
                if least is not None:
                    query, place = np.nonzero(bound >= np.maximum(1, least)[:, None])
                    yield pairs(query, ids[place], bound[query, place])
                    continue
                best_bounds, best_ids = np.c_[best_bounds, bound], np.c_[best_ids, np.broadcast_to(ids, bound.shape)]
                if best_bounds.shape[1] > k:
                    top = np.argpartition(-best_bounds, k - 1, axis=1)[:, :k]
                    best_bounds, best_ids = np.take_along_axis(best_bounds, top, 1), np.take_along_axis(best_ids, top, 1)
        if least is None:
            query, place = np.nonzero(best_bounds >= 1)
            yield pairs(query, best_ids[query, place], best_bounds[query, place])

    return blocks.select("doc_ids", "n_terms", "most", "slices").mapInArrow(search, "doc_id bigint, query int, bound double")


def _scored(documents: DataFrame, candidates: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """The ``k`` best documents among the candidates of each query: ``query, rank, doc_id, score``."""
    sent = documents.sparkSession.sparkContext.broadcast(scorer)
    asked = candidates.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("query").alias("_queries"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(asked, F.col("doc_id").eqNullSafe(F.col("_id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, q, s) for doc_id, text, queries in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist())
                    for q, s in zip(queries, sent.value.exact(text.as_py(), queries)) if s > 0]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()))], names=["doc_id", "query", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    scored = texts.select("doc_id", "text", "_queries").mapInArrow(score, "doc_id bigint, query int, score bigint")
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) with the highest scores for each item (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``; equal scores rank by smaller doc_id, and documents that score 0 are left
    out. A score adds up the item's distinct terms: rare ones weigh more, repeats in a document count less and less,
    and long documents need more of them. Whole texts count; null and empty ones have no terms. Repeated rows of
    documents count and rank as documents each; of rows that share an item_id the greatest text counts, and rows
    without an item_id are no items.
    """
    asked = written(items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.max("text").alias("text")), "search-items")
    parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    if parts > 1:
        parts *= 2  # dealt by hash, so no part is likely to exceed a block
    found = [_search_part(documents, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k) for part in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _search_part(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark, kind = asked.sparkSession, asked.schema["item_id"].dataType.simpleString()
    held = asked.collect()  # one block of queries
    vocabulary: dict[bytes, int] = {}
    queries = [[vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(r["text"]))] for r in held]
    blocks = written(signatures(documents, vocabulary), "search-signatures")
    count, total = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    holders = dict(blocks.select(F.explode(F.arrays_zip("held", "holders")).alias("_t")).groupBy("_t.held").agg(F.sum("_t.holders")).collect())
    weights = [math.floor(1000 * math.log((2 * count + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))]
    scorer = Scorer(queries, vocabulary, weights, count, total)

    best = _candidates(blocks, scorer, k, None)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound")))
    first = _scored(documents, best.withColumn("_r", rank).where(F.col("_r") <= k), scorer, k)
    reached = dict(first.where(F.col("rank") == k).select("query", "score").collect())
    candidates = _candidates(blocks, scorer, k, [reached.get(q, 1) for q in range(len(queries))])
    numbers = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(held)], f"query int, item_id {kind}")
    answers = written(_scored(documents, candidates, scorer, k), "search-answers")
    return answers.join(F.broadcast(numbers), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
