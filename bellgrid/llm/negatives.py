"""Hard negatives for embedding training: other-label vectors nearly as close to an anchor as its positives.

Both searches, for positives and for negatives, fill *windows*: the first few rows with a score between two bounds.
A block of anchors is sent to all tasks, and each compares it with the rows it reads. To compare, rows get an
inverted index by groups of dimensions, the most telling first. A row is left out of the later groups where the
length of what remains is too small to lift it over the anchors' thresholds. Partial scores are accumulated over the
index, pairs that cannot reach the threshold with their remaining lengths are pruned, and the others are scored
exactly. Thresholds start high and are lowered for those anchors whose windows are not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

# Dimensions in one group of the index, and anchors that are compared at a time. An anchor block is the only data
# that goes to every task: at most this many vectors.
GROUP = 8
BLOCK_ANCHORS = 8192
ROWS_AT_A_TIME = 4096
# Where more than this share of the pairs is left, scoring all takes less time and memory than picking them out.
MANY = 0.02
# Thresholds, as shares of the longest possible score, before the last one takes every row.
SHARES = (0.7, 0.5, 0.3)
FOUND = "anchor_id bigint, window int, vec_id bigint, score bigint"
LARGEST = float(2**63 - 1024)


class Index:
    """Rows of vectors, indexed by groups of dimensions, for searches above a threshold."""

    def __init__(self, vectors: np.ndarray):
        energy = np.square(vectors).sum(0)
        self.dims = np.argsort(-energy, kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.dims])
        self.rest = self.remaining(self.vectors)

    @staticmethod
    def remaining(vectors: np.ndarray) -> np.ndarray:
        """The length of what is left of each vector from each group of dimensions on."""
        starts = np.arange(0, vectors.shape[1], GROUP)
        squares = np.add.reduceat(np.square(vectors), starts, axis=1) if len(starts) else np.zeros((len(vectors), 0))
        return np.sqrt(np.c_[squares[:, ::-1].cumsum(1)[:, ::-1], np.zeros(len(vectors))])

    def above(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, row)`` that may score at least the query's threshold, ordered by query; none is missed."""
        queries = queries[:, self.dims]
        lengths = self.remaining(queries)
        # The share of its own length by which the most demanding query's threshold must be reached.
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.nanmin(np.where(lengths[:, 0] > 0, thresholds / lengths[:, 0], -np.inf), initial=np.inf)
        indexed = (self.rest[:, :-1] >= least).sum(1)  # later groups alone stay below every threshold
        order = np.argsort(-indexed, kind="stable")
        counts = indexed[order]
        partial = np.zeros((len(queries), len(order)))
        for group in range(self.rest.shape[1] - 1):
            listed = order[: np.searchsorted(-counts, -group, side="left")]  # rows with more than `group` groups
            dims = slice(group * GROUP, (group + 1) * GROUP)
            partial[:, : len(listed)] += queries[:, dims] @ self.vectors[listed, dims].T
        # What the index leaves out is bounded by the lengths that remain on both sides.
        bound = partial + lengths[:, counts] * self.rest[order, counts]
        slack = 1e-9 * (1 + lengths[:, :1] * self.rest[order, 0])
        query, place = np.nonzero(bound + slack >= thresholds[:, None])
        return query, order[place]

    def score(self, queries: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        queries = queries[:, self.dims]
        if len(query) > MANY * len(queries) * len(self.vectors):
            return (queries @ self.vectors.T)[query, row]
        return np.einsum("ij,ij->i", queries[query], self.vectors[row])


class Windows:
    """For each window of an anchor the best ``k`` rows so far: those with the highest scores from low to high."""

    def __init__(self, anchors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.anchors, self.owner, self.low, self.high, self.k = anchors, owner, low, high, k
        self.scores = np.full((len(owner), k), -np.inf)
        self.ids = np.full((len(owner), k), np.iinfo(np.int64).max)

    def search(self, index: Index, ids: np.ndarray, fits: np.ndarray) -> None:
        """Take the rows of ``index`` into account; ``fits[anchor, row]`` says which rows an anchor may have."""
        longest = np.linalg.norm(self.anchors, axis=1) * index.rest[:, 0].max(initial=0.0)
        done = np.full(len(self.anchors), np.inf)  # rows with this score or more have been seen
        for share in (*SHARES, -np.inf):
            # A full window needs nothing below its last score, and none needs scores under its lower bound.
            needed = np.full(len(self.anchors), np.inf)
            np.minimum.at(needed, self.owner, np.maximum(self.low, self.scores[:, -1]))
            threshold = np.maximum(needed, share * longest if share > -np.inf else -np.inf)
            open_ = np.flatnonzero(threshold < done)
            if not len(open_):
                return
            query, row = index.above(self.anchors[open_], threshold[open_])
            query = open_[query]
            score = index.score(self.anchors, query, row)
            new = fits[query, row] & (score >= threshold[query]) & (score < done[query])
            self._add(query[new], ids[row[new]], score[new])
            done[open_] = threshold[open_]

    def _add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        starts = np.searchsorted(query, np.arange(len(self.anchors) + 1))
        for window in np.flatnonzero(np.diff(starts)[self.owner]):
            mine = slice(starts[self.owner[window]], starts[self.owner[window] + 1])
            inside = (score[mine] >= self.low[window]) & (score[mine] <= self.high[window])
            scores = np.r_[self.scores[window], score[mine][inside]]
            found = np.r_[self.ids[window], ids[mine][inside]]
            best = np.lexsort((found, -scores))[: self.k]
            self.scores[window], self.ids[window] = scores[best], found[best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _fill(rows: DataFrame, anchors: list, same_label: bool, k: int, width: int) -> DataFrame:
    """The best rows in each window of ``anchors`` (``vec_id, label, vector, windows``): ``anchor_id, window, rank, vec_id, score``."""
    ids = np.array([a["vec_id"] for a in anchors], np.int64)
    labels = np.array([a["label"] for a in anchors], np.int64)
    vectors = np.zeros((len(anchors), width))
    for row, anchor in zip(vectors, anchors):
        row[: len(anchor["vector"])] = anchor["vector"]
    owner = np.array([n for n, a in enumerate(anchors) for _ in a["windows"]], np.int64)
    number = np.array([n for a in anchors for n, _ in enumerate(a["windows"])], np.int32)
    low, high = np.array([w for a in anchors for w in a["windows"]], float).reshape(-1, 2).T
    sent = rows.sparkSession.sparkContext.broadcast((ids, labels, vectors, owner, number, low, high))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, owner, number, low, high = sent.value
        parts = 1 + len(ids) // 1024
        windows = [(mine, Windows(vectors[mine], np.searchsorted(mine, owner[held]), low[held], high[held], k), held)
                   for mine in np.array_split(np.arange(len(ids)), parts)
                   for held in [np.flatnonzero(np.isin(owner, mine))]]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                index, own, label = Index(_matrix(part.column(2), width)), part.column(0).to_numpy(), part.column(1).to_numpy()
                for mine, search, _ in windows:
                    fits = (labels[mine, None] == label) == same_label
                    search.search(index, own, fits & (ids[mine, None] != own))
        for mine, search, held in windows:
            window, place = np.nonzero(search.scores > -np.inf)
            score = np.clip(search.scores[window, place], -LARGEST, LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (ids[owner[held[window]]], number[held[window]], search.ids[window, place], score)],
                names=["anchor_id", "window", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return rows.select("vec_id", "label", "vector").mapInArrow(answer, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, label: Column, scale: int) -> DataFrame:
    """``vec_id, label, vector``: components made whole numbers, rows with a missing part left out."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.select("vec_id", label.cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite))
    return rows.groupBy("vec_id").agg(F.max(F.struct(whole.alias("vector"), "label")).alias("_r")).select(
        "vec_id", "_r.label", "_r.vector")


def mine(vectors: DataFrame, anchors: Column, label: Column | None = None, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` says which rows are anchors, ``label`` replaces the
    label column. A score is the inner product of the vectors with components floor(``scale`` * x). An anchor's
    positives are the first ``positives`` other rows of its label; a positive's negatives are the first ``negatives``
    rows of other labels that score at most as high, and at least ``least_percent`` of it. Higher scores come first,
    then smaller vec_ids.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part. Shorter vectors
    count as ending in zeros. Of rows that share a vec_id the greatest vector counts. Scores are exact up to 2**53.
    """
    rows = written(usable_vectors(vectors, F.col("label") if label is None else label, scale), "negatives-vectors")
    chosen = rows.where(F.coalesce(anchors, F.lit(False)))
    asked, width = chosen.count(), rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    blocks = max(1, -(-asked // BLOCK_ANCHORS))
    chosen = chosen.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(2 * blocks)))
    found = None
    for block in range(2 * blocks if blocks > 1 else 1):
        part = chosen.where(F.col("_block") == block) if blocks > 1 else chosen
        held = [r.asDict() for r in part.select("vec_id", "label", "vector").collect()]
        near = _fill(rows, [a | {"windows": [(-np.inf, np.inf)]} for a in held], True, positives, width).collect()
        scored: dict[int, list] = {}
        for r in sorted(near, key=lambda r: r["rank"]):
            scored.setdefault(r["anchor_id"], []).append(r)
        held = [a | {"windows": [(-(-least_percent * p["score"] // 100), p["score"]) for p in scored[a["vec_id"]]]}
                for a in held if a["vec_id"] in scored]
        pairs = rows.sparkSession.createDataFrame(
            [(a, n, p["vec_id"], p["score"]) for a, ps in scored.items() for n, p in enumerate(ps)],
            "anchor_id bigint, window int, positive_id bigint, positive_score bigint")
        hits = _fill(rows, held, False, negatives, width).join(pairs, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))
        hits = written(hits, "negatives-found")
        found = hits if found is None else found.unionByName(hits)
    return found
