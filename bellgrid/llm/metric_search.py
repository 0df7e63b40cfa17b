"""Exact top-k search by inner product with M-trees.

Vectors get one more coordinate that makes them all equally long, which turns the largest inner product into
the smallest distance. They are dealt to blocks, and each block is a tree of pages: a page has a routing vector,
a radius that covers everything below, and its distance to the parent's. A search opens the most promising page
first and stops when no page left can hold a better vector. The triangle inequality on stored distances rules
out most entries before their own distance is computed.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

PAGE = 128
FANOUT = 16
BLOCK_VECTORS = 8192
# Trees are sent to every block of queries, so these are large and few.
BLOCK_QUERIES = 16384
# Distances are rounded; bounds give way by this share of the longest possible distance.
SLACK = 1e-9


class Tree:
    """An M-tree over the rows of ``vectors``, built top-down."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(1)
        self.length = squares.max(initial=0.0)
        self.points = np.c_[vectors, np.sqrt(self.length - squares)]
        self.root = self._page(np.arange(len(ids)), self.points.mean(0))

    def _page(self, rows: np.ndarray, center: np.ndarray) -> dict:
        away = np.linalg.norm(self.points[rows] - center, axis=1)
        page = {"center": center, "radius": away.max(initial=0.0)}
        if len(rows) <= PAGE:
            return page | {"rows": rows, "away": away}
        # Routing vectors: every time the one farthest from those chosen so far.
        chosen, near = [], np.full(len(rows), np.inf)
        owner = np.zeros(len(rows), int)
        for number in range(min(FANOUT, -(-len(rows) // PAGE) + 1)):
            chosen.append(int(near.argmax()) if number else int(away.argmax()))
            to_new = np.linalg.norm(self.points[rows] - self.points[rows[chosen[-1]]], axis=1)
            owner[to_new < near] = number
            near = np.minimum(near, to_new)
        if len(np.unique(owner)) == 1:  # all alike: no vector tells them apart
            owner = np.arange(len(rows)) % FANOUT
        pages = [self._page(rows[owner == n], self.points[rows[chosen[n % len(chosen)]]]) for n in np.unique(owner)]
        centers = np.array([p["center"] for p in pages])
        return page | {
            "pages": pages, "centers": centers, "radii": np.array([p["radius"] for p in pages]),
            "away": np.linalg.norm(centers - center, axis=1)}

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)``, equal scores by smaller id, without the query's own id."""
        point, square = np.r_[query, 0.0], float(query @ query)
        slack = SLACK * (1 + self.length + square) ** 0.5
        best: list[tuple[float, int]] = []
        limit = np.inf
        queue = [(0.0, 0, float(np.linalg.norm(point - self.root["center"])), self.root)]
        count = 0
        while queue:
            bound, _, distance, page = heapq.heappop(queue)
            if bound > limit:
                break
            if "rows" in page:
                rows = page["rows"][np.abs(distance - page["away"]) <= limit]
                scores = self.vectors[rows] @ query
                if len(best) == k:
                    rows, scores = rows[scores >= best[-1][0]], scores[scores >= best[-1][0]]
                best += [(s, i) for s, i in zip(scores.tolist(), self.ids[rows].tolist()) if i != own]
                best = sorted(best, key=lambda b: (-b[0], b[1]))[:k]
                if len(best) == k:
                    limit = max(0.0, square + self.length - 2 * best[-1][0]) ** 0.5 + slack
                continue
            near = np.flatnonzero(np.abs(distance - page["away"]) - page["radii"] <= limit)
            distances = np.linalg.norm(page["centers"][near] - point, axis=1)
            for n, d in zip(near.tolist(), distances.tolist()):
                count += 1
                if d - page["radii"][n] <= limit:
                    heapq.heappush(queue, (max(0.0, d - page["radii"][n] - slack), count, d, page["pages"][n]))
        return [(int(s), i) for s, i in best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for row, values in zip(out, column):
        row[: len(values)] = values.values.to_numpy(zero_copy_only=False)
    return out


def search(vectors: DataFrame, queries: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id, embedding``) with the highest inner product for each query.

    Components are first made whole numbers, floor(``scale`` * x). ``queries`` says which rows are queries; all
    other rows are candidates for each. Returns ``query_id, rank, vec_id, score``. Equal scores rank by smaller
    vec_id. Rows without an id or a vector, and vectors with a null or non-finite component, take no part.
    Shorter vectors count as ending in zeros; of rows that share a vec_id the greatest vector counts.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)).groupBy("vec_id").agg(
        F.max(whole).alias("vector"))
    usable = written(usable.withColumn("query", F.coalesce(queries, F.lit(False))), "search-vectors")
    total, asked, width = usable.agg(
        F.count(F.lit(1)), F.count_if("query"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, parts = -(-total // BLOCK_VECTORS), -(-asked // BLOCK_QUERIES)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))).cast("int")

    def build(table: pa.Table) -> pa.Table:
        tree = Tree(table.column("vec_id").to_numpy(), _matrix(table.column("vector"), width))
        return pa.table({"block": table.column("block")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def bundle(table: pa.Table) -> pa.Table:
        held = (table.column("vec_id").to_numpy(), _matrix(table.column("vector"), width))
        return pa.table({"part": table.column("part")[:1], "asked": pa.array([pickle.dumps(held)], pa.binary())})

    trees = written(usable.withColumn("block", block(blocks)).groupBy("block").applyInArrow(
        build, "block int, tree binary"), "search-trees")
    asked_for = written(usable.where("query").withColumn("part", block(parts)).groupBy("part").applyInArrow(
        bundle, "part int, asked binary"), "search-queries")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, held in zip(batch.column(0), batch.column(1)):
                tree, (ids, points) = pickle.loads(tree.as_py()), pickle.loads(held.as_py())
                rows = [(q, i, s) for q, p in zip(ids.tolist(), points) for s, i in tree.search(q, p, k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], names=["query_id", "vec_id", "score"])

    # Every block of queries meets every tree.
    meetings = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))).join(asked_for, "part")
    found = meetings.select("tree", "asked").repartition(max(1, blocks * parts)).mapInArrow(answer, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
