"""Groups of documents with nearly the same word shingles, found exactly.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold. Sets that
similar differ in few shingles. So if shingles are dealt to more parts than may differ, some part is equal
in both, and its hash is a key that both documents have. There are more parts than that, so similar documents
share many keys, while those with only a passage in common share few. Each document ignores as many keys as
it can spare, and those that still share one form a candidate group, named after the key's smallest holder. Groups are
not joined further: chains of common passages would tie much of a large corpus together. Each group is compared in
tiles: blocks of documents by size, with a hashed bitmap for every set. Counting
the bits in which two bitmaps differ bounds the overlap from above; only pairs that pass are intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm import hashing
from bellgrid.llm.components import components
from bellgrid.llm.storage import groups_for, written

WORDS = 5
PERCENT = 80

# Upper over lower bound of the sizes that share a division into parts.
BAND = 1.5
# Parts are added until similar documents share more keys than the spare number, this share of those needed
# for one. So two documents that each ignore half of the spare number still share a key.
SPARE = 0.5
# Shingles that a task holds at a time, and how many shingles and documents one block of a tile may have.
KEYS_AT_A_TIME = 1_000_000
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 3_000

INFO = np.dtype([("doc", "<i8"), ("size", "<i8"), ("spare", "<i4"), ("copy_of", "<i8")])
DEALT = "bucket int, keys binary, docs binary, info binary"
MATCHED = "doc_id bigint, size bigint, spare int, other bigint, shared bigint"


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> tuple[int, int, int, int]:
    """Smallest and largest set size of a band, its number of parts, and the spare ones among them."""
    low = 1 if number == 0 else band(number - 1, percent)[1] + 1
    high = max(low, int(low * BAND))
    differ = (100 - percent) * 2 * high // (100 + percent)
    if differ == 0:
        return low, high, 1, 0
    spare = math.ceil(SPARE * (differ + 1))
    # Further parts make up for empty ones, which say nothing: enough that hardly any set has more.
    empty = 0
    while True:
        parts = differ + 1 + spare + empty
        mean = parts * math.exp(low * math.log1p(-1 / parts))
        if empty >= mean + 5 * math.sqrt(mean) or parts >= 4 * low:
            return low, high, parts, spare
        empty += 1


def keys_of(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The keys of a set and the spare ones among those that it shares with any similar set.

    A set has the keys of its own band and of every further one in which it can be similar to a larger set.
    """
    size, number = len(shingles), 0
    while band(number, percent)[1] < size:
        number += 1
    numbers = [number]
    while 100 * size >= percent * band(numbers[-1] + 1, percent)[0]:
        numbers.append(numbers[-1] + 1)
    spread, keys = hashing.mixed(shingles + hashing.STEP), []
    for n in numbers:
        low, _, parts, spare = band(n, percent)
        part = (spread % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0])
        sums = np.add.reduceat(shingles[order], used)
        filled = part[order][used]
        if parts - len(used) > parts - (100 - percent) * 2 * band(n, percent)[1] // (100 + percent) - 1 - spare:
            # More empty parts than were made up for: they count as keys as well.
            missing = np.setdiff1d(np.arange(parts), filled)
            filled, sums = np.r_[filled, missing], np.r_[sums, np.zeros(len(missing), np.uint64)]
        salt = (filled + (n + 1) * 1_000_003).astype(np.uint64) * hashing.STEP
        keys.append(hashing.mixed(sums + hashing.mixed(salt)))
    return np.concatenate(keys), min(band(n, percent)[3] for n in numbers)


def _deal(keys: list[np.ndarray], info: list[tuple], buckets: int) -> pa.RecordBatch:
    """Keys with their documents, packed by bucket, and one row for the documents themselves."""
    rows = [(info[0][0] % buckets, None, None, np.array(info, INFO).tobytes())]
    if keys:
        docs = np.repeat([i[0] for i in info if i[3] == i[0]], [len(k) for k in keys]).astype(np.int64)
        every = np.concatenate(keys)
        bucket = (every % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        rows += (
            (int(b), every[order[i:j]].tobytes(), docs[order[i:j]].tobytes(), None)
            for b, i, j in zip(used, starts, np.r_[starts[1:], len(order)])
        )
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
        names=["bucket", "keys", "docs", "info"])


def _candidates(documents: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Rows of three kinds: documents (with ``size``), how many keys a document shares of those whose smallest holder
    is ``other`` (with ``shared``), and documents whose set equals that of ``other``.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hashing.WordHashes()
        keys, info, held, seen = [], [], 0, {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = hashing.shingles(known.of((text.as_py() or "").encode().lower().split()), words)
                # Equal sets are settled here: the first stands for all that this task has at the time.
                first = seen.setdefault(hash(shingles.tobytes()), doc_id) if len(shingles) else None
                spare = 0
                if first == doc_id:
                    own, spare = keys_of(shingles, percent)
                    keys.append(own)
                    held += len(own)
                info.append((doc_id, len(shingles), spare, np.iinfo(np.int64).min if first is None else first))
                if held >= KEYS_AT_A_TIME:
                    yield _deal(keys, info, buckets)
                    keys, info, held, seen = [], [], 0, {}
        if info:
            yield _deal(keys, info, buckets)

    def match(table: pa.Table) -> pa.Table:
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).drop_null().to_pylist()), kind)

        keys, docs, info = column("keys", "<u8"), column("docs", "<i8"), column("info", INFO)
        order = np.argsort(keys)
        keys, docs = keys[order], docs[order]
        starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        least = np.repeat(np.minimum.reduceat(docs, starts), sizes) if len(docs) else docs
        held = np.repeat(sizes > 1, sizes)
        docs, least = docs[held], least[held]
        order = np.lexsort((least, docs))
        docs, least = docs[order], least[order]
        starts = np.flatnonzero(np.r_[len(docs) > 0, (np.diff(docs) != 0) | (np.diff(least) != 0)])
        shared = np.diff(np.r_[starts, len(docs)])
        copies = info[(info["copy_of"] != info["doc"]) & (info["size"] > 0)]
        n = len(info), len(starts), len(copies)

        def filled(kind, *parts: np.ndarray | None) -> pa.ChunkedArray:
            return pa.chunked_array([pa.nulls(c, kind) if p is None else pa.array(p, kind) for p, c in zip(parts, n)], kind)

        return pa.table({
            "doc_id": filled(pa.int64(), info["doc"], docs[starts], copies["doc"]),
            "size": filled(pa.int64(), info["size"], None, None),
            "spare": filled(pa.int32(), info["spare"], None, None),
            "other": filled(pa.int64(), None, least[starts], copies["copy_of"]),
            "shared": filled(pa.int64(), None, shared, None),
        })

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(match, MATCHED)


def _near(found: DataFrame) -> DataFrame:
    """``doc_id, other`` for documents that may have a similar one; any two similar documents share an ``other``.

    A document ignores the holders with which it shares fewest keys, up to half of its spare number in all.
    """
    own = Window.partitionBy("doc_id")
    counted = found.where("size IS NOT NULL OR shared IS NOT NULL").repartition("doc_id").groupBy("doc_id", "other").agg(
        F.sum("shared").alias("shared"), F.min("spare").alias("spare"))
    up_to = F.sum("shared").over(own.orderBy("shared", "other").rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(
        "doc_id", "other", F.min("spare").over(own).alias("spare"), F.sum("shared").over(own).alias("total"), up_to.alias("up_to")
    ).where("other IS NOT NULL AND total > spare AND up_to > spare DIV 2").select("doc_id", "other")


def _linked(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the smallest one reachable by links among these."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    docs, sets = docs[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    bits = 1 << min(12, max(6, int(2 * np.median(size)).bit_length()))
    maps = np.zeros((len(docs), bits), bool)
    for row, shingles in zip(maps, sets):
        row[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
    maps = np.packbits(maps, axis=1).view(np.uint64)
    group = np.arange(len(docs))
    ends = np.searchsorted(size, size * 100 // percent, "right")
    for i in range(len(docs)):
        others = np.flatnonzero(group[i + 1 : ends[i]] != group[i]) + i + 1
        if not len(others):
            continue
        both = size[i] + size[others]
        most = (both - np.bitwise_count(maps[others] ^ maps[i]).sum(1, dtype=np.int64)) // 2
        for j in others[100 * most >= percent * (both - most)]:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (size[i] + size[j] - common):
                    group[group == group[j]] = group[i]
    least = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs)
    out = np.empty_like(docs)
    out[order] = least[group]
    return out


def _members(found: DataFrame) -> DataFrame:
    """``id, holder, size``: the documents of each candidate group, which is all that share an ``other`` in ``_near``."""
    sizes = found.where("size IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.max("size").alias("size"))
    return _near(found).select(F.col("doc_id").alias("id"), F.col("other").alias("holder")).join(sizes, "id")


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Add ``tile`` to ``members`` (``id, holder, size``), once for each tile that a document takes part in.

    A group that fits one block is one tile. A larger one is cut into bands by size: a document is in its own and in those
    where larger sets similar to it may be. Bands are cut into blocks by hash, and a tile is two blocks of a band, or the
    only one. Groups of one have no tile.
    """
    every = F.count(F.lit(1))
    groups = members.groupBy("holder").agg(
        every.alias("n"), ((F.sum("size") <= BLOCK_SHINGLES) & (every <= BLOCK_DOCUMENTS)).alias("small")).where("n > 1")
    # A hundredth more than the largest similar set has, so that rounding loses no pair.
    own, largest = (F.floor(F.log2(F.greatest("size", F.lit(1)) * reach)).cast("int") for reach in (1.0, 101 / percent))
    placed = members.join(groups, "holder").select(
        "id", "holder", "size", F.explode(F.when(F.col("small"), F.array(F.lit(-1))).otherwise(F.sequence(own, largest))).alias("band"))
    blocks = placed.groupBy("holder", "band").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, every / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    block, last = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("blocks") - 1
    others = F.filter(F.sequence(F.lit(0), last), lambda b: (b != F.col("block")) | (last == 0))
    tiles = F.transform(others, lambda b: F.concat_ws("-", "band", F.least("block", b), F.greatest("block", b)))
    return placed.join(blocks, ["holder", "band"]).withColumn("block", block).select("id", "holder", F.explode(tiles).alias("tile"))


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT, buckets: int | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Shingles are windows of ``words`` words, ASCII letters in lower case; a shorter text is one shingle. Two
    documents are linked at a Jaccard similarity of ``percent`` or more, and a component is named after its
    smallest doc_id. Null texts and texts without words have no shingles and no links. Repeated rows appear
    each; rows without a doc_id are left out. ``buckets`` is the number of groups that keys are dealt to; by
    default it follows from the size of the texts.
    """
    buckets = buckets or groups_for(documents)
    found = written(_candidates(documents, words, percent, buckets), "similar-candidates")
    sizes = found.where("size IS NOT NULL").select("doc_id", "size")
    copies = found.where("size IS NULL AND shared IS NULL").select("doc_id", F.col("other").alias("least"))
    tiles = _tiles(written(_members(found), "similar-members"), percent)

    def compare(table: pa.Table) -> pa.Table:
        known = hashing.WordHashes()
        docs = table.column("doc_id").to_numpy()
        sets = [hashing.shingles(known.of(t.as_py().encode().lower().split()), words) for t in table.column("text")]
        return pa.table({"doc_id": docs, "least": _linked(docs, sets, percent)})

    # Members grow with the documents, so their texts are found by a merge join at every size.
    links = (
        documents.select("doc_id", "text").join(tiles.hint("merge"), F.col("doc_id") == F.col("id"))
        .select("doc_id", "text", "holder", "tile").groupBy("holder", "tile")
        .applyInArrow(compare, "doc_id bigint, least bigint")
    )
    linked = components(links.unionByName(copies), "doc_id", "least")
    return sizes.join(linked, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
