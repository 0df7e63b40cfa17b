"""Pack tokenized documents into fixed-length training sequences by hierarchical best-fit.

Tasks first pack what they hold: each item, largest first, goes into the fullest sequence that still takes
it, and is written there with its token ids. Nearly full sequences are done. The others become items themselves and
are merged, in fewer and fewer tasks, by the same best-fit rule. Only their lengths and references move; a task holds a
bounded number of items. Once each has its place, the token ids of these few are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bellgrid.llm import tokens
from bellgrid.llm.storage import written

LENGTH = 2048
END = 0
# A sequence with this share of its length used is done.
FULL = 0.995
# Items that one task merges; a merge that saves less than this share of its items is the last.
ITEMS_PER_TASK = 50_000
LEAST_GAIN = 0.02
# Tokens whose ids a task holds at a time.
TOKENS_PER_TASK = 3_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint"
IDS, HALVES = ", ids binary", ", low binary, high binary"
PARTS = f"length bigint, pieces array<struct<offset:bigint,doc_id:bigint,piece:int,start:bigint,length:bigint>>{HALVES}"


def tokenize(documents: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, halves: bool = False) -> DataFrame:
    """Every document's token ids, closed by ``end``, in pieces of at most ``length``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit). Only longer documents are
    cut, all pieces but the last at full length. Null and empty texts are one piece that holds ``end`` alone.
    With ``halves`` the lower and upper 16 bits of the ids are columns of their own, ``low`` and ``high``, instead
    of ``ids``: the upper ones are nearly all zero, so files and shuffles of them compress to half the size.
    """
    return documents.select("doc_id", "text").mapInArrow(_cut(tokenizer, length, end, halves), PIECES + (HALVES if halves else IDS))


def _cut(tokenizer: str, length: int, end: int, halves: bool):
    """The work of ``tokenize`` on the batches of a task."""
    names = ["doc_id", "piece", "start", "length", *(["low", "high"] if halves else ["ids"])]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * (len(names) - 4)]
    stop = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.load(tokenizer).encode
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(low, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encode(text.as_py() or "") + stop
                    rows += ((doc_id, i // (4 * length), i // 4, len(ids[i : i + 4 * length]) // 4, ids[i : i + 4 * length])
                             for i in range(0, len(ids), 4 * length))
                if halves:
                    rows = [(*row[:4], *(half.tobytes() for half in np.frombuffer(row[4], "<u2").reshape(-1, 2).T)) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return cut


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item the number of its bin and its place there; no bin exceeds ``capacity``.

    Bins are kept by free room, with one bit of a number for each room that some bin has.
    """
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0
    for i, size in sorted(enumerate(sizes.tolist()), key=lambda item: -item[1]):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, count = capacity, count, count + 1
        bins[i], places[i] = target, capacity - room
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins, places


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in as few batches as ITEMS_PER_TASK allows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= ITEMS_PER_TASK:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, count = [], 0
    if count:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _merge(capacity: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            sizes = batch.column(0).to_numpy()
            bins, places = best_fit(sizes, capacity)
            order = np.lexsort((places, bins))
            items, offsets = batch.column(1).take(pa.array(order)), batch.column(2).take(pa.array(order))
            counts = items.value_lengths().to_numpy()
            ends = np.cumsum(np.bincount(bins[order], counts)).astype(np.int32)
            borders = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            moved = offsets.flatten().to_numpy() + np.repeat(places[order], counts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.bincount(bins, sizes).astype(np.int64)),
                pa.ListArray.from_arrays(borders, items.flatten()),
                pa.ListArray.from_arrays(borders, pa.array(moved)),
            ], names=["size", "items", "offsets"])

    return merge


def pack(items: DataFrame, size: str, capacity: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items``, so that no sequence holds more than ``capacity``.

    ``size`` names the column with an item's length, from 1 to ``capacity``. Offsets in a sequence are
    gapless from 0. A merge is spread over as many tasks as its items need, and merging ends when it fits
    one task or no longer helps, so items too large to share a sequence never gather in one place.
    """
    names = items.columns
    rest = items.select(
        F.col(size).cast("long").alias("size"), F.array(F.struct(*names)).alias("items"),
        F.array(F.lit(0).cast("long")).alias("offsets"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rest.schema])
    done, before = [], None
    while True:
        merged = written(rest.mapInArrow(_merge(capacity), schema), "packing-round")
        ready = F.col("size") >= FULL * capacity
        left = merged.where(~ready)
        count = left.count()
        tasks = -(-count // ITEMS_PER_TASK)
        if count < 2 or before is not None and (before[1] == 1 or count > (1 - LEAST_GAIN) * before[0]):
            done.append(merged)
            break
        done.append(merged.where(ready))
        before = (count, tasks)
        rest = left.repartition(tasks)
    packed = reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id())
    return packed.select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("_i")).select(
        *(F.col("_i.items")[name].alias(name) for name in names), "sequence_id", F.col("_i.offsets").alias("offset"))


def _fill_locally(capacity: int):
    """Packs the pieces that a task holds: rows of ``PARTS``, each a sequence so far, with its token ids in halves."""
    def fill(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        sizes = rows.column("length").to_numpy()
        bins, places = best_fit(sizes, capacity)
        order = np.lexsort((places, bins))
        rows, borders = rows.take(pa.array(order)), np.r_[0, np.cumsum(np.bincount(bins))].astype(np.int32)

        def joined(half: pa.Array) -> pa.Array:
            # The pieces of a bin lie one after the other, so only the borders between values change.
            ends = np.frombuffer(half.buffers()[1], np.int32)[half.offset : half.offset + len(half) + 1][borders]
            return pa.BinaryArray.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(ends.tobytes()), half.buffers()[2]])

        names = ["doc_id", "piece", "start", "length"]
        pieces = pa.StructArray.from_arrays([pa.array(places[order]), *map(rows.column, names)], names=["offset", *names])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.bincount(bins, sizes).astype(np.int64)), pa.ListArray.from_arrays(pa.array(borders), pieces),
             joined(rows.column("low")), joined(rows.column("high"))], names=["length", "pieces", "low", "high"])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, items, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            items += batch.num_rows
            size += pc.sum(batch.column("length")).as_py() or 0
            if items >= ITEMS_PER_TASK or size >= TOKENS_PER_TASK:
                yield fill(held)
                held, items, size = [], 0, 0
        if items:
            yield fill(held)

    return pack_batches


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """All documents packed into sequences of at most ``length`` tokens, as the parts that make up each sequence.

    Tasks pack and fill what they hold, so a token is written once. Parts that fill a sequence are ``whole``. Only the
    others are merged, by their lengths, and get their ``offset`` in a sequence that they share. A part lists its
    ``pieces`` with their places inside it and holds their ids in halves (see ``tokenize``). Repeated rows are packed each.
    """
    cut, fill = _cut(tokenizer, length, END, halves=True), _fill_locally(length)
    parts = written(
        documents.select("doc_id", "text").mapInArrow(lambda batches: fill(cut(batches)), PARTS)
        .withColumn("_part", F.monotonically_increasing_id()), "packed-parts")
    whole = F.col("length") >= FULL * length
    places = pack(parts.where(~whole).select("_part", "length"), "length", length).drop("length")
    shared = parts.where(~whole).join(places, "_part").withColumn("sequence_id", 2 * F.col("sequence_id") + 1)
    ready = parts.where(whole).withColumns({"sequence_id": 2 * F.col("_part"), "offset": F.lit(0).cast("long")})
    return ready.withColumn("whole", F.lit(True)).unionByName(shared.withColumn("whole", F.lit(False))).drop("_part")


@F.pandas_udf(T.BinaryType())
def _whole(low: pd.Series, high: pd.Series) -> pd.Series:
    return pd.Series([np.stack([np.frombuffer(half, "<u2") for half in row], axis=1).tobytes() for row in zip(low, high)], dtype=object)


def fill_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of ``pack_documents``: ``sequence_id, length, pieces, ids``.

    ``ids`` are the sequence's token ids without gaps (little-endian unsigned 32-bit). ``pieces`` tells, in the
    same order, which part of which document (``doc_id, piece, start, length``) begins at which ``offset``.
    """
    moved = F.transform("pieces", lambda p: p.withField("offset", p["offset"] + F.col("offset")))
    merged = packed.where(~F.col("whole")).withColumn("pieces", moved).groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.flatten(F.collect_list("pieces"))).alias("pieces"),
        *(F.expr(f"listagg({half}) WITHIN GROUP (ORDER BY offset)").alias(half) for half in ("low", "high")),
    )
    filled = packed.where("whole").select(merged.columns).unionByName(merged)
    return filled.select("sequence_id", "length", "pieces", _whole("low", "high").alias("ids"))
