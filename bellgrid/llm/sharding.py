"""Spread records over weighted shards by rendezvous hashing.

Every record draws one number per shard from its key and the shard's number; the shard with the best
weighted draw takes it. Draws do not depend on which other shards exist, so adding a shard moves records
only into the new one, and changing a weight moves only the records that the change is worth.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each shard is numbered in this many parts, so no task ever orders a whole shard.
PARTS = 1024


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that takes ``key``: shard ``s`` gets a share of ``weights[s]`` over the sum of weights.

    Weights must be positive. A null key is a key like any other, so all null keys share a shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need positive weights")

    def cost(shard: int, weight: float) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)
        return -F.log(draw / F.lit(float(2**53))) / F.lit(float(weight))

    costs = [F.struct(cost(s, w).alias("cost"), F.lit(s).alias("shard")) for s, w in weights.items()]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["shard"]


def number_in_shard(df: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """Add ``slot``: the row's place in its ``shard``, from 0 without gaps.

    Rows are dealt by their key's hash into ``parts`` per shard, numbered there, and shifted by the sizes
    of the parts before. The table of sizes has at most shards x parts rows, so it is broadcast.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts)).cast("int")
    in_order = Window.partitionBy("shard").orderBy("_part")
    before = df.select("shard", part.alias("_part")).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_part", (F.sum("_n").over(in_order) - F.col("_n")).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return (
        df.withColumn("_part", part)
        .withColumn("_place", place)
        .join(F.broadcast(before), ["shard", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_place") - 1)
        .drop("_part", "_place", "_before")
    )


def shard_documents(documents: DataFrame, weights: Mapping[int, float], grown: Mapping[int, float]) -> DataFrame:
    """Place every document: its size, text checksum, shard, slot in the shard, and shard after growth.

    ``grown`` holds the weights once more shards are there. A null text has no bytes (size 1, the checksum
    of an empty text). Repeated rows land in the same shard and take a slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_in_shard(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
