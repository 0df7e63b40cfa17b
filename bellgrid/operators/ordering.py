"""Global row numbering without funnelling a table through one task.

``Window.orderBy(...)`` with no partition moves every row to a single task. Here the table is
sorted with a distributed range sort, each sorted partition counts its rows, and the running
offsets of those counts (one row per partition, a bounded table) are added back. The sorted
table is checkpointed first so both passes see the same partitioning, even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Adds ``name``: ``start``, ``start + 1``, ... in the total order ``order`` (which must break all ties)."""
    spark = df.sparkSession
    from bellgrid.session import checkpoint_root

    checkpoint_root(spark)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition of the sorted table: a bounded table, safe to broadcast.
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mono") - F.col("_first") + start)
    )
    return out.drop("_part", "_mono", "_first", "_before")


def number_by_key(df: DataFrame, key: str, name: str = "position", start: int = 1,
                  buckets: int | None = None) -> DataFrame:
    """Adds ``name``: ``start``, ``start + 1``, ... in the order of a unique integer column ``key``.

    Rows are cut into buckets of consecutive key values; each bucket is numbered with a window
    partitioned by the bucket, and the running count of the buckets before it (a table of one row
    per bucket) is added. Everything is a function of the data, so no checkpoint is needed.
    """
    spark = df.sparkSession
    parts = buckets or max(1, spark.sparkContext.defaultParallelism * 4)
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // parts))
    keyed = df.withColumn("_bucket", F.floor((F.col(key) - F.lit(lo)) / F.lit(width)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a bounded table, numbered with a window over all of it.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    out = keyed.withColumn("_local", local).join(F.broadcast(offsets), "_bucket")
    return out.withColumn(name, F.col("_before") + F.col("_local") + (start - 1)).drop("_bucket", "_local", "_before")


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group, in the order ``order`` (which must break all ties).

    The table is numbered globally in group order (a range sort, so one very large group is spread
    over many tasks), and each group's first number is subtracted. The per-group minimum is a
    partial aggregation, so a large group never sits in one task.
    """
    ranked = number_rows(df, [*[F.col(g) for g in groups], *order], name="_global")
    firsts = ranked.groupBy(*groups).agg(F.min("_global").alias("_first"))
    out = ranked.join(firsts, list(groups))
    return out.withColumn(name, F.col("_global") - F.col("_first") + 1).drop("_global", "_first")
