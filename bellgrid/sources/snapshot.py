"""Reading and writing the eight snapshot tables.

A snapshot is a folder holding one Parquet dataset per table (``<root>/<table>.parquet``).
``write_snapshot`` writes a complete new version beside the old ones and only then adds its
commit marker, so readers never see a mix of versions and nothing is ever overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bellgrid import model
from bellgrid.session import apply_settings, new_output_dir

VERSION_PREFIX = "v-"
COMMIT_MARKER = "_COMMITTED"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed scan of one table; a missing or mistyped column fails the read."""
    declared = model.schema(table) if table in model.SCHEMAS_DDL else model.requests_schema()
    df = spark.read.parquet(table_path(root, table))
    check_schema(df.schema, declared, table)
    return df.select([F.col(f.name) for f in declared.fields])


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    for column in declared.fields:
        if column.name not in found:
            raise ValueError(f"{table}: column {column.name} is missing")
        if found[column.name] != column.dataType:
            raise ValueError(
                f"{table}: column {column.name} is {found[column.name].simpleString()}, "
                f"declared {column.dataType.simpleString()}"
            )


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log under ``root``; the session is set to UTC, the zone of every stored time."""
    apply_settings(spark)
    return read_table(spark, root, "requests")


@dataclass(frozen=True)
class Snapshot:
    """The eight snapshot tables of one version."""

    programs: DataFrame
    classes: DataFrame
    subjects: DataFrame
    teachers: DataFrame
    rooms: DataFrame
    accounts: DataFrame
    absences: DataFrame
    slots: DataFrame
    # The largest id that each table ever had, where rows may have been deleted since.
    last_ids: Mapping[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> Snapshot:
        values = {name: self.table(name) for name in model.SNAPSHOT_TABLES}
        values.update(tables)
        return Snapshot(**values, last_ids=self.last_ids)


def read_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Read every table of the snapshot at ``root`` (a versioned root is followed to its current version).

    The session is set to UTC, the zone of every stored time, so dates and times render the same everywhere.
    """
    apply_settings(spark)
    root = current_version(spark, root)
    return Snapshot(**{t: read_table(spark, root, t) for t in model.SNAPSHOT_TABLES})


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the eight tables, read with their declared schemas."""
    snap = read_snapshot(spark, root)
    return row_counts(snap)


def row_counts(snap: Snapshot) -> DataFrame:
    parts = [
        snap.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in model.SNAPSHOT_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def committed_versions(spark: SparkSession, root: str, table: str | None = None) -> list[str]:
    """Folders of every committed version under ``root``, oldest first; of those that hold ``table`` only, if it is given."""
    jvm, fs, jroot = _hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = sorted(
        status.getPath().getName()
        for status in fs.listStatus(jroot)
        if status.isDirectory()
        and status.getPath().getName().startswith(VERSION_PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER))
        and (table is None or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), f"{table}.parquet")))
    )
    return [f"{root.rstrip('/')}/{n}" for n in names]


def current_version(spark: SparkSession, root: str) -> str:
    """The newest committed version folder under ``root``; a plain snapshot folder is returned as is.

    A version counts only once its commit marker exists, and the marker is written after every table,
    so a reader never sees a half-written version.
    """
    versions = committed_versions(spark, root)
    return versions[-1] if versions else root


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and return it as read back.

    Repeated passes over a table stay cheap this way: a checkpoint would hand on all that the planner inferred about
    the table's columns, which grows with every pass.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as a new version under ``root``, then mark it committed; returns its folder.

    The folder did not exist before, so nothing that a plan still reads is overwritten.
    """
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(target, name))
    jvm, fs, marker = _hadoop_fs(spark, f"{target}/{COMMIT_MARKER}")
    fs.create(marker, False).close()
    return target


def write_snapshot(spark: SparkSession, snap: Snapshot, root: str) -> tuple[str, DataFrame]:
    """Write all eight tables as a new version; returns its folder and the row counts read back from it."""
    target = commit_version(spark, root, {table: snap.table(table) for table in model.SNAPSHOT_TABLES})
    written = Snapshot(**{t: read_table(spark, target, t) for t in model.SNAPSHOT_TABLES})
    return target, row_counts(written)
