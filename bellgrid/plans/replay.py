"""Replaying the request log onto the snapshot, in resumable chunks or from a stream.

Calls are settled in ``seq`` order across all tables (:mod:`bellgrid.operators.arrival`), so the result does not
depend on how the log is cut. Each chunk commits one version: all rows that differ from the first snapshot so far, the
chunk's outcomes, and how far it got. These grow with the log, not with the snapshot. A restart reads the newest
committed version and goes on after it, so no call is lost or applied twice. The tables themselves are written once, at
the end.

A version also records the largest id that each table ever had, so the id of a deleted row is never given to another one.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.operators import access, arrival
from bellgrid.operators.diff import table_diff
from bellgrid.operators.rounds import _stable
from bellgrid.session import small_broadcasts
from bellgrid.sources.requests import staged_calls
from bellgrid.sources.snapshot import Snapshot, commit_version, committed_versions, read_requests, read_snapshot, table_path, write_snapshot

OUTCOMES = "seq bigint, resource string, action string, outcome string, id bigint"


@dataclasses.dataclass(frozen=True)
class State:
    """Where a replay stands: the snapshot it began with, what changed since, and the largest ids so far."""

    start: Snapshot
    changes: DataFrame | None = None
    last_ids: dict[str, int] = dataclasses.field(default_factory=dict)

    @property
    def current(self) -> Snapshot:
        snap = self.start if self.changes is None else arrival.with_changes(self.start, self.changes)
        return dataclasses.replace(snap, last_ids=self.last_ids)


def read_state(spark: SparkSession, location: str, work_root: str) -> State:
    """The state after the last committed version under ``work_root``; at first, the snapshot at ``location``."""
    start, versions = read_snapshot(spark, location), committed_versions(spark, work_root, "changes")
    if not versions:
        return State(start)
    ids = spark.read.parquet(table_path(versions[-1], "last_ids")).collect()  # one row per table
    return State(start, spark.read.parquet(table_path(versions[-1], "changes")), {r["table"]: r["last_id"] for r in ids})


def apply_calls(spark: SparkSession, state: State, staged: DataFrame, now: dt.datetime, work_root: str, **tables: DataFrame) -> None:
    """Settle ``staged`` after all calls before it and commit the result, with ``tables`` in the same version.

    Besides the outcomes of changes, a sign-in is ``ok``, ``disabled``, ``unknown`` or ``invalid_email``, and a
    conflict check is ``free``, ``conflict`` or ``invalid``.
    """
    with small_broadcasts(spark):
        snap, staged = state.current, _stable(staged)
        calls, applied, tops = arrival.settle(snap, staged)
        logins = arrival.sign_ins(staged, snap.accounts, applied).select(
            "seq", F.lit("auth").alias("resource"), F.lit("login").alias("action"), "outcome", "id")
        changes = _stable(arrival.changed_rows(snap, applied, now))
        if state.changes is not None:
            changes = changes.unionByName(state.changes.join(changes.select("table_name", "id"), ["table_name", "id"], "left_anti"))
        new = applied.where("action = 'insert'").groupBy("resource").agg(F.max("id")).collect()  # one row per table
        commit_version(spark, work_root, {
            "changes": changes, "outcomes": arrival.outcomes(calls, applied).unionByName(logins), **tables,
            "last_ids": spark.createDataFrame(list((tops | dict(map(tuple, new))).items()), "table string, last_id bigint")})


def replay_log(spark: SparkSession, location: str, work_root: str, chunks: int = 4,
               now: dt.datetime = model.RUN_TIME, stop_after: int | None = None) -> DataFrame:
    """Replays the log under ``location`` onto its snapshot, committing one version per chunk.

    If ``work_root`` already holds committed versions, the replay resumes after the last one.
    ``stop_after`` ends the run after that many chunks (a planned stop). Returns the outcomes of
    every committed chunk so far.
    """
    requests = read_requests(spark, location)
    low, high = requests.agg(F.min("seq"), F.max("seq")).first()
    versions = committed_versions(spark, work_root)
    if low is not None:
        width = (high - low) // chunks + 1
        start = int(spark.read.parquet(table_path(versions[-1], "progress")).first()["last_seq"]) + 1 if versions else low
        ran = 0
        while start <= high and ran != stop_after:
            end = min(high, start + width - 1)
            progress = spark.range(1).select(F.lit(end).cast("bigint").alias("last_seq"))
            staged = staged_calls(requests.where(F.col("seq").between(start, end)))
            apply_calls(spark, read_state(spark, location, work_root), staged, now, work_root, progress=progress)
            start, ran = end + 1, ran + 1
    return outcomes_so_far(spark, work_root)


def publish(spark: SparkSession, location: str, work_root: str) -> str:
    """Write the tables as the replay leaves them, as a new version below ``work_root``; returns its folder."""
    with small_broadcasts(spark):
        return write_snapshot(spark, read_state(spark, location, work_root).current, f"{work_root}/snapshot")[0]


def changes_so_far(spark: SparkSession, location: str, work_root: str) -> DataFrame:
    """``table_name, id, change, columns`` of every row that differs from the snapshot at ``location``.

    Only rows that the replay wrote are compared, so the tables are read for those ids alone.
    """
    state, parts = read_state(spark, location, work_root), []
    if state.changes is None:
        return spark.createDataFrame([], "table_name string, id bigint, change string, columns array<string>")
    for table in model.SNAPSHOT_TABLES:
        mine = state.changes.where(F.col("table_name") == table)
        before = state.start.table(table).join(mine.select("id").hint("merge"), "id", "left_semi")
        diff = table_diff(before, mine.where(F.col(table).isNotNull()).select(f"{table}.*"))
        parts.append(diff.select(F.lit(table).alias("table_name"), "id", "change", "columns"))
    return reduce(DataFrame.unionByName, parts)


def stale_claims(spark: SparkSession, location: str) -> DataFrame:
    """``seq, actor_id, reason, allowed`` of calls whose caller's claims did not fit the account at that moment.

    Accounts depend on no other table, so only the calls that change accounts are settled.
    """
    snap, staged = read_snapshot(spark, location), _stable(staged_calls(read_requests(spark, location)))
    _, applied, _ = arrival.settle(snap, staged.where("resource = 'accounts'"))
    callers = access.allowed_column(staged.where("actor_id IS NOT NULL"))
    states = arrival.account_states(callers.select(F.col("actor_id").alias("id"), "seq"), snap.accounts, applied)
    reason = (
        F.when(~F.coalesce("exists", F.lit(False)), "missing").when(~F.col("active"), "disabled")
        .when(~F.col("role").eqNullSafe(F.col("actor_role")), "role")
        .when(F.col("ref_id") != F.coalesce("actor_ref_id", F.lit(0)), "reference"))
    return callers.join(states.drop("id"), "seq").select("seq", "actor_id", reason.alias("reason"), "allowed").where("reason IS NOT NULL")


def outcomes_so_far(spark: SparkSession, work_root: str) -> DataFrame:
    versions = committed_versions(spark, work_root, "outcomes")
    if not versions:
        return spark.createDataFrame([], OUTCOMES)
    return spark.read.schema(OUTCOMES).parquet(*[table_path(v, "outcomes") for v in versions])
