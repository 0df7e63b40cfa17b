"""Named change jobs: replay one kind of call from the request log onto the snapshot.

Each job reads the snapshot and the log under ``location``, writes the changed tables and the
outcome table to a fresh folder below the shared work folder, and returns the outcomes read back
from what was written (so the returned DataFrame no longer depends on the rounds that built it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bellgrid import model
from bellgrid.operators import changes, conflicts
from bellgrid.operators.schedule import enrich_slots
from bellgrid.plans import replay
from bellgrid.session import new_output_dir
from bellgrid.sources import export
from bellgrid.sources import requests as request_log
from bellgrid.sources.requests import staged_calls
from bellgrid.sources.snapshot import load_snapshot as _load_snapshot
from bellgrid.sources.snapshot import read_requests, read_snapshot, table_path
from bellgrid.sources.snapshot import write_snapshot as _write_snapshot
from bellgrid.streaming import jobs as streams

RUN_TIME = model.RUN_TIME


def write_outputs(spark: SparkSession, name: str, tables: dict[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Write the changed tables and the outcomes to a new folder; return the outcomes as written."""
    folder = new_output_dir(spark, name)
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, table))
    outcomes.write.mode("errorifexists").parquet(table_path(folder, "outcomes"))
    return spark.read.parquet(table_path(folder, "outcomes"))


def _inputs(spark: SparkSession, location: str, action: str, *resources: str):
    """The snapshot and the job's own calls; staging (JSON parsing) runs once and is checkpointed."""
    calls = staged_calls(read_requests(spark, location), resources, (action,))
    return read_snapshot(spark, location), calls.checkpoint(eager=True)


def set_slot_status(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "status", "slots")
    slots, out = changes.set_slot_status(snap, staged, RUN_TIME)
    return write_outputs(spark, "set_slot_status", {"slots": slots}, out)


def review_absences(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "status", "absences")
    absences, out = changes.review_absences(snap, staged, RUN_TIME)
    return write_outputs(spark, "review_absences", {"absences": absences}, out)


def patch_accounts(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "patch", "accounts")
    accounts, out = changes.patch_accounts(snap, staged, RUN_TIME)
    return write_outputs(spark, "patch_accounts", {"accounts": accounts}, out)


def delete_accounts(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "delete", "accounts")
    accounts, out = changes.delete_accounts(snap, staged)
    return write_outputs(spark, "delete_accounts", {"accounts": accounts}, out)


def delete_rows(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "delete")
    slots, absences, out = changes.delete_rows(snap, staged)
    return write_outputs(spark, "delete_rows", {"slots": slots, "absences": absences}, out)


def delete_teachers(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "delete", "teachers")
    teachers, absences, out = changes.delete_teachers(snap, staged)
    return write_outputs(spark, "delete_teachers", {"teachers": teachers, "absences": absences}, out)


def delete_unreferenced(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "delete")
    tables, out = changes.delete_unreferenced(snap, staged)
    return write_outputs(spark, "delete_unreferenced", tables, out)


def submit_absences(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "insert", "absences")
    absences, out = changes.submit_absences(snap, staged, RUN_TIME)
    return write_outputs(spark, "submit_absences", {"absences": absences}, out)


def book_slots(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "insert", "slots")
    slots, out = changes.book_slots(snap, staged, RUN_TIME)
    return write_outputs(spark, "book_slots", {"slots": slots}, out)


def reschedule_slots(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "replace", "slots")
    slots, out = changes.reschedule_slots(snap, staged, RUN_TIME)
    return write_outputs(spark, "reschedule_slots", {"slots": slots}, out)


def settle_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Cancels the later of all double-booked slots and reports each with the slot that it gave way to."""
    slots = read_snapshot(spark, location).slots
    gone = conflicts.settle_double_bookings(slots).checkpoint(eager=True)
    return write_outputs(spark, "settle_double_bookings", {"slots": conflicts.cancel_slots(slots, gone, RUN_TIME)}, gone)


def insert_catalog_rows(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "insert")
    tables, out = changes.insert_catalog_rows(snap, staged, RUN_TIME)
    return write_outputs(spark, "insert_catalog_rows", tables, out)


def replace_catalog_rows(spark: SparkSession, location: str) -> DataFrame:
    snap, staged = _inputs(spark, location, "replace")
    tables, out = changes.replace_catalog_rows(snap, staged, RUN_TIME)
    return write_outputs(spark, "replace_catalog_rows", tables, out)


def rekey_parents(spark: SparkSession, location: str, program_map: DataFrame, teacher_map: DataFrame) -> DataFrame:
    """Applies id changes (``old_id, new_id`` maps for programs and teachers) and reports each one."""
    snap = read_snapshot(spark, location)
    tables, report = changes.rekey_parents(snap, program_map, teacher_map)
    return write_outputs(spark, "rekey_parents", tables, report)


# ---------------------------------------------------------------- snapshots, log staging, export, replay

def load_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return _load_snapshot(spark, location)


def write_snapshot(spark: SparkSession, location: str) -> DataFrame:
    snap = read_snapshot(spark, location)
    _, counts = _write_snapshot(spark, snap, new_output_dir(spark, "snapshot"))
    return counts


def ingest_requests(spark: SparkSession, location: str) -> DataFrame:
    return request_log.ingest_requests(spark, read_requests(spark, location), new_output_dir(spark, "staged"))


def export_timetable_json(spark: SparkSession, location: str) -> DataFrame:
    s = read_snapshot(spark, location)
    enriched = enrich_slots(s.slots, s.classes, s.programs, s.subjects, s.teachers, s.rooms)
    return export.export_json_lines(spark, export.timetable_documents(enriched), new_output_dir(spark, "timetable-json"))


def apply_request_log(spark: SparkSession, location: str, chunks: int = 1) -> DataFrame:
    """Replays the log, writes the tables as it leaves them, and returns every call's outcome."""
    work = new_output_dir(spark, "replay")
    outcomes = replay.replay_log(spark, location, work, chunks=chunks)
    replay.publish(spark, location, work)
    return outcomes


def resume_request_log(spark: SparkSession, location: str, chunks: int = 2) -> DataFrame:
    """Replays half of the chunks, stops, then restarts from the last commit and finishes."""
    work = new_output_dir(spark, "resume")
    replay.replay_log(spark, location, work, chunks=chunks, stop_after=chunks // 2)
    return replay.replay_log(spark, location, work, chunks=chunks)


def replay_changes(spark: SparkSession, location: str) -> DataFrame:
    """Every row of the snapshot that the log's replay added, changed or removed."""
    work = new_output_dir(spark, "replay-changes")
    replay.replay_log(spark, location, work, chunks=1)
    return replay.changes_so_far(spark, location, work)


def stale_claims(spark: SparkSession, location: str) -> DataFrame:
    """Every call sent with rights that its account no longer had."""
    return replay.stale_claims(spark, location)


def stream_conflict_checks(spark: SparkSession, location: str) -> DataFrame:
    return streams.stream_conflict_checks(spark, location, new_output_dir(spark, "stream-checks"))


def stream_request_log(spark: SparkSession, location: str) -> DataFrame:
    return streams.stream_request_log(spark, location, new_output_dir(spark, "stream-log"))
