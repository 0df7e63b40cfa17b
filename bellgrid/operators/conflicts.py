"""Double-booking detection over stored slots and over candidate bookings.

Everything here is built on the claims join of :mod:`bellgrid.operators.overlap`: one join on
``(kind, resource_id, weekday, date bucket)`` serves teacher, room and class clashes at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions.parse import sec_to_hms
from bellgrid.operators import overlap
from bellgrid.operators.rounds import greedy_bookings
from bellgrid.operators.schedule import active_slots


def double_booked(slots: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Active slots that overlap another active slot on a resource of the given kinds: ``kind, resource_id, id``.

    Claims are hardly repeated here, so slots are not dealt out before: the claims are shuffled in the table's own order.
    """
    return overlap.clashing_claims(overlap.claims(active_slots(slots), kinds)).select("kind", "resource_id", "id")


def teacher_double_bookings(slots: DataFrame) -> DataFrame:
    """Active slots double-booked on their teacher: ``id, teacher_id``."""
    return double_booked(slots, [model.KIND_TEACHER]).select("id", F.col("resource_id").alias("teacher_id")).distinct()


def room_double_bookings(slots: DataFrame) -> DataFrame:
    """Active slots double-booked on their room: ``id, room_id``."""
    return double_booked(slots, [model.KIND_ROOM]).select("id", F.col("resource_id").alias("room_id")).distinct()


def class_double_bookings(slots: DataFrame) -> DataFrame:
    """Active slots double-booked on their class: ``id, class_id``."""
    return double_booked(slots, [model.KIND_CLASS]).select("id", F.col("resource_id").alias("class_id")).distinct()


def conflicted_slots(slots: DataFrame, kinds: Sequence[str] = (model.KIND_TEACHER, model.KIND_ROOM)) -> DataFrame:
    """Distinct active slots clashing on any of ``kinds`` (teacher or room by default, as the dashboard counts)."""
    return double_booked(slots, kinds).select("id").distinct()


def conflict_count(slots: DataFrame, kinds: Sequence[str] = (model.KIND_TEACHER, model.KIND_ROOM)) -> DataFrame:
    """One row: the number of distinct conflicted slots; a clashing pair counts as two."""
    return conflicted_slots(slots, kinds).agg(F.count(F.lit(1)).alias("conflict_count"))


def conflict_pairs(slots: DataFrame, kinds: Sequence[str] = tuple(model.KIND_ORDER)) -> DataFrame:
    """Every unordered clashing pair of active slots per kind, with the shared date range."""
    active = overlap.spread(active_slots(slots))
    c = overlap.claims(active, kinds)
    pairs = overlap.overlap_pairs(c, c, extra=F.col("a_id") < F.col("b_id"))
    return pairs.select(
        "kind",
        "resource_id",
        F.col("a_id").alias("slot_a"),
        F.col("b_id").alias("slot_b"),
        F.greatest("a_valid_from", "b_valid_from").alias("overlap_from"),
        F.least("a_valid_to", "b_valid_to").alias("overlap_to"),
    )


def settle_double_bookings(slots: DataFrame) -> DataFrame:
    """``id, blocker_id`` of the active slots that must go so that no two clash, bookings made first having priority.

    A slot goes when it clashes with an earlier one that stays; ``blocker_id`` is the first such. Slots that go block nobody.
    """
    turn = F.struct("created_at", "id").alias("seq")
    active = active_slots(slots).select(turn, "class_id", "teacher_id", "room_id", "status", *overlap.SHAPE)
    stays = greedy_bookings(active)

    def claims(accepted: bool) -> DataFrame:
        rows = active.join(stays.where(F.col("accepted") == accepted), "seq", "left_semi")
        return overlap.claims(rows.withColumnRenamed("seq", "id"))

    # Slots that stay never overlap each other, so few of them can meet one that goes. Those that go are shuffled once.
    pairs = overlap.stored_partners(claims(True), claims(False), extra=F.col("a_id") < F.col("b_id"))
    return pairs.groupBy(F.col("b_id.id").alias("id")).agg(F.min("a_id").alias("_b")).select("id", F.col("_b.id").alias("blocker_id"))


def cancel_slots(slots: DataFrame, ids: DataFrame, now: dt.datetime) -> DataFrame:
    """The slots table with those named in ``ids`` cancelled at ``now``."""
    named = F.col("_named").isNotNull()
    changed = {"status": F.lit(model.CANCELLED), "updated_at": F.lit(now).cast("timestamp")}
    return slots.join(ids.select("id", F.lit(True).alias("_named")), "id", "left").select(
        *(F.when(named, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in slots.columns))


# Columns describing a stored slot that a candidate clashes with.
CLASH_COLUMNS = [
    "seq",
    "slot_id",
    "weekday",
    "start_sec",
    "end_sec",
    "status",
    "class_name",
    "subject_title",
    "teacher_last_name",
    "teacher_first_name",
    "room_code",
]


# What is shown of a stored slot that a candidate clashes with, besides its times.
SHOWN = ("status", "class_name", "subject_title", "teacher_last_name", "teacher_first_name", "room_code")


CLASH_LIST = "array<struct<kind:string,slot_id:bigint,message:string>>"

# Clashes that a task lists before it hands them on, which bounds its memory.
CLASHES_AT_ONCE = 200_000

# Lengths of date ranges, in days, by which calls are told apart when their clashes are listed. Slots are repeated for each.
LIST_WIDTHS = (512,)


def _not_excluded() -> Column:
    return F.col("b_id") != F.coalesce(F.col("a_exclude_id"), F.lit(0))


def _candidate_claims(candidates: DataFrame, kinds: Sequence[str]) -> DataFrame:
    if "exclude_id" not in candidates.columns:
        candidates = candidates.withColumn("exclude_id", F.lit(0).cast("bigint"))
    return overlap.claims(candidates.withColumnRenamed("seq", "id"), kinds, keep=("id", "exclude_id"))


def _slots_in_the_way(
    asked: DataFrame, slots: DataFrame, classes: DataFrame, subjects: DataFrame, teachers: DataFrame, rooms: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Claims of active slots that clash with any of the claims ``asked``, with the columns :data:`SHOWN`.

    Names are looked up for these slots only: tables of names may be too large to broadcast, and most slots are in nobody's way.
    """
    ids = ("class_id", "subject_id", "teacher_id", "room_id")
    met = overlap.met_by_calls(asked, overlap.claims(active_slots(slots), kinds, keep=("id", "status", *ids)), extra=_not_excluded())
    named = (
        met.join(classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name")), "class_id")
        .join(subjects.select(F.col("id").alias("subject_id"), F.col("title").alias("subject_title")), "subject_id")
        .join(
            teachers.select(
                F.col("id").alias("teacher_id"),
                F.col("last_name").alias("teacher_last_name"),
                F.col("first_name").alias("teacher_first_name"),
            ),
            "teacher_id",
        )
        .join(rooms.select(F.col("id").alias("room_id"), F.col("code").alias("room_code")), "room_id")
    )
    return named.drop(*ids)


def candidate_clashes(
    candidates: DataFrame,
    slots: DataFrame,
    classes: DataFrame,
    subjects: DataFrame,
    teachers: DataFrame,
    rooms: DataFrame,
    kinds: Sequence[str] = tuple(model.KIND_ORDER),
    messages: bool = False,
) -> DataFrame:
    """For each candidate booking, every active stored slot it would clash with, per kind.

    ``candidates`` has ``seq, class_id, teacher_id, room_id`` and the booking shape, plus an
    optional ``exclude_id`` (the stored slot being moved, never its own clash). Display names are
    joined onto the stored slots: clashes may be far more, and they are never shuffled. Columns: ``kind`` and :data:`CLASH_COLUMNS`.
    With ``messages``, only ``seq, kind, slot_id, message``; each message is written once per stored slot, not once per clash.
    """
    asked = _candidate_claims(candidates, kinds)
    stored = _slots_in_the_way(asked, slots, classes, subjects, teachers, rooms, kinds)
    if messages:
        stored = clash_messages(stored).drop(*SHOWN)
    hits = overlap.stored_partners(asked, stored, extra=_not_excluded())
    if messages:
        return hits.select(F.col("a_id").alias("seq"), "kind", F.col("b_id").alias("slot_id"), F.col("b_message").alias("message"))
    return hits.select(
        "kind", F.col("a_id").alias("seq"), F.col("b_id").alias("slot_id"), "weekday",
        *(F.col(f"b_{c}").alias(c) for c in ("start_sec", "end_sec", *SHOWN)))


def clash_messages(clashes: DataFrame) -> DataFrame:
    """Adds the human-readable message of a clash with each stored slot (times as HH:MM:SS, joined by an en dash)."""
    span = F.concat(sec_to_hms(F.col("start_sec")), F.lit("–"), sec_to_hms(F.col("end_sec")))
    message = (
        F.when(
            F.col("kind") == model.KIND_TEACHER,
            F.concat(F.lit("L'enseignant est déjà occupé : "), F.col("subject_title"), F.lit(" ("), span,
                     F.lit(") pour "), F.col("class_name")),
        )
        .when(
            F.col("kind") == model.KIND_ROOM,
            F.concat(F.lit("La salle est déjà occupée : "), F.col("room_code"), F.lit(" ("), span,
                     F.lit(") par "), F.col("class_name")),
        )
        .otherwise(
            F.concat(F.lit("La classe a déjà un cours : "), F.col("subject_title"), F.lit(" ("), span,
                     F.lit(") en "), F.col("room_code"))
        )
    )
    return clashes.withColumn("message", message)


def _with_room_clashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The calls of one group with their list of clashing slots, from calls (``seq`` is set) and the slots that they may meet."""
    rows = pa.Table.from_batches(batches)
    called = pc.is_valid(rows["seq"])
    calls, stored = rows.filter(called), rows.filter(pc.invert(called)).sort_by(
        [("slot_id", "ascending"), ("message", "ascending")], null_placement="at_start")
    start, end, first, last, ids = (stored[c].to_numpy() for c in ("start_sec", "end_sec", "first", "last", "slot_id"))
    clash = pa.StructArray.from_arrays(
        [pa.repeat(model.KIND_ROOM, len(stored)), *(stored[c].combine_chunks() for c in ("slot_id", "message"))], ["kind", "slot_id", "message"])
    asked = zip(*(calls[c].to_numpy() for c in ("start_sec", "end_sec", "first", "last", "exclude_id")))
    found, size = [], 0
    for n, (opens, closes, since, until, excluded) in enumerate(asked, 1):
        found.append(np.flatnonzero((start < closes) & (end > opens) & (first <= until) & (last >= since) & (ids != excluded)))
        size += len(found[-1])
        if size >= CLASHES_AT_ONCE or n == len(calls):
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), clash.take(pa.array(np.concatenate(found))))
            done = calls.slice(n - len(found), len(found))
            yield pa.RecordBatch.from_arrays(
                [done["seq"].combine_chunks(), *(done[c].combine_chunks().cast(lists.type) for c in ("on_teacher", "on_class")), lists], ["seq", "on_teacher", "on_class", "on_room"])
            found, size = [], 0


def answered_checks(
    calls: DataFrame, slots: DataFrame, classes: DataFrame, subjects: DataFrame, teachers: DataFrame, rooms: DataFrame, checked_at: dt.datetime
) -> DataFrame:
    """One verdict per check call: ``seq, valid, has_conflict, conflict_count, conflicts, checked_at``.

    The list is ordered teacher, room, class, then slot id. Invalid calls get nulls. ``calls`` is read several times.

    Rooms are few and crowded, so most clashes are on a room. Those are never shuffled: a call comes with its other clashes
    to the slots of its room, and its whole list is written there.
    """
    tables, valid = (slots, classes, subjects, teachers, rooms), calls.where("valid")
    clashes = candidate_clashes(valid, *tables, kinds=(model.KIND_TEACHER, model.KIND_CLASS), messages=True)
    # Clashes with one slot follow each other, so they are shuffled as they are: packed well, and sorted by call only there.
    items = clashes.select("seq", "kind", F.struct("kind", "slot_id", "message").alias("item")).repartition("seq")
    names = {model.KIND_TEACHER: "on_teacher", model.KIND_CLASS: "on_class"}
    others = items.groupBy("seq").agg(*(F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("item")))).alias(c) for k, c in names.items()))

    asked = _candidate_claims(valid, [model.KIND_ROOM])
    stored = clash_messages(_slots_in_the_way(asked, *tables, [model.KIND_ROOM]))
    place = ["resource_id", "weekday", "width", "stretch"]
    shape = ["start_sec", "end_sec", F.unix_date("valid_from").alias("first"), F.unix_date("valid_to").alias("last")]
    dealt = overlap.dealt_once(asked, LIST_WIDTHS)
    listing = dealt.withColumnRenamed("id", "seq").join(others, "seq", "left").select(*place, *shape, "seq", "exclude_id", *names.values())
    near = overlap.looking_up(stored, LIST_WIDTHS).join(F.broadcast(dealt.select("width").distinct()), "width", "left_semi")  # a row per width
    listed = listing.unionByName(near.select(*place, *shape, F.col("id").alias("slot_id"), "message"), allowMissingColumns=True).groupBy(*place).applyInArrow(
        _with_room_clashes, f"seq bigint, on_teacher {CLASH_LIST}, on_class {CLASH_LIST}, on_room {CLASH_LIST}")

    none = F.array().cast(CLASH_LIST)
    parts = [F.coalesce(c, none) for c in ("on_teacher", "on_room", "on_class")]
    answers = listed.select("seq", F.lit(True).alias("valid"), reduce(Column.__add__, map(F.size, parts)).alias("conflict_count"), F.concat(*parts).alias("conflicts"))
    refused = calls.where(~F.coalesce("valid", F.lit(False))).select("seq", "valid")
    return answers.unionByName(refused, allowMissingColumns=True).select(
        "seq", "valid", (F.col("conflict_count") > 0).alias("has_conflict"), "conflict_count", "conflicts",
        F.lit(checked_at).cast("timestamp").alias("checked_at"))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the jobs return.

_OVERLAP_SQL = (
    "a.weekday = b.weekday AND a.start_sec < b.end_sec AND b.start_sec < a.end_sec "
    "AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to"
)


def _double_booking_sql(column: str) -> str:
    return (
        f"SELECT DISTINCT a.id, a.{column} FROM slots a JOIN slots b ON a.{column} = b.{column} "
        f"AND a.id <> b.id AND {_OVERLAP_SQL} WHERE a.status <> 'annule' AND b.status <> 'annule'"
    )


TEACHER_DOUBLE_BOOKINGS_SQL = _double_booking_sql("teacher_id")
ROOM_DOUBLE_BOOKINGS_SQL = _double_booking_sql("room_id")
CLASS_DOUBLE_BOOKINGS_SQL = _double_booking_sql("class_id")

CONFLICTED_SLOTS_SQL = (
    f"SELECT id FROM ({TEACHER_DOUBLE_BOOKINGS_SQL}) UNION SELECT id FROM ({ROOM_DOUBLE_BOOKINGS_SQL})"
)

CONFLICT_COUNT_SQL = f"SELECT count(*)::BIGINT AS conflict_count FROM ({CONFLICTED_SLOTS_SQL})"

CONFLICT_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, a.{column} AS resource_id, a.id AS slot_a, b.id AS slot_b, "
    f"greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to "
    f"FROM slots a JOIN slots b ON a.{column} = b.{column} AND a.id < b.id AND {_OVERLAP_SQL} "
    f"WHERE a.status <> 'annule' AND b.status <> 'annule'"
    for kind, column in model.KIND_COLUMNS.items()
)
