"""Batch change jobs: a table of calls in, the next snapshot tables and one outcome per call out.

Every job gives the same result as sending its calls one by one in ``seq`` order. Checks run in
the API's order: role, id present, row exists, validation, conflicts. Outcomes are ``applied``,
``forbidden``, ``invalid``, ``not_found``, ``conflict`` or ``restricted``.

Calls that only compete for the same row (deletes, status changes) are settled with one
aggregation per row. Calls that compete through unique keys or booked resources are settled in
rounds (:mod:`bellgrid.operators.rounds`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions import parse, text
from bellgrid.operators import access, overlap, quality, rounds
from bellgrid.operators.ordering import number_by_key
from bellgrid.operators.schedule import active_slots
from bellgrid.sources.requests import calls_of, field
from bellgrid.sources.snapshot import Snapshot

APPLIED, FORBIDDEN, INVALID, NOT_FOUND, CONFLICT, RESTRICTED = (
    "applied", "forbidden", "invalid", "not_found", "conflict", "restricted",
)


def _ts(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


def _no_target() -> Column:
    return F.col("target_id").isNull() | (F.col("target_id") == 0)


def _with_exists(calls: DataFrame, table: DataFrame, flag: str = "_exists") -> DataFrame:
    ids = table.select(F.col("id").alias("_eid")).join(
        calls.select(F.col("target_id").alias("_eid")).distinct(), "_eid", "left_semi"
    ).withColumn(flag, F.lit(True))
    out = calls.join(ids, calls["target_id"] == ids["_eid"], "left").drop("_eid")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _with_referenced(calls: DataFrame, children: DataFrame, column: str, flag: str) -> DataFrame:
    refs = children.select(F.col(column).alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    refs = refs.join(calls.select(F.col("target_id").alias("_rid")).distinct(), "_rid", "left_semi")
    out = calls.join(refs.withColumn(flag, F.lit(True)), calls["target_id"] == F.col("_rid"), "left").drop("_rid")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_per_target(calls: DataFrame, eligible: Column, keys: Sequence[str] = ("target_id",)) -> DataFrame:
    """Adds ``_first``: the smallest seq among eligible calls on the same target."""
    firsts = calls.where(eligible).groupBy(*keys).agg(F.min("seq").alias("_first"))
    return calls.join(firsts, list(keys), "left")


def _status_calls(staged: DataFrame, resource: str) -> DataFrame:
    return access.allowed_column(calls_of(staged, resource, "status"))


# ---------------------------------------------------------------- status changes


def _ever_changed(stored: Column) -> Column:
    """Whether some applied call changed the row, even if a later one changed it back.

    The values that calls set are all equal to the stored one only if their least and greatest (``_low``,
    ``_high``) are.
    """
    return F.col("_new").isNotNull() & ~(F.col("_low").eqNullSafe(stored) & F.col("_high").eqNullSafe(stored))


def set_status(table: DataFrame, staged: DataFrame, resource: str, statuses: Sequence[str],
               now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Status changes by id: the last applied call per row wins; no other check.

    Returns ``(next table, outcomes)`` with outcomes ``seq, outcome, id``.
    """
    calls = _with_exists(_status_calls(staged, resource).withColumn("_status", field("statut")), table)
    outcome = (
        F.when(~F.col("allowed"), F.lit(FORBIDDEN))
        .when(_no_target() | ~F.coalesce(F.col("_status").isin(*statuses), F.lit(False)), F.lit(INVALID))
        .when(~F.col("_exists"), F.lit(NOT_FOUND))
        .otherwise(F.lit(APPLIED))
    )
    calls = calls.withColumn("outcome", outcome)
    last = calls.where(F.col("outcome") == APPLIED).groupBy(F.col("target_id").alias("_tid")).agg(
        F.max_by("_status", "seq").alias("_new"), F.min("_status").alias("_low"), F.max("_status").alias("_high")
    )
    joined = table.join(last, table["id"] == last["_tid"], "left")
    changed = _ever_changed(F.col("status"))
    next_table = joined.select(
        *[
            F.coalesce(F.col("_new"), F.col("status")).alias("status") if c == "status"
            else F.when(changed, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in table.columns
        ]
    )
    return next_table, calls.select("seq", "outcome", F.col("target_id").alias("id"))


def set_slot_status(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    return set_status(snap.slots, staged, "slots", model.SLOT_STATUSES, now)


def review_absences(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    return set_status(snap.absences, staged, "absences", model.ABSENCE_STATUSES, now)


def patch_accounts(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Partial account updates: ``actif`` and ``role``; a missing field or unknown role is skipped."""
    calls = access.allowed_column(calls_of(staged, "accounts", "patch"))
    calls = _with_exists(calls, snap.accounts)
    outcome = (
        F.when(F.col("actor_role") != "admin", F.lit(FORBIDDEN))
        .when(F.col("actor_role").isNull(), F.lit(FORBIDDEN))
        .when(_no_target(), F.lit(INVALID))
        .when(~F.col("_exists"), F.lit(NOT_FOUND))
        .otherwise(F.lit(APPLIED))
    )
    calls = calls.withColumn("outcome", outcome)
    applied = calls.where(F.col("outcome") == APPLIED).select(
        "seq", "target_id",
        F.when(field("actif").isNotNull(), ~parse.is_false_flag(field("actif"))).alias("_active"),
        F.when(F.coalesce(field("role").isin(*model.ROLES), F.lit(False)), field("role")).alias("_role"),
    )
    last = applied.groupBy(F.col("target_id").alias("_tid")).agg(
        F.max_by("_active", F.when(F.col("_active").isNotNull(), F.col("seq"))).alias("_new_active"),
        F.max_by("_role", F.when(F.col("_role").isNotNull(), F.col("seq"))).alias("_new_role"),
    )
    acc = snap.accounts
    joined = acc.join(last, acc["id"] == last["_tid"], "left")
    new_active = F.coalesce(F.col("_new_active"), F.col("active"))
    new_role = F.coalesce(F.col("_new_role"), F.col("role"))
    changed = (new_active != F.col("active")) | (new_role != F.col("role"))
    cols = []
    for c in acc.columns:
        if c == "active":
            cols.append(new_active.alias("active"))
        elif c == "role":
            cols.append(new_role.alias("role"))
        elif c == "updated_at":
            cols.append(F.when(changed, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols), calls.select("seq", "outcome", F.col("target_id").alias("id"))


# ---------------------------------------------------------------- deletes


def _delete_outcomes(calls: DataFrame, forbidden: Column, restricted: Column | None = None,
                     keys: Sequence[str] = ("target_id",)) -> DataFrame:
    """Outcome of delete calls: the first eligible call per row deletes it, later ones find nothing."""
    eligible = ~forbidden & ~_no_target() & F.col("_exists")
    if restricted is not None:
        eligible = eligible & ~restricted
    calls = _first_per_target(calls, eligible, keys)
    chain = F.when(forbidden, F.lit(FORBIDDEN)).when(_no_target(), F.lit(INVALID)).when(
        ~F.col("_exists"), F.lit(NOT_FOUND)
    )
    if restricted is not None:
        chain = chain.when(restricted, F.lit(RESTRICTED))
    chain = chain.when(F.col("seq") == F.col("_first"), F.lit(APPLIED)).otherwise(F.lit(NOT_FOUND))
    return calls.withColumn("outcome", chain)


def _remove(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.where(F.col("outcome") == APPLIED).select(F.col("target_id").alias("id"))
    return table.join(gone, "id", "left_anti")


def delete_accounts(snap: Snapshot, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    calls = _with_exists(calls_of(staged, "accounts", "delete"), snap.accounts)
    forbidden = (
        ~F.coalesce(F.col("actor_role") == "admin", F.lit(False))
        | F.coalesce(F.col("target_id") == model.PROTECTED_ACCOUNT_ID, F.lit(False))
    )
    out = _delete_outcomes(calls, forbidden)
    return _remove(snap.accounts, out), out.select("seq", "outcome", F.col("target_id").alias("id"))


def delete_rows(snap: Snapshot, staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes of slots and leave requests by id. Returns ``(next slots, next absences, outcomes)``."""
    results = {}
    for resource in ("slots", "absences"):
        calls = _with_exists(access.allowed_column(calls_of(staged, resource, "delete")), snap.table(resource))
        results[resource] = _delete_outcomes(calls, ~F.col("allowed"))
    outcomes = results["slots"].unionByName(results["absences"], allowMissingColumns=True).select(
        "seq", "resource", "outcome", F.col("target_id").alias("id")
    )
    return (
        _remove(snap.slots, results["slots"]),
        _remove(snap.absences, results["absences"]),
        outcomes,
    )


def delete_teachers(snap: Snapshot, staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes teachers no slot names, with their leave requests. Returns ``(teachers, absences, outcomes)``."""
    calls = _with_exists(calls_of(staged, "teachers", "delete"), snap.teachers)
    calls = _with_referenced(calls, snap.slots, "teacher_id", "_referenced")
    forbidden = ~F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    out = _delete_outcomes(calls, forbidden, F.col("_referenced"))
    removed_teachers = out.where(F.col("outcome") == APPLIED).select(F.col("target_id").alias("teacher_id"))
    own = snap.absences.join(removed_teachers, "teacher_id", "left_semi")
    per_teacher = own.groupBy(F.col("teacher_id").alias("_tid")).agg(F.count(F.lit(1)).alias("_n"))
    report = out.join(per_teacher, out["target_id"] == per_teacher["_tid"], "left").select(
        "seq", "outcome", F.col("target_id").alias("id"),
        F.when(F.col("outcome") == APPLIED, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("absences_removed"),
    )
    next_absences = snap.absences.join(removed_teachers, "teacher_id", "left_anti")
    return _remove(snap.teachers, out), next_absences, report


def delete_unreferenced(snap: Snapshot, staged: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Deletes programs, classes, subjects and rooms only when nothing refers to them.

    Slots (any status) block classes, subjects and rooms, and never change here. A program is
    blocked while a class or subject names it; one deleted earlier in the batch no longer blocks.
    """
    results = {}
    forbidden = ~F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    for resource, column in (("classes", "class_id"), ("subjects", "subject_id"), ("rooms", "room_id")):
        calls = _with_exists(calls_of(staged, resource, "delete"), snap.table(resource))
        calls = _with_referenced(calls, snap.slots, column, "_referenced")
        results[resource] = _delete_outcomes(calls, forbidden, F.col("_referenced"))
    # When each class or subject stops naming its program: the seq of its delete, or never.
    children = None
    for resource in ("classes", "subjects"):
        deleted = results[resource].where(F.col("outcome") == APPLIED).select(
            F.col("target_id").alias("id"), F.col("seq").alias("_gone")
        )
        part = snap.table(resource).select("id", "program_id").join(deleted, "id", "left")
        children = part if children is None else children.unionByName(part)
    blocks = children.groupBy(F.col("program_id").alias("target_id")).agg(
        F.max(F.coalesce(F.col("_gone"), F.lit(2**62))).alias("_blocked_until")
    )
    calls = _with_exists(calls_of(staged, "programs", "delete"), snap.programs).join(blocks, "target_id", "left")
    restricted = F.coalesce(F.col("seq") < F.col("_blocked_until"), F.lit(False))
    results["programs"] = _delete_outcomes(calls, forbidden, restricted)
    tables = {resource: _remove(snap.table(resource), results[resource]) for resource in results}
    outcomes = None
    for resource, res in results.items():
        part = res.select("seq", F.col("resource"), "outcome", F.col("target_id").alias("id"))
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    return tables, outcomes


# ---------------------------------------------------------------- rekeying parents


def rekey_parents(snap: Snapshot, program_map: DataFrame, teacher_map: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Changes program and teacher ids (maps of ``old_id, new_id``) and carries them into the children.

    A program always moves with its classes and subjects. A teacher named by any slot is
    restricted and keeps its id; otherwise its absences follow it.
    """
    pm = program_map.select(F.col("old_id"), F.col("new_id"))
    kids = None
    for resource in ("classes", "subjects"):
        part = snap.table(resource).groupBy(F.col("program_id").alias("old_id")).agg(F.count(F.lit(1)).alias("_n"))
        kids = part if kids is None else kids.unionByName(part)
    kids = kids.groupBy("old_id").agg(F.sum("_n").alias("_n"))
    prog_report = pm.join(kids, "old_id", "left").select(
        F.lit("programs").alias("entity"), "old_id", "new_id", F.lit(APPLIED).alias("outcome"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("children_moved"),
    )
    tm = teacher_map.select("old_id", "new_id")
    busy = snap.slots.select(F.col("teacher_id").alias("old_id")).distinct().withColumn("_busy", F.lit(True))
    own = snap.absences.groupBy(F.col("teacher_id").alias("old_id")).agg(F.count(F.lit(1)).alias("_n"))
    tm = tm.join(busy, "old_id", "left").join(own, "old_id", "left")
    restricted = F.coalesce(F.col("_busy"), F.lit(False))
    teacher_report = tm.select(
        F.lit("teachers").alias("entity"), "old_id", "new_id",
        F.when(restricted, F.lit(RESTRICTED)).otherwise(F.lit(APPLIED)).alias("outcome"),
        F.when(restricted, F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("children_moved"),
    )
    moved_teachers = teacher_report.where(F.col("outcome") == APPLIED).select("old_id", "new_id")

    def remap(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
        joined = df.join(m, df[column] == m["_old"], "left")
        return joined.select(
            *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns]
        )

    tables = {
        "programs": remap(snap.programs, "id", pm),
        "classes": remap(snap.classes, "program_id", pm),
        "subjects": remap(snap.subjects, "program_id", pm),
        "teachers": remap(snap.teachers, "id", moved_teachers),
        "absences": remap(snap.absences, "teacher_id", moved_teachers),
    }
    return tables, prog_report.unionByName(teacher_report)


# ---------------------------------------------------------------- new ids


def assign_ids(applied: DataFrame, snap: Snapshot, name: str) -> DataFrame:
    """Adds ``id``: M+1, M+2, ... in ``seq`` order, M being the largest id that table ``name`` has or ever had."""
    top = max(snap.table(name).agg(F.max("id").alias("_m")).first()["_m"] or 0, snap.last_ids.get(name, 0))
    return number_by_key(applied, "seq", name="id", start=int(top) + 1).withColumn("id", F.col("id").cast("bigint"))


def _stamp(rows: DataFrame, table: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows in the table's column order, with both audit times set to ``now``."""
    cols = []
    for f in table.schema.fields:
        if f.name in ("created_at", "updated_at"):
            cols.append(_ts(now).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


# ---------------------------------------------------------------- leave requests


def leave_fields() -> Column:
    """The body of a leave request; a teacher's own reference takes the place of the teacher that the body names."""
    own_ref = F.when(
        F.col("actor_ref_id").isNotNull() & (F.col("actor_ref_id") != 0), F.col("actor_ref_id").cast("string")
    )
    return F.when(
        F.col("actor_role") == access.T,
        F.map_concat(
            F.map_filter("fields", lambda k, v: k != "enseignant_id"),
            F.map_filter(F.create_map(F.lit("enseignant_id"), own_ref), lambda k, v: v.isNotNull()),
        ),
    ).otherwise(F.col("fields"))


def submit_absences(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """New leave requests, always pending. A teacher files for themselves; students are refused."""
    calls = access.allowed_column(calls_of(staged, "absences", "insert")).withColumn("fields", leave_fields())
    checked = quality.validate_absences(calls).select("seq", "valid")
    calls = calls.join(checked, "seq").withColumn("_tid", parse.to_int(field("enseignant_id")))
    teachers = snap.teachers.select(F.col("id").alias("_tid")).withColumn("_tok", F.lit(True))
    calls = calls.join(teachers, "_tid", "left")
    outcome = (
        F.when(~F.coalesce(F.col("actor_role").isin(*model.ROLES[:3]), F.lit(False)), F.lit(FORBIDDEN))
        .when(~F.col("valid") | F.col("_tok").isNull(), F.lit(INVALID))
        .otherwise(F.lit(APPLIED))
    )
    calls = calls.withColumn("outcome", outcome)
    applied = calls.where(F.col("outcome") == APPLIED).select("seq", *quality.catalog_values("absences"))
    applied = assign_ids(applied, snap, "absences")
    new_rows = _stamp(applied, snap.absences, now)
    report = calls.join(applied.select("seq", "id"), "seq", "left").select("seq", "outcome", "id")
    return snap.absences.unionByName(new_rows), report


# ---------------------------------------------------------------- bookings


def _slot_calls(staged: DataFrame, action: str) -> DataFrame:
    calls = quality.slot_errors(access.allowed_column(calls_of(staged, "slots", action)))
    return calls.withColumn("valid", F.size("errors") == 0).drop("errors")


def _parents_ok(calls: DataFrame, snap: Snapshot) -> DataFrame:
    missing = quality.missing_parents(calls, snap).select("seq").distinct().withColumn("_orphan", F.lit(True))
    out = calls.join(missing, "seq", "left")
    return out.withColumn("_parents_ok", F.col("_orphan").isNull()).drop("_orphan")


def _clashes_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate seqs that overlap an active stored slot on teacher, room or class."""
    left = overlap.claims(candidates.withColumnRenamed("seq", "id"))
    right = overlap.claims(active_slots(stored))
    hits = overlap.overlapping_claims(left, right, skip_same_id=False, stored_right=True)
    return hits.select(F.col("id").alias("seq")).distinct()


SLOT_VALUE_COLUMNS = [
    "class_id", "subject_id", "teacher_id", "room_id", "weekday", "start_sec", "end_sec",
    "valid_from", "valid_to", "recurring", "status",
]


def book_slots(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Admit new bookings in arrival order, refusing invalid ones and any that would double-book."""
    calls = _parents_ok(_slot_calls(staged, "insert"), snap)
    calls = rounds._stable(calls)
    pre = (
        F.when(~F.col("allowed"), F.lit(FORBIDDEN))
        .when(~F.col("valid") | ~F.col("_parents_ok"), F.lit(INVALID))
    )
    calls = calls.withColumn("_pre", pre)
    candidates = calls.where(F.col("_pre").isNull()).select("seq", *SLOT_VALUE_COLUMNS)
    stored_clash = _clashes_stored(candidates, snap.slots).withColumn("_stored", F.lit(True))
    candidates = rounds._stable(candidates.join(stored_clash, "seq", "left"))
    admitted = rounds.greedy_bookings(candidates.where(F.col("_stored").isNull()).drop("_stored"))
    decided = candidates.where(F.col("_stored")).select("seq", F.lit(False).alias("accepted")).unionByName(admitted)
    calls = calls.join(decided, "seq", "left")
    outcome = F.coalesce(
        F.col("_pre"), F.when(F.col("accepted"), F.lit(APPLIED)).otherwise(F.lit(CONFLICT))
    )
    calls = calls.withColumn("outcome", outcome)
    applied = rounds._stable(
        assign_ids(calls.where(F.col("outcome") == APPLIED).select("seq", *SLOT_VALUE_COLUMNS), snap, "slots")
    )
    report = calls.join(applied.select("seq", "id"), "seq", "left").select("seq", "outcome", "id")
    return snap.slots.unionByName(_stamp(applied, snap.slots, now)), report


def reschedule_slots(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Full rebookings by id, applied in arrival order when the new position clashes with no other slot.

    Slots that no call moves are checked once. Slots that calls move ("movers") change position
    over the batch, so calls are decided in rounds: a call is settled once every earlier call on
    a mover that could sit in its way is settled; it clashes when a mover's position at that
    moment is active and overlaps it.
    """
    calls = _with_exists(_slot_calls(staged, "replace"), snap.slots)
    calls = rounds._stable(_parents_ok(calls, snap))
    pre = (
        F.when(~F.col("allowed"), F.lit(FORBIDDEN))
        .when(_no_target(), F.lit(INVALID))
        .when(~F.col("_exists"), F.lit(NOT_FOUND))
        .when(~F.col("valid") | ~F.col("_parents_ok"), F.lit(INVALID))
    )
    calls = calls.withColumn("_pre", pre)
    moves = rounds._stable(
        calls.where(F.col("_pre").isNull()).select("seq", "target_id", *SLOT_VALUE_COLUMNS)
    )
    movers = moves.select(F.col("target_id").alias("id")).distinct()
    still = snap.slots.join(movers, "id", "left_anti")
    stored_clash = _clashes_stored(moves.drop("target_id"), still)
    state = rounds._stable(
        moves.select("seq", "target_id").join(stored_clash.withColumn("_c", F.lit(True)), "seq", "left").select(
            "seq", "target_id",
            F.when(F.col("_c"), F.lit(rounds.REJECTED)).otherwise(F.lit(rounds.UNDECIDED)).alias("state"),
        )
    )
    original = snap.slots.join(movers, "id", "left_semi").select(
        F.col("id").alias("mover"), F.lit(0).cast("bigint").alias("from_seq"), *SLOT_VALUE_COLUMNS
    )
    while not state.where(F.col("state") == rounds.UNDECIDED).isEmpty():
        state = _reschedule_round(moves, original, state)
    calls = calls.join(state.select("seq", "state"), "seq", "left")
    outcome = F.coalesce(
        F.col("_pre"), F.when(F.col("state") == rounds.ACCEPTED, F.lit(APPLIED)).otherwise(F.lit(CONFLICT))
    )
    calls = calls.withColumn("outcome", outcome)
    values = F.struct(*(F.col(c).cast(snap.slots.schema[c].dataType).alias(c) for c in SLOT_VALUE_COLUMNS))
    last = calls.where(F.col("outcome") == APPLIED).groupBy(F.col("target_id").alias("_tid")).agg(
        F.max_by(values, "seq").alias("_new"), F.min(values).alias("_low"), F.max(values).alias("_high")
    )
    joined = snap.slots.join(last, snap.slots["id"] == last["_tid"], "left")
    changed = _ever_changed(values)
    cols = []
    for c in snap.slots.columns:
        if c in SLOT_VALUE_COLUMNS:
            cols.append(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, _ts(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols), calls.select("seq", "outcome", F.col("target_id").alias("id"))


def _reschedule_round(moves: DataFrame, original: DataFrame, state: DataFrame) -> DataFrame:
    """One round of rebooking decisions (see :func:`reschedule_slots`)."""
    moves_state = moves.join(state.select("seq", "state"), "seq")
    # The first undecided call on each mover: its position is known only before that seq.
    settled = moves_state.groupBy(F.col("target_id").alias("mover")).agg(
        F.min(F.when(F.col("state") == rounds.UNDECIDED, F.col("seq"))).alias("settled_until")
    )
    applied_pos = moves_state.where(F.col("state") == rounds.ACCEPTED).select(
        F.col("target_id").alias("mover"), F.col("seq").alias("from_seq"), *SLOT_VALUE_COLUMNS
    )
    # Known positions, each valid from its seq until the mover's next applied call.
    positions = original.unionByName(applied_pos)
    w = Window.partitionBy("mover").orderBy("from_seq")
    known = (
        positions.withColumn("to_seq", F.lead("from_seq").over(w))
        .join(settled, "mover", "left")
        .where(F.col("status") != model.CANCELLED)
    )
    possible = original.unionByName(
        moves_state.where(F.col("state") != rounds.REJECTED).select(
            F.col("target_id").alias("mover"), F.col("seq").alias("from_seq"), *SLOT_VALUE_COLUMNS
        )
    ).join(settled.where(F.col("settled_until").isNotNull()), "mover").where(F.col("status") != model.CANCELLED)

    pending = moves_state.where(F.col("state") == rounds.UNDECIDED)
    left = overlap.claims(pending.withColumnRenamed("seq", "id"), keep=("id", "target_id"))
    k_right = overlap.claims(known.withColumnRenamed("mover", "id"), keep=("id", "from_seq", "to_seq", "settled_until"))
    p_right = overlap.claims(possible.withColumnRenamed("mover", "id"), keep=("id", "from_seq", "settled_until"))
    blocked = overlap.overlapping_claims(
        left, k_right, skip_same_id=False,
        extra=(F.col("b_id") != F.col("a_target_id"))
        & (F.col("b_from_seq") < F.col("a_id"))
        & (F.col("b_to_seq").isNull() | (F.col("a_id") < F.col("b_to_seq")))
        & (F.col("b_settled_until").isNull() | (F.col("a_id") < F.col("b_settled_until"))),
    ).select(F.col("id").alias("seq")).distinct()
    unknown = overlap.overlapping_claims(
        left, p_right, skip_same_id=False,
        extra=(F.col("b_id") != F.col("a_target_id"))
        & (F.col("b_from_seq") < F.col("a_id"))
        & (F.col("b_settled_until") < F.col("a_id")),
    ).select(F.col("id").alias("seq")).distinct()
    rejected = blocked.withColumn("_new", F.lit(rounds.REJECTED))
    accepted = (
        pending.select("seq").join(blocked, "seq", "left_anti").join(unknown, "seq", "left_anti")
        .withColumn("_new", F.lit(rounds.ACCEPTED))
    )
    decided = rejected.unionByName(accepted)
    return rounds._stable(
        state.join(decided, "seq", "left").select(
            "seq", "target_id", F.coalesce(F.col("_new"), F.col("state")).alias("state")
        )
    )


# ---------------------------------------------------------------- catalogue inserts and replacements

# Unique keys per resource: (key kind, body key).
RESOURCE_KEYS = {
    "programs": [("code", "code")],
    "subjects": [("code", "code")],
    "rooms": [("code", "code")],
    "teachers": [("staff_no", "matricule"), ("email", "email")],
    "accounts": [("email", "email")],
    "classes": [],
}

# Stored column holding each key kind.
KEY_COLUMNS = {"code": "code", "staff_no": "staff_no", "email": "email"}


def _validate(resource: str, calls: DataFrame, snap: Snapshot, stored: DataFrame,
              programs: DataFrame) -> DataFrame:
    """``seq, valid`` of calls under the resource's rules, unique keys checked against ``stored``."""
    if resource == "programs":
        return quality.validate_programs(calls, stored)
    if resource == "classes":
        return quality.validate_classes(calls, programs)
    if resource == "subjects":
        return quality.validate_subjects(calls, stored, programs)
    if resource == "teachers":
        return quality.validate_teachers(calls, stored)
    if resource == "rooms":
        return quality.validate_rooms(calls, stored)
    if resource == "accounts":
        return quality.validate_accounts(calls, stored)
    raise ValueError(resource)


def _key_claims(calls: DataFrame, resource: str) -> DataFrame:
    """One row per call and unique key: ``seq, key_kind, key`` (trimmed, compared ignoring case and accents)."""
    parts = [
        calls.select("seq", F.lit(kind).alias("key_kind"), text.collated(text.trim_text(field(body))).alias("key"))
        for kind, body in RESOURCE_KEYS[resource]
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("key").isNotNull())


INSERT_ORDER = ["programs", "classes", "subjects", "teachers", "rooms", "accounts"]


def insert_catalog_rows(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[dict[str, DataFrame], DataFrame]:
    """Creates rows in arrival order; the first claim on a unique key wins.

    Programs are decided first, so a class or subject may name a program created by an earlier
    call of the same batch. Returns the next six tables and ``seq, resource, outcome, id``.
    """
    tables: dict[str, DataFrame] = {}
    reports = []
    new_programs = None
    for resource in INSERT_ORDER:
        table = snap.table(resource)
        calls = access.allowed_column(calls_of(staged, resource, "insert"))
        programs = snap.programs
        if new_programs is not None:
            programs = programs.select("id").unionByName(new_programs.select("id"))
        checked = _validate(resource, calls, snap, table, programs)
        calls = calls.join(checked, "seq").withColumn("valid", F.col("valid") & quality.storable(resource))
        if resource in ("classes", "subjects"):
            calls = _parents_ok(calls, snap.replace(programs=programs))
            if new_programs is not None:
                # A program created by the batch exists only for later calls.
                born = new_programs.select(F.col("id").alias("_ref"), F.col("seq").alias("_born"))
                calls = calls.withColumn("_ref", parse.to_int(field("filiere_id"))).join(born, "_ref", "left")
                too_early = F.coalesce(F.col("_born") > F.col("seq"), F.lit(False))
                calls = calls.withColumn("_parents_ok", F.col("_parents_ok") & ~too_early).drop("_ref", "_born")
            ok = F.col("valid") & F.col("_parents_ok")
        else:
            ok = F.col("valid")
        calls = rounds._stable(calls.withColumn("_ok", F.col("allowed") & ok))
        if RESOURCE_KEYS[resource]:
            claims = _key_claims(calls.where("_ok"), resource)
            won = rounds.first_claims(claims)
            calls = calls.join(won, "seq", "left").withColumn(
                "_ok", F.col("_ok") & F.coalesce(F.col("accepted"), F.lit(False))
            ).drop("accepted")
        outcome = (
            F.when(~F.col("allowed"), F.lit(FORBIDDEN)).when(~F.col("_ok"), F.lit(INVALID)).otherwise(F.lit(APPLIED))
        )
        calls = calls.withColumn("outcome", outcome)
        values = quality.catalog_values(resource)
        applied = assign_ids(calls.where(F.col("outcome") == APPLIED).select("seq", *values), snap, resource)
        applied = rounds._stable(applied)
        if resource == "programs":
            new_programs = applied.select("seq", "id")
        tables[resource] = table.unionByName(_stamp(applied, table, now))
        reports.append(
            calls.join(applied.select("seq", "id"), "seq", "left").select(
                "seq", F.lit(resource).alias("resource"), "outcome", "id"
            )
        )
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return tables, out


REPLACE_RESOURCES = ["programs", "classes", "subjects", "teachers", "rooms"]


def replace_catalog_rows(snap: Snapshot, staged: DataFrame, now: dt.datetime) -> tuple[dict[str, DataFrame], DataFrame]:
    """Full replacements by id in arrival order, keeping unique keys unique.

    A key is free for a call when no *other* row holds it at that moment; rows that no call
    touches are checked once, and rows that calls change ("movers") are settled in rounds, as
    for rebookings, with key equality in place of overlap. Omitted optional fields take their
    defaults, ``created_at`` is kept and ``updated_at`` moves only when a value changes.
    """
    tables: dict[str, DataFrame] = {}
    reports = []
    for resource in REPLACE_RESOURCES:
        table = snap.table(resource)
        calls = _with_exists(access.allowed_column(calls_of(staged, resource, "replace")), table)
        targets = calls.where(F.col("allowed") & ~_no_target() & F.col("_exists")).select(
            F.col("target_id").alias("id")
        ).distinct()
        still = table.join(targets, "id", "left_anti")
        checked = _validate(resource, calls, snap, still, snap.programs)
        calls = calls.join(checked, "seq").withColumn("valid", F.col("valid") & quality.storable(resource))
        if resource in ("classes", "subjects"):
            calls = _parents_ok(calls, snap)
            ok = F.col("valid") & F.col("_parents_ok")
        else:
            ok = F.col("valid")
        pre = (
            F.when(~F.col("allowed"), F.lit(FORBIDDEN))
            .when(_no_target(), F.lit(INVALID))
            .when(~F.col("_exists"), F.lit(NOT_FOUND))
            .when(~ok, F.lit(INVALID))
        )
        calls = rounds._stable(calls.withColumn("_pre", pre))
        if RESOURCE_KEYS[resource]:
            decided = _key_rounds(calls.where(F.col("_pre").isNull()), table, resource)
            calls = calls.join(decided, "seq", "left")
            outcome = F.coalesce(
                F.col("_pre"), F.when(F.col("accepted"), F.lit(APPLIED)).otherwise(F.lit(INVALID))
            )
        else:
            outcome = F.coalesce(F.col("_pre"), F.lit(APPLIED))
        calls = calls.withColumn("outcome", outcome)
        names = quality.CATALOG_COLUMNS[resource]
        values = quality.catalog_values(resource)
        sent = F.struct(*(value.cast(table.schema[c].dataType).alias(c) for c, value in zip(names, values)))
        last = calls.where(F.col("outcome") == APPLIED).groupBy(F.col("target_id").alias("_tid")).agg(
            F.max_by(sent, "seq").alias("_new"), F.min(sent).alias("_low"), F.max(sent).alias("_high")
        )
        joined = table.join(last, table["id"] == last["_tid"], "left")
        changed = _ever_changed(F.struct(*names))
        cols = []
        for f in table.schema.fields:
            if f.name in names:
                cols.append(
                    F.when(F.col("_new").isNotNull(), F.col(f"_new.{f.name}").cast(f.dataType))
                    .otherwise(F.col(f.name)).alias(f.name)
                )
            elif f.name == "updated_at":
                cols.append(F.when(changed, _ts(now)).otherwise(F.col(f.name)).alias(f.name))
            else:
                cols.append(F.col(f.name))
        tables[resource] = joined.select(*cols)
        reports.append(calls.select("seq", F.lit(resource).alias("resource"), "outcome", F.col("target_id").alias("id")))
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return tables, out


def _key_rounds(calls: DataFrame, table: DataFrame, resource: str) -> DataFrame:
    """Settles key clashes between replacements of rows that move: ``seq, accepted``."""
    moves = rounds._stable(
        calls.select("seq", "target_id", "fields").join(_key_claims(calls, resource), "seq")
        .select("seq", "target_id", "key_kind", "key")
    )
    movers = calls.select(F.col("target_id").alias("id")).distinct()
    original_parts = [
        table.join(movers, "id", "left_semi").select(
            F.col("id").alias("mover"), F.lit(0).cast("bigint").alias("from_seq"),
            F.lit(kind).alias("key_kind"), text.collated(F.col(KEY_COLUMNS[kind])).alias("key"),
        )
        for kind, _ in RESOURCE_KEYS[resource]
    ]
    original = original_parts[0]
    for part in original_parts[1:]:
        original = original.unionByName(part)
    state = rounds._stable(calls.select("seq", "target_id").withColumn("state", F.lit(rounds.UNDECIDED)))
    while True:
        m = moves.join(state.select("seq", "state"), "seq")
        settled = state.groupBy(F.col("target_id").alias("mover")).agg(
            F.min(F.when(F.col("state") == rounds.UNDECIDED, F.col("seq"))).alias("settled_until")
        )
        applied_pos = m.where(F.col("state") == rounds.ACCEPTED).select(
            F.col("target_id").alias("mover"), F.col("seq").alias("from_seq"), "key_kind", "key"
        )
        w = Window.partitionBy("mover", "key_kind").orderBy("from_seq")
        known = (
            original.unionByName(applied_pos).withColumn("to_seq", F.lead("from_seq").over(w))
            .join(settled, "mover", "left")
        )
        possible = original.unionByName(
            m.where(F.col("state") != rounds.REJECTED).select(
                F.col("target_id").alias("mover"), F.col("seq").alias("from_seq"), "key_kind", "key"
            )
        ).join(settled.where(F.col("settled_until").isNotNull()), "mover")
        pending = m.where(F.col("state") == rounds.UNDECIDED)
        p = pending.select("seq", "target_id", "key_kind", F.col("key").alias("pkey"))
        k = known.select(F.col("mover"), F.col("from_seq"), F.col("to_seq"), F.col("settled_until"),
                         F.col("key_kind").alias("kk"), F.col("key").alias("kkey"))
        blocked = p.join(
            k,
            (p["key_kind"] == k["kk"]) & (p["pkey"] == k["kkey"]) & (k["mover"] != p["target_id"])
            & (k["from_seq"] < p["seq"]) & (k["to_seq"].isNull() | (p["seq"] < k["to_seq"]))
            & (k["settled_until"].isNull() | (p["seq"] < k["settled_until"])),
            "left_semi",
        ).select("seq").distinct()
        q = possible.select(F.col("mover"), F.col("from_seq"), F.col("settled_until"),
                            F.col("key_kind").alias("qk"), F.col("key").alias("qkey"))
        unknown = p.join(
            q,
            (p["key_kind"] == q["qk"]) & (p["pkey"] == q["qkey"]) & (q["mover"] != p["target_id"])
            & (q["from_seq"] < p["seq"]) & (q["settled_until"] < p["seq"]),
            "left_semi",
        ).select("seq").distinct()
        pending_calls = state.where(F.col("state") == rounds.UNDECIDED).select("seq")
        rejected = blocked.withColumn("_new", F.lit(rounds.REJECTED))
        accepted = (
            pending_calls.join(blocked, "seq", "left_anti").join(unknown, "seq", "left_anti")
            .withColumn("_new", F.lit(rounds.ACCEPTED))
        )
        decided = rejected.unionByName(accepted)
        state = rounds._stable(
            state.join(decided, "seq", "left").select(
                "seq", "target_id", F.coalesce(F.col("_new"), F.col("state")).alias("state")
            )
        )
        if state.where(F.col("state") == rounds.UNDECIDED).isEmpty():
            return state.select("seq", (F.col("state") == rounds.ACCEPTED).alias("accepted"))
