"""Calls of all kinds applied in arrival order, as if they ran one by one.

What a call may do depends on what earlier calls did: whether its row still exists, who holds its unique key, which
slots are in its way, what refers to the row it deletes. All of that is written down as facts with a beginning and an
end, in ``seq``: a row lives from its insert to its delete, a key is held from one change of its row to the next, a
slot keeps its place until it moves. Given a guess of which calls were applied, such facts follow from a few joins and
windows, and so does a better guess.

The guess is repeated until it no longer changes. A call looks at earlier calls only, so after each pass at least one
more link of every chain of dependent calls is final, and a guess that repeats itself is the one-by-one result. Stored
rows that no call touches are looked at once, before the first pass; the passes themselves grow with the log alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bellgrid import model
from bellgrid.functions import parse, text
from bellgrid.operators import access, checks, overlap, quality
from bellgrid.operators.changes import APPLIED, CONFLICT, FORBIDDEN, INVALID, KEY_COLUMNS, NOT_FOUND, RESOURCE_KEYS, RESTRICTED, leave_fields
from bellgrid.operators.rounds import _stable
from bellgrid.operators.schedule import active_slots
from bellgrid.sources.requests import calls_of, field
from bellgrid.sources.snapshot import Snapshot, kept_table

VALUE_COLUMNS = {**quality.CATALOG_COLUMNS, "slots": quality.SLOT_COLUMNS}
FREE = "free"

# Slot columns that refer to a row of another table.
SLOT_PARENTS = {"class_id": "classes", "subject_id": "subjects", "teacher_id": "teachers", "room_id": "rooms"}
PROGRAM_CHILDREN = ("classes", "subjects")
# Parts into which the log's span is cut to number new rows and to look up earlier states.
SPANS = 64

def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _kept(df: DataFrame, key: str = "seq") -> DataFrame:
    """A checkpoint in as few partitions as the size of ``df`` needs; unions have those of all their parts."""
    return _stable(df.repartition(key))


def _values(table: str, columns: dict[str, Column]) -> Column:
    """A struct named as the table, with the values that a call sets; null where it sets none."""
    types = model.schema(table)
    return F.struct(*(columns.get(c, F.lit(None)).cast(types[c].dataType).alias(c) for c in VALUE_COLUMNS[table])).alias(table)


def _no_error(rules: list[tuple[str, Column]]) -> Column:
    return ~reduce(Column.__or__, (F.coalesce(bad, F.lit(False)) for _, bad in rules))


# ---------------------------------------------------------------- what each call asks for


def prepared_calls(staged: DataFrame) -> DataFrame:
    """Every changing call and conflict check, with all that can be said of it without looking at stored rows.

    ``forbidden``, ``early`` and ``late``: refused by role, invalid before its row is looked for, invalid after. ``own``
    is the row that is never in the call's way.
    """
    staged = access.allowed_column(staged)
    base = ["seq", "resource", "action", "target_id"]
    no_target = F.coalesce(F.col("target_id") == 0, F.lit(True))
    refused, never = ~F.col("allowed"), F.lit(False)
    parts = []
    for table in RESOURCE_KEYS:
        calls = calls_of(staged, table, "insert", "replace") if table != "accounts" else calls_of(staged, table, "insert")
        values = dict(zip(VALUE_COLUMNS[table], quality.catalog_values(table)))
        good = _no_error(quality.body_rules(table)) & quality.storable(table)
        parts.append(calls.select(
            *base, refused.alias("forbidden"), ((F.col("action") == "replace") & no_target).alias("early"), (~good).alias("late"),
            F.col("target_id").alias("own"), _values(table, values)))
    leave = calls_of(staged, "absences", "insert").withColumn("fields", leave_fields())
    parts.append(leave.select(
        *base, refused.alias("forbidden"), never.alias("early"), (~_no_error(quality.absence_rules())).alias("late"),
        _values("absences", dict(zip(VALUE_COLUMNS["absences"], quality.catalog_values("absences"))))))
    slots = quality.with_slot_values(calls_of(staged, "slots", "insert", "replace"))
    replaces = F.col("action") == "replace"
    parts.append(slots.select(
        *base, refused.alias("forbidden"), (replaces & no_target).alias("early"), (~_no_error(quality.slot_rules())).alias("late"),
        F.when(replaces, F.col("target_id")).alias("own"), _values("slots", {c: F.col(c) for c in quality.SLOT_COLUMNS})))
    asked = checks.check_calls(staged)
    parts.append(asked.select(
        "seq", F.lit("slots").alias("resource"), F.lit("check").alias("action"), F.lit(None).cast("bigint").alias("target_id"),
        never.alias("forbidden"), never.alias("early"), (~F.col("valid")).alias("late"), F.col("exclude_id").alias("own"),
        _values("slots", {c: F.col(c) for c in ("class_id", "teacher_id", "room_id", *overlap.SHAPE)})))
    for table, statuses in (("slots", model.SLOT_STATUSES), ("absences", model.ABSENCE_STATUSES)):
        known = F.coalesce(field("statut").isin(*statuses), F.lit(False))
        parts.append(calls_of(staged, table, "status").select(
            *base, refused.alias("forbidden"), (no_target | ~known).alias("early"), never.alias("late"), _values(table, {"status": field("statut")})))
    role = F.when(F.coalesce(field("role").isin(*model.ROLES), F.lit(False)), field("role"))
    active = F.when(field("actif").isNotNull(), ~parse.is_false_flag(field("actif")))
    parts.append(calls_of(staged, "accounts", "patch").select(
        *base, refused.alias("forbidden"), no_target.alias("early"), never.alias("late"), _values("accounts", {"role": role, "active": active})))
    protected = (F.col("resource") == "accounts") & F.coalesce(F.col("target_id") == model.PROTECTED_ACCOUNT_ID, F.lit(False))
    parts.append(calls_of(staged, None, "delete").select(
        *base, (refused | protected).alias("forbidden"), no_target.alias("early"), never.alias("late")))
    return _union(parts)


def _parents(table: str) -> Column:
    """The rows that a call's values refer to, as ``(table_name, id)``."""
    pairs = SLOT_PARENTS if table == "slots" else {"program_id": "programs"} if table in PROGRAM_CHILDREN else {"teacher_id": "teachers"}
    return F.array(*(F.struct(F.lit(parent).alias("table_name"), F.col(f"{table}.{column}").alias("id")) for column, parent in pairs.items()))


@dataclass(frozen=True)
class Stored:
    """Stored rows that matter to a batch of calls, all of them few next to the calls."""

    references: DataFrame  # rows that calls need: seq, what, table_name, id, known
    keys: DataFrame        # wanted unique keys: seq, kind, key, table_name
    held_keys: DataFrame   # stored holders of wanted keys: table_name, id, kind, key
    slots: DataFrame       # stored slots that calls touch
    children: DataFrame    # classes and subjects of programs that calls delete: table_name, id, program_id
    leave: DataFrame       # leave requests that calls touch: id, teacher_id


def _key_rows(rows: DataFrame, table: str, columns: dict[str, Column], *keep: str) -> list[DataFrame]:
    return [rows.select(*keep, F.lit(table).alias("table_name"), F.lit(f"{table}.{kind}").alias("kind"), text.collated(columns[kind]).alias("key"))
            for kind, _ in RESOURCE_KEYS[table]]


def look_up(snap: Snapshot, calls: DataFrame) -> tuple[DataFrame, Stored]:
    """Reads the stored tables once: the calls with ``blocked`` and ``referred``, and the rows that the passes need.

    A call is ``blocked`` when a slot that no call touches is in its way, and ``referred`` when it deletes a row that
    such a slot names.
    """
    changes = F.col("action").isin("replace", "status", "patch", "delete")
    open_ = calls.where(~F.col("forbidden") & ~F.col("early"))
    sound = open_.where(~F.col("late"))
    needed = [open_.where(changes).select("seq", F.lit("target").alias("what"), F.col("resource").alias("table_name"), F.col("target_id").alias("id"))]
    for table in ("slots", *PROGRAM_CHILDREN, "absences"):
        named = sound.where((F.col("resource") == table) & F.col("action").isin("insert", "replace"))
        needed.append(named.select("seq", F.lit("parent").alias("what"), F.inline(_parents(table))))
    references = _kept(_union(needed))
    stored_ids = _union(snap.table(t).select(F.lit(t).alias("table_name"), "id") for t in model.SNAPSHOT_TABLES)
    known = stored_ids.join(references.select("table_name", "id").distinct(), ["table_name", "id"], "left_semi").withColumn("known", F.lit(True))
    # Rows that are stored and that no call can delete need no further look.
    doomed = open_.where("action = 'delete'").select(F.col("resource").alias("table_name"), F.col("target_id").alias("id"), F.lit(True).alias("doomed")).distinct()
    references = references.join(known, ["table_name", "id"], "left").join(doomed, ["table_name", "id"], "left").where(
        "known IS NULL OR doomed OR table_name = 'absences'").drop("doomed")

    wanted = _kept(_union(
        part for table in RESOURCE_KEYS if RESOURCE_KEYS[table]
        for part in _key_rows(sound.where((F.col("resource") == table) & F.col("action").isin("insert", "replace")), table,
                              {kind: F.col(f"{table}.{KEY_COLUMNS[kind]}") for kind, _ in RESOURCE_KEYS[table]}, "seq")))
    holders = _union(part for table in RESOURCE_KEYS if RESOURCE_KEYS[table]
                     for part in _key_rows(snap.table(table), table, {kind: F.col(KEY_COLUMNS[kind]) for kind, _ in RESOURCE_KEYS[table]}, "id"))
    held = holders.join(wanted.select("kind", "key").distinct(), ["kind", "key"], "left_semi")

    touched = _stable(open_.where(changes & (F.col("resource") == "slots")).select(F.col("target_id").alias("id")).distinct())
    still = snap.slots.join(touched, "id", "left_anti")
    removed = open_.where("action = 'delete'").select("seq", F.col("resource").alias("table_name"), F.col("target_id").alias("id"))
    named = still.select(F.inline(F.array(*(F.struct(F.lit(t).alias("table_name"), F.col(c).alias("id")) for c, t in SLOT_PARENTS.items()))))
    referred = removed.join(named, ["table_name", "id"], "left_semi").select("seq", F.lit(True).alias("referred"))
    blocked = overlap.overlapping_claims(
        _booking_claims(sound), overlap.claims(active_slots(still)), skip_same_id=False, stored_right=True,
        extra=~F.col("b_id").eqNullSafe(F.col("a_own"))).select(F.col("id").alias("seq"), F.lit(True).alias("blocked")).distinct()
    programs = removed.where("table_name = 'programs'").select(F.col("id").alias("program_id")).distinct()
    children = _union(snap.table(t).select(F.lit(t).alias("table_name"), "id", "program_id").join(programs, "program_id", "left_semi") for t in PROGRAM_CHILDREN)
    leave = snap.absences.select("id", "teacher_id").join(
        open_.where(changes & (F.col("resource") == "absences")).select(F.col("target_id").alias("id")).distinct(), "id", "left_semi")
    calls = calls.join(blocked, "seq", "left").join(referred, "seq", "left")
    return _stable(calls), Stored(
        _kept(references), wanted, _kept(held, "id"), _stable(snap.slots.join(touched, "id", "left_semi").drop("created_at", "updated_at")),
        _kept(children, "id"), _stable(leave))


def _booking_claims(calls: DataFrame) -> DataFrame:
    """The places that bookings, rebookings and checks ask for, one row per teacher, room and class."""
    asked = calls.where((F.col("resource") == "slots") & F.col("action").isin("insert", "replace", "check"))
    return overlap.claims(asked.select(F.col("seq").alias("id"), "own", "slots.*"), keep=("id", "own"))


# ---------------------------------------------------------------- what was true when


def _applied(calls: DataFrame, tops: dict[str, int], low: int, width: int) -> DataFrame:
    """The applied changes with the ``id`` of their row; new rows are numbered in ``seq`` order from the table's largest id."""
    done = calls.where((F.col("outcome") == APPLIED) & (F.col("action") != "check"))
    new = done.where("action = 'insert'").select("seq", "resource", F.floor((F.col("seq") - low) / width).alias("_span"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("resource").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = new.groupBy("resource", "_span").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", before).drop("_n")
    top = F.create_map(*(x for table, value in tops.items() for x in (F.lit(table), F.lit(value).cast("bigint"))))
    place = F.row_number().over(Window.partitionBy("resource", "_span").orderBy("seq"))
    numbered = new.withColumn("_place", place).join(F.broadcast(sizes), ["resource", "_span"]).select(
        "seq", (F.try_element_at(top, "resource") + F.col("_before") + F.col("_place")).alias("_new"))
    return kept_table(done.join(numbered, "seq", "left").withColumn("id", F.coalesce("_new", "target_id")).drop("_new"), "applied")


def _deaths(applied: DataFrame, leave: DataFrame) -> DataFrame:
    """``table_name, id, died``: the seq that removed a row; a teacher takes the own leave requests along."""
    gone = applied.where("action = 'delete'").groupBy(F.col("resource").alias("table_name"), "id").agg(F.min("seq").alias("died"))
    filed = applied.where("resource = 'absences' AND action = 'insert'").select("id", "absences.teacher_id")
    teachers = gone.where("table_name = 'teachers'").select(F.col("id").alias("teacher_id"), "died")
    along = leave.unionByName(filed).join(teachers, "teacher_id").select(F.lit("absences").alias("table_name"), "id", "died")
    return gone.unionByName(along).groupBy("table_name", "id").agg(F.min("died").alias("died"))


def _until(rows: DataFrame, keys: Sequence[str], deaths: DataFrame) -> DataFrame:
    """Adds ``until``: the seq that ends each version of a row, by the next version or by the row's end."""
    following = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    return rows.withColumn("_next", following).join(deaths, ["table_name", "id"], "left").withColumn(
        "until", F.coalesce(F.least("_next", "died"), F.lit(2**63 - 1))).drop("_next", "died")


def slot_versions(applied: DataFrame, stored: DataFrame, deaths: DataFrame) -> DataFrame:
    """Every place and status that the touched and the new slots have had, ``since`` and ``until`` which seq."""
    sets = applied.where("resource = 'slots' AND action IN ('insert', 'replace', 'status')").select("id", F.col("seq").alias("since"), "slots.*")
    events = stored.withColumn("since", F.lit(-(2**63)).cast("bigint")).unionByName(sets)
    so_far = Window.partitionBy("id").orderBy("since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = events.select("id", "since", F.lit("slots").alias("table_name"), *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in quality.SLOT_COLUMNS))
    return _until(rows, ["id"], deaths)


def _during(seq: str = "seq") -> Column:
    return (F.col("since") < F.col(seq)) & (F.col(seq) <= F.col("until"))


def _facts(calls: DataFrame, applied: DataFrame, stored: Stored) -> DataFrame:
    """``seq, what`` for everything that stands in a call's way, given the applied calls."""
    first = F.lit(-(2**63)).cast("bigint")
    deaths = _deaths(applied, stored.leave)
    births = applied.where("action = 'insert'").select(F.col("resource").alias("table_name"), "id", F.col("seq").alias("born"))
    lives = stored.references.join(births, ["table_name", "id"], "left").join(deaths, ["table_name", "id"], "left")
    alive = (F.col("known") | F.coalesce(F.col("born") < F.col("seq"), F.lit(False))) & F.coalesce(F.col("died") >= F.col("seq"), F.lit(True))
    missing = lives.where(~F.coalesce(alive, F.lit(False))).select("seq", "what")

    changed = applied.where("action IN ('insert', 'replace')").select("seq", "id")
    holdings = stored.held_keys.withColumn("since", first).unionByName(
        stored.keys.join(changed, "seq").withColumnRenamed("seq", "since"))
    holdings = _until(holdings, ["kind", "id"], deaths).select(
        F.col("kind").alias("_kind"), F.col("key").alias("_key"), F.col("id").alias("_id"), "since", "until")
    wanted = stored.keys.join(calls.select("seq", "own"), "seq")
    taken = wanted.join(holdings, (F.col("kind") == F.col("_kind")) & (F.col("key") == F.col("_key")) & ~F.col("_id").eqNullSafe(F.col("own")) & _during(), "left_semi")

    versions = slot_versions(applied, stored.slots, deaths)
    places = overlap.claims(active_slots(versions), keep=("id", "since", "until"))
    open_ = calls.where("NOT forbidden AND NOT early AND NOT late AND blocked IS NULL")
    clashes = overlap.overlapping_claims(
        _booking_claims(open_), places, skip_same_id=False,
        extra=~F.col("b_id").eqNullSafe(F.col("a_own")) & (F.col("b_since") < F.col("a_id")) & (F.col("a_id") <= F.col("b_until")))

    named = versions.select("since", "until", F.inline(F.array(*(
        F.struct(F.lit(t).alias("table_name"), F.col(c).alias("id")) for c, t in SLOT_PARENTS.items()))))
    moved = _union(applied.where((F.col("resource") == t) & F.col("action").isin("insert", "replace")).select(
        F.lit(t).alias("table_name"), "id", F.col("seq").alias("since"), f"{t}.program_id") for t in PROGRAM_CHILDREN)
    in_program = _until(stored.children.withColumn("since", first).unionByName(moved), ["table_name", "id"], deaths).select(
        "since", "until", F.lit("programs").alias("table_name"), F.col("program_id").alias("id"))
    uses = named.unionByName(in_program).select(F.col("table_name").alias("_table"), F.col("id").alias("_id"), "since", "until")
    removals = calls.where("action = 'delete' AND NOT forbidden AND NOT early AND referred IS NULL")
    referred = removals.join(uses, (F.col("resource") == F.col("_table")) & (F.col("target_id") == F.col("_id")) & _during(), "left_semi")
    return _union([
        missing, taken.select("seq", F.lit("key").alias("what")), clashes.select(F.col("id").alias("seq"), F.lit("clash").alias("what")),
        referred.select("seq", F.lit("use").alias("what"))])


def _decided(calls: DataFrame, facts: DataFrame | None) -> DataFrame:
    """The calls with their ``outcome``, checked in the API's order."""
    whats = ("target", "parent", "key", "clash", "use")
    if facts is None:
        calls = calls.select("*", *(F.lit(False).alias(f"_{w}") for w in whats))
    else:
        flags = facts.groupBy("seq").agg(*(F.bool_or(F.col("what") == w).alias(f"_{w}") for w in whats))
        calls = calls.drop("outcome").join(flags, "seq", "left")
    outcome = (
        F.when(F.col("forbidden"), FORBIDDEN).when(F.col("early"), INVALID).when(F.col("_target"), NOT_FOUND)
        .when(F.col("late") | F.coalesce(F.col("_parent"), F.lit(False)) | F.coalesce(F.col("_key"), F.lit(False)), INVALID)
        .when(F.col("blocked") | F.coalesce(F.col("_clash"), F.lit(False)), CONFLICT)
        .when(F.col("referred") | F.coalesce(F.col("_use"), F.lit(False)), RESTRICTED).otherwise(APPLIED))
    return calls.withColumn("outcome", outcome).drop(*(f"_{w}" for w in whats))


def settle(snap: Snapshot, staged: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """A batch in arrival order: the calls with their outcomes, the applied changes with row ids, and the tables' largest ids before."""
    calls, stored = look_up(snap, _kept(prepared_calls(staged)))
    tops = {t: snap.last_ids.get(t, 0) for t in model.SNAPSHOT_TABLES}
    for row in _union(snap.table(t).agg(F.max("id").alias("top")).select(F.lit(t).alias("t"), "top") for t in model.SNAPSHOT_TABLES).collect():
        tops[row["t"]] = max(tops[row["t"]], row["top"] or 0)
    low, high = calls.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    width = (high - low) // SPANS + 1
    calls = kept_table(_decided(calls, None), "calls")
    while True:
        applied = _applied(calls, tops, low, width)
        better = kept_table(_decided(calls, _facts(calls, applied, stored)), "calls")
        # Checks change nothing, so theirs may still differ from the guess.
        changed = better.where("action != 'check'").select("seq", "outcome").join(
            calls.select("seq", F.col("outcome").alias("_before")), "seq").where("outcome != _before")
        calls = better
        if changed.isEmpty():
            return calls, applied, tops


# ---------------------------------------------------------------- what a batch leaves


def _table_changes(snap: Snapshot, table: str, applied: DataFrame, deaths: DataFrame, now: dt.datetime) -> DataFrame:
    """``table_name, id, row`` (a struct named as the table) for rows that the batch added, changed or removed.

    The last value set in a column stays. ``updated_at`` moves when a call set another value than the stored one, even if
    a later call set it back. A removed row has no struct.
    """
    names, stored, stamp = VALUE_COLUMNS[table], snap.table(table), F.lit(now).cast("timestamp")
    events = applied.where((F.col("resource") == table) & (F.col("action") != "delete")).select("seq", "id", "action", f"{table}.*")
    last = events.groupBy(F.col("id").alias("_id")).agg(
        F.bool_or(F.col("action") == "insert").alias("_new"),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_last_{c}") for c in names),
        *(f(c).alias(f"_{f.__name__}_{c}") for c in names for f in (F.min, F.max)))
    other = reduce(Column.__or__, (
        F.col(f"_min_{c}").isNotNull() & ~(F.col(f"_min_{c}").eqNullSafe(F.col(c)) & F.col(f"_max_{c}").eqNullSafe(F.col(c))) for c in names))
    kept = stored.join(last.where("NOT _new"), F.col("id") == F.col("_id")).where(other).select(*(
        F.coalesce(f"_last_{c}", c).alias(c) if c in names else stamp.alias(c) if c == "updated_at" else F.col(c) for c in stored.columns))
    added = last.where("_new").select(*(
        F.col("_id").alias(c) if c == "id" else F.col(f"_last_{c}").alias(c) if c in names else stamp.alias(c) for c in stored.columns))
    gone = deaths.where(F.col("table_name") == table).select("table_name", "id")
    rows = kept.unionByName(added).join(gone.select("id"), "id", "left_anti").select(
        F.lit(table).alias("table_name"), "id", F.struct(*stored.columns).alias(table))
    return rows.unionByName(gone, allowMissingColumns=True)


def changed_rows(snap: Snapshot, applied: DataFrame, now: dt.datetime) -> DataFrame:
    """Every row that the applied calls added, changed or removed: ``table_name, id`` and one struct column per table."""
    deaths = _stable(_deaths(applied, snap.absences.select("id", "teacher_id")))
    touched = {r[0] for r in applied.select("resource").union(deaths.select("table_name")).distinct().collect()}  # at most eight
    empty = applied.sparkSession.createDataFrame([], T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("id", T.LongType()), *(T.StructField(t, model.schema(t)) for t in model.SNAPSHOT_TABLES)]))
    return _union([empty, *(_table_changes(snap, table, applied, deaths, now) for table in model.SNAPSHOT_TABLES if table in touched)])


def with_changes(snap: Snapshot, changes: DataFrame) -> Snapshot:
    """The snapshot after ``changes``, a table like that of :func:`changed_rows`."""
    tables = {}
    for table in model.SNAPSHOT_TABLES:
        mine = changes.where(F.col("table_name") == table)
        rows = mine.where(F.col(table).isNotNull()).select(f"{table}.*")
        tables[table] = snap.table(table).join(mine.select("id"), "id", "left_anti").select(rows.columns).unionByName(rows)
    return snap.replace(**tables)


def latest_before(probes: DataFrame, events: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``probes`` (``key, seq``) with the last value that ``events`` set in each column before that ``seq``.

    Null sets nothing. The log is cut into spans, so one key with very many rows is spread over as many tasks.
    """
    low, high = probes.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    span = F.floor((F.greatest("seq", F.lit(low - 1)) - low) / ((high - low) // SPANS + 1)).alias("_span")
    rows = events.select(key, "seq", *columns, F.lit(1).alias("_event"), span).unionByName(
        probes.select(key, "seq", F.lit(0).alias("_event"), span), allowMissingColumns=True)
    ends = rows.groupBy(key, "_span").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in columns))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_span", *(F.last(c, ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in columns))
    inside = Window.partitionBy(key, "_span").orderBy("seq", "_event").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select(key, "seq", "_span", "_event", *(F.last(c, ignorenulls=True).over(inside).alias(c) for c in columns))
    return found.where("_event = 0").join(carried, [key, "_span"]).select(
        key, "seq", *(F.coalesce(c, f"_before_{c}").alias(c) for c in columns))


def account_states(probes: DataFrame, accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """Accounts as they were just before a call: ``probes`` (``id, seq``) with ``exists, active, role, ref_id``.

    ``ref_id`` is 0 where the account refers to nothing.
    """
    wanted = probes.select("id").distinct()
    start = accounts.join(wanted, "id", "left_semi").select(
        "id", F.lit(-(2**63)).cast("bigint").alias("seq"), F.lit(True).alias("exists"), "active", "role", F.coalesce("ref_id", F.lit(0)).alias("ref_id"))
    mine = applied.where("resource = 'accounts'")
    ref = F.when(F.col("action") == "insert", F.coalesce("accounts.ref_id", F.lit(0)))
    exists = F.when(F.col("action") == "insert", True).when(F.col("action") == "delete", False)
    events = mine.select("id", "seq", exists.alias("exists"), "accounts.active", "accounts.role", ref.alias("ref_id"))
    return latest_before(probes.distinct(), start.unionByName(events), "id", ["exists", "active", "role", "ref_id"])


def sign_ins(staged: DataFrame, accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """What each sign-in finds at its moment: ``seq, outcome, id``, as :func:`access.resolve_logins` classifies them."""
    emails = _union([accounts.select("id", "email"), applied.where("resource = 'accounts' AND action = 'insert'").select("id", "accounts.email")])
    asked = access.resolve_logins(staged, accounts.limit(0))
    mail = text.collated(F.col("email"))
    pairs = asked.where("outcome = 'unknown'").select("seq", mail.alias("_asked")).join(emails.select("id", mail.alias("_held")), F.col("_asked") == F.col("_held")).select("id", "seq")
    found = account_states(_stable(pairs), accounts, applied).where("exists").groupBy("seq").agg(F.min_by(F.struct("id", "active"), "id").alias("_a"))
    outcome = F.when(F.col("_a").isNull(), F.col("outcome")).when(F.col("_a.active"), "ok").otherwise("disabled")
    return asked.join(found, "seq", "left").select("seq", outcome.alias("outcome"), F.col("_a.id").alias("id"))


def outcomes(calls: DataFrame, applied: DataFrame) -> DataFrame:
    """``seq, resource, action, outcome, id`` of settled calls; the id of a row that was not created is null."""
    new = applied.where("action = 'insert'").select("seq", F.col("id").alias("_new"))
    free = (F.col("action") == "check") & (F.col("outcome") == APPLIED)
    return calls.join(new, "seq", "left").select(
        "seq", "resource", "action", F.when(free, FREE).otherwise(F.col("outcome")).alias("outcome"),
        F.when(F.col("action") == "insert", F.col("_new")).otherwise(F.col("target_id")).alias("id"))
