"""Timetable reads: the enriched slot record, its filters, the nested API shape and bulk timetables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions.parse import sec_to_hms
from bellgrid.operators.ordering import number_rows, number_within


def active_slots(slots: DataFrame) -> DataFrame:
    """Slots whose status is not exactly 'annule'; every other value counts as active."""
    return slots.where(F.col("status") != model.CANCELLED)


def enrich_slots(slots: DataFrame, classes: DataFrame, programs: DataFrame, subjects: DataFrame,
                 teachers: DataFrame, rooms: DataFrame) -> DataFrame:
    """Inner joins slot -> class -> program and slot -> subject, teacher, room (29 columns).

    A slot's program is its class's program. The dimension sides are small next to slots;
    adaptive execution broadcasts them when their measured size allows and shuffles otherwise.
    """
    cls = classes.select(
        F.col("id").alias("class_id"), F.col("name").alias("class_name"),
        F.col("headcount").alias("class_headcount"), "program_id",
    )
    prg = programs.select(
        F.col("id").alias("program_id"), F.col("code").alias("program_code"),
        F.col("label").alias("program_label"), F.col("color").alias("program_color"),
    )
    sub = subjects.select(
        F.col("id").alias("subject_id"), F.col("code").alias("subject_code"),
        F.col("title").alias("subject_title"), "course_type",
    )
    tea = teachers.select(
        F.col("id").alias("teacher_id"), F.col("staff_no").alias("teacher_staff_no"),
        F.col("last_name").alias("teacher_last_name"), F.col("first_name").alias("teacher_first_name"),
    )
    roo = rooms.select(
        F.col("id").alias("room_id"), F.col("code").alias("room_code"),
        "room_type", F.col("capacity").alias("room_capacity"),
    )
    joined = (
        slots.join(cls, "class_id").join(prg, "program_id").join(sub, "subject_id")
        .join(tea, "teacher_id").join(roo, "room_id")
    )
    return joined.select(*ENRICHED_COLUMNS)


ENRICHED_COLUMNS = [
    "id", "weekday", "start_sec", "end_sec", "valid_from", "valid_to", "recurring", "status",
    "created_at", "updated_at", "class_id", "class_name", "class_headcount", "program_id",
    "program_code", "program_label", "program_color", "subject_id", "subject_code", "subject_title",
    "course_type", "teacher_id", "teacher_staff_no", "teacher_last_name", "teacher_first_name",
    "room_id", "room_code", "room_type", "room_capacity",
]


def filter_slots(enriched: DataFrame, class_id: int | None = None, teacher_id: int | None = None,
                 room_id: int | None = None, status: str | None = None, weekday: int | None = None,
                 program_id: int | None = None) -> DataFrame:
    """ANDs the equality filters that are given; 0, '' and None mean 'not given'."""
    given = {
        "class_id": class_id, "teacher_id": teacher_id, "room_id": room_id,
        "status": status, "weekday": weekday, "program_id": program_id,
    }
    out = enriched
    for column, value in given.items():
        if value not in (None, 0, "", "0"):
            out = out.where(F.col(column) == F.lit(value))
    return out


def slots_on_date(slots: DataFrame, day: dt.date) -> DataFrame:
    """Slots whose closed range contains ``day``; the weekday plays no part."""
    return slots.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day)))


def week_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week containing ``as_of``."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    return monday, monday + dt.timedelta(days=6)


def in_week(monday, sunday) -> "F.Column":
    """A range is in the week when it contains the Monday or the Sunday (a range strictly inside is not)."""
    return (
        ((F.col("valid_from") <= monday) & (F.col("valid_to") >= monday))
        | ((F.col("valid_from") <= sunday) & (F.col("valid_to") >= sunday))
    )


def slots_in_week(slots: DataFrame, as_of: dt.date) -> DataFrame:
    monday, sunday = week_bounds(as_of)
    return slots.where(in_week(F.lit(monday), F.lit(sunday)))


def day_name(weekday: "F.Column") -> "F.Column":
    names = F.array(*[F.lit(n) for n in model.DAY_NAMES])
    return F.when(weekday.between(1, 6), F.get(names, weekday - 1)).otherwise(F.lit(model.UNKNOWN_DAY))


def nest_slots(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The API's nested record: day name, HH:MM:SS times and five sub-records (plus ``keep`` columns)."""
    return enriched.select(
        *keep,
        "id",
        "weekday",
        day_name(F.col("weekday")).alias("day_name"),
        sec_to_hms(F.col("start_sec")).alias("start_time"),
        sec_to_hms(F.col("end_sec")).alias("end_time"),
        "valid_from",
        "valid_to",
        "recurring",
        "status",
        F.struct(F.col("class_id").alias("id"), F.col("class_name").alias("name"),
                 F.col("class_headcount").alias("headcount")).alias("class"),
        F.struct(F.col("program_id").alias("id"), F.col("program_code").alias("code"),
                 F.col("program_label").alias("label"), F.col("program_color").alias("color")).alias("program"),
        F.struct(F.col("subject_id").alias("id"), F.col("subject_code").alias("code"),
                 F.col("subject_title").alias("title"), "course_type").alias("subject"),
        F.struct(F.col("teacher_id").alias("id"), F.col("teacher_staff_no").alias("staff_no"),
                 F.col("teacher_last_name").alias("last_name"),
                 F.col("teacher_first_name").alias("first_name")).alias("teacher"),
        F.struct(F.col("room_id").alias("id"), F.col("room_code").alias("code"), "room_type",
                 F.col("room_capacity").alias("capacity")).alias("room"),
    )


def timetable(enriched: DataFrame, class_id: int, day: dt.date) -> DataFrame:
    """One class's nested timetable for the week of ``day``, cancelled slots included, numbered by day and time."""
    rows = slots_on_date(filter_slots(enriched, class_id=class_id), day)
    numbered = number_rows(rows, [F.col("weekday"), F.col("start_sec"), F.col("id")]).withColumn(
        "position", F.col("position").cast("int")
    )
    nested = nest_slots(numbered, keep=("position",))
    return nested.select(
        "position", "id", "weekday", "day_name", "start_time", "end_time", "status",
        F.col("subject.title").alias("subject_title"),
        F.col("teacher.last_name").alias("teacher_last_name"),
        F.col("room.code").alias("room_code"),
        F.col("program.code").alias("program_code"),
    )


def class_week_timetables(enriched: DataFrame, day: dt.date) -> DataFrame:
    """Every class's timetable for ``day`` at once, numbered within each class."""
    rows = slots_on_date(enriched, day).select("class_id", "id", "weekday", "start_sec", "end_sec", "status")
    numbered = number_within(rows, ["class_id"], [F.col("weekday"), F.col("start_sec"), F.col("id")])
    return numbered.select(
        "class_id", "id", F.col("position").cast("int"), "weekday", "start_sec", "end_sec", "status",
    )


def teacher_week_timetables(enriched: DataFrame, day: dt.date) -> DataFrame:
    """Every teacher's active timetable for ``day`` at once, numbered within each teacher."""
    rows = slots_on_date(active_slots(enriched), day).select(
        "teacher_id", "id", "weekday", "start_sec", "end_sec", "room_code", "class_name"
    )
    numbered = number_within(rows, ["teacher_id"], [F.col("weekday"), F.col("start_sec"), F.col("id")])
    return numbered.select(
        "teacher_id", "id", F.col("position").cast("int"), "weekday", "start_sec", "end_sec", "room_code", "class_name",
    )


def slots_by_id(enriched: DataFrame, ids: DataFrame) -> DataFrame:
    """The enriched slot for each requested id (column ``id``); unknown ids give ``found`` false and nulls."""
    cols = ["class_name", "subject_title", "teacher_last_name", "room_code", "weekday", "start_sec",
            "end_sec", "valid_from", "valid_to", "status"]
    found = enriched.select("id", F.lit(True).alias("_hit"), *cols)
    out = ids.select("id").distinct().join(found, "id", "left")
    return out.select("id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), *cols)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the jobs return.

ACTIVE_SLOTS_SQL = "SELECT * FROM slots WHERE status <> 'annule'"

ENRICH_SLOTS_SQL = """
SELECT s.id, s.weekday, s.start_sec, s.end_sec, s.valid_from, s.valid_to, s.recurring, s.status,
       s.created_at, s.updated_at, s.class_id, c.name AS class_name, c.headcount AS class_headcount,
       c.program_id, p.code AS program_code, p.label AS program_label, p.color AS program_color,
       s.subject_id, m.code AS subject_code, m.title AS subject_title, m.course_type,
       s.teacher_id, t.staff_no AS teacher_staff_no, t.last_name AS teacher_last_name,
       t.first_name AS teacher_first_name, s.room_id, r.code AS room_code, r.room_type,
       r.capacity AS room_capacity
FROM slots s
JOIN classes c ON c.id = s.class_id
JOIN programs p ON p.id = c.program_id
JOIN subjects m ON m.id = s.subject_id
JOIN teachers t ON t.id = s.teacher_id
JOIN rooms r ON r.id = s.room_id
"""

FILTER_SLOTS_SQL = f"""
SELECT id, class_id, teacher_id, room_id, program_id, weekday, status FROM ({ENRICH_SLOTS_SQL})
WHERE room_id = 1 AND status = 'confirme' AND weekday = 3
"""

SLOTS_ON_DATE_SQL = "SELECT id, weekday, status FROM slots WHERE valid_from <= DATE '2024-03-13' AND valid_to >= DATE '2024-03-13'"

SLOTS_IN_WEEK_SQL = """
SELECT id, status FROM slots
WHERE (valid_from <= DATE '2024-03-11' AND valid_to >= DATE '2024-03-11')
   OR (valid_from <= DATE '2024-03-17' AND valid_to >= DATE '2024-03-17')
"""

CLASS_WEEK_TIMETABLES_SQL = f"""
SELECT class_id, id,
       CAST(row_number() OVER (PARTITION BY class_id ORDER BY weekday, start_sec, id) AS INTEGER) AS position,
       weekday, start_sec, end_sec, status
FROM ({ENRICH_SLOTS_SQL}) WHERE valid_from <= DATE '2024-03-13' AND valid_to >= DATE '2024-03-13'
"""

TEACHER_WEEK_TIMETABLES_SQL = f"""
SELECT teacher_id, id,
       CAST(row_number() OVER (PARTITION BY teacher_id ORDER BY weekday, start_sec, id) AS INTEGER) AS position,
       weekday, start_sec, end_sec, room_code, class_name
FROM ({ENRICH_SLOTS_SQL})
WHERE status <> 'annule' AND valid_from <= DATE '2024-03-13' AND valid_to >= DATE '2024-03-13'
"""

_HMS_SQL = "printf('%02d:%02d:%02d', {c} // 3600, ({c} % 3600) // 60, {c} % 60)"

TIMETABLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weekday, start_sec, id) AS INTEGER) AS position, id, weekday,
       CASE weekday WHEN 1 THEN 'Lundi' WHEN 2 THEN 'Mardi' WHEN 3 THEN 'Mercredi' WHEN 4 THEN 'Jeudi'
                    WHEN 5 THEN 'Vendredi' WHEN 6 THEN 'Samedi' ELSE 'Inconnu' END AS day_name,
       {_HMS_SQL.format(c="start_sec")} AS start_time, {_HMS_SQL.format(c="end_sec")} AS end_time, status,
       subject_title, teacher_last_name, room_code, program_code
FROM ({ENRICH_SLOTS_SQL})
WHERE class_id = 1 AND valid_from <= DATE '2024-03-13' AND valid_to >= DATE '2024-03-13'
"""

SLOTS_BY_ID_SQL = f"""
SELECT ids.id, e.id IS NOT NULL AS found, e.class_name, e.subject_title, e.teacher_last_name, e.room_code,
       e.weekday, e.start_sec, e.end_sec, e.valid_from, e.valid_to, e.status
FROM (SELECT DISTINCT target_id AS id FROM requests WHERE resource = 'slots' AND target_id IS NOT NULL) ids
LEFT JOIN ({ENRICH_SLOTS_SQL}) e ON e.id = ids.id
"""
