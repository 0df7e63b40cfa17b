"""Catalogue screens: search, equality filters, nested parents, usage counts, ordering and pages.

Usage counts are aggregated below the join: children are counted per key first (a partial
aggregation before the shuffle), then the counts are left-joined to the parents, so a parent
with no children shows 0 and no fan-out is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions import text
from bellgrid.operators.ordering import number_rows, number_within
from bellgrid.operators.schedule import active_slots


def search_text(df: DataFrame, columns: Sequence[str], term: str | None) -> DataFrame:
    """Rows where the trimmed term occurs in any listed column, ignoring case and accents.

    '%' and '_' in the term are SQL wildcards. An empty term keeps every row; null columns never match.
    """
    pattern = text.trim_text(F.lit(term if term is not None else ""))
    matches = None
    for c in columns:
        hit = F.coalesce(text.like_contains(F.col(c), pattern), F.lit(False))
        matches = hit if matches is None else matches | hit
    return df.where((pattern == "") | matches)


def equals_text(column: str, value: str) -> Column:
    """Equality ignoring case, accents and trailing spaces."""
    return text.collated(F.col(column)) == F.lit(value)


def filter_rooms(rooms: DataFrame, room_type: str | None = None, available: int | None = None) -> DataFrame:
    """Room screen filters: type compared as text (an unknown type matches nothing), availability as a real flag."""
    out = rooms
    if room_type not in (None, ""):
        out = out.where(equals_text("room_type", room_type))
    if available is not None:
        out = out.where(F.col("available") == F.lit(bool(available)))
    return out


def attach_program(children: DataFrame, programs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Adds ``program``, a record of the named program fields; children without a program are dropped."""
    prg = programs.select(F.col("id").alias("_pid"), F.struct(*fields).alias("program"))
    return children.join(prg, children["program_id"] == prg["_pid"]).drop("_pid")


def usage_count(parents: DataFrame, children: DataFrame, key: str, name: str = "slot_count") -> DataFrame:
    """Adds ``name``: the number of children whose ``key`` names the parent's id, 0 when none."""
    counts = children.groupBy(F.col(key).alias("_uid")).agg(F.count(F.lit(1)).alias(name))
    out = parents.join(counts, parents["id"] == counts["_uid"], "left").drop("_uid")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def declared_rank(column: str, values: Sequence[str]) -> Column:
    """Sort key for an enumeration in declared order; other values sort after all declared ones."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(column))
    return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))


def positioned(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    out = number_rows(df, order).withColumn("position", F.col("position").cast("int"))
    return out.select("position", *columns)


def list_programs(programs: DataFrame, classes: DataFrame, subjects: DataFrame,
                  search: str | None = None, level: str | None = None) -> DataFrame:
    rows = usage_count(programs, classes, "program_id", "class_count")
    rows = usage_count(rows, subjects, "program_id", "subject_count")
    rows = search_text(rows, ["code", "label", "head"], search)
    if level:
        rows = rows.where(equals_text("level", level))
    order = [text.collated(F.col("level")), text.collated(F.col("code")), F.col("id")]
    return positioned(rows, order, ["id", "code", "label", "level", "head", "color", "class_count", "subject_count"])


def list_classes(classes: DataFrame, programs: DataFrame, slots: DataFrame,
                 search: str | None = None, program_id: int | None = None) -> DataFrame:
    rows = attach_program(classes, programs, ["id", "code", "label", "level", "color"])
    rows = usage_count(rows, active_slots(slots), "class_id")
    rows = search_text(rows, ["name"], search)
    if program_id:
        rows = rows.where(F.col("program_id") == program_id)
    rows = rows.withColumn("program_code", F.col("program.code"))
    order = [text.collated(F.col("program_code")), text.collated(F.col("name")), F.col("id")]
    return positioned(rows, order, ["id", "name", "program_id", "program_code", "slot_count"])


def list_subjects(subjects: DataFrame, programs: DataFrame, slots: DataFrame, search: str | None = None,
                  program_id: int | None = None, course_type: str | None = None) -> DataFrame:
    rows = subjects
    if course_type:
        rows = rows.where(equals_text("course_type", course_type))
    if program_id:
        rows = rows.where(F.col("program_id") == program_id)
    rows = search_text(rows, ["code", "title"], search)
    rows = attach_program(rows, programs, ["id", "code", "label", "color"])
    rows = usage_count(rows, active_slots(slots), "subject_id")
    rows = rows.withColumn("program_code", F.col("program.code"))
    order = [text.collated(F.col("program_code")), text.collated(F.col("code")), F.col("id")]
    return positioned(rows, order, ["id", "code", "title", "program_code", "slot_count"])


def list_teachers(teachers: DataFrame, slots: DataFrame, search: str | None = None,
                  status: str | None = None) -> DataFrame:
    rows = search_text(teachers, ["last_name", "first_name", "staff_no", "email", "specialty"], search)
    if status in model.TEACHER_STATUSES:
        rows = rows.where(F.col("status") == status)
    rows = usage_count(rows, active_slots(slots), "teacher_id")
    order = [text.collated(F.col("last_name")), text.collated(F.col("first_name")), F.col("id")]
    return positioned(rows, order, ["id", "last_name", "first_name", "staff_no", "status", "slot_count"])


def list_rooms(rooms: DataFrame, slots: DataFrame, search: str | None = None,
               room_type: str | None = None, available: int | None = None, first: int | None = None) -> DataFrame:
    """The rooms in screen order; with ``first``, only that many from the start, which need no full sort."""
    rows = search_text(rooms, ["code", "equipment"], search)
    rows = filter_rooms(rows, room_type, available)
    order = [declared_rank("room_type", model.ROOM_TYPES), text.collated(F.col("code")), F.col("id")]
    if first is not None:
        rows = rows.orderBy(*order).limit(first)
    rows = usage_count(rows, active_slots(slots), "room_id")
    return positioned(rows, order, ["id", "code", "room_type", "capacity", "available", "slot_count"])


def list_accounts(accounts: DataFrame) -> DataFrame:
    order = [declared_rank("role", model.ROLES), text.collated(F.col("last_name")), F.col("id")]
    return positioned(
        accounts, order, ["id", "last_name", "first_name", "email", "role", "ref_id", "active", "created_at"]
    )


def list_absences(absences: DataFrame, teachers: DataFrame, scope_teacher: int | None = None,
                  teacher_id: int | None = None, status: str | None = None) -> DataFrame:
    """Leave requests a viewer sees, with the teacher attached, latest start first.

    ``scope_teacher`` limits a teacher viewer to their own rows, whatever filter they asked for.
    """
    rows = absences
    if scope_teacher is not None:
        rows = rows.where(F.col("teacher_id") == scope_teacher)
    elif teacher_id:
        rows = rows.where(F.col("teacher_id") == teacher_id)
    if status in model.ABSENCE_STATUSES:
        rows = rows.where(F.col("status") == status)
    tea = teachers.select(
        F.col("id").alias("teacher_id"), F.col("last_name").alias("teacher_last_name"),
        F.col("first_name").alias("teacher_first_name"), "staff_no",
    )
    rows = rows.join(tea, "teacher_id")
    order = [F.col("start_date").desc(), F.col("id")]
    return positioned(rows, order, [
        "id", "teacher_id", "teacher_last_name", "teacher_first_name", "staff_no", "start_date", "end_date",
        "reason", "description", "status",
    ])


def clamp_page(page: int | None, per_page: int | None, entity: str) -> tuple[int, int]:
    default, cap = model.PAGE_LIMITS[entity]
    page = max(1, int(page or 1))
    per_page = min(cap, max(1, int(per_page if per_page is not None else default)))
    return page, per_page


def paginate(listed: DataFrame, page: int, per_page: int) -> DataFrame:
    """Rows of a positioned list on one page (positions are 1-based)."""
    first = (page - 1) * per_page + 1
    return listed.where(F.col("position").between(first, page * per_page))


def page_info(listed: DataFrame, page: int, per_page: int) -> DataFrame:
    """One row describing the page: total, per_page, current_page, last_page, from_row, to_row."""
    total = listed.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.col("total").cast("bigint"),
        F.lit(per_page).cast("int").alias("per_page"),
        F.lit(page).cast("int").alias("current_page"),
        F.ceil(F.col("total") / per_page).cast("bigint").alias("last_page"),
        F.lit((page - 1) * per_page + 1).cast("bigint").alias("from_row"),
        F.least(F.lit(page * per_page).cast("bigint"), F.col("total")).alias("to_row"),
    )


def catalog_pages(programs: DataFrame, classes: DataFrame, subjects: DataFrame, teachers: DataFrame,
                  rooms: DataFrame, accounts: DataFrame, absences: DataFrame) -> DataFrame:
    """Every row of the seven unfiltered lists with its place: ``list_name, id, position, page, last_page, total``.

    The lists have the order of their ``list_`` functions and the default page sizes. They are sorted together, by
    columns that hold what each list sorts by, so a long list is spread over many tasks.
    """
    def listed(name: str, rows: DataFrame, *texts: str, rank: Column | None = None) -> DataFrame:
        first, second = (text.collated(F.col(t) if t else F.lit("")) for t in (*texts, "", "")[:2])
        return rows.select(F.lit(name).alias("list_name"), (F.lit(0) if rank is None else rank).cast("int").alias("_rank"),
                           first.alias("_first_text"), second.alias("_second_text"), "id")

    owners = programs.select(F.col("id").alias("program_id"), F.col("code").alias("program_code"))
    known = teachers.select(F.col("id").alias("teacher_id"))
    parts = [
        listed("programs", programs, "level", "code"),
        listed("classes", classes.join(owners, "program_id"), "program_code", "name"),
        listed("subjects", subjects.join(owners, "program_id"), "program_code", "code"),
        listed("teachers", teachers, "last_name", "first_name"),
        listed("rooms", rooms, "code", rank=declared_rank("room_type", model.ROOM_TYPES)),
        listed("accounts", accounts, "last_name", rank=declared_rank("role", model.ROLES)),
        listed("absences", absences.join(known, "teacher_id", "left_semi"), rank=-F.unix_date("start_date")),
    ]
    order = [F.col(c) for c in ("_rank", "_first_text", "_second_text", "id")]
    placed = number_within(reduce(DataFrame.unionByName, parts), ["list_name"], order)
    size = F.create_map(*(F.lit(x) for name, (default, _) in model.PAGE_LIMITS.items() for x in (name, default)))[F.col("list_name")]
    totals = placed.groupBy("list_name").agg(F.max("position").alias("total"))
    return placed.join(totals, "list_name").select(
        "list_name", "id", "position", F.ceil(F.col("position") / size).alias("page"), F.ceil(F.col("total") / size).alias("last_page"), "total")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the jobs return.
# ``_key(x)`` folds text for comparison ignoring case, accents and trailing spaces.


def _key(x: str) -> str:
    return f"strip_accents(lower(rtrim({x}, ' ')))"


def _active_count(column: str, alias: str) -> str:
    return f"(SELECT count(*) FROM slots s WHERE s.{column} = {alias}.id AND s.status <> 'annule')::BIGINT"


FILTER_CATALOG_SQL = f"SELECT id, code, room_type, capacity FROM rooms WHERE {_key('room_type')} = 'td' AND NOT available"

SEARCH_TEXT_SQL = "SELECT id FROM teachers WHERE " + " OR ".join(
    f"coalesce(strip_accents(lower({c})) LIKE '%o_e%', false)"
    for c in ("last_name", "first_name", "staff_no", "email", "specialty")
)

LIST_PROGRAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_key('level')}, {_key('code')}, id) AS INTEGER) AS position,
       id, code, label, level, head, color,
       (SELECT count(*) FROM classes c WHERE c.program_id = p.id)::BIGINT AS class_count,
       (SELECT count(*) FROM subjects m WHERE m.program_id = p.id)::BIGINT AS subject_count
FROM programs p
"""

LIST_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_key('p.code')}, {_key('c.name')}, c.id) AS INTEGER) AS position,
       c.id, c.name, c.program_id, p.code AS program_code, {_active_count('class_id', 'c')} AS slot_count
FROM classes c JOIN programs p ON p.id = c.program_id
"""

LIST_SUBJECTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_key('p.code')}, {_key('m.code')}, m.id) AS INTEGER) AS position,
       m.id, m.code, m.title, p.code AS program_code, {_active_count('subject_id', 'm')} AS slot_count
FROM subjects m JOIN programs p ON p.id = m.program_id
WHERE {_key('m.course_type')} = 'tp'
"""

LIST_TEACHERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_key('last_name')}, {_key('first_name')}, id) AS INTEGER) AS position,
       id, last_name, first_name, staff_no, status, {_active_count('teacher_id', 't')} AS slot_count
FROM teachers t
WHERE {" OR ".join(f"coalesce(strip_accents(lower({c})) LIKE '%ka%', false)"
                   for c in ("last_name", "first_name", "staff_no", "email", "specialty"))}
"""

_ROOM_RANK_SQL = (
    "CASE room_type WHEN 'Amphithéâtre' THEN 1 WHEN 'TD' THEN 2 WHEN 'TP/Labo' THEN 3 WHEN 'Projet' THEN 4 ELSE 5 END"
)

LIST_ROOMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ROOM_RANK_SQL}, {_key('code')}, id) AS INTEGER) AS position,
       id, code, room_type, capacity, available, {_active_count('room_id', 'r')} AS slot_count
FROM rooms r
"""

LIST_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CASE role WHEN 'admin' THEN 1 WHEN 'responsable' THEN 2
            WHEN 'enseignant' THEN 3 WHEN 'etudiant' THEN 4 ELSE 5 END, {_key('last_name')}, id) AS INTEGER) AS position,
       id, last_name, first_name, email, role, ref_id, active, created_at
FROM accounts
"""

LIST_ABSENCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.start_date DESC, a.id) AS INTEGER) AS position,
       a.id, a.teacher_id, t.last_name AS teacher_last_name, t.first_name AS teacher_first_name, t.staff_no,
       a.start_date, a.end_date, a.reason, a.description, a.status
FROM absences a JOIN teachers t ON t.id = a.teacher_id
WHERE a.status = 'en_attente'
"""

PAGINATE_SQL = f"SELECT * FROM ({LIST_ROOMS_SQL}) WHERE position BETWEEN 201 AND 300"

PAGE_INFO_SQL = """
SELECT count(*)::BIGINT AS total, CAST(100 AS INTEGER) AS per_page, CAST(3 AS INTEGER) AS current_page,
       CAST(ceil(count(*) / 100) AS BIGINT) AS last_page, CAST(201 AS BIGINT) AS from_row,
       least(CAST(300 AS BIGINT), count(*))::BIGINT AS to_row
FROM rooms
"""

_PAGED_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS list_name, {size} AS size, t.id, row_number() OVER (ORDER BY {order}, t.id) AS position FROM {rows}"
    for name, size, order, rows in (
        ("programs", 10, f"{_key('t.level')}, {_key('t.code')}", "programs t"),
        ("classes", 20, f"{_key('p.code')}, {_key('t.name')}", "classes t JOIN programs p ON p.id = t.program_id"),
        ("subjects", 20, f"{_key('p.code')}, {_key('t.code')}", "subjects t JOIN programs p ON p.id = t.program_id"),
        ("teachers", 10, f"{_key('t.last_name')}, {_key('t.first_name')}", "teachers t"),
        ("rooms", 20, f"{_ROOM_RANK_SQL}, {_key('t.code')}", "rooms t"),
        ("accounts", 20, "CASE role WHEN 'admin' THEN 1 WHEN 'responsable' THEN 2 WHEN 'enseignant' THEN 3 WHEN 'etudiant' THEN 4 ELSE 5 END, "
         + _key("t.last_name"), "accounts t"),
        ("absences", 10, "t.start_date DESC", "absences t JOIN teachers p ON p.id = t.teacher_id"),
    ))

CATALOG_PAGES_SQL = f"""
SELECT list_name, id, position, ceil(position / size)::BIGINT AS page, ceil(total / size)::BIGINT AS last_page, total
FROM (SELECT *, count(*) OVER (PARTITION BY list_name) AS total FROM ({_PAGED_SQL}))
"""
