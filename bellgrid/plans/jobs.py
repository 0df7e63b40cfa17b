"""Named jobs: each reads a snapshot folder and returns the result DataFrame.

Every job has the signature ``job(spark, location)``, where ``location`` is a folder holding
the snapshot tables (and the request log) as Parquet. The fixed arguments of the published
reports (the reference date, the page, the search term) are keyword defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.operators import access, catalog, checks, conflicts, free_times, quality, schedule, sessions, term_search
from bellgrid.operators import dashboard as dash
from bellgrid.session import new_output_dir
from bellgrid.sources.requests import staged_calls
from bellgrid.sources.snapshot import Snapshot, read_requests, read_snapshot

# Reference date of the published weekly reports, and the run time stamped on outputs.
REPORT_DAY = dt.date(2024, 3, 13)
RUN_TIME = model.RUN_TIME


def _snap(spark: SparkSession, location: str) -> Snapshot:
    return read_snapshot(spark, location)


def _enriched(snap: Snapshot) -> DataFrame:
    return schedule.enrich_slots(snap.slots, snap.classes, snap.programs, snap.subjects, snap.teachers, snap.rooms)


# ---------------------------------------------------------------- conflicts over stored slots


def teacher_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    return conflicts.teacher_double_bookings(_snap(spark, location).slots)


def room_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    return conflicts.room_double_bookings(_snap(spark, location).slots)


def class_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    return conflicts.class_double_bookings(_snap(spark, location).slots)


def conflicted_slots(spark: SparkSession, location: str) -> DataFrame:
    return conflicts.conflicted_slots(_snap(spark, location).slots)


def conflict_count(spark: SparkSession, location: str) -> DataFrame:
    return conflicts.conflict_count(_snap(spark, location).slots)


def conflict_pairs(spark: SparkSession, location: str) -> DataFrame:
    return conflicts.conflict_pairs(_snap(spark, location).slots)


# ---------------------------------------------------------------- timetable reads


def active_slots(spark: SparkSession, location: str) -> DataFrame:
    return schedule.active_slots(_snap(spark, location).slots)


def enrich_slots(spark: SparkSession, location: str) -> DataFrame:
    return _enriched(_snap(spark, location))


def filter_slots(spark: SparkSession, location: str, room_id: int = 1, status: str = "confirme",
                 weekday: int = 3, class_id: int = 0, teacher_id: int = 0, program_id: int = 0) -> DataFrame:
    rows = schedule.filter_slots(
        _enriched(_snap(spark, location)), class_id=class_id, teacher_id=teacher_id, room_id=room_id,
        status=status, weekday=weekday, program_id=program_id,
    )
    return rows.select("id", "class_id", "teacher_id", "room_id", "program_id", "weekday", "status")


def slots_on_date(spark: SparkSession, location: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return schedule.slots_on_date(_snap(spark, location).slots, day).select("id", "weekday", "status")


def slots_in_week(spark: SparkSession, location: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return schedule.slots_in_week(_snap(spark, location).slots, as_of).select("id", "status")


def nest_slots(spark: SparkSession, location: str) -> DataFrame:
    return schedule.nest_slots(_enriched(_snap(spark, location)))


def timetable(spark: SparkSession, location: str, class_id: int = 1, day: dt.date = REPORT_DAY) -> DataFrame:
    return schedule.timetable(_enriched(_snap(spark, location)), class_id, day)


def class_week_timetables(spark: SparkSession, location: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return schedule.class_week_timetables(_enriched(_snap(spark, location)), day)


def teacher_week_timetables(spark: SparkSession, location: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return schedule.teacher_week_timetables(_enriched(_snap(spark, location)), day)


def slots_by_id(spark: SparkSession, location: str) -> DataFrame:
    snap = _snap(spark, location)
    req = read_requests(spark, location)
    ids = req.where((F.col("resource") == "slots") & F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("id")
    )
    wanted = snap.replace(slots=snap.slots.join(ids, "id", "left_semi"))
    return schedule.slots_by_id(_enriched(wanted), ids)


# ---------------------------------------------------------------- catalogue screens


def search_text(spark: SparkSession, location: str, term: str = "  O_É ") -> DataFrame:
    teachers = _snap(spark, location).teachers
    cols = ["last_name", "first_name", "staff_no", "email", "specialty"]
    return catalog.search_text(teachers, cols, term).select("id")


def filter_catalog(spark: SparkSession, location: str, room_type: str = "td", available: int = 0) -> DataFrame:
    rooms = catalog.filter_rooms(_snap(spark, location).rooms, room_type, available)
    return rooms.select("id", "code", "room_type", "capacity")


def attach_parent(spark: SparkSession, location: str) -> DataFrame:
    snap = _snap(spark, location)
    rows = catalog.attach_program(snap.classes, snap.programs, ["id", "code", "label", "level", "color"])
    return rows.select("id", "name", "headcount", "school_year", "program")


def list_programs(spark: SparkSession, location: str) -> DataFrame:
    snap = _snap(spark, location)
    return catalog.list_programs(snap.programs, snap.classes, snap.subjects)


def list_classes(spark: SparkSession, location: str) -> DataFrame:
    snap = _snap(spark, location)
    return catalog.list_classes(snap.classes, snap.programs, snap.slots)


def list_subjects(spark: SparkSession, location: str, course_type: str = "TP") -> DataFrame:
    snap = _snap(spark, location)
    return catalog.list_subjects(snap.subjects, snap.programs, snap.slots, course_type=course_type)


def list_teachers(spark: SparkSession, location: str, search: str = "ka", status: str = "x") -> DataFrame:
    snap = _snap(spark, location)
    return catalog.list_teachers(snap.teachers, snap.slots, search=search, status=status)


def list_rooms(spark: SparkSession, location: str) -> DataFrame:
    snap = _snap(spark, location)
    return catalog.list_rooms(snap.rooms, snap.slots)


def list_accounts(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_accounts(_snap(spark, location).accounts)


def list_absences(spark: SparkSession, location: str, viewer_id: int = 1, status: str = "en_attente",
                  teacher_id: int = 0) -> DataFrame:
    snap = _snap(spark, location)
    scope = access.viewer_scope(snap.accounts, viewer_id)
    return catalog.list_absences(snap.absences, snap.teachers, scope, teacher_id, status)


def paginate(spark: SparkSession, location: str, page: int = 3, per_page: int = 250) -> DataFrame:
    page, per_page = catalog.clamp_page(page, per_page, "rooms")
    snap = _snap(spark, location)
    return catalog.paginate(catalog.list_rooms(snap.rooms, snap.slots, first=page * per_page), page, per_page)


def page_info(spark: SparkSession, location: str, page: int = 3, per_page: int = 250) -> DataFrame:
    page, per_page = catalog.clamp_page(page, per_page, "rooms")
    return catalog.page_info(_snap(spark, location).rooms, page, per_page)


def catalog_pages(spark: SparkSession, location: str) -> DataFrame:
    """The page and position of every row of the seven catalogue lists."""
    s = _snap(spark, location)
    return catalog.catalog_pages(s.programs, s.classes, s.subjects, s.teachers, s.rooms, s.accounts, s.absences)


def match_specialties(spark: SparkSession, location: str) -> DataFrame:
    """The subjects that each specialty of the teachers could staff."""
    s = _snap(spark, location)
    return term_search.match_specialties(s.teachers, s.subjects)


# ---------------------------------------------------------------- dashboard

# The bookable span of the weekly history reports.
SPAN_FIRST_MONDAY = dt.date(2019, 9, 2)
SPAN_LAST_MONDAY = dt.date(2027, 7, 26)


def entity_totals(spark: SparkSession, location: str) -> DataFrame:
    s = _snap(spark, location)
    return dash.entity_totals(s.programs, s.classes, s.subjects, s.teachers, s.rooms)


def week_status_counts(spark: SparkSession, location: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return dash.week_status_counts(_snap(spark, location).slots, as_of)


def program_distribution(spark: SparkSession, location: str) -> DataFrame:
    s = _snap(spark, location)
    return dash.program_distribution(s.programs, s.classes, s.slots)


def pending_absences(spark: SparkSession, location: str) -> DataFrame:
    return dash.pending_absences(_snap(spark, location).absences)


def top_teachers(spark: SparkSession, location: str, as_of: dt.date = REPORT_DAY, k: int = 5) -> DataFrame:
    s = _snap(spark, location)
    return dash.top_teachers(s.teachers, s.slots, as_of, k)


def dashboard(spark: SparkSession, location: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    s = _snap(spark, location)
    return dash.dashboard(s.programs, s.classes, s.subjects, s.teachers, s.rooms, s.slots, s.absences, as_of, RUN_TIME)


def weekly_status_series(spark: SparkSession, location: str) -> DataFrame:
    return dash.weekly_status_series(_snap(spark, location).slots, SPAN_FIRST_MONDAY, SPAN_LAST_MONDAY)


def weekly_top_teachers(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    s = _snap(spark, location)
    return dash.weekly_top_teachers(s.teachers, s.slots, SPAN_FIRST_MONDAY, SPAN_LAST_MONDAY, k)


# ---------------------------------------------------------------- access


BOOKING = ("insert", "replace")


def _staged(spark: SparkSession, location: str, *resources: str, actions: tuple[str, ...] = BOOKING) -> DataFrame:
    """The calls of a job, filtered in the scan of the log."""
    return staged_calls(read_requests(spark, location), resources, actions)


def authorize_changes(spark: SparkSession, location: str) -> DataFrame:
    return access.authorize_changes(read_requests(spark, location).dropDuplicates(["seq"]))


def resolve_logins(spark: SparkSession, location: str) -> DataFrame:
    return access.resolve_logins(_staged(spark, location, "auth", actions=("login",)), _snap(spark, location).accounts)


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    return access.user_profiles(read_requests(spark, location), _snap(spark, location).accounts)


def visible_absences(spark: SparkSession, location: str) -> DataFrame:
    s = _snap(spark, location)
    return access.visible_absences(s.accounts, s.absences)


# ---------------------------------------------------------------- validation and cleaning


def validate_slots(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_slots(_staged(spark, location, "slots"))


def validate_programs(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_programs(_staged(spark, location, "programs"), _snap(spark, location).programs)


def validate_classes(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_classes(_staged(spark, location, "classes"), _snap(spark, location).programs)


def validate_subjects(spark: SparkSession, location: str) -> DataFrame:
    s = _snap(spark, location)
    return quality.validate_subjects(_staged(spark, location, "subjects"), s.subjects, s.programs)


def validate_teachers(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_teachers(_staged(spark, location, "teachers"), _snap(spark, location).teachers)


def validate_rooms(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_rooms(_staged(spark, location, "rooms"), _snap(spark, location).rooms)


def validate_absences(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_absences(_staged(spark, location, "absences"))


def validate_accounts(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_accounts(_staged(spark, location, "accounts"), _snap(spark, location).accounts)


def normalize_teachers(spark: SparkSession, location: str) -> DataFrame:
    return quality.normalize_teachers(_staged(spark, location, "teachers"), _snap(spark, location).teachers)


def normalize_slots(spark: SparkSession, location: str) -> DataFrame:
    return quality.normalize_slots(_staged(spark, location, "slots"))


def normalize_catalog(spark: SparkSession, location: str) -> DataFrame:
    return quality.normalize_catalog(_staged(spark, location), _snap(spark, location))


def missing_parents(spark: SparkSession, location: str) -> DataFrame:
    return quality.missing_parents(_staged(spark, location), _snap(spark, location))


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_keys(_staged(spark, location), _snap(spark, location))


def validate_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Writes the violation report as a table and returns it as read back."""
    path = f"{new_output_dir(spark, 'violations')}/violations"
    quality.validate_snapshot(_snap(spark, location)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- conflict checks for candidate bookings


def _check_calls(spark: SparkSession, location: str) -> DataFrame:
    """The log's conflict checks, kept because they are read several times and their bodies are costly to parse."""
    return checks.check_calls(_staged(spark, location, "slots", actions=("check",))).checkpoint()


def _clashes(spark: SparkSession, location: str, kinds: Sequence[str] = tuple(model.KIND_ORDER), messages: bool = False) -> DataFrame:
    s = _snap(spark, location)
    return conflicts.candidate_clashes(
        _check_calls(spark, location).where("valid"), s.slots, s.classes, s.subjects, s.teachers, s.rooms, kinds, messages=messages)


def teacher_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return _clashes(spark, location, [model.KIND_TEACHER]).drop("kind")


def room_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return _clashes(spark, location, [model.KIND_ROOM]).drop("kind")


def class_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return _clashes(spark, location, [model.KIND_CLASS]).drop("kind")


def detect_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return _clashes(spark, location, messages=True)


def check_slot_conflicts(spark: SparkSession, location: str) -> DataFrame:
    s = _snap(spark, location)
    return conflicts.answered_checks(_check_calls(spark, location), s.slots, s.classes, s.subjects, s.teachers, s.rooms, RUN_TIME)


def next_free_times(spark: SparkSession, location: str) -> DataFrame:
    """For every checked booking that clashes, the next time in the week at which it would not."""
    calls = checks.check_calls(_staged(spark, location, "slots", actions=("check",)))
    return free_times.next_free_times(calls, _snap(spark, location).slots)


# ---------------------------------------------------------------- dated sessions


def weekly_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """How long each teacher, room and class is really booked in each week."""
    return sessions.weekly_occupancy(_snap(spark, location).slots)


def subject_hours(spark: SparkSession, location: str) -> DataFrame:
    """Planned and scheduled teaching time of every class and subject."""
    snap = _snap(spark, location)
    return sessions.subject_hours(snap.slots, snap.subjects)


def room_alternatives(spark: SparkSession, location: str) -> DataFrame:
    """A free room for every slot that is double-booked on its room."""
    snap = _snap(spark, location)
    return sessions.room_alternatives(snap.slots, snap.rooms, snap.classes)


def cover_absences(spark: SparkSession, location: str) -> DataFrame:
    """Sessions whose teacher is on approved leave, and a colleague who could take each."""
    snap = _snap(spark, location)
    return sessions.cover_absences(snap.slots, snap.absences, snap.teachers)
