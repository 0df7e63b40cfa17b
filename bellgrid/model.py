"""Data model: the eight snapshot tables, the request log, enumerations and fixed values.

Every table is a batch DataFrame with an explicit schema. Keys are BIGINT, times of day
are seconds since midnight (INT), dates are DATE and audit columns are UTC timestamps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

AUDIT = "created_at TIMESTAMP, updated_at TIMESTAMP"

# Declared schema of every stored table, in column order.
SCHEMAS_DDL = {
    "programs": f"id BIGINT, code STRING, label STRING, level STRING, head STRING, color STRING, {AUDIT}",
    "classes": f"id BIGINT, name STRING, program_id BIGINT, headcount INT, school_year STRING, {AUDIT}",
    "subjects": (
        "id BIGINT, code STRING, title STRING, volume_hours INT, course_type STRING, "
        f"program_id BIGINT, {AUDIT}"
    ),
    "teachers": (
        "id BIGINT, staff_no STRING, last_name STRING, first_name STRING, email STRING, "
        f"specialty STRING, status STRING, {AUDIT}"
    ),
    "rooms": (
        "id BIGINT, code STRING, room_type STRING, capacity INT, equipment STRING, "
        f"available BOOLEAN, {AUDIT}"
    ),
    "accounts": (
        "id BIGINT, last_name STRING, first_name STRING, email STRING, role STRING, "
        f"ref_id BIGINT, active BOOLEAN, {AUDIT}"
    ),
    "absences": (
        "id BIGINT, teacher_id BIGINT, start_date DATE, end_date DATE, reason STRING, "
        f"description STRING, status STRING, {AUDIT}"
    ),
    "slots": (
        "id BIGINT, class_id BIGINT, subject_id BIGINT, teacher_id BIGINT, room_id BIGINT, "
        "weekday INT, start_sec INT, end_sec INT, valid_from DATE, valid_to DATE, "
        f"recurring BOOLEAN, status STRING, {AUDIT}"
    ),
}

REQUESTS_DDL = (
    "seq BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, actor_id BIGINT, actor_role STRING, "
    "actor_ref_id BIGINT, resource STRING, action STRING, method STRING, target_id BIGINT, body STRING"
)

SNAPSHOT_TABLES = tuple(SCHEMAS_DDL)

# Columns that may hold null; every other column is required.
NULLABLE = {
    "programs": {"head"},
    "classes": set(),
    "subjects": set(),
    "teachers": {"specialty"},
    "rooms": {"equipment"},
    "accounts": {"ref_id"},
    "absences": {"description"},
    "slots": set(),
}


def schema(table: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS_DDL[table])


def requests_schema() -> T.StructType:
    return T._parse_datatype_string(REQUESTS_DDL)


# Enumerations, values in declared order (sorts follow this order).
SLOT_STATUSES = ["planifie", "confirme", "annule"]
ABSENCE_STATUSES = ["en_attente", "validee", "refusee"]
ABSENCE_REASONS = ["Congé", "Mission", "Maladie", "Autre"]
ROOM_TYPES = ["Amphithéâtre", "TD", "TP/Labo", "Projet"]
TEACHER_STATUSES = ["Permanent", "Vacataire"]
COURSE_TYPES = ["CM", "TD", "TP", "Projet"]
ROLES = ["admin", "responsable", "enseignant", "etudiant"]
LEVELS = ["B1", "B2", "B3", "M1", "M2"]

# Enumerated columns checked by the snapshot validator.
ENUM_COLUMNS = {
    ("programs", "level"): LEVELS,
    ("subjects", "course_type"): COURSE_TYPES,
    ("teachers", "status"): TEACHER_STATUSES,
    ("rooms", "room_type"): ROOM_TYPES,
    ("accounts", "role"): ROLES,
    ("absences", "reason"): ABSENCE_REASONS,
    ("absences", "status"): ABSENCE_STATUSES,
    ("slots", "status"): SLOT_STATUSES,
}

CANCELLED = "annule"
PENDING = "en_attente"

# Day names for weekday 1..6 (Monday..Saturday); anything else is unknown.
DAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]
UNKNOWN_DAY = "Inconnu"

# Conflict kinds and the slot column that names each kind's resource.
KIND_TEACHER, KIND_ROOM, KIND_CLASS = "enseignant", "salle", "classe"
KIND_COLUMNS = {KIND_TEACHER: "teacher_id", KIND_ROOM: "room_id", KIND_CLASS: "class_id"}
KIND_ORDER = [KIND_TEACHER, KIND_ROOM, KIND_CLASS]

# Foreign keys: child table, column, parent table.
FOREIGN_KEYS = [
    ("classes", "program_id", "programs"),
    ("subjects", "program_id", "programs"),
    ("absences", "teacher_id", "teachers"),
    ("slots", "class_id", "classes"),
    ("slots", "subject_id", "subjects"),
    ("slots", "teacher_id", "teachers"),
    ("slots", "room_id", "rooms"),
]

# Unique text keys, compared ignoring case, accents and trailing spaces.
UNIQUE_KEYS = [
    ("programs", "code"),
    ("subjects", "code"),
    ("teachers", "staff_no"),
    ("teachers", "email"),
    ("rooms", "code"),
    ("accounts", "email"),
]

# Page size per catalogue: (default, cap).
PAGE_LIMITS = {
    "programs": (10, 100),
    "teachers": (10, 100),
    "classes": (20, 100),
    "subjects": (20, 100),
    "rooms": (20, 100),
    "accounts": (20, 50),
    "absences": (10, 50),
}

# Defaults applied when storing new or replaced rows.
DEFAULT_COLOR = "#1565C0"
DEFAULT_SCHOOL_YEAR = "2025-2026"
DEFAULT_SLOT_STATUS = "planifie"

# The protected first administrator account.
PROTECTED_ACCOUNT_ID = 1

# Fixed run time stamped on rows written by the batch jobs and on verdicts.
RUN_TIME = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
