"""Builds small snapshot folders from Python rows, for hand-made test cases.

Every name, code and address here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from bellgrid import model

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

DEFAULTS = {
    "programs": dict(code="P01", label="Réseaux test", level="B1", head=None, color="#112233"),
    "classes": dict(name="B1 Test G1", program_id=1, headcount=20, school_year="2025-2026"),
    "subjects": dict(code="S0001", title="Algèbre", volume_hours=30, course_type="CM", program_id=1),
    "teachers": dict(staff_no="ENS-000001", last_name="DUPONT", first_name="Zoé", email="z.d@ecole.example.net",
                     specialty=None, status="Permanent"),
    "rooms": dict(code="R000001", room_type="TD", capacity=30, equipment=None, available=True),
    "accounts": dict(last_name="ADMIN", first_name="Root", email="root@ecole.example.net", role="admin",
                     ref_id=None, active=True),
    "absences": dict(teacher_id=1, start_date=dt.date(2025, 9, 1), end_date=dt.date(2025, 9, 2), reason="Congé",
                     description=None, status="en_attente"),
    "slots": dict(class_id=1, subject_id=1, teacher_id=1, room_id=1, weekday=1, start_sec=30600, end_sec=37800,
                  valid_from=dt.date(2025, 9, 15), valid_to=dt.date(2025, 10, 15), recurring=True, status="confirme"),
}


def hms(text: str) -> int:
    parts = [int(x) for x in text.split(":")]
    return parts[0] * 3600 + parts[1] * 60 + (parts[2] if len(parts) > 2 else 0)


def row(table: str, id: int, **values) -> dict:
    out = {"id": id, **DEFAULTS[table], **values, "created_at": T0, "updated_at": T0}
    return out


def slot(id: int, start: str = "08:30", end: str = "10:30", **values) -> dict:
    return row("slots", id, start_sec=hms(start), end_sec=hms(end), **values)


def call(seq: int, resource: str, action: str, body=None, role="admin", target_id=None, ref_id=None,
         actor_id=1) -> dict:
    return {
        "seq": seq, "received_at": T0, "sent_at": T0, "actor_id": actor_id, "actor_role": role,
        "actor_ref_id": ref_id, "resource": resource, "action": action, "method": "POST",
        "target_id": target_id, "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_folder(spark, requests=(), **tables) -> str:
    """Writes a snapshot folder; tables not given hold one default row (id 1), slots default to none."""
    folder = tempfile.mkdtemp(prefix="bellgrid-case-")
    for table in model.SNAPSHOT_TABLES:
        rows = tables.get(table)
        if rows is None:
            rows = [] if table in ("slots", "absences") else [row(table, 1)]
        spark.createDataFrame(list(rows), model.schema(table)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame(list(requests), model.requests_schema()).coalesce(1).write.parquet(
        f"{folder}/requests.parquet"
    )
    return folder
