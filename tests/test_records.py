"""Nested records, the dashboard row and stored forms, value by value. All rows are made up for the tests."""

import datetime as dt

import pytest

from bellgrid.plans import jobs

from tables import call, make_folder, row, slot


@pytest.fixture(scope="module")
def folder(spark):
    calls = [
        call(1, "programs", "insert", {"code": " ab1 ", "libelle": " Réseaux ", "niveau": "B1"}),
        call(2, "rooms", "insert", {"code": "x9", "type_salle": "TD", "capacite": "12"}),
        call(3, "rooms", "insert", {"code": "x8", "type_salle": "TD", "capacite": 3_000_000_000}),
        call(4, "accounts", "insert", {"nom": "Roe", "prenom": "Ada", "email": "Ada@Ecole.example.net", "role": "admin", "mot_de_passe": "made-up-1"}),
        call(5, "classes", "insert", {"nom": "B1", "filiere_id": 99}),
        call(6, "slots", "check", {"classe_id": 9, "matiere_id": 1, "enseignant_id": 1, "salle_id": 1, "jour": 1, "heure_debut": "09:00",
                                   "heure_fin": "10:00", "semaine_debut": "2024-03-11", "semaine_fin": "2024-03-12"}),
    ]
    march = {"valid_from": dt.date(2024, 3, 11), "valid_to": dt.date(2024, 3, 17)}
    return make_folder(
        spark, calls, classes=[row("classes", 1), row("classes", 2, program_id=7)], rooms=[row("rooms", 1), row("rooms", 2, code="R2", available=False)],
        absences=[row("absences", 1), row("absences", 2, status="validee")],
        slots=[slot(1, **march), slot(2, "10:00", "11:00", **march, room_id=2, weekday=1), slot(3, "08:00", "09:05", **march, weekday=7, status="annule")])


def test_nested_slots(spark, folder):
    found = {r["id"]: r.asDict(recursive=True) for r in jobs.nest_slots(spark, folder).collect()}
    assert {i: (r["day_name"], r["start_time"], r["end_time"]) for i, r in found.items()} == {
        1: ("Lundi", "08:30:00", "10:30:00"), 2: ("Lundi", "10:00:00", "11:00:00"), 3: ("Inconnu", "08:00:00", "09:05:00")}
    assert found[2]["class"] == {"id": 1, "name": "B1 Test G1", "headcount": 20}
    assert found[2]["program"] == {"id": 1, "code": "P01", "label": "Réseaux test", "color": "#112233"}
    assert found[2]["subject"] == {"id": 1, "code": "S0001", "title": "Algèbre", "course_type": "CM"}
    assert found[2]["teacher"] == {"id": 1, "staff_no": "ENS-000001", "last_name": "DUPONT", "first_name": "Zoé"}
    assert found[2]["room"] == {"id": 2, "code": "R2", "room_type": "TD", "capacity": 30}


def test_classes_carry_their_program_and_those_without_one_are_dropped(spark, folder):
    assert [r.asDict(recursive=True) for r in jobs.attach_parent(spark, folder).collect()] == [{
        "id": 1, "name": "B1 Test G1", "headcount": 20, "school_year": "2025-2026",
        "program": {"id": 1, "code": "P01", "label": "Réseaux test", "level": "B1", "color": "#112233"}}]


def test_dashboard_row(spark, folder):
    found = jobs.dashboard(spark, folder).first().asDict(recursive=True)
    assert found.pop("generated_at") is not None
    assert found == {
        "week_start": dt.date(2024, 3, 11), "week_end": dt.date(2024, 3, 17),
        "totals": {"programs": 1, "classes": 2, "subjects": 1, "teachers": 1, "rooms": 2, "available_rooms": 1},
        "week": {"planifie": 0, "confirme": 2, "annule": 1, "total": 3}, "conflict_count": 2,
        "programs": [{"code": "P01", "label": "Réseaux test", "color": "#112233", "slot_count": 2, "class_count": 1}],
        "top_teachers": [{"last_name": "DUPONT", "first_name": "Zoé", "staff_no": "ENS-000001", "status": "Permanent", "slot_count": 2}],
        "pending_absences": 1}


def test_stored_form_of_catalogue_calls(spark, folder):
    found = {r["seq"]: (r["resource"], r["values"]) for r in jobs.normalize_catalog(spark, folder).collect()}
    assert found.keys() == {1, 2, 4}  # a capacity that is too large and an unknown program are left out
    assert found[1] == ("programs", {"code": "AB1", "label": "Réseaux", "level": "B1", "head": "", "color": found[1][1]["color"]})
    assert (found[2][1]["code"], found[2][1]["capacity"]) == ("X9", "12")
    assert (found[4][1]["email"], found[4][1]["role"]) == ("ada@ecole.example.net", "admin")


def test_clashes_describe_the_slot_in_the_way(spark, folder):
    clash = {"seq": 6, "slot_id": 1, "weekday": 1, "start_sec": 30600, "end_sec": 37800, "status": "confirme", "class_name": "B1 Test G1",
             "subject_title": "Algèbre", "teacher_last_name": "DUPONT", "teacher_first_name": "Zoé", "room_code": "R000001"}
    for job, expected in ((jobs.teacher_conflicts, [clash]), (jobs.room_conflicts, [clash]), (jobs.class_conflicts, [])):
        assert [r.asDict() for r in job(spark, folder).collect()] == expected
