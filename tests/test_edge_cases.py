"""Hand-made boundary cases for conflicts, bookings, weeks, text rules and paging."""

import datetime as dt

from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.operators import catalog, conflicts, dashboard, quality
from bellgrid.plans import change_jobs, jobs
from bellgrid.sources.requests import parse_body, staged_calls

from tables import call, make_folder, row, slot

BASE = dict(teacher_id=1, room_id=1, class_id=1)


def _check_body(start, end, first="2025-09-15", last="2025-10-15", teacher=1, room=2, klass=2, **extra):
    body = {"classe_id": klass, "enseignant_id": teacher, "salle_id": room, "jour": 1, "heure_debut": start,
            "heure_fin": end, "semaine_debut": first, "semaine_fin": last}
    body.update(extra)
    return body


def _two_rooms_classes():
    return dict(rooms=[row("rooms", 1), row("rooms", 2, code="R000002")],
                classes=[row("classes", 1), row("classes", 2, name="B1 Test G2")])


def _clash_ids(spark, folder):
    return sorted((r.seq, r.kind, r.slot_id) for r in jobs.detect_conflicts(spark, folder).collect())


def test_candidate_time_and_date_boundaries(spark):
    calls = [
        call(1, "slots", "check", _check_body("10:30", "12:30")),
        call(2, "slots", "check", _check_body("10:29", "12:30")),
        call(3, "slots", "check", _check_body("9:00", "10:00")),
        call(4, "slots", "check", _check_body("08:30", "10:30", first="2025-10-15", last="2025-12-01")),
        call(5, "slots", "check", _check_body("08:30", "10:30", first="2025-10-16", last="2025-12-01")),
        call(6, "slots", "check", _check_body("08:30", "10:30", teacher=1, room=1, klass=1)),
        call(7, "slots", "check", _check_body("08:30", "10:30", teacher=1, room=1, klass=1, exclude_id=1)),
    ]
    folder = make_folder(spark, calls, slots=[slot(1, "08:30", "10:30")], **_two_rooms_classes())
    assert _clash_ids(spark, folder) == [
        (2, "enseignant", 1), (3, "enseignant", 1), (4, "enseignant", 1),
        (6, "classe", 1), (6, "enseignant", 1), (6, "salle", 1),
    ]
    verdicts = {r.seq: r for r in jobs.check_slot_conflicts(spark, folder).collect()}
    assert verdicts[1].has_conflict is False and verdicts[1].conflict_count == 0
    assert [c.kind for c in verdicts[6].conflicts] == ["enseignant", "salle", "classe"]
    assert verdicts[6].conflicts[0].message == (
        "L'enseignant est déjà occupé : Algèbre (08:30:00–10:30:00) pour B1 Test G1"
    )
    assert verdicts[7].conflict_count == 0


def test_cancelled_stored_slot_never_clashes(spark):
    calls = [call(1, "slots", "check", _check_body("08:30", "10:30"))]
    folder = make_folder(spark, calls, slots=[slot(1, status="annule")], **_two_rooms_classes())
    assert _clash_ids(spark, folder) == []


def test_invalid_check_calls_have_null_verdicts(spark):
    calls = [
        call(1, "slots", "check", '{"classe_id": 1, "enseignant_id": 1'),  # truncated JSON, made up for the test
        call(2, "slots", "check", _check_body("99:99", "10:00")),
        call(3, "slots", "check", _check_body("08:00", "10:00", first="2025-02-30")),
    ]
    folder = make_folder(spark, calls, slots=[slot(1)])
    rows = {r.seq: r for r in jobs.check_slot_conflicts(spark, folder).collect()}
    assert all(not r.valid and r.conflicts is None and r.conflict_count is None for r in rows.values())


def test_dashboard_count_ignores_class_clashes_and_counts_slots_once(spark):
    class_only = [slot(1, teacher_id=1, room_id=1), slot(2, teacher_id=2, room_id=2)]
    folder = make_folder(spark, slots=class_only, teachers=[row("teachers", 1), row("teachers", 2, staff_no="ENS-000002")])
    assert jobs.conflict_count(spark, folder).first()["conflict_count"] == 0
    both = [slot(1), slot(2)]
    folder = make_folder(spark, slots=both)
    assert jobs.conflict_count(spark, folder).first()["conflict_count"] == 2


def test_batch_admission_is_greedy_in_arrival_order(spark):
    bodies = [("08:00", "10:00"), ("09:00", "11:00"), ("10:00", "12:00")]
    calls = [
        call(i + 1, "slots", "insert", {**_check_body(s, e, teacher=1, room=1, klass=1), "matiere_id": 1})
        for i, (s, e) in enumerate(bodies)
    ]
    folder = make_folder(spark, calls, slots=[])
    got = {r.seq: (r.outcome, r.id) for r in change_jobs.book_slots(spark, folder).collect()}
    assert got == {1: ("applied", 1), 2: ("conflict", None), 3: ("applied", 2)}


def test_cancelled_candidate_is_checked_but_blocks_nobody(spark):
    body = {**_check_body("08:30", "10:30", teacher=1, room=1, klass=1), "matiere_id": 1}
    calls = [
        call(1, "slots", "insert", {**body, "statut": "annule"}),
        call(2, "slots", "insert", body),
        call(3, "slots", "insert", {**body, "statut": "annule"}),
    ]
    folder = make_folder(spark, calls, slots=[])
    got = {r.seq: r.outcome for r in change_jobs.book_slots(spark, folder).collect()}
    assert got == {1: "applied", 2: "applied", 3: "conflict"}


def test_move_away_then_into_the_freed_place(spark):
    a = slot(1, "08:00", "10:00")
    b = slot(2, "14:00", "16:00")
    away = {"classe_id": 1, "matiere_id": 1, "enseignant_id": 1, "salle_id": 1, "jour": 1, "heure_debut": "16:00",
            "heure_fin": "18:00", "semaine_debut": "2025-09-15", "semaine_fin": "2025-10-15"}
    into = dict(away, heure_debut="08:00", heure_fin="10:00")
    order1 = [call(1, "slots", "replace", away, target_id=1), call(2, "slots", "replace", into, target_id=2)]
    folder = make_folder(spark, order1, slots=[a, b])
    assert {r.seq: r.outcome for r in change_jobs.reschedule_slots(spark, folder).collect()} == {
        1: "applied", 2: "applied"}
    order2 = [call(1, "slots", "replace", into, target_id=2), call(2, "slots", "replace", away, target_id=1)]
    folder = make_folder(spark, order2, slots=[a, b])
    assert {r.seq: r.outcome for r in change_jobs.reschedule_slots(spark, folder).collect()} == {
        1: "conflict", 2: "applied"}


def test_week_contains_monday_or_sunday_only(spark):
    inside = slot(1, valid_from=dt.date(2025, 9, 16), valid_to=dt.date(2025, 9, 20))
    monday = slot(2, valid_from=dt.date(2025, 9, 10), valid_to=dt.date(2025, 9, 15))
    slots = spark.createDataFrame([inside, monday], model.schema("slots"))
    week = dashboard.week_status_counts(slots, dt.date(2025, 9, 17)).first()
    assert (week.confirme, week.total) == (1, 1)


def test_teacher_text_rules(spark):
    # A made-up teacher for the test.
    body = {"matricule": " ens-1234 ", "nom": " lefèvre ", "prenom": "JEAN PIERRE", "email": " A.B@Ecole.Example.net",
            "statut": "Permanent"}
    calls = spark.createDataFrame([call(1, "teachers", "insert", body)], model.requests_schema())
    staged = staged_calls(calls)
    out = staged.select(*quality.teacher_values()).first()
    assert (out.staff_no, out.last_name, out.first_name, out.email, out.specialty) == (
        "ENS-1234", "LEFèVRE", "Jean pierre", "a.b@ecole.example.net", "")
    errs = quality.validate_teachers(staged, spark.createDataFrame([], model.schema("teachers"))).first().errors
    assert errs == ["email", "matricule"]  # untrimmed values fail their patterns


def test_program_code_length_is_in_bytes(spark):
    calls = [call(1, "programs", "insert", {"code": "éééééé", "libelle": "x", "niveau": "B1"})]
    staged = staged_calls(spark.createDataFrame(calls, model.requests_schema()))
    programs = spark.createDataFrame([], model.schema("programs"))
    assert quality.validate_programs(staged, programs).first().errors == ["code"]


def test_search_ignores_accents_and_keeps_wildcards(spark):
    programs = spark.createDataFrame(
        [row("programs", 1, label="Réseaux et télécoms"), row("programs", 2, code="P02", label="Gestion")],
        model.schema("programs"),
    )
    for term in ("reseau", "r_seau", "  RÉS%X ", ""):
        ids = sorted(r.id for r in catalog.search_text(programs, ["code", "label", "head"], term).collect())
        assert ids == ([1, 2] if term == "" else [1])


def test_room_types_sort_in_declared_order(spark):
    rooms = spark.createDataFrame(
        [row("rooms", 1, code="A", room_type="Projet"), row("rooms", 2, code="B", room_type="TD"),
         row("rooms", 3, code="C", room_type="Amphithéâtre"), row("rooms", 4, code="D", room_type="Autre")],
        model.schema("rooms"),
    )
    slots = spark.createDataFrame([], model.schema("slots"))
    order = [r.id for r in catalog.list_rooms(rooms, slots).orderBy("position").collect()]
    assert order == [3, 2, 1, 4]


def test_page_arithmetic(spark):
    rooms = spark.createDataFrame([row("rooms", i, code=f"R{i:03d}") for i in range(1, 46)], model.schema("rooms"))
    info = catalog.page_info(rooms, 2, 10).first()
    assert (info.total, info.last_page, info.from_row, info.to_row) == (45, 5, 11, 20)
    empty = catalog.page_info(rooms.limit(0), 1, 10).first()
    assert (empty.total, empty.last_page, empty.from_row, empty.to_row) == (0, 0, 1, 0)
    assert catalog.clamp_page(0, 250, "rooms") == (1, 100)


def test_teacher_with_leave_but_no_slots_is_deleted_with_it(spark):
    calls = [call(1, "teachers", "delete", target_id=2), call(2, "teachers", "delete", target_id=1),
             call(3, "teachers", "delete", target_id=2)]
    folder = make_folder(
        spark, calls, teachers=[row("teachers", 1), row("teachers", 2, staff_no="ENS-000002")],
        absences=[row("absences", 1, teacher_id=2), row("absences", 2, teacher_id=2)], slots=[slot(1)],
    )
    got = {r.seq: (r.outcome, r.absences_removed) for r in change_jobs.delete_teachers(spark, folder).collect()}
    assert got == {1: ("applied", 2), 2: ("restricted", 0), 3: ("not_found", 0)}


def test_body_parsing_keeps_number_spelling():
    assert parse_body('{"a": 1.50, "b": true, "c": null, "a": 2e3}') == (True, ["a", "b"], ["2e3", "true"])
    assert parse_body('{"a": 1} trailing')[0] is False
    assert parse_body("[1, 2]")[0] is False
    assert parse_body('{"a": NaN}')[0] is False
    assert parse_body(None) == (True, [], [])


def test_a_key_freed_by_an_earlier_replacement_is_free(spark):
    programs = [row("programs", 1, code="AAA"), row("programs", 2, code="BBB")]
    body = {"libelle": "x", "niveau": "B1"}
    calls = [
        call(1, "programs", "replace", dict(body, code="bbb"), target_id=1),
        call(2, "programs", "replace", dict(body, code="CCC"), target_id=2),
        call(3, "programs", "replace", dict(body, code="BBB "), target_id=1),
        call(4, "programs", "replace", dict(body, code="ccc"), target_id=1),
    ]
    folder = make_folder(spark, calls, programs=programs)
    got = {r.seq: r.outcome for r in change_jobs.replace_catalog_rows(spark, folder).collect()}
    assert got == {1: "invalid", 2: "applied", 3: "applied", 4: "invalid"}


def test_two_keys_first_claims_win_in_order(spark):
    # Made-up teachers for the test.
    def teacher(staff, email):
        return {"matricule": staff, "nom": "N", "prenom": "P", "email": email, "statut": "Permanent"}

    calls = [
        call(1, "teachers", "insert", teacher("ENS-1001", "a@x.example.org")),
        call(2, "teachers", "insert", teacher("ens-1001", "b@x.example.org")),
        call(3, "teachers", "insert", teacher("ENS-1003", "B@x.example.org")),
        call(4, "teachers", "insert", teacher("ENS-1004", "a@x.example.org")),
    ]
    folder = make_folder(spark, calls)
    got = {r.seq: (r.outcome, r.id) for r in change_jobs.insert_catalog_rows(spark, folder).collect()}
    assert got == {1: ("applied", 2), 2: ("invalid", None), 3: ("applied", 3), 4: ("invalid", None)}


def test_sign_in_email_must_be_text(spark):
    # Made-up sign-in calls for the test.
    calls = [
        call(1, "auth", "login", {"email": "  ROOT@ecole.example.net "}, role=None),
        call(2, "auth", "login", {"email": 12}, role=None),
        call(3, "auth", "login", '{"email": "root@ecole.example.net"', role=None),
        call(4, "auth", "login", {"email": "nobody@ecole.example.net"}, role=None),
    ]
    folder = make_folder(spark, calls)
    got = {r.seq: (r.email, r.outcome, r.account_id) for r in jobs.resolve_logins(spark, folder).collect()}
    assert got == {
        1: ("ROOT@ecole.example.net", "ok", 1),
        2: (None, "invalid_email", None),
        3: (None, "invalid_email", None),
        4: ("nobody@ecole.example.net", "unknown", None),
    }
