"""Reading the request log, text search, and what change jobs write. All rows are made up for the tests."""


import pytest
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions import text
from bellgrid.operators import changes
from bellgrid.plans import change_jobs, jobs
from bellgrid.sources.requests import staged_calls
from bellgrid.sources.snapshot import read_requests, read_snapshot, write_snapshot

from tables import T0, call, make_folder, row, slot


def test_lone_surrogates_do_not_end_staging(spark):
    folder = make_folder(spark, [call(1, "rooms", "insert", '{"code": "a\\ud800b", "x\\udfff": "\\ud83d\\ude00"}'), call(2, "rooms", "insert", "[")])
    rows = {r["seq"]: r for r in change_jobs.ingest_requests(spark, folder).collect()}
    assert rows[1]["fields"] == {"code": "a�b", "x�": "\U0001f600"}
    assert not rows[2]["parse_ok"]


def test_ids_are_exact_over_all_of_bigint(spark):
    ids = {1: 9007199254740993, 2: 2**63 - 1, 3: 2**63, 4: "12.9", 5: "1e3"}
    folder = make_folder(spark, [call(s, "classes", "insert", {"filiere_id": i}) for s, i in ids.items()])
    found = {r["seq"]: r["value"] for r in jobs.missing_parents(spark, folder).collect()}
    assert found == {1: 9007199254740993, 2: 2**63 - 1, 4: 12, 5: 1000}


@pytest.mark.parametrize("value,term,found", [
    ("Nguyễn", "nguyen", True), ("İstanbul", "istanbul", True), ("ISTANBUL", "İst", True), ("e\u0301cole", "école", True),
    ("école", "e_ole", True), ("e\u0301cole", "^_cole", False), ("e\u0301cole", "_cole", True), ("ecole", "e_cole", False), ("abc", "a%c", True),
])
def test_search_ignores_case_and_accents(spark, value, term, found):
    assert spark.range(1).select(text.like_contains(F.lit(value), F.lit(term))).first()[0] is found


def test_log_filter_reaches_the_scan(spark):
    folder = make_folder(spark, [call(1, "rooms", "insert", {})])
    plan = staged_calls(read_requests(spark, folder), ["rooms"], ["insert"])._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(resource,rooms)" in pushed and "EqualTo(action,insert)" in pushed


def stamped(df):
    return {r["id"] for r in df.collect() if r["updated_at"].date() == changes.model.RUN_TIME.date()}


def test_rows_changed_there_and_back_are_marked_as_updated(spark):
    def body(**more):
        return {"classe_id": 1, "matiere_id": 1, "enseignant_id": 1, "salle_id": 1, "jour": 1, "heure_debut": "08:30", "heure_fin": "10:30",
                "semaine_debut": "2025-09-15", "semaine_fin": "2025-10-15", "recurrent": True, "statut": "confirme", **more}

    room = {"code": "R000001", "type_salle": "TD", "capacite": 30, "equipements": "x", "disponible": True}
    calls = [
        call(1, "slots", "status", {"statut": "annule"}, target_id=1), call(2, "slots", "status", {"statut": "confirme"}, target_id=1),
        call(3, "slots", "status", {"statut": "confirme"}, target_id=2),
        call(4, "slots", "replace", body(jour=2), target_id=1), call(5, "slots", "replace", body(), target_id=1),
        call(6, "slots", "replace", body(heure_debut="15:30", heure_fin="16:30"), target_id=2),
        call(7, "rooms", "replace", room | {"capacite": 31}, target_id=1), call(8, "rooms", "replace", room, target_id=1),
        call(9, "rooms", "replace", room | {"code": "R000002"}, target_id=2),
    ]
    folder = make_folder(spark, calls, slots=[slot(1), slot(2, "15:30", "16:30")], rooms=[row("rooms", 1, equipment="x"), row("rooms", 2, code="R000002", equipment="x")])
    snap, staged = read_snapshot(spark, folder), staged_calls(read_requests(spark, folder))
    slots, _ = changes.set_slot_status(snap, staged, model.RUN_TIME)
    assert stamped(slots) == {1}
    slots, out = changes.reschedule_slots(snap, staged, model.RUN_TIME)
    assert {r["outcome"] for r in out.collect()} == {"applied"} and stamped(slots) == {1}
    tables, _ = changes.replace_catalog_rows(snap, staged, model.RUN_TIME)
    assert stamped(tables["rooms"]) == {1}


def test_snapshot_keeps_its_order_and_the_violation_report_is_written(spark, tmp_path):
    later = slot(1, valid_from=T0.date().replace(year=2026), valid_to=T0.date().replace(year=2026))
    folder = make_folder(spark, slots=[later, slot(2, weekday=9)])
    version, _ = write_snapshot(spark, read_snapshot(spark, folder), str(tmp_path))
    assert [r["id"] for r in spark.read.parquet(f"{version}/slots.parquet").collect()] == [1, 2]
    report = jobs.validate_snapshot(spark, folder)
    assert report.count() and "violations" in report.inputFiles()[0]


def test_nested_values_of_any_size_are_staged(spark):
    deep = "[" * 900 + "]" * 900
    folder = make_folder(spark, [call(1, "rooms", "insert", '{"x": [%s], "y": {"é": [1.50, true, null, "a\\"b"]}}' % ("1" * 5000)), call(2, "rooms", "insert", '{"x": %s}' % deep)])
    rows = {r["seq"]: r for r in change_jobs.ingest_requests(spark, folder).collect()}
    assert rows[1]["fields"] == {"x": "[" + "1" * 5000 + "]", "y": '{"é":[1.50,true,null,"a\\"b"]}'}
    assert rows[2]["fields"] == {"x": deep}


@pytest.mark.parametrize("resource,body", [
    ("rooms", {"code": "N1", "type_salle": "TD", "capacite": 3_000_000_000}),
    ("classes", {"nom": "N", "filiere_id": 1, "effectif": 3_000_000_000}),
    ("subjects", {"code": "N1", "intitule": "N", "type_cours": "CM", "volume_h": 3_000_000_000, "filiere_id": 1}),
])
def test_numbers_that_do_not_fit_their_column_are_refused(spark, resource, body):
    folder = make_folder(spark, [call(1, resource, "insert", body), call(2, resource, "replace", body, target_id=1)])
    for job in (change_jobs.insert_catalog_rows, change_jobs.replace_catalog_rows):
        assert [r["outcome"] for r in job(spark, folder).collect()] == ["invalid"]
    assert jobs.normalize_catalog(spark, folder).count() == 0
