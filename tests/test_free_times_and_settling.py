"""Free times, settled double bookings and term search against plain scans of small random tables.

All rows are made up for the tests.
"""

import datetime as dt
import random

import pytest

from bellgrid import model
from bellgrid.operators import conflicts, term_search
from tables import T0, row

DAY = dt.date(2025, 9, 1)


def _bookings(rng, count, kinds=3):
    out = []
    for i in range(1, count + 1):
        start, first = rng.randrange(0, 60), DAY + dt.timedelta(days=rng.randrange(0, 200))
        out.append(row(
            "slots", i, class_id=rng.randint(1, kinds), teacher_id=rng.randint(1, kinds), room_id=rng.randint(1, kinds),
            weekday=rng.choice([1, 1, 2, 3, 4, 5, 6, 7]), start_sec=start, end_sec=start + rng.choice([-2, 0, 3, 8, 15]),
            valid_from=first, valid_to=first + dt.timedelta(days=rng.choice([-7, 0, 30, 90])),
            status=rng.choice(["planifie", "confirme", "confirme", "annule"])))
    return out


def _clash(a, b):
    return (
        any(a[k] == b[k] for k in ("class_id", "teacher_id", "room_id")) and a["weekday"] == b["weekday"]
        and a["start_sec"] < b["end_sec"] and b["start_sec"] < a["end_sec"]
        and a["valid_from"] <= b["valid_to"] and b["valid_from"] <= a["valid_to"])


@pytest.mark.parametrize("seed", [1, 2])
def test_earlier_bookings_stay(spark, seed):
    rng = random.Random(seed)
    slots = [{**s, "created_at": T0 + dt.timedelta(hours=rng.randrange(40))} for s in _bookings(rng, 150)]
    stay, gone = [], {}
    for s in sorted((s for s in slots if s["status"] != "annule"), key=lambda s: (s["created_at"], s["id"])):
        blocker = next((b for b in stay if _clash(s, b)), None)
        if blocker:
            gone[s["id"]] = blocker["id"]
        else:
            stay.append(s)
    table = spark.createDataFrame(slots, model.schema("slots"))
    report = conflicts.settle_double_bookings(table).checkpoint()
    assert {r["id"]: r["blocker_id"] for r in report.collect()} == gone

    after = {r["id"]: r for r in conflicts.cancel_slots(table, report, model.RUN_TIME).collect()}
    before = {r["id"]: r for r in table.collect()}
    for i, old in before.items():
        changed = {c for c in old.asDict() if old[c] != after[i][c]}
        assert changed == ({"status", "updated_at"} if i in gone else set())
    assert all(after[i]["status"] == "annule" for i in gone)


def test_no_slots_settle_to_nothing(spark):
    assert conflicts.settle_double_bookings(spark.createDataFrame([], model.schema("slots"))).collect() == []


def test_terms_of_any_length_and_wildcards(spark):
    rows = spark.createDataFrame(
        [(1, "ALG1", "Algèbre linéaire"), (2, "RES", "Réseaux et algo"), (3, "X", None), (4, "A\\B", "100% pratique")], "id bigint, code string, title string")
    terms = ["alg", "ALGEBRE", "é", "al_", "r%x", "_", "%", "\\", "zzz", "rés", "x", "gè%li", "____________"]
    found = term_search.search_terms(rows, ["code", "title"], spark.createDataFrame([(t,) for t in terms], "term string"))
    by_term = {t: set() for t in terms}
    for r in found.collect():
        by_term[r["term"]].add(r["id"])
    assert by_term == {
        "alg": {1, 2}, "ALGEBRE": {1}, "é": {1, 2, 4}, "al_": {1, 2}, "r%x": {2}, "_": {1, 2, 3, 4}, "%": {1, 2, 3, 4}, "\\": {4}, "zzz": set(),
        "rés": {2}, "x": {2, 3}, "gè%li": {1}, "____________": {1, 2, 4}}
