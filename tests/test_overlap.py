"""The bucketed overlap join against an all-pairs scan in plain Python, odd rows included."""

import datetime as dt
import random

import pytest

from bellgrid import model
from bellgrid.operators import conflicts

from tables import row


def _random_slots(seed: int, n: int = 160) -> list[dict]:
    rng = random.Random(seed)
    base = dt.date(2024, 1, 1)
    out = []
    for i in range(1, n + 1):
        start = rng.choice(range(8 * 3600, 18 * 3600, 1800))
        length = rng.choice([0, 1800, 3600, 7200, -3600])  # zero and reversed times on purpose
        first = base + dt.timedelta(days=rng.randrange(0, 400))
        span = rng.choice([0, 1, 6, 30, 90, 200, -5])  # reversed date ranges on purpose
        out.append(row(
            "slots", i, class_id=rng.randint(1, 4), subject_id=1, teacher_id=rng.randint(1, 3),
            room_id=rng.choice([1, 1, 1, 2, 3]), weekday=rng.choice([0, 1, 2, 3, 7]),
            start_sec=start, end_sec=start + length, valid_from=first, valid_to=first + dt.timedelta(days=span),
            status=rng.choice(["confirme", "planifie", "annule", "Annule"]),
        ))
    return out


def _overlap(a, b) -> bool:
    return (a["weekday"] == b["weekday"] and a["start_sec"] < b["end_sec"] and b["start_sec"] < a["end_sec"]
            and a["valid_from"] <= b["valid_to"] and b["valid_from"] <= a["valid_to"])


def _brute_pairs(rows):
    active = [r for r in rows if r["status"] != "annule"]
    out = set()
    for kind, col in model.KIND_COLUMNS.items():
        for a in active:
            for b in active:
                if a["id"] < b["id"] and a[col] == b[col] and _overlap(a, b):
                    out.add((kind, a[col], a["id"], b["id"], max(a["valid_from"], b["valid_from"]),
                             min(a["valid_to"], b["valid_to"])))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pairs_and_double_bookings_match_all_pairs(spark, seed):
    rows = _random_slots(seed)
    slots = spark.createDataFrame(rows, model.schema("slots"))
    expected = _brute_pairs(rows)
    got = {tuple(r) for r in conflicts.conflict_pairs(slots).collect()}
    assert got == expected
    teacher = {(a, r) for k, r, a2, b2, _, _ in expected if k == "enseignant" for a in (a2, b2)}
    got_teacher = {(r.id, r.teacher_id) for r in conflicts.teacher_double_bookings(slots).collect()}
    assert got_teacher == teacher
    either = {x for k, _, a, b, _, _ in expected if k in ("enseignant", "salle") for x in (a, b)}
    assert {r.id for r in conflicts.conflicted_slots(slots).collect()} == either
    assert conflicts.conflict_count(slots).first()["conflict_count"] == len(either)


@pytest.mark.parametrize("bucket_days", [1, 7, 64, 4000])
def test_bucket_width_does_not_change_answers(spark, bucket_days):
    from bellgrid.operators import overlap

    rows = _random_slots(9, 120)
    slots = spark.createDataFrame(rows, model.schema("slots"))
    c = overlap.claims(slots.where("status <> 'annule'"))
    pairs = overlap.overlap_pairs(c, c, bucket_days, extra=overlap.F.col("a_id") < overlap.F.col("b_id"))
    got = {(r.kind, r.a_id, r.b_id) for r in pairs.collect()}
    assert got == {(k, a, b) for k, _, a, b, _, _ in _brute_pairs(rows)}


def test_hot_room_with_a_third_of_all_rows(spark):
    rows = _random_slots(5, 240)
    for r in rows[::3]:
        r["room_id"] = 1
        r["weekday"] = 2
    slots = spark.createDataFrame(rows, model.schema("slots"))
    expected = {x for k, _, a, b, _, _ in _brute_pairs(rows) if k == "salle" for x in (a, b)}
    assert {r.id for r in conflicts.room_double_bookings(slots).collect()} == expected


@pytest.mark.parametrize("seed", [11, 12])
def test_calls_find_every_stored_partner_once(spark, seed):
    from bellgrid.operators import overlap

    rows = _random_slots(seed, 200)
    for i, r in enumerate(rows[::7]):  # ranges longer than any width, and just around each width
        days = [*overlap.STRETCH_DAYS, *(w + 1 for w in overlap.STRETCH_DAYS), 9000][i % 11]
        r["valid_to"] = r["valid_from"] + dt.timedelta(days=days)
    calls, stored = rows[:70], rows[70:]
    left, right = (overlap.claims(spark.createDataFrame(part, model.schema("slots"))) for part in (calls, stored))
    expected = sorted(
        (kind, a["id"], b["id"]) for kind, col in model.KIND_COLUMNS.items() for a in calls for b in stored if a[col] == b[col] and _overlap(a, b))
    assert sorted((r.kind, r.a_id, r.b_id) for r in overlap.stored_partners(left, right).collect()) == expected
    met = sorted((r.kind, r.id) for r in overlap.met_by_calls(left, right).collect())
    assert met == sorted({(kind, b) for kind, _, b in expected})
    some = overlap.overlapping_claims(left, right, skip_same_id=False, stored_right=True)
    assert {(r.kind, r.id) for r in some.collect()} == {(kind, a) for kind, a, _ in expected}


def test_calls_follow_each_stored_slot_that_they_meet(spark):
    """Many calls that clash with many slots in one place: written slot by slot, the slots' columns repeat."""
    from bellgrid.operators import overlap

    calls, stored = (
        overlap.claims(spark.createDataFrame([row("slots", i, room_id=1) for i in range(n)], model.schema("slots")), [model.KIND_ROOM]) for n in (30, 40))
    met = [r["b_id"] for r in overlap.stored_partners(calls, stored).select("b_id").collect()]
    assert len(met) == 30 * 40
    assert sum(a != b for a, b in zip(met, met[1:])) == 39


def test_answers_list_every_clash_in_order(spark):
    from tables import call, make_folder

    from bellgrid.plans import jobs

    slots = [r for r in _random_slots(21, 200) if r["weekday"] in (1, 2, 3)]
    asked = [r for r in _random_slots(22, 60) if 0 <= r["end_sec"]]
    asked[0]["valid_to"] = asked[0]["valid_from"] + dt.timedelta(days=3000)
    parents = {t: [row(t, i, **({"name": f"C{i}"} if t == "classes" else {})) for i in range(1, 5)] for t in ("classes", "teachers", "rooms")}
    folder = make_folder(spark, [call(r["id"], "slots", "check", {
        "classe_id": r["class_id"], "enseignant_id": r["teacher_id"], "salle_id": r["room_id"], "jour": r["weekday"] or 7,
        "heure_debut": str(dt.timedelta(seconds=r["start_sec"])), "heure_fin": str(dt.timedelta(seconds=r["end_sec"])),
        "semaine_debut": str(r["valid_from"]), "semaine_fin": str(r["valid_to"]), "exclude_id": 5}) for r in asked], slots=slots, **parents)
    answers = {r.seq: r for r in jobs.check_slot_conflicts(spark, folder).collect()}
    texts = {(r.seq, r.kind, r.slot_id): r.message for r in jobs.detect_conflicts(spark, folder).collect()}
    for r in asked:
        r["weekday"] = r["weekday"] or 7
        expected = [(kind, s["id"]) for kind in model.KIND_ORDER for s in slots if s["status"] != "annule" and s["id"] != 5
                    and s[model.KIND_COLUMNS[kind]] == r[model.KIND_COLUMNS[kind]] and _overlap(r, s)]
        answer = answers.pop(r["id"])
        assert [(c.kind, c.slot_id) for c in answer.conflicts] == expected
        assert (answer.valid, answer.has_conflict, answer.conflict_count) == (True, bool(expected), len(expected))
        assert [c.message for c in answer.conflicts] == [texts[r["id"], *pair] for pair in expected]
    assert not answers
