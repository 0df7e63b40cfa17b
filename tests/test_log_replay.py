"""Replaying the request log in chunks and as a stream. All rows are made up for the tests."""

import pytest

from bellgrid.plans import replay

from tables import call, make_folder, slot

BOOKING = {"classe_id": 1, "matiere_id": 1, "enseignant_id": 1, "salle_id": 1, "jour": 1, "heure_debut": "08:30", "heure_fin": "10:30",
           "semaine_debut": "2025-09-15", "semaine_fin": "2025-10-15", "recurrent": True, "statut": "confirme"}
CALLS = [
    call(1, "slots", "insert", BOOKING | {"jour": 2}),
    call(2, "slots", "delete", target_id=2),
    call(3, "slots", "insert", BOOKING | {"jour": 3}),
    call(4, "slots", "check", BOOKING),
    call(5, "slots", "check", BOOKING | {"jour": 5}),
    call(6, "slots", "check", {"jour": 5}),
    call(7, "auth", "login", {"email": "root@ecole.example.net"}),
    call(8, "auth", "login", {"email": "nobody@ecole.example.net"}),
]
EXPECTED = {1: ("applied", 2), 2: ("applied", 2), 3: ("applied", 3), 4: ("conflict", None), 5: ("free", None),
            6: ("invalid", None), 7: ("ok", 1), 8: ("unknown", None)}


def outcomes(df):
    rows = df.collect()
    assert len(rows) == len({r["seq"] for r in rows})
    return {r["seq"]: (r["outcome"], r["id"]) for r in rows}


@pytest.mark.parametrize("stop_after", [None, 2])
def test_every_call_has_one_outcome_and_ids_are_never_reused(spark, tmp_path, stop_after):
    folder = make_folder(spark, CALLS + CALLS[:2], slots=[slot(1)])
    if stop_after:
        replay.replay_log(spark, folder, str(tmp_path), chunks=4, stop_after=stop_after)
    assert outcomes(replay.replay_log(spark, folder, str(tmp_path), chunks=4)) == EXPECTED


def test_tables_broadcast_during_a_replay_are_small(spark, tmp_path, monkeypatch):
    """The many joins of a replay each send what they broadcast through the driver."""
    limit, seen, settle = "spark.sql.autoBroadcastJoinThreshold", [], replay.arrival.settle
    before = spark.conf.get(limit)
    monkeypatch.setattr(replay.arrival, "settle", lambda *given: seen.append(spark.conf.get(limit)) or settle(*given))
    replay.replay_log(spark, make_folder(spark, CALLS[:2], slots=[slot(1)]), str(tmp_path), chunks=1)
    assert seen == ["1MB"] and spark.conf.get(limit) == before
