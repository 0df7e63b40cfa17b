"""Calls of all kinds that depend on each other, against a model that applies them one by one. All rows are made up."""

import datetime as dt
import random

import pytest

from bellgrid import model
from bellgrid.plans import replay
from bellgrid.sources.snapshot import read_snapshot

import replay_model
from tables import call, make_folder, row, slot

BOOKING = {"classe_id": 1, "matiere_id": 1, "enseignant_id": 1, "salle_id": 1, "jour": 1, "heure_debut": "08:30", "heure_fin": "10:30",
           "semaine_debut": "2025-09-15", "semaine_fin": "2025-10-15", "statut": "confirme"}
COMPARED = {
    "programs": ["code"], "classes": ["program_id"], "subjects": ["code", "program_id"], "teachers": ["staff_no", "email"], "rooms": ["code"],
    "accounts": ["email", "active", "role"], "absences": ["teacher_id", "status"],
    "slots": ["class_id", "subject_id", "teacher_id", "room_id", "weekday", "start_sec", "end_sec", "valid_from", "status"]}


def random_calls(count: int, seed: int) -> list[dict]:
    """Calls over few rows, keys and times, so that most depend on earlier ones; they also name rows not yet created."""
    rng, out = random.Random(seed), []
    some = lambda top=7: rng.randint(1, top)
    for n in range(count):
        resource = rng.choice(["programs", "classes", "subjects", "teachers", "rooms", "accounts", "absences", *["slots"] * 6])
        action = rng.choice({"slots": ["insert", "insert", "replace", "status", "delete", "check"], "absences": ["insert", "status", "delete"],
                             "accounts": ["insert", "patch", "patch", "delete", "login"]}.get(resource, ["insert", "replace", "delete"]))
        start = rng.randint(8, 12)
        mail = f"a{some(6)}@ecole.example.net"
        bodies = {
            "programs": {"code": f"P{some()}", "libelle": "x", "niveau": "B1"},
            "classes": {"nom": "x", "filiere_id": some(4)},
            "subjects": {"code": f"s{some()}", "intitule": "x", "volume_h": 3, "type_cours": "CM", "filiere_id": some(4)},
            "teachers": {"matricule": f"ENS-00{some()}", "nom": "x", "prenom": "y", "email": mail, "statut": "Permanent"},
            "rooms": {"code": f"r{some()}", "type_salle": "TD", "capacite": 9},
            "accounts": {"nom": "x", "prenom": "y", "email": mail, "role": "admin"},
            "absences": {"enseignant_id": some(5), "date_debut": "2025-09-01", "date_fin": "2025-09-02", "motif": "Autre"},
            "slots": BOOKING | {"classe_id": some(4), "matiere_id": some(3), "enseignant_id": some(4), "salle_id": some(4), "jour": some(2),
                                "heure_debut": f"{start:02}:00", "heure_fin": f"{start + some(2):02}:00", "statut": rng.choice(["confirme", "annule", "planifie"])},
        }
        body = bodies[resource]
        if action == "status":
            body = {"statut": rng.choice(["annule", "confirme", "validee"])}
        elif action == "patch":
            body = {"actif": rng.random() < 0.5} if rng.random() < 0.7 else {"role": rng.choice(["admin", "etudiant", "nobody"])}
        elif action == "delete":
            body = None
        elif action == "login":
            resource = "auth"
        out.append(call(n * 10, resource, action, body, target_id=None if action in ("insert", "login", "check") else some(9),
                        role=rng.choice(["admin"] * 9 + ["enseignant"]), ref_id=some(4)))
    # Whatever came before, this account can sign in.
    newcomer = {"nom": "x", "prenom": "y", "email": "new@ecole.example.net", "role": "admin"}
    return out + [call(count * 10, "accounts", "insert", newcomer), call(count * 10 + 10, "auth", "login", newcomer)]


def folder_of(spark, calls):
    tables = {t: [row(t, i, **{k: f"{v}{i}" for k, v in keys.items()}) for i in range(1, 4)] for t, keys in {
        "programs": {"code": "P"}, "classes": {}, "subjects": {"code": "S"}, "teachers": {"staff_no": "ENS-00", "email": "t@x.example.net"},
        "rooms": {"code": "R"}, "accounts": {"email": "a@x.example.net"}, "absences": {}}.items()}
    return make_folder(spark, calls, slots=[slot(i, f"{7 + i:02}:00", f"{8 + i:02}:30", room_id=1 + i % 3) for i in range(1, 5)], **tables)


def found(df):
    rows = df.collect()
    assert len(rows) == len({r["seq"] for r in rows})
    return {r["seq"]: (r["outcome"], r["id"]) for r in rows}


def same_tables(snap, rows):
    for table, columns in COMPARED.items():
        stored = {r["id"]: [str(r[c]).upper() for c in columns] for r in snap.table(table).collect()}
        assert stored == {i: [str(r[c]).upper() for c in columns] for i, r in rows[table].items()}, table


@pytest.mark.parametrize("chunks,seed", [(1, 4), (3, 2)])
def test_replay_equals_one_call_at_a_time(spark, tmp_path, chunks, seed):
    folder = folder_of(spark, random_calls(160, seed))
    expected, rows = replay_model.replay(folder)
    assert {o for o, _ in expected.values()} >= {"applied", "conflict", "forbidden", "free", "invalid", "not_found", "restricted", "ok"}
    if chunks > 1:  # a planned stop, then the rest
        replay.replay_log(spark, folder, str(tmp_path), chunks, stop_after=1)
    assert found(replay.replay_log(spark, folder, str(tmp_path), chunks)) == expected
    same_tables(read_snapshot(spark, replay.publish(spark, folder, str(tmp_path))), rows)


def test_changed_rows_are_those_that_differ_in_the_written_tables(spark, tmp_path):
    folder = folder_of(spark, random_calls(150, 3))
    replay.replay_log(spark, folder, str(tmp_path), 1)
    before, after = read_snapshot(spark, folder), read_snapshot(spark, replay.publish(spark, folder, str(tmp_path)))
    expected = set()
    for table in COMPARED:
        old, new = ({r["id"]: r.asDict() for r in s.table(table).collect()} for s in (before, after))
        for i in old.keys() | new.keys():
            change = "added" if i not in old else "removed" if i not in new else "changed"
            columns = [c for c in sorted(old[i]) if c[-3:] != "_at" and old[i][c] != new[i][c]] if change == "changed" else []
            if columns or change != "changed":
                expected.add((table, i, change, tuple(columns)))
    found_rows = [(r["table_name"], r["id"], r["change"], tuple(r["columns"])) for r in replay.changes_so_far(spark, folder, str(tmp_path)).collect()]
    assert set(found_rows) == expected and len(found_rows) == len(expected) > 10


def test_stale_claims_follow_the_account(spark):
    accounts = [row("accounts", 1), row("accounts", 2, email="b@x.example.net", role="enseignant", ref_id=7), row("accounts", 3, email="c@x.example.net", ref_id=0)]
    def asks(seq, actor, role, ref=None):
        return call(seq, "slots", "check", {}, actor_id=actor, role=role, ref_id=ref)

    calls = [
        asks(1, 2, "enseignant", 7), asks(2, 2, "enseignant", 8), asks(3, 3, "admin"), asks(4, 9, "admin"), asks(5, 2, None, 7),
        call(10, "accounts", "patch", {"actif": False}, target_id=2), call(11, "accounts", "patch", {"role": "responsable"}, target_id=3),
        call(12, "accounts", "patch", {"actif": False}, target_id=3, role="etudiant"),
        asks(20, 2, "enseignant", 7), asks(21, 3, "admin"), asks(22, 3, "responsable"),
        call(30, "accounts", "patch", {"actif": True}, target_id=2), call(31, "accounts", "delete", target_id=3), asks(40, 2, "enseignant", 7), asks(41, 3, "responsable"),
    ]
    found_rows = {(r["seq"], r["reason"], r["allowed"]) for r in replay.stale_claims(spark, make_folder(spark, calls + calls[:3], accounts=accounts)).collect()}
    assert found_rows == {(2, "reference", True), (4, "missing", True), (5, "role", False), (12, "role", False), (20, "disabled", True), (21, "role", True), (41, "missing", True)}
