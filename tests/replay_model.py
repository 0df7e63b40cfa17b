"""A plain-Python model of the API, one call at a time, used to check the batch jobs.

It keeps every table in dictionaries and applies calls in ``seq`` order with straightforward
loops. It is slow and simple on purpose: the Spark jobs must give the same answers.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pyarrow.parquet as pq

ROLE_TABLE = {
    **{(r, a): {"admin", "responsable"} for r in ("programs", "classes", "subjects", "teachers") for a in ("insert", "replace")},
    **{(r, "delete"): {"admin"} for r in ("programs", "classes", "subjects", "teachers", "rooms")},
    ("rooms", "insert"): {"admin"},
    ("rooms", "replace"): {"admin"},
    **{("slots", a): {"admin", "responsable"} for a in ("insert", "replace", "status", "delete")},
    ("slots", "check"): "any",
    ("absences", "insert"): {"admin", "responsable", "enseignant"},
    ("absences", "status"): {"admin", "responsable"},
    ("absences", "delete"): "any",
    ("accounts", "insert"): {"admin"},
    ("accounts", "patch"): {"admin"},
    ("accounts", "delete"): {"admin"},
}


def allowed(call) -> bool:
    if call["resource"] == "auth" and call["action"] == "login":
        return True
    role = call["actor_role"]
    rule = ROLE_TABLE.get((call["resource"], call["action"]))
    if role is None or rule is None:
        return False
    return rule == "any" or role in rule


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


class _Num:
    def __init__(self, text):
        self.text = text


def body_fields(body):
    if body is None:
        return {}
    try:
        parsed = json.loads(body, parse_int=_Num, parse_float=_Num, parse_constant=lambda c: 1 / 0)
    except Exception:
        return {}
    if not isinstance(parsed, dict):
        return {}
    out = {}
    for k, v in parsed.items():
        if v is None:
            out.pop(k, None)
            continue
        if isinstance(v, _Num):
            out[k] = v.text
        elif v is True:
            out[k] = "true"
        elif v is False:
            out[k] = "false"
        elif isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v)
    return out


def calls(folder: str) -> list[dict]:
    seen = {}
    for row in load(folder, "requests"):
        seen.setdefault(row["seq"], row)
    out = []
    for seq in sorted(seen):
        row = dict(seen[seq])
        row["fields"] = body_fields(row["body"])
        out.append(row)
    return out


NUM = re.compile(r"[ \t\n\r\x0b\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\f]*")


def empty(v) -> bool:
    return v is None or v == "" or v == "0"


def to_int(v):
    if v is None or not NUM.fullmatch(v):
        return None
    x = float(v.strip(" \t\n\r\x0b\f"))
    if abs(x) >= 9.2e18:
        return None
    return int(x)


def to_time(v, loose=False):
    pat = r"(\d{1,2}):(\d{2})(?::(\d{2}))?" if loose else r"(\d{2}):(\d{2})(?::(\d{2}))?"
    m = re.fullmatch(pat, v or "")
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return h * 3600 + mi * 60 + s


def to_date(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


ATEXT = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]"
LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL = re.compile(rf"{ATEXT}+(\.{ATEXT}+)*@{LABEL}(\.{LABEL})+")


def is_email(v) -> bool:
    return v is not None and EMAIL.fullmatch(v) is not None


def fold(v):
    """Comparison key ignoring case, accents and trailing spaces."""
    if v is None:
        return None
    s = unicodedata.normalize("NFD", v.rstrip(" "))
    return "".join(c for c in s if not unicodedata.combining(c)).casefold()


TRIM = " \t\n\r\x00\x0b"


def trim(v):
    return None if v is None else v.strip(TRIM)


def nbytes(v) -> int:
    return len(v.encode("utf-8"))


# ---------------------------------------------------------------- validators


def slot_errors(f) -> list[str]:
    e = set()
    for k in ("classe_id", "matiere_id", "enseignant_id", "salle_id"):
        if empty(f.get(k)) or to_int(f.get(k)) is None or to_int(f.get(k)) < 1:
            e.add(k)
    j = to_int(f.get("jour"))
    if empty(f.get("jour")) or j is None or not 1 <= j <= 6:
        e.add("jour")
    s, t = to_time(f.get("heure_debut")), to_time(f.get("heure_fin"))
    if empty(f.get("heure_debut")) or s is None:
        e.add("heure_debut")
    if empty(f.get("heure_fin")) or t is None or (s is not None and t <= s):
        e.add("heure_fin")
    a, b = to_date(f.get("semaine_debut")), to_date(f.get("semaine_fin"))
    if empty(f.get("semaine_debut")) or a is None:
        e.add("semaine_debut")
    if empty(f.get("semaine_fin")) or b is None or (a is not None and b < a):
        e.add("semaine_fin")
    if "statut" in f and f["statut"] not in ("planifie", "confirme", "annule"):
        e.add("statut")
    return sorted(e)


def slot_values(f) -> dict:
    rec = f.get("recurrent")
    return {
        "class_id": to_int(f["classe_id"]), "subject_id": to_int(f["matiere_id"]),
        "teacher_id": to_int(f["enseignant_id"]), "room_id": to_int(f["salle_id"]),
        "weekday": to_int(f["jour"]), "start_sec": to_time(f["heure_debut"]), "end_sec": to_time(f["heure_fin"]),
        "valid_from": to_date(f["semaine_debut"]), "valid_to": to_date(f["semaine_fin"]),
        "recurring": True if rec is None else rec not in ("false", "0", ""),
        "status": f.get("statut") or "planifie",
    }


def overlaps(a, b) -> bool:
    return (
        a["weekday"] == b["weekday"] and a["start_sec"] < b["end_sec"] and b["start_sec"] < a["end_sec"]
        and a["valid_from"] <= b["valid_to"] and b["valid_from"] <= a["valid_to"]
    )


def clashes(candidate, slots: dict, skip_id=None) -> bool:
    for sid, s in slots.items():
        if sid == skip_id or s["status"] == "annule":
            continue
        if (s["teacher_id"] == candidate["teacher_id"] or s["room_id"] == candidate["room_id"]
                or s["class_id"] == candidate["class_id"]) and overlaps(candidate, s):
            return True
    return False


class Index:
    """Active slots by (column, value, weekday) for quick clash checks."""

    def __init__(self, slots: dict):
        self.slots = slots
        self.by = {}
        for sid, s in slots.items():
            self.add(sid, s)

    def add(self, sid, s):
        for col in ("teacher_id", "room_id", "class_id"):
            self.by.setdefault((col, s[col], s["weekday"]), set()).add(sid)

    def remove(self, sid):
        s = self.slots[sid]
        for col in ("teacher_id", "room_id", "class_id"):
            self.by.get((col, s[col], s["weekday"]), set()).discard(sid)

    def clash(self, c, skip_id=None) -> bool:
        for col in ("teacher_id", "room_id", "class_id"):
            for sid in self.by.get((col, c[col], c["weekday"]), ()):
                s = self.slots[sid]
                if sid != skip_id and s["status"] != "annule" and overlaps(c, s):
                    return True
        return False


def book_slots(folder: str) -> dict[int, tuple[str, int | None]]:
    slots = {r["id"]: r for r in load(folder, "slots")}
    parents = {t: {r["id"] for r in load(folder, t)} for t in ("classes", "subjects", "teachers", "rooms")}
    index = Index(slots)
    next_id = max(slots) if slots else 0
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("slots", "insert"):
            continue
        f = c["fields"]
        if not allowed(c):
            out[c["seq"]] = ("forbidden", None)
            continue
        if slot_errors(f):
            out[c["seq"]] = ("invalid", None)
            continue
        v = slot_values(f)
        if (v["class_id"] not in parents["classes"] or v["subject_id"] not in parents["subjects"]
                or v["teacher_id"] not in parents["teachers"] or v["room_id"] not in parents["rooms"]):
            out[c["seq"]] = ("invalid", None)
            continue
        if index.clash(v):
            out[c["seq"]] = ("conflict", None)
            continue
        next_id += 1
        slots[next_id] = dict(v, id=next_id)
        index.add(next_id, slots[next_id])
        out[c["seq"]] = ("applied", next_id)
    return out


def reschedule_slots(folder: str) -> dict[int, tuple[str, int | None]]:
    slots = {r["id"]: r for r in load(folder, "slots")}
    parents = {t: {r["id"] for r in load(folder, t)} for t in ("classes", "subjects", "teachers", "rooms")}
    index = Index(slots)
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("slots", "replace"):
            continue
        f, t = c["fields"], c["target_id"]
        if not allowed(c):
            out[c["seq"]] = ("forbidden", t)
        elif t in (None, 0):
            out[c["seq"]] = ("invalid", t)
        elif t not in slots:
            out[c["seq"]] = ("not_found", t)
        elif slot_errors(f):
            out[c["seq"]] = ("invalid", t)
        else:
            v = slot_values(f)
            if (v["class_id"] not in parents["classes"] or v["subject_id"] not in parents["subjects"]
                    or v["teacher_id"] not in parents["teachers"] or v["room_id"] not in parents["rooms"]):
                out[c["seq"]] = ("invalid", t)
            elif index.clash(v, skip_id=t):
                out[c["seq"]] = ("conflict", t)
            else:
                index.remove(t)
                slots[t] = dict(slots[t], **v)
                index.add(t, slots[t])
                out[c["seq"]] = ("applied", t)
    return out


# ---------------------------------------------------------------- catalogue inserts and replacements

KEYS = {
    "programs": [("code", "code")],
    "subjects": [("code", "code")],
    "rooms": [("code", "code")],
    "teachers": [("matricule", "staff_no"), ("email", "email")],
    "accounts": [("email", "email")],
    "classes": [],
}


def catalog_errors(resource, f, rows: dict, programs: set, own_id=None) -> list[str]:
    """Errors of a program, class, subject, teacher, room or account body against the current rows."""
    e = set()

    def text_rule(k, limit=None):
        if empty(f.get(k)) or (limit is not None and nbytes(f[k]) > limit):
            e.add(k)

    def int_rule(k, minimum=None):
        v = to_int(f.get(k))
        if empty(f.get(k)) or v is None or (minimum is not None and v < minimum):
            e.add(k)

    def taken(body_key, column):
        key = fold(trim(f.get(body_key)))
        return any(rid != own_id and fold(r[column]) == key for rid, r in rows.items())

    if resource == "programs":
        text_rule("code", 10)
        text_rule("libelle", 100)
        if f.get("niveau") not in ("B1", "B2", "B3", "M1", "M2"):
            e.add("niveau")
        if not empty(f.get("couleur")) and not re.fullmatch(r"#[0-9A-Fa-f]{6}", f["couleur"]):
            e.add("couleur")
        if not e and taken("code", "code"):
            e.add("code")
    elif resource == "classes":
        text_rule("nom", 50)
        int_rule("filiere_id")
        if to_int(f.get("filiere_id")) not in programs:
            e.add("filiere_id")
        if "effectif" in f and (to_int(f["effectif"]) is None or to_int(f["effectif"]) < 0):
            e.add("effectif")
    elif resource == "subjects":
        text_rule("code", 10)
        if "code" not in e and taken("code", "code"):
            e.add("code")
        text_rule("intitule", 100)
        int_rule("volume_h", 1)
        if f.get("type_cours") not in ("CM", "TD", "TP", "Projet"):
            e.add("type_cours")
        int_rule("filiere_id")
        if to_int(f.get("filiere_id")) not in programs:
            e.add("filiere_id")
    elif resource == "teachers":
        if not re.fullmatch(r"[Ee][Nn][Ss]-[0-9]{3,6}", f.get("matricule") or "") or taken("matricule", "staff_no"):
            e.add("matricule")
        text_rule("nom", 50)
        text_rule("prenom", 50)
        if not is_email(f.get("email")) or taken("email", "email"):
            e.add("email")
        if f.get("statut") not in ("Permanent", "Vacataire"):
            e.add("statut")
    elif resource == "rooms":
        text_rule("code", 15)
        if "code" not in e and taken("code", "code"):
            e.add("code")
        if f.get("type_salle") not in ("Amphithéâtre", "TD", "TP/Labo", "Projet"):
            e.add("type_salle")
        int_rule("capacite", 1)
    elif resource == "accounts":
        text_rule("nom")
        text_rule("prenom")
        if not is_email(f.get("email")):
            e.add("email")
        if f.get("role") not in ("admin", "responsable", "enseignant", "etudiant"):
            e.add("role")
        if not e and taken("email", "email"):
            e.add("email")
    return sorted(e)


def stored_keys(resource, f) -> dict:
    out = {}
    for body_key, column in KEYS[resource]:
        out[column] = trim(f.get(body_key))
    return out


def insert_catalog_rows(folder: str) -> dict[int, tuple[str, str, int | None]]:
    resources = ["programs", "classes", "subjects", "teachers", "rooms", "accounts"]
    rows = {r: {x["id"]: x for x in load(folder, r)} for r in resources}
    next_id = {r: max(rows[r]) if rows[r] else 0 for r in resources}
    out = {}
    for c in calls(folder):
        r = c["resource"]
        if c["action"] != "insert" or r not in resources:
            continue
        if not allowed(c):
            out[c["seq"]] = (r, "forbidden", None)
            continue
        if catalog_errors(r, c["fields"], rows[r], set(rows["programs"])):
            out[c["seq"]] = (r, "invalid", None)
            continue
        next_id[r] += 1
        rows[r][next_id[r]] = dict(stored_keys(r, c["fields"]), id=next_id[r])
        out[c["seq"]] = (r, "applied", next_id[r])
    return out


def replace_catalog_rows(folder: str) -> dict[int, tuple[str, str, int | None]]:
    resources = ["programs", "classes", "subjects", "teachers", "rooms"]
    rows = {r: {x["id"]: x for x in load(folder, r)} for r in resources}
    programs = set(rows["programs"])
    out = {}
    for c in calls(folder):
        r, t = c["resource"], c["target_id"]
        if c["action"] != "replace" or r not in resources:
            continue
        if not allowed(c):
            out[c["seq"]] = (r, "forbidden", t)
        elif t in (None, 0):
            out[c["seq"]] = (r, "invalid", t)
        elif t not in rows[r]:
            out[c["seq"]] = (r, "not_found", t)
        elif catalog_errors(r, c["fields"], rows[r], programs, own_id=t):
            out[c["seq"]] = (r, "invalid", t)
        else:
            rows[r][t] = dict(rows[r][t], **stored_keys(r, c["fields"]))
            out[c["seq"]] = (r, "applied", t)
    return out


# ---------------------------------------------------------------- deletes and status changes


def delete_unreferenced(folder: str) -> dict[int, tuple[str, str, int | None]]:
    resources = ["programs", "classes", "subjects", "rooms"]
    rows = {r: {x["id"]: x for x in load(folder, r)} for r in resources}
    slots = load(folder, "slots")
    used = {col: {s[col] for s in slots} for col in ("class_id", "subject_id", "room_id")}
    out = {}
    for c in calls(folder):
        r, t = c["resource"], c["target_id"]
        if c["action"] != "delete" or r not in resources:
            continue
        if c["actor_role"] != "admin":
            out[c["seq"]] = (r, "forbidden", t)
        elif t in (None, 0):
            out[c["seq"]] = (r, "invalid", t)
        elif t not in rows[r]:
            out[c["seq"]] = (r, "not_found", t)
        else:
            if r == "programs":
                blocked = any(x["program_id"] == t for k in ("classes", "subjects") for x in rows[k].values())
            else:
                blocked = t in used[{"classes": "class_id", "subjects": "subject_id", "rooms": "room_id"}[r]]
            if blocked:
                out[c["seq"]] = (r, "restricted", t)
            else:
                del rows[r][t]
                out[c["seq"]] = (r, "applied", t)
    return out


def set_slot_status(folder: str):
    slots = {r["id"]: r["status"] for r in load(folder, "slots")}
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("slots", "status"):
            continue
        t, s = c["target_id"], c["fields"].get("statut")
        if not allowed(c):
            out[c["seq"]] = "forbidden"
        elif t in (None, 0) or s not in ("planifie", "confirme", "annule"):
            out[c["seq"]] = "invalid"
        elif t not in slots:
            out[c["seq"]] = "not_found"
        else:
            slots[t] = s
            out[c["seq"]] = "applied"
    return out, slots


def absence_errors(f) -> list[str]:
    e = set()
    if empty(f.get("enseignant_id")) or to_int(f.get("enseignant_id")) is None:
        e.add("enseignant_id")
    a, b = to_date(f.get("date_debut")), to_date(f.get("date_fin"))
    if empty(f.get("date_debut")) or a is None:
        e.add("date_debut")
    if empty(f.get("date_fin")) or b is None or (a is not None and b < a):
        e.add("date_fin")
    if f.get("motif") not in ("Congé", "Mission", "Maladie", "Autre"):
        e.add("motif")
    return sorted(e)


def validations(folder: str, resource: str) -> dict[int, list[str]]:
    """Errors of every insert or replace call of ``resource`` against the stored snapshot."""
    tables = {r: {x["id"]: x for x in load(folder, r)} for r in ("programs", "subjects", "teachers", "rooms", "accounts")}
    programs = set(tables["programs"])
    out = {}
    for c in calls(folder):
        if c["resource"] != resource:
            continue
        if resource == "absences":
            if c["action"] == "insert":
                out[c["seq"]] = absence_errors(c["fields"])
            continue
        if c["action"] not in ("insert", "replace"):
            continue
        if resource == "slots":
            out[c["seq"]] = slot_errors(c["fields"])
        else:
            rows = tables.get(resource, {})
            out[c["seq"]] = catalog_errors(resource, c["fields"], rows, programs, own_id=c["target_id"] or 0)
    return out


def check_clashes(folder: str) -> set[tuple[int, str, int]]:
    """(seq, kind, slot id) of every clash of every valid conflict-check call."""
    slots = [s for s in load(folder, "slots") if s["status"] != "annule"]
    out = set()
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("slots", "check"):
            continue
        f = c["fields"]
        keys = ["classe_id", "enseignant_id", "salle_id", "jour", "heure_debut", "heure_fin", "semaine_debut",
                "semaine_fin"]
        if any(empty(f.get(k)) for k in keys):
            continue
        nums = [to_int(f[k]) for k in ("classe_id", "enseignant_id", "salle_id", "jour")]
        times = [to_time(f["heure_debut"], loose=True), to_time(f["heure_fin"], loose=True)]
        dates = [to_date(f["semaine_debut"]), to_date(f["semaine_fin"])]
        if None in nums or None in times or None in dates:
            continue
        cand = {"class_id": nums[0], "teacher_id": nums[1], "room_id": nums[2], "weekday": nums[3],
                "start_sec": times[0], "end_sec": times[1], "valid_from": dates[0], "valid_to": dates[1]}
        exclude = to_int(f.get("exclude_id")) or 0
        for s in slots:
            if s["id"] == exclude or not overlaps(cand, s):
                continue
            for kind, col in (("enseignant", "teacher_id"), ("salle", "room_id"), ("classe", "class_id")):
                if s[col] == cand[col]:
                    out.add((c["seq"], kind, s["id"]))
    return out


# ---------------------------------------------------------------- leave, accounts and other deletes


def submit_absences(folder: str):
    teachers = {r["id"] for r in load(folder, "teachers")}
    absences = load(folder, "absences")
    next_id = max((a["id"] for a in absences), default=0)
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("absences", "insert"):
            continue
        f = dict(c["fields"])
        if c["actor_role"] == "enseignant":
            f.pop("enseignant_id", None)
            if c["actor_ref_id"] not in (None, 0):
                f["enseignant_id"] = str(c["actor_ref_id"])
        if c["actor_role"] not in ("admin", "responsable", "enseignant"):
            out[c["seq"]] = ("forbidden", None)
        elif absence_errors(f) or to_int(f.get("enseignant_id")) not in teachers:
            out[c["seq"]] = ("invalid", None)
        else:
            next_id += 1
            out[c["seq"]] = ("applied", next_id)
    return out


def review_absences(folder: str):
    rows = {r["id"]: r["status"] for r in load(folder, "absences")}
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("absences", "status"):
            continue
        t, s = c["target_id"], c["fields"].get("statut")
        if c["actor_role"] not in ("admin", "responsable"):
            out[c["seq"]] = ("forbidden", t)
        elif t in (None, 0) or s not in ("en_attente", "validee", "refusee"):
            out[c["seq"]] = ("invalid", t)
        elif t not in rows:
            out[c["seq"]] = ("not_found", t)
        else:
            rows[t] = s
            out[c["seq"]] = ("applied", t)
    return out


def patch_accounts(folder: str):
    rows = {r["id"]: dict(r) for r in load(folder, "accounts")}
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("accounts", "patch"):
            continue
        t, f = c["target_id"], c["fields"]
        if c["actor_role"] != "admin":
            out[c["seq"]] = ("forbidden", t)
        elif t in (None, 0):
            out[c["seq"]] = ("invalid", t)
        elif t not in rows:
            out[c["seq"]] = ("not_found", t)
        else:
            if "actif" in f:
                rows[t]["active"] = f["actif"] not in ("false", "0", "")
            if f.get("role") in ("admin", "responsable", "enseignant", "etudiant"):
                rows[t]["role"] = f["role"]
            out[c["seq"]] = ("applied", t)
    return out, rows


def delete_accounts(folder: str):
    rows = {r["id"] for r in load(folder, "accounts")}
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("accounts", "delete"):
            continue
        t = c["target_id"]
        if c["actor_role"] != "admin" or t == 1:
            out[c["seq"]] = ("forbidden", t)
        elif t in (None, 0):
            out[c["seq"]] = ("invalid", t)
        elif t not in rows:
            out[c["seq"]] = ("not_found", t)
        else:
            rows.discard(t)
            out[c["seq"]] = ("applied", t)
    return out


def delete_rows(folder: str):
    rows = {r: {x["id"] for x in load(folder, r)} for r in ("slots", "absences")}
    out = {}
    for c in calls(folder):
        r, t = c["resource"], c["target_id"]
        if c["action"] != "delete" or r not in rows:
            continue
        if not allowed(c):
            out[c["seq"]] = (r, "forbidden", t)
        elif t in (None, 0):
            out[c["seq"]] = (r, "invalid", t)
        elif t not in rows[r]:
            out[c["seq"]] = (r, "not_found", t)
        else:
            rows[r].discard(t)
            out[c["seq"]] = (r, "applied", t)
    return out


def delete_teachers(folder: str):
    teachers = {r["id"] for r in load(folder, "teachers")}
    busy = {s["teacher_id"] for s in load(folder, "slots")}
    absences = load(folder, "absences")
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("teachers", "delete"):
            continue
        t = c["target_id"]
        if c["actor_role"] != "admin":
            out[c["seq"]] = ("forbidden", t, 0)
        elif t in (None, 0):
            out[c["seq"]] = ("invalid", t, 0)
        elif t not in teachers:
            out[c["seq"]] = ("not_found", t, 0)
        elif t in busy:
            out[c["seq"]] = ("restricted", t, 0)
        else:
            teachers.discard(t)
            gone = [a for a in absences if a["teacher_id"] == t]
            absences = [a for a in absences if a["teacher_id"] != t]
            out[c["seq"]] = ("applied", t, len(gone))
    return out


# ---------------------------------------------------------------- sign-ins, references and keys


def resolve_logins(folder: str):
    accounts = load(folder, "accounts")
    out = {}
    for c in calls(folder):
        if (c["resource"], c["action"]) != ("auth", "login"):
            continue
        try:
            obj = json.loads(c["body"]) if c["body"] is not None else {}
        except ValueError:
            obj = {}
        raw = obj.get("email") if isinstance(obj, dict) and c["fields"] else None
        email = trim(raw) if isinstance(raw, str) else None
        if not email or not is_email(email):
            out[c["seq"]] = (email, "invalid_email", None)
            continue
        match = sorted((a["id"], a["active"]) for a in accounts if fold(a["email"]) == fold(email))
        if not match:
            out[c["seq"]] = (email, "unknown", None)
        else:
            aid, active = match[0]
            out[c["seq"]] = (email, "ok" if active else "disabled", aid)
    return out


PARENT_KEYS = [
    ("slots", ("insert", "replace"), "classe_id", "classes"),
    ("slots", ("insert", "replace"), "matiere_id", "subjects"),
    ("slots", ("insert", "replace"), "enseignant_id", "teachers"),
    ("slots", ("insert", "replace"), "salle_id", "rooms"),
    ("classes", ("insert", "replace"), "filiere_id", "programs"),
    ("subjects", ("insert", "replace"), "filiere_id", "programs"),
    ("absences", ("insert",), "enseignant_id", "teachers"),
]


def missing_parents(folder: str):
    ids = {t: {r["id"] for r in load(folder, t)} for t in ("programs", "classes", "subjects", "teachers", "rooms")}
    out = set()
    for c in calls(folder):
        for resource, actions, key, parent in PARENT_KEYS:
            if c["resource"] == resource and c["action"] in actions:
                v = to_int(c["fields"].get(key))
                if v is not None and v > 0 and v not in ids[parent]:
                    out.add((c["seq"], key, v))
    return out


UNIQUE = [
    ("programs", "code", "programs", "code"), ("subjects", "code", "subjects", "code"),
    ("rooms", "code", "rooms", "code"), ("teachers", "matricule", "teachers", "staff_no"),
    ("teachers", "email", "teachers", "email"), ("accounts", "email", "accounts", "email"),
]


def duplicate_keys(folder: str):
    tables = {t: load(folder, t) for t in ("programs", "subjects", "rooms", "teachers", "accounts")}
    out = set()
    for c in calls(folder):
        if c["action"] not in ("insert", "replace"):
            continue
        for resource, key, table, column in UNIQUE:
            if c["resource"] != resource:
                continue
            v = trim(c["fields"].get(key))
            if not v:
                continue
            for r in tables[table]:
                if r["id"] != (c["target_id"] or 0) and fold(r[column]) == fold(v):
                    out.add((c["seq"], key, r["id"]))
    return out


# ---------------------------------------------------------------- all kinds of calls together


def replay(folder: str):
    """``({seq: (outcome, id)}, {table: {id: row}})`` of the whole log, every call against what the earlier ones left."""
    names = ["programs", "classes", "subjects", "teachers", "rooms", "accounts", "absences", "slots"]
    rows = {t: {x["id"]: x for x in load(folder, t)} for t in names}
    next_id = {t: max(rows[t], default=0) for t in names}
    slot_parents = {"class_id": "classes", "subject_id": "subjects", "teacher_id": "teachers", "room_id": "rooms"}

    def parents_there(t, values):
        keys = slot_parents if t == "slots" else {"program_id": "programs"} if t in ("classes", "subjects") else {}
        return all(values[c] in rows[parent] for c, parent in keys.items())

    def add(t, values):
        next_id[t] += 1
        rows[t][next_id[t]] = dict(values, id=next_id[t])
        return "applied", next_id[t]

    def one(c):
        t, action, target, f = c["resource"], c["action"], c["target_id"], dict(c["fields"])
        if action == "login":
            email = trim(f.get("email"))
            if not is_email(email):
                return "invalid_email", None
            held = min((i for i, a in rows["accounts"].items() if fold(a["email"]) == fold(email)), default=None)
            return ("unknown", None) if held is None else ("ok" if rows["accounts"][held]["active"] else "disabled", held)
        if action == "check":
            keys = ["classe_id", "enseignant_id", "salle_id", "jour", "heure_debut", "heure_fin", "semaine_debut", "semaine_fin"]
            if any(empty(f.get(k)) for k in keys):
                return "invalid", None
            return ("conflict" if clashes(slot_values(dict(f, matiere_id="1")), rows["slots"], to_int(f.get("exclude_id"))) else "free"), None
        new = None if action == "insert" else target
        if not allowed(c) or (t, action, target) == ("accounts", "delete", 1):
            return "forbidden", new
        if action != "insert" and target in (None, 0):
            return "invalid", target
        if action == "status" and f.get("statut") not in (("planifie", "confirme", "annule") if t == "slots" else ("en_attente", "validee", "refusee")):
            return "invalid", target
        if action != "insert" and target not in rows[t]:
            return "not_found", target
        if action == "status":
            rows[t][target] = dict(rows[t][target], status=f["statut"])
        elif action == "patch":
            if "actif" in f:
                rows[t][target]["active"] = f["actif"] not in ("false", "0", "")
            if f.get("role") in ("admin", "responsable", "enseignant", "etudiant"):
                rows[t][target]["role"] = f["role"]
        elif action == "delete":
            used = any(s[c] == target for c, parent in slot_parents.items() if parent == t for s in rows["slots"].values())
            used |= t == "programs" and any(x["program_id"] == target for k in ("classes", "subjects") for x in rows[k].values())
            if used:
                return "restricted", target
            del rows[t][target]
            if t == "teachers":
                rows["absences"] = {i: a for i, a in rows["absences"].items() if a["teacher_id"] != target}
        elif t == "absences":
            if c["actor_role"] == "enseignant":
                f["enseignant_id"] = str(c["actor_ref_id"] or "")
            if absence_errors(f) or to_int(f["enseignant_id"]) not in rows["teachers"]:
                return "invalid", None
            return add(t, {"teacher_id": to_int(f["enseignant_id"]), "status": "en_attente"})
        elif t == "slots":
            if slot_errors(f) or not parents_there(t, slot_values(f)):
                return "invalid", new
            if clashes(slot_values(f), rows[t], new):
                return "conflict", new
            if action == "insert":
                return add(t, slot_values(f))
            rows[t][target] = dict(rows[t][target], **slot_values(f))
        else:
            if catalog_errors(t, f, rows[t], set(rows["programs"]), own_id=new):
                return "invalid", new
            values = stored_keys(t, f) | ({"program_id": to_int(f["filiere_id"])} if "filiere_id" in f else {})
            if t == "accounts":
                values |= {"active": True, "role": f["role"]}
            if action == "insert":
                return add(t, values)
            rows[t][target] = dict(rows[t][target], **values)
        return "applied", target

    return {c["seq"]: one(c) for c in calls(folder)}, rows
