"""Validation and cleaning of staged calls, and rule checks over a stored snapshot.

A validator returns one row per call: ``seq, valid, errors`` where ``errors`` is the sorted list
of failing body keys. Every rule sees the raw text; nothing here raises on bad input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions import parse, text
from bellgrid.sources.requests import calls_of, field

# ---------------------------------------------------------------- building blocks


def error_list(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the failing rules; each rule is ``(body key, failing condition)``."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda x: x.isNotNull())))


def _missing(name: str) -> Column:
    return field(name).isNull()


def _empty(name: str) -> Column:
    return parse.is_empty(field(name))


def _bytes(name: str) -> Column:
    return F.octet_length(field(name))


def _not_in(name: str, values: Sequence[str]) -> Column:
    return ~F.coalesce(field(name).isin(*values), F.lit(False))


def _int(name: str) -> Column:
    return parse.to_int(field(name))


def _required_text(name: str, max_bytes: int | None = None) -> Column:
    bad = _empty(name)
    if max_bytes is not None:
        bad = bad | (_bytes(name) > max_bytes)
    return bad


def _required_int(name: str, minimum: int | None = None, maximum: int | None = None) -> Column:
    value = _int(name)
    bad = _empty(name) | value.isNull()
    if minimum is not None:
        bad = bad | (value < minimum)
    if maximum is not None:
        bad = bad | (value > maximum)
    return bad


def _with_errors(calls: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    return calls.withColumn("errors", error_list(rules))


def _finish(df: DataFrame) -> DataFrame:
    return df.select("seq", (F.size("errors") == 0).alias("valid"), "errors")


def key_taken(calls: DataFrame, stored: DataFrame, body_key: str, column: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the trimmed body value equals ``column`` of a stored row with another id.

    Equality ignores case, accents and trailing spaces (a hash join on the collated key). Rows with
    the call's ``target_id`` do not count, so a replace keeps its own key.
    """
    probe = calls.select("seq", "target_id", text.collated(text.trim_text(field(body_key))).alias("_k"))
    keys = stored.select(F.col("id").alias("_sid"), text.collated(F.col(column)).alias("_sk"))
    hits = (
        probe.join(keys, probe["_k"] == keys["_sk"])
        .where(F.col("_sid") != F.coalesce(F.col("target_id"), F.lit(0)))
        .select("seq")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return calls.join(hits, "seq", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def parent_exists(calls: DataFrame, parents: DataFrame, body_key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the body key's integer names a row of ``parents``."""
    ids = parents.select(F.col("id").alias("_pid")).distinct().withColumn(flag, F.lit(True))
    out = calls.withColumn("_ref", _int(body_key)).join(ids, F.col("_ref") == F.col("_pid"), "left")
    return out.drop("_pid", "_ref").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---------------------------------------------------------------- validators


def with_slot_values(calls: DataFrame, loose_times: bool = False) -> DataFrame:
    """Adds the typed slot values (see :func:`slot_values`), each body value parsed once."""
    return calls.select("*", *slot_values(loose_times))


def slot_rules() -> list[tuple[str, Column]]:
    """Slot rules over the typed columns of :func:`with_slot_values` (null where a value does not parse)."""
    start, end = F.col("start_sec"), F.col("end_sec")
    first, last = F.col("valid_from"), F.col("valid_to")
    ids = {"classe_id": "class_id", "matiere_id": "subject_id", "enseignant_id": "teacher_id", "salle_id": "room_id"}
    rules = [(k, _empty(k) | F.col(c).isNull() | (F.col(c) < 1)) for k, c in ids.items()]
    rules += [
        ("jour", _empty("jour") | F.col("weekday").isNull() | ~F.col("weekday").between(1, 6)),
        ("heure_debut", _empty("heure_debut") | start.isNull()),
        ("heure_fin", _empty("heure_fin") | end.isNull() | (start.isNotNull() & (end <= start))),
        ("semaine_debut", _empty("semaine_debut") | first.isNull()),
        ("semaine_fin", _empty("semaine_fin") | last.isNull() | (first.isNotNull() & (last < first))),
        ("statut", ~_missing("statut") & _not_in("statut", model.SLOT_STATUSES)),
    ]
    return rules


def slot_errors(calls: DataFrame) -> DataFrame:
    """Slot calls with their typed values and ``errors``."""
    return _with_errors(with_slot_values(calls), slot_rules())


def validate_slots(staged: DataFrame) -> DataFrame:
    calls = calls_of(staged, "slots", "insert", "replace")
    return _finish(slot_errors(calls))


STAFF_NO_RE = r"^[Ee][Nn][Ss]-[0-9]{3,6}\z"


def body_rules(resource: str) -> list[tuple[str, Column]]:
    """The rules that a catalogue or account call's body must keep whatever is stored."""
    if resource == "programs":
        color_ok = F.coalesce(field("couleur").rlike(r"^#[0-9A-Fa-f]{6}\z"), F.lit(False))
        return [
            ("code", _required_text("code", 10)),
            ("libelle", _required_text("libelle", 100)),
            ("niveau", _not_in("niveau", model.LEVELS)),
            ("couleur", ~_empty("couleur") & ~color_ok),
        ]
    if resource == "classes":
        return [
            ("nom", _required_text("nom", 50)),
            ("filiere_id", _required_int("filiere_id")),
            ("effectif", ~_missing("effectif") & (_int("effectif").isNull() | (_int("effectif") < 0))),
        ]
    if resource == "subjects":
        return [
            ("code", _required_text("code", 10)),
            ("intitule", _required_text("intitule", 100)),
            ("volume_h", _required_int("volume_h", minimum=1)),
            ("type_cours", _not_in("type_cours", model.COURSE_TYPES)),
            ("filiere_id", _required_int("filiere_id")),
        ]
    if resource == "teachers":
        return [
            ("matricule", ~F.coalesce(field("matricule").rlike(STAFF_NO_RE), F.lit(False))),
            ("nom", _required_text("nom", 50)),
            ("prenom", _required_text("prenom", 50)),
            ("email", ~parse.is_email(field("email"))),
            ("statut", _not_in("statut", model.TEACHER_STATUSES)),
        ]
    if resource == "rooms":
        return [
            ("code", _required_text("code", 15)),
            ("type_salle", _not_in("type_salle", model.ROOM_TYPES)),
            ("capacite", _required_int("capacite", minimum=1)),
        ]
    if resource == "accounts":
        return [
            ("nom", _empty("nom")),
            ("prenom", _empty("prenom")),
            ("email", ~parse.is_email(field("email"))),
            ("role", _not_in("role", model.ROLES)),
        ]
    raise ValueError(f"unknown resource {resource}")


def _unless_taken(calls: DataFrame, stored: DataFrame, resource: str, key: str) -> DataFrame:
    """Body rules first; the unique key is looked up only where all of them hold."""
    calls = key_taken(_with_errors(calls, body_rules(resource)), stored, key, key, "_dup")
    unique = F.when((F.size("errors") == 0) & F.col("_dup"), F.array(F.lit(key))).otherwise(F.col("errors"))
    return _finish(calls.withColumn("errors", unique))


def validate_programs(staged: DataFrame, programs: DataFrame) -> DataFrame:
    return _unless_taken(calls_of(staged, "programs", "insert", "replace"), programs, "programs", "code")


def validate_classes(staged: DataFrame, programs: DataFrame) -> DataFrame:
    calls = parent_exists(calls_of(staged, "classes", "insert", "replace"), programs, "filiere_id", "_parent")
    return _finish(_with_errors(calls, [*body_rules("classes"), ("filiere_id", ~F.col("_parent"))]))


def validate_subjects(staged: DataFrame, subjects: DataFrame, programs: DataFrame) -> DataFrame:
    calls = parent_exists(calls_of(staged, "subjects", "insert", "replace"), programs, "filiere_id", "_parent")
    calls = key_taken(calls, subjects, "code", "code", "_dup")
    return _finish(_with_errors(calls, [*body_rules("subjects"), ("code", F.col("_dup")), ("filiere_id", ~F.col("_parent"))]))


def validate_teachers(staged: DataFrame, teachers: DataFrame) -> DataFrame:
    calls = calls_of(staged, "teachers", "insert", "replace")
    calls = key_taken(calls, teachers, "matricule", "staff_no", "_dup_staff")
    calls = key_taken(calls, teachers, "email", "email", "_dup_email")
    taken = [("matricule", F.col("_dup_staff")), ("email", F.col("_dup_email"))]
    return _finish(_with_errors(calls, body_rules("teachers") + taken))


def validate_rooms(staged: DataFrame, rooms: DataFrame) -> DataFrame:
    calls = key_taken(calls_of(staged, "rooms", "insert", "replace"), rooms, "code", "code", "_dup")
    return _finish(_with_errors(calls, [*body_rules("rooms"), ("code", F.col("_dup"))]))


def absence_rules() -> list[tuple[str, Column]]:
    first = parse.to_date_strict(field("date_debut"))
    last = parse.to_date_strict(field("date_fin"))
    return [
        ("enseignant_id", _required_int("enseignant_id")),
        ("date_debut", _empty("date_debut") | first.isNull()),
        ("date_fin", _empty("date_fin") | last.isNull() | (first.isNotNull() & (last < first))),
        ("motif", _not_in("motif", model.ABSENCE_REASONS)),
    ]


def validate_absences(staged: DataFrame) -> DataFrame:
    calls = calls_of(staged, "absences", "insert")
    return _finish(_with_errors(calls, absence_rules()))


def validate_accounts(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    return _unless_taken(calls_of(staged, "accounts", "insert", "replace"), accounts, "accounts", "email")


# ---------------------------------------------------------------- normalizers


def _trimmed(name: str) -> Column:
    return text.trim_text(field(name))


def normalize_teachers(staged: DataFrame, teachers: DataFrame) -> DataFrame:
    """Stored form of each valid teacher call."""
    valid = validate_teachers(staged, teachers).where("valid").select("seq")
    calls = calls_of(staged, "teachers", "insert", "replace").join(valid, "seq", "left_semi")
    return calls.select("seq", *teacher_values())


def teacher_values() -> list[Column]:
    return [
        text.ascii_upper(_trimmed("matricule")).alias("staff_no"),
        text.ascii_upper(_trimmed("nom")).alias("last_name"),
        text.upper_first(text.ascii_lower(_trimmed("prenom"))).alias("first_name"),
        text.ascii_lower(_trimmed("email")).alias("email"),
        F.coalesce(_trimmed("specialite"), F.lit("")).alias("specialty"),
        field("statut").alias("status"),
    ]


SLOT_COLUMNS = [
    "class_id", "subject_id", "teacher_id", "room_id", "weekday", "start_sec", "end_sec",
    "valid_from", "valid_to", "recurring", "status",
]


def slot_values(loose_times: bool = False) -> list[Column]:
    """Typed slot values from a slot call's body (nulls where the body is not valid)."""
    recurring = F.when(_missing("recurrent"), F.lit(True)).otherwise(~parse.is_false_flag(field("recurrent")))
    status = F.when(F.coalesce(field("statut"), F.lit("")) == "", F.lit(model.DEFAULT_SLOT_STATUS)).otherwise(
        field("statut")
    )
    return [
        _int("classe_id").alias("class_id"),
        _int("matiere_id").alias("subject_id"),
        _int("enseignant_id").alias("teacher_id"),
        _int("salle_id").alias("room_id"),
        _int("jour").try_cast("int").alias("weekday"),
        parse.time_to_sec(field("heure_debut"), loose_times).cast("int").alias("start_sec"),
        parse.time_to_sec(field("heure_fin"), loose_times).cast("int").alias("end_sec"),
        parse.to_date_strict(field("semaine_debut")).alias("valid_from"),
        parse.to_date_strict(field("semaine_fin")).alias("valid_to"),
        recurring.alias("recurring"),
        status.alias("status"),
    ]


def normalize_slots(staged: DataFrame) -> DataFrame:
    """Typed values of each valid slot call, with the defaults for recurrence and status."""
    calls = slot_errors(calls_of(staged, "slots", "insert", "replace"))
    return calls.where(F.size("errors") == 0).select("seq", *SLOT_COLUMNS)


# Stored columns produced by catalog_values, in order.
CATALOG_COLUMNS = {
    "programs": ["code", "label", "level", "head", "color"],
    "classes": ["name", "program_id", "headcount", "school_year"],
    "subjects": ["code", "title", "volume_hours", "course_type", "program_id"],
    "teachers": ["staff_no", "last_name", "first_name", "email", "specialty", "status"],
    "rooms": ["code", "room_type", "capacity", "equipment", "available"],
    "accounts": ["last_name", "first_name", "email", "role", "ref_id", "active"],
    "absences": ["teacher_id", "start_date", "end_date", "reason", "description", "status"],
}


def catalog_values(resource: str) -> list[Column]:
    """Stored column values of a program, class, subject, room, account or absence call."""
    if resource == "programs":
        return [
            text.ascii_upper(_trimmed("code")).alias("code"),
            _trimmed("libelle").alias("label"),
            field("niveau").alias("level"),
            F.coalesce(_trimmed("responsable"), F.lit("")).alias("head"),
            F.coalesce(_trimmed("couleur"), F.lit(model.DEFAULT_COLOR)).alias("color"),
        ]
    if resource == "classes":
        return [
            _trimmed("nom").alias("name"),
            _int("filiere_id").alias("program_id"),
            F.coalesce(_int("effectif"), F.lit(0)).try_cast("int").alias("headcount"),
            F.coalesce(_trimmed("annee_scolaire"), F.lit(model.DEFAULT_SCHOOL_YEAR)).alias("school_year"),
        ]
    if resource == "subjects":
        return [
            text.ascii_upper(_trimmed("code")).alias("code"),
            _trimmed("intitule").alias("title"),
            _int("volume_h").try_cast("int").alias("volume_hours"),
            field("type_cours").alias("course_type"),
            _int("filiere_id").alias("program_id"),
        ]
    if resource == "teachers":
        return teacher_values()
    if resource == "rooms":
        available = F.when(_missing("disponible"), F.lit(True)).otherwise(~parse.is_false_flag(field("disponible")))
        return [
            text.ascii_upper(_trimmed("code")).alias("code"),
            field("type_salle").alias("room_type"),
            _int("capacite").try_cast("int").alias("capacity"),
            F.coalesce(_trimmed("equipements"), F.lit("")).alias("equipment"),
            available.alias("available"),
        ]
    if resource == "accounts":
        ref = _int("ref_id")
        return [
            _trimmed("nom").alias("last_name"),
            _trimmed("prenom").alias("first_name"),
            text.ascii_lower(_trimmed("email")).alias("email"),
            field("role").alias("role"),
            F.when(ref != 0, ref).alias("ref_id"),
            F.lit(True).alias("active"),
        ]
    if resource == "absences":
        return [
            _int("enseignant_id").alias("teacher_id"),
            parse.to_date_strict(field("date_debut")).alias("start_date"),
            parse.to_date_strict(field("date_fin")).alias("end_date"),
            field("motif").alias("reason"),
            F.coalesce(_trimmed("description"), F.lit("")).alias("description"),
            F.lit(model.PENDING).alias("status"),
        ]
    raise ValueError(f"unknown resource {resource}")


def storable(resource: str) -> Column:
    """Whether a valid call's values fit their columns: a number too large for its column would leave it null."""
    values = dict(zip(CATALOG_COLUMNS[resource], catalog_values(resource)))
    required = [value.isNotNull() for name, value in values.items() if name not in model.NULLABLE[resource]]
    return reduce(Column.__and__, required)


def normalize_catalog(staged: DataFrame, snap) -> DataFrame:
    """Stored form of every valid program, class, subject, room, account and absence call that can be stored.

    One row per call: ``seq, resource`` and ``values``, a map from stored column to its text.
    """
    validators = {
        "programs": lambda: validate_programs(staged, snap.programs),
        "classes": lambda: validate_classes(staged, snap.programs),
        "subjects": lambda: validate_subjects(staged, snap.subjects, snap.programs),
        "rooms": lambda: validate_rooms(staged, snap.rooms),
        "accounts": lambda: validate_accounts(staged, snap.accounts),
        "absences": lambda: validate_absences(staged),
    }
    parts = []
    for resource, validator in validators.items():
        valid = validator().where("valid").select("seq")
        actions = ("insert",) if resource in ("absences", "accounts") else ("insert", "replace")
        calls = calls_of(staged, resource, *actions).join(valid, "seq", "left_semi").where(storable(resource))
        values = catalog_values(resource)
        names = CATALOG_COLUMNS[resource]
        as_map = F.create_map(*[x for n, c in zip(names, values) for x in (F.lit(n), c.cast("string"))])
        parts.append(calls.select("seq", F.lit(resource).alias("resource"), as_map.alias("values")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- references between calls and tables


# Body keys naming a parent, per resource and actions.
PARENT_KEYS = [
    ("slots", ("insert", "replace"), "classe_id", "classes"),
    ("slots", ("insert", "replace"), "matiere_id", "subjects"),
    ("slots", ("insert", "replace"), "enseignant_id", "teachers"),
    ("slots", ("insert", "replace"), "salle_id", "rooms"),
    ("classes", ("insert", "replace"), "filiere_id", "programs"),
    ("subjects", ("insert", "replace"), "filiere_id", "programs"),
    ("absences", ("insert",), "enseignant_id", "teachers"),
]


def missing_parents(staged: DataFrame, snap) -> DataFrame:
    """Calls whose numeric, positive foreign key names no row of its parent table: ``seq, field, value``."""
    checks = F.array(
        *[
            F.when(
                (F.col("resource") == resource) & F.col("action").isin(*actions),
                F.struct(F.lit(key).alias("field"), F.lit(parent).alias("parent"), _int(key).alias("value")),
            )
            for resource, actions, key, parent in PARENT_KEYS
        ]
    )
    refs = (
        staged.select("seq", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("r"))
        .select("seq", "r.field", "r.parent", "r.value")
        .where(F.col("value") > 0)
    )
    parents = None
    for name in ("programs", "classes", "subjects", "teachers", "rooms"):
        part = snap.table(name).select(F.lit(name).alias("parent"), F.col("id").alias("value"))
        parents = part if parents is None else parents.unionByName(part)
    return refs.join(parents, ["parent", "value"], "left_anti").select("seq", "field", "value")


# Unique body keys per resource: body key, stored table, stored column.
UNIQUE_BODY_KEYS = [
    ("programs", "code", "programs", "code"),
    ("subjects", "code", "subjects", "code"),
    ("rooms", "code", "rooms", "code"),
    ("teachers", "matricule", "teachers", "staff_no"),
    ("teachers", "email", "teachers", "email"),
    ("accounts", "email", "accounts", "email"),
]


def duplicate_keys(staged: DataFrame, snap) -> DataFrame:
    """Calls whose unique key already belongs to a different stored row: ``seq, field, existing_id``."""
    calls = calls_of(staged, None, "insert", "replace")
    checks = F.array(
        *[
            F.when(
                F.col("resource") == resource,
                F.struct(F.lit(key).alias("field"), F.lit(f"{table}.{column}").alias("slot"),
                         text.trim_text(field(key)).alias("value")),
            )
            for resource, key, table, column in UNIQUE_BODY_KEYS
        ]
    )
    probes = (
        calls.select("seq", "target_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("k"))
        .select("seq", "target_id", "k.field", "k.slot", text.collated(F.col("k.value")).alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
    )
    stored = None
    for _, _, table, column in UNIQUE_BODY_KEYS:
        part = snap.table(table).select(
            F.lit(f"{table}.{column}").alias("slot"), F.col("id").alias("existing_id"),
            text.collated(F.col(column)).alias("key"),
        )
        stored = part if stored is None else stored.unionByName(part)
    stored = stored.dropDuplicates(["slot", "existing_id", "key"])
    hits = probes.join(stored, ["slot", "key"]).where(
        F.col("existing_id") != F.coalesce(F.col("target_id"), F.lit(0))
    )
    return hits.select("seq", "field", "existing_id").distinct()


# ---------------------------------------------------------------- stored-rule checks


# Rules on single rows: rule, reported column, and what breaks it.
ORDER_RULES = {
    "slots": [
        ("weekday", "weekday", "weekday NOT BETWEEN 1 AND 6"),
        ("time_order", "end_sec", "end_sec <= start_sec"),
        ("date_order", "valid_to", "valid_to < valid_from"),
    ],
    "absences": [("date_order", "end_date", "end_date < start_date")],
}


def _row_violations(table: str, columns: list[str]) -> list[Column]:
    """``rule, column_name`` for every rule that can be told from one row alone; null where it is kept."""
    broken = [("null", c, F.col(c).isNull()) for c in columns if c not in model.NULLABLE[table]]
    broken += [("enum", c, ~F.col(c).isin(*values)) for (t, c), values in model.ENUM_COLUMNS.items() if t == table]
    broken += [(rule, c, F.expr(condition)) for rule, c, condition in ORDER_RULES.get(table, [])]
    return [F.when(is_broken, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for rule, c, is_broken in broken]


def validate_snapshot(snap) -> DataFrame:
    """Every (table, id, rule, column) violation of the stored rules in the eight tables.

    Each table is read once for all rules on single rows. Rules between rows look for offending values first: references
    and keys are reduced to distinct values before they are compared, and only the few values that break a rule are
    looked up in the rows again.
    """

    def facts(columns_of: dict[str, list[Column]]) -> DataFrame:
        """One row for each struct that is not null, with the ``table_name`` and ``id`` it is about."""
        return reduce(DataFrame.unionByName, (
            snap.table(t).select(F.lit(t).alias("table_name"), "id", F.inline(F.filter(F.array(*structs), lambda x: x.isNotNull())))
            for t, structs in columns_of.items()))

    def by_table(rows) -> dict[str, list]:
        return {t: [row for row in rows if row[0] == t] for t in dict.fromkeys(row[0] for row in rows)}

    alone = facts({t: _row_violations(t, snap.table(t).columns) for t in model.SNAPSHOT_TABLES})
    ids = reduce(DataFrame.unionByName, (snap.table(t).select(F.lit(t).alias("table_name"), "id") for t in model.SNAPSHOT_TABLES))
    repeated = ids.where("id IS NOT NULL").groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "table_name", "id", F.lit("duplicate_id").alias("rule"), F.lit("id").alias("column_name"))

    references = facts({t: [
        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.lit(parent).alias("parent"), F.col(c).alias("value")))
        for _, c, parent in keys] for t, keys in by_table(model.FOREIGN_KEYS).items()})
    missing = references.select("parent", "value").distinct().join(
        ids.select(F.col("table_name").alias("parent"), F.col("id").alias("value")), ["parent", "value"], "left_anti")
    orphans = references.join(missing, ["parent", "value"], "left_semi").withColumn("rule", F.lit("orphan"))

    keys = facts({t: [
        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), text.collated(F.col(c)).alias("key")))
        for _, c in columns] for t, columns in by_table(model.UNIQUE_KEYS).items()})
    same = ["table_name", "column_name", "key"]
    shared = keys.groupBy(*same).agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select(*same)
    clashing = keys.join(shared, same, "left_semi").withColumn("rule", F.lit("duplicate_key"))

    report = ["table_name", "id", "rule", "column_name"]
    return reduce(DataFrame.unionByName, (part.select(*report) for part in (alone, repeated, orphans, clashing))).distinct()


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the report returns.


def _snapshot_rules_sql() -> str:
    parts = []
    for table, ddl in model.SCHEMAS_DDL.items():
        for col in [c.strip().split()[0] for c in ddl.split(",")]:
            if col not in model.NULLABLE[table]:
                parts.append(f"SELECT '{table}', id, 'null', '{col}' FROM {table} WHERE {col} IS NULL")
        parts.append(
            f"SELECT '{table}', id, 'duplicate_id', 'id' FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
        )
    for (table, col), values in model.ENUM_COLUMNS.items():
        listed = ", ".join("'" + v + "'" for v in values)
        parts.append(f"SELECT '{table}', id, 'enum', '{col}' FROM {table} WHERE {col} NOT IN ({listed})")
    parts += [
        "SELECT 'slots', id, 'weekday', 'weekday' FROM slots WHERE weekday NOT BETWEEN 1 AND 6",
        "SELECT 'slots', id, 'time_order', 'end_sec' FROM slots WHERE end_sec <= start_sec",
        "SELECT 'slots', id, 'date_order', 'valid_to' FROM slots WHERE valid_to < valid_from",
        "SELECT 'absences', id, 'date_order', 'end_date' FROM absences WHERE end_date < start_date",
    ]
    for child, col, parent in model.FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', id, 'orphan', '{col}' FROM {child} c WHERE {col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
        )
    for table, col in model.UNIQUE_KEYS:
        key = f"strip_accents(lower(rtrim({{a}}.{col}, ' ')))"
        parts.append(
            f"SELECT DISTINCT '{table}', a.id, 'duplicate_key', '{col}' FROM {table} a JOIN {table} b "
            f"ON {key.format(a='a')} = {key.format(a='b')} AND a.id <> b.id"
        )
    body = "\nUNION\n".join(parts)
    return f"SELECT * FROM ({body}) t(table_name, id, rule, column_name)"


VALIDATE_SNAPSHOT_SQL = _snapshot_rules_sql()

_TRIM_SQL = "chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"
_CALLS_SQL = """
SELECT DISTINCT seq, resource, action, target_id, body FROM requests
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
"""


def _duplicate_keys_sql() -> str:
    parts = []
    for resource, key, table, column in UNIQUE_BODY_KEYS:
        value = f"trim(json_extract_string(c.body::JSON, '$.{key}'), {_TRIM_SQL})"
        parts.append(
            f"SELECT c.seq, '{key}' AS field, t.id AS existing_id FROM calls c JOIN {table} t "
            f"ON strip_accents(lower(rtrim(t.{column}, ' '))) = strip_accents(lower(rtrim({value}, ' '))) "
            f"WHERE c.resource = '{resource}' AND c.action IN ('insert', 'replace') "
            f"AND {value} <> '' AND t.id <> coalesce(c.target_id, 0)"
        )
    return f"WITH calls AS ({_CALLS_SQL}) " + " UNION ".join(parts)


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()


def _missing_parents_sql() -> str:
    number = r"'^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$'"
    parts = []
    for resource, actions, key, parent in PARENT_KEYS:
        raw = f"json_extract_string(c.body::JSON, '$.{key}')"
        listed = ", ".join(f"'{a}'" for a in actions)
        parts.append(
            f"SELECT c.seq, '{key}' AS field, "
            f"CASE WHEN regexp_matches({raw}, {number}) "
            f"THEN CAST(trunc(CAST(trim({raw}, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS BIGINT) "
            f"END AS value, '{parent}' AS parent "
            f"FROM calls c WHERE c.resource = '{resource}' AND c.action IN ({listed})"
        )
    refs = " UNION ALL ".join(parts)
    return (
        f"WITH calls AS ({_CALLS_SQL}), refs AS ({refs}) "
        "SELECT seq, field, value FROM refs r WHERE value > 0 AND NOT EXISTS ("
        "SELECT 1 FROM (SELECT 'programs' AS parent, id FROM programs UNION ALL SELECT 'classes', id FROM classes "
        "UNION ALL SELECT 'subjects', id FROM subjects UNION ALL SELECT 'teachers', id FROM teachers "
        "UNION ALL SELECT 'rooms', id FROM rooms) p WHERE p.parent = r.parent AND p.id = r.value)"
    )


MISSING_PARENTS_SQL = _missing_parents_sql()


def _slot_checks_sql() -> str:
    """Typed values and per-rule failures of slot insert and replace calls (DuckDB)."""
    num = r"'^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$'"

    def raw(k):
        return f"f['{k}']"

    def to_int(k):
        return (f"CASE WHEN regexp_matches({raw(k)}, {num}) THEN TRY_CAST(trunc(TRY_CAST(trim({raw(k)}, "
                f"chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS BIGINT) END")

    def empty(k):
        return f"({raw(k)} IS NULL OR {raw(k)} = '' OR {raw(k)} = '0')"

    def time(k):
        return (f"CASE WHEN regexp_full_match({raw(k)}, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') "
                f"THEN CAST(split_part({raw(k)}, ':', 1) AS INT) * 3600 + CAST(split_part({raw(k)}, ':', 2) AS INT) * 60 "
                f"+ coalesce(TRY_CAST(nullif(split_part({raw(k)}, ':', 3), '') AS INT), 0) END")

    def day(k):
        return (f"CASE WHEN regexp_full_match({raw(k)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {raw(k)} NOT LIKE '0000%' "
                f"THEN TRY_CAST(try_strptime({raw(k)}, '%Y-%m-%d') AS DATE) END")

    fields = (
        "CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN "
        "map_from_entries(list_filter(list_transform(json_keys(body::JSON), "
        "lambda k: {'key': k, 'value': CASE json_type(body::JSON, '$.\"' || k || '\"') "
        "WHEN 'NULL' THEN NULL ELSE json_extract_string(body::JSON, '$.\"' || k || '\"') END}), lambda e: e.value IS NOT NULL)) "
        "ELSE MAP {} END"
    )
    ids = {"classe_id": "class_id", "matiere_id": "subject_id", "enseignant_id": "teacher_id", "salle_id": "room_id"}
    typed = ", ".join(
        [f"{to_int(k)} AS {c}" for k, c in ids.items()]
        + [f"TRY_CAST({to_int('jour')} AS INT) AS weekday", f"{time('heure_debut')} AS start_sec",
           f"{time('heure_fin')} AS end_sec", f"{day('semaine_debut')} AS valid_from", f"{day('semaine_fin')} AS valid_to",
           f"CASE WHEN {raw('recurrent')} IS NULL THEN true ELSE {raw('recurrent')} NOT IN ('false', '0', '') END AS recurring",
           f"CASE WHEN coalesce({raw('statut')}, '') = '' THEN 'planifie' ELSE {raw('statut')} END AS status"]
    )
    rules = [f"CASE WHEN {empty(k)} OR {c} IS NULL OR {c} < 1 THEN '{k}' END" for k, c in ids.items()]
    rules += [
        f"CASE WHEN {empty('jour')} OR weekday IS NULL OR weekday NOT BETWEEN 1 AND 6 THEN 'jour' END",
        f"CASE WHEN {empty('heure_debut')} OR start_sec IS NULL THEN 'heure_debut' END",
        f"CASE WHEN {empty('heure_fin')} OR end_sec IS NULL OR (start_sec IS NOT NULL AND end_sec <= start_sec) THEN 'heure_fin' END",
        f"CASE WHEN {empty('semaine_debut')} OR valid_from IS NULL THEN 'semaine_debut' END",
        f"CASE WHEN {empty('semaine_fin')} OR valid_to IS NULL OR (valid_from IS NOT NULL AND valid_to < valid_from) THEN 'semaine_fin' END",
        f"CASE WHEN {raw('statut')} IS NOT NULL AND {raw('statut')} NOT IN ('planifie', 'confirme', 'annule') THEN 'statut' END",
    ]
    errors = "list_sort(list_filter([" + ", ".join(rules) + "], lambda x: x IS NOT NULL))"
    return (
        "WITH calls AS (SELECT DISTINCT seq, body FROM requests WHERE resource = 'slots' AND action IN ('insert', 'replace')), "
        f"parsed AS (SELECT seq, {fields} AS f FROM calls), "
        f"typed AS (SELECT seq, f, {typed} FROM parsed) "
        f"SELECT *, {errors} AS errors FROM typed"
    )


VALIDATE_SLOTS_SQL = f"SELECT seq, len(errors) = 0 AS valid, errors FROM ({_slot_checks_sql()})"

NORMALIZE_SLOTS_SQL = (
    "SELECT seq, class_id, subject_id, teacher_id, room_id, weekday, start_sec, end_sec, valid_from, valid_to, "
    f"recurring, status FROM ({_slot_checks_sql()}) WHERE len(errors) = 0"
)


def _absence_checks_sql() -> str:
    """Per-rule failures of leave-request submissions (DuckDB)."""
    num = r"'^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$'"

    def empty(k):
        return f"(f['{k}'] IS NULL OR f['{k}'] = '' OR f['{k}'] = '0')"

    def day(k):
        return (f"CASE WHEN regexp_full_match(f['{k}'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f['{k}'] NOT LIKE '0000%' "
                f"THEN TRY_CAST(try_strptime(f['{k}'], '%Y-%m-%d') AS DATE) END")

    fields = (
        "CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN "
        "map_from_entries(list_filter(list_transform(json_keys(body::JSON), "
        "lambda k: {'key': k, 'value': CASE json_type(body::JSON, '$.\"' || k || '\"') "
        "WHEN 'NULL' THEN NULL ELSE json_extract_string(body::JSON, '$.\"' || k || '\"') END}), lambda e: e.value IS NOT NULL)) "
        "ELSE MAP {} END"
    )
    number = (f"CASE WHEN regexp_matches(f['enseignant_id'], {num}) THEN TRY_CAST(trunc(TRY_CAST(trim(f['enseignant_id'], "
              "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS BIGINT) END")
    rules = [
        f"CASE WHEN {empty('enseignant_id')} OR ({number}) IS NULL THEN 'enseignant_id' END",
        f"CASE WHEN {empty('date_debut')} OR first IS NULL THEN 'date_debut' END",
        f"CASE WHEN {empty('date_fin')} OR last IS NULL OR (first IS NOT NULL AND last < first) THEN 'date_fin' END",
        "CASE WHEN f['motif'] IS NULL OR f['motif'] NOT IN ('Congé', 'Mission', 'Maladie', 'Autre') THEN 'motif' END",
    ]
    errors = "list_sort(list_filter([" + ", ".join(rules) + "], lambda x: x IS NOT NULL))"
    return (
        "WITH calls AS (SELECT DISTINCT seq, body FROM requests WHERE resource = 'absences' AND action = 'insert'), "
        f"parsed AS (SELECT seq, {fields} AS f FROM calls), "
        f"typed AS (SELECT seq, f, {day('date_debut')} AS first, {day('date_fin')} AS last FROM parsed) "
        f"SELECT seq, {errors} AS errors FROM typed"
    )


VALIDATE_ABSENCES_SQL = f"SELECT seq, len(errors) = 0 AS valid, errors FROM ({_absence_checks_sql()})"


_FIELDS_SQL = (
    "CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN "
    "map_from_entries(list_filter(list_transform(json_keys(body::JSON), "
    "lambda k: {'key': k, 'value': CASE json_type(body::JSON, '$.\"' || k || '\"') "
    "WHEN 'NULL' THEN NULL ELSE json_extract_string(body::JSON, '$.\"' || k || '\"') END}), lambda e: e.value IS NOT NULL)) "
    "ELSE MAP {} END"
)
_NUM_SQL = r"'^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$'"


def _f(k: str) -> str:
    return f"f['{k}']"


def _empty_sql(k: str) -> str:
    return f"({_f(k)} IS NULL OR {_f(k)} = '' OR {_f(k)} = '0')"


def _int_sql(k: str) -> str:
    return (f"CASE WHEN regexp_matches({_f(k)}, {_NUM_SQL}) THEN TRY_CAST(trunc(TRY_CAST(trim({_f(k)}, "
            f"chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS BIGINT) END")


def _taken_sql(k: str, table: str, column: str) -> str:
    value = f"trim({_f(k)}, {_TRIM_SQL})"
    return (f"EXISTS (SELECT 1 FROM {table} t WHERE t.id <> coalesce(c.target_id, 0) AND "
            f"strip_accents(lower(rtrim(t.{column}, ' '))) = strip_accents(lower(rtrim({value}, ' '))))")


def _validator_sql(resource: str, actions: tuple[str, ...], rules: list[tuple[str, str]], last: tuple[str, str] | None = None) -> str:
    """``seq, valid, errors`` from per-key failing conditions; ``last`` is checked only when nothing else fails."""
    listed = ", ".join(f"'{a}'" for a in actions)
    errors = "list_sort(list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{k}' END" for k, cond in rules) + "], lambda x: x IS NOT NULL))"
    body = (
        f"WITH calls AS (SELECT DISTINCT seq, target_id, body FROM requests WHERE resource = '{resource}' AND action IN ({listed})), "
        f"parsed AS (SELECT seq, target_id, {_FIELDS_SQL} AS f FROM calls), "
        f"checked AS (SELECT c.seq, c.target_id, c.f, {errors} AS errors FROM parsed c)"
    )
    if last is not None:
        key, cond = last
        final = f"CASE WHEN len(errors) = 0 AND {cond} THEN ['{key}'] ELSE errors END"
    else:
        final = "errors"
    return f"{body} SELECT seq, len(e) = 0 AS valid, e AS errors FROM (SELECT c.seq, {final} AS e FROM checked c)"


VALIDATE_ROOMS_SQL = _validator_sql("rooms", ("insert", "replace"), [
    ("code", f"{_empty_sql('code')} OR octet_length(encode({_f('code')})) > 15 OR {_taken_sql('code', 'rooms', 'code')}"),
    ("type_salle", f"{_f('type_salle')} IS NULL OR {_f('type_salle')} NOT IN ('Amphithéâtre', 'TD', 'TP/Labo', 'Projet')"),
    ("capacite", f"{_empty_sql('capacite')} OR ({_int_sql('capacite')}) IS NULL OR ({_int_sql('capacite')}) < 1"),
])

VALIDATE_CLASSES_SQL = _validator_sql("classes", ("insert", "replace"), [
    ("nom", f"{_empty_sql('nom')} OR octet_length(encode({_f('nom')})) > 50"),
    ("filiere_id", f"{_empty_sql('filiere_id')} OR ({_int_sql('filiere_id')}) IS NULL "
                   f"OR NOT EXISTS (SELECT 1 FROM programs p WHERE p.id = ({_int_sql('filiere_id')}))"),
    ("effectif", f"{_f('effectif')} IS NOT NULL AND (({_int_sql('effectif')}) IS NULL OR ({_int_sql('effectif')}) < 0)"),
])

VALIDATE_PROGRAMS_SQL = _validator_sql("programs", ("insert", "replace"), [
    ("code", f"{_empty_sql('code')} OR octet_length(encode({_f('code')})) > 10"),
    ("libelle", f"{_empty_sql('libelle')} OR octet_length(encode({_f('libelle')})) > 100"),
    ("niveau", f"{_f('niveau')} IS NULL OR {_f('niveau')} NOT IN ('B1', 'B2', 'B3', 'M1', 'M2')"),
    ("couleur", f"NOT {_empty_sql('couleur')} AND NOT regexp_full_match({_f('couleur')}, '#[0-9A-Fa-f]{{6}}')"),
], last=("code", _taken_sql("code", "programs", "code")))

_EMAIL_SQL = (
    r"'[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*"
    r"@[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)+'"
)

VALIDATE_SUBJECTS_SQL = _validator_sql("subjects", ("insert", "replace"), [
    ("code", f"{_empty_sql('code')} OR octet_length(encode({_f('code')})) > 10 OR {_taken_sql('code', 'subjects', 'code')}"),
    ("intitule", f"{_empty_sql('intitule')} OR octet_length(encode({_f('intitule')})) > 100"),
    ("volume_h", f"{_empty_sql('volume_h')} OR ({_int_sql('volume_h')}) IS NULL OR ({_int_sql('volume_h')}) < 1"),
    ("type_cours", f"{_f('type_cours')} IS NULL OR {_f('type_cours')} NOT IN ('CM', 'TD', 'TP', 'Projet')"),
    ("filiere_id", f"{_empty_sql('filiere_id')} OR ({_int_sql('filiere_id')}) IS NULL "
                   f"OR NOT EXISTS (SELECT 1 FROM programs p WHERE p.id = ({_int_sql('filiere_id')}))"),
])

VALIDATE_TEACHERS_SQL = _validator_sql("teachers", ("insert", "replace"), [
    ("matricule", f"{_f('matricule')} IS NULL OR NOT regexp_full_match({_f('matricule')}, '[Ee][Nn][Ss]-[0-9]{{3,6}}') "
                  f"OR {_taken_sql('matricule', 'teachers', 'staff_no')}"),
    ("nom", f"{_empty_sql('nom')} OR octet_length(encode({_f('nom')})) > 50"),
    ("prenom", f"{_empty_sql('prenom')} OR octet_length(encode({_f('prenom')})) > 50"),
    ("email", f"{_f('email')} IS NULL OR NOT regexp_full_match({_f('email')}, {_EMAIL_SQL}) "
              f"OR {_taken_sql('email', 'teachers', 'email')}"),
    ("statut", f"{_f('statut')} IS NULL OR {_f('statut')} NOT IN ('Permanent', 'Vacataire')"),
])

VALIDATE_ACCOUNTS_SQL = _validator_sql("accounts", ("insert", "replace"), [
    ("nom", _empty_sql("nom")),
    ("prenom", _empty_sql("prenom")),
    ("email", f"{_f('email')} IS NULL OR NOT regexp_full_match({_f('email')}, {_EMAIL_SQL})"),
    ("role", f"{_f('role')} IS NULL OR {_f('role')} NOT IN ('admin', 'responsable', 'enseignant', 'etudiant')"),
], last=("email", _taken_sql("email", "accounts", "email")))

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def _ascii_upper_sql(x: str) -> str:
    return f"translate({x}, '{_LOWER}', '{_UPPER}')"


def _ascii_lower_sql(x: str) -> str:
    return f"translate({x}, '{_UPPER}', '{_LOWER}')"


def _normalize_teachers_sql() -> str:
    def t(k):
        return f"trim({_f(k)}, {_TRIM_SQL})"

    first = _ascii_lower_sql(t("prenom"))
    return (
        "WITH calls AS (SELECT DISTINCT seq, body FROM requests WHERE resource = 'teachers' AND action IN ('insert', 'replace')), "
        f"parsed AS (SELECT seq, {_FIELDS_SQL} AS f FROM calls), "
        f"ok AS (SELECT seq FROM ({VALIDATE_TEACHERS_SQL}) WHERE valid) "
        f"SELECT p.seq, {_ascii_upper_sql(t('matricule'))} AS staff_no, {_ascii_upper_sql(t('nom'))} AS last_name, "
        f"{_ascii_upper_sql(f'substr({first}, 1, 1)')} || substr({first}, 2) AS first_name, "
        f"{_ascii_lower_sql(t('email'))} AS email, coalesce({t('specialite')}, '') AS specialty, {_f('statut')} AS status "
        "FROM parsed p JOIN ok USING (seq)"
    )


NORMALIZE_TEACHERS_SQL = _normalize_teachers_sql()
