"""Who may do what: role rules for calls, sign-in matching, profiles and row visibility.

These jobs label and filter data; they are not a security boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.functions import parse, text
from bellgrid.sources.requests import calls_of, field

ANY_ROLE = "*"
A, R, T = "admin", "responsable", "enseignant"

# The API's role table: (resource, action, roles allowed); '*' is any non-null role.
ROLE_RULES = [
    *[(res, act, who) for res in ("programs", "classes", "subjects", "teachers")
      for act, who in (("insert", (A, R)), ("replace", (A, R)), ("delete", (A,)))],
    ("rooms", "insert", (A,)),
    ("rooms", "replace", (A,)),
    ("rooms", "delete", (A,)),
    ("slots", "insert", (A, R)),
    ("slots", "replace", (A, R)),
    ("slots", "status", (A, R)),
    ("slots", "delete", (A, R)),
    ("slots", "check", (ANY_ROLE,)),
    ("absences", "insert", (A, R, T)),
    ("absences", "status", (A, R)),
    ("absences", "delete", (ANY_ROLE,)),
    ("accounts", "insert", (A,)),
    ("accounts", "patch", (A,)),
    ("accounts", "delete", (A,)),
]


def role_rules(spark: SparkSession) -> DataFrame:
    rows = [(res, act, role) for res, act, roles in ROLE_RULES for role in roles]
    return spark.createDataFrame(rows, "resource string, action string, role string")


def allowed_column(calls: DataFrame) -> DataFrame:
    """Adds ``allowed`` to calls from the caller's role claim, resource and action.

    The rule table is a fixed list of a few dozen rows, broadcast to every task.
    """
    rules = F.broadcast(role_rules(calls.sparkSession).withColumnRenamed("role", "_role").withColumn("_ok", F.lit(True)))
    hit = calls.join(
        rules,
        (calls["resource"] == rules["resource"])
        & (calls["action"] == rules["action"])
        & calls["actor_role"].isNotNull()
        & ((rules["_role"] == calls["actor_role"]) | (rules["_role"] == ANY_ROLE)),
        "left",
    ).select(calls["*"], rules["_ok"])
    login = (F.col("resource") == "auth") & (F.col("action") == "login")
    return hit.withColumn("allowed", login | F.coalesce(F.col("_ok"), F.lit(False))).drop("_ok")


def authorize_changes(staged: DataFrame) -> DataFrame:
    """``seq, allowed`` for every distinct call."""
    return allowed_column(staged.select("seq", "resource", "action", "actor_role")).select("seq", "allowed")


def resolve_logins(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Classify each sign-in's email: invalid_email, unknown, disabled or ok."""
    calls = calls_of(staged, "auth", "login").select(
        "seq",
        text.trim_text(F.when(F.array_contains("text_keys", "email"), field("email"))).alias("email"),
    )
    keyed = accounts.select(
        F.col("id").alias("account_id"), "active", text.collated(F.col("email")).alias("_k")
    )
    joined = calls.join(keyed, text.collated(F.col("email")) == F.col("_k"), "left")
    # Two accounts may share an email ignoring case; keep the smallest id per call.
    joined = joined.groupBy("seq", "email").agg(F.min_by(F.struct("account_id", "active"), "account_id").alias("a"))
    valid = parse.is_email(F.col("email"))
    outcome = (
        F.when(~valid, F.lit("invalid_email"))
        .when(F.col("a.account_id").isNull(), F.lit("unknown"))
        .when(~F.col("a.active"), F.lit("disabled"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "seq", "email", outcome.alias("outcome"),
        F.when(valid, F.col("a.account_id")).alias("account_id"),
    )


def user_profiles(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profile of every active account that made a call; a stored ref_id of 0 reads as null."""
    callers = staged.where(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("id")).distinct()
    return (
        accounts.where(F.col("active"))
        .join(callers, "id", "left_semi")
        .select("id", "last_name", "first_name", "email", "role", F.nullif("ref_id", F.lit(0)).alias("ref_id"))
    )


def viewer_scope(accounts: DataFrame, viewer_id: int) -> int | None:
    """The teacher id a viewer is limited to, or None when the viewer sees every row."""
    row = accounts.where(F.col("id") == viewer_id).select("role", "ref_id").first()
    if row is None or row.role != model.ROLES[2] or row.ref_id in (None, 0):
        return None
    return int(row.ref_id)


def visible_absences(accounts: DataFrame, absences: DataFrame) -> DataFrame:
    """For every account, the number of leave requests it may see."""
    per_teacher = absences.groupBy(F.col("teacher_id").alias("ref_id")).agg(F.count(F.lit(1)).alias("own"))
    # Exactly one row: safe to broadcast.
    total = F.broadcast(absences.agg(F.count(F.lit(1)).alias("visible_count")))
    scoped = F.coalesce((F.col("role") == model.ROLES[2]) & (F.col("ref_id") != 0), F.lit(False))
    # Only teachers are looked up by reference; null and zero references would all meet in one group.
    own = accounts.where(scoped).select("id", "ref_id").join(per_teacher, "ref_id", "left").select(
        F.col("id").alias("viewer_id"), F.coalesce("own", F.lit(0)).cast("bigint").alias("visible_count"))
    return own.unionByName(accounts.where(~scoped).select(F.col("id").alias("viewer_id")).crossJoin(total))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the jobs return.

VISIBLE_ABSENCES_SQL = """
SELECT a.id AS viewer_id,
       CASE WHEN a.role = 'enseignant' AND a.ref_id IS NOT NULL AND a.ref_id <> 0
            THEN (SELECT count(*) FROM absences x WHERE x.teacher_id = a.ref_id)
            ELSE (SELECT count(*) FROM absences) END::BIGINT AS visible_count
FROM accounts a
"""

USER_PROFILES_SQL = """
SELECT id, last_name, first_name, email, role, nullif(ref_id, 0) AS ref_id FROM accounts
WHERE active AND id IN (SELECT actor_id FROM requests WHERE actor_id IS NOT NULL)
"""

AUTHORIZE_CHANGES_SQL = "WITH rules(resource, action, role) AS (VALUES " + ", ".join(
    f"('{res}', '{act}', '{role}')" for res, act, roles in ROLE_RULES for role in roles
) + """)
SELECT DISTINCT r.seq,
       (r.resource = 'auth' AND r.action = 'login') OR (r.actor_role IS NOT NULL AND EXISTS (
          SELECT 1 FROM rules u WHERE u.resource = r.resource AND u.action = r.action
          AND (u.role = r.actor_role OR u.role = '*'))) AS allowed
FROM requests r
"""

RESOLVE_LOGINS_SQL = r"""
WITH calls AS (
  SELECT DISTINCT seq, body FROM requests WHERE resource = 'auth' AND action = 'login'
), emails AS (
  SELECT seq,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   AND json_type(body::JSON, '$.email') = 'VARCHAR'
              THEN trim(json_extract_string(body::JSON, '$.email'), chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
         END AS email
  FROM calls
), matched AS (
  SELECT e.seq, e.email, min(a.id) AS account_id
  FROM emails e LEFT JOIN accounts a
    ON strip_accents(lower(rtrim(a.email, ' '))) = strip_accents(lower(rtrim(e.email, ' ')))
  GROUP BY e.seq, e.email
)
SELECT m.seq, m.email,
       CASE WHEN m.email IS NULL OR NOT regexp_full_match(m.email,
                 '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)+')
                 THEN 'invalid_email'
            WHEN m.account_id IS NULL THEN 'unknown'
            WHEN NOT a.active THEN 'disabled'
            ELSE 'ok' END AS outcome,
       CASE WHEN m.email IS NOT NULL AND regexp_full_match(m.email,
                 '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)+')
            THEN m.account_id END AS account_id
FROM matched m LEFT JOIN accounts a ON a.id = m.account_id
"""
