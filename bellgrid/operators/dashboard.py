"""Dashboard figures: totals, this week's statuses, conflicts, program load, top teachers, pending requests.

Each figure is a small aggregate. One-row figures are combined on a constant key; every side
of those joins holds exactly one row, so broadcasting them is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid import model
from bellgrid.operators import conflicts
from bellgrid.operators.catalog import usage_count
from bellgrid.operators.ordering import number_rows
from bellgrid.operators.schedule import active_slots, in_week, week_bounds


def _count() -> Column:
    return F.count(F.lit(1))


def entity_totals(programs: DataFrame, classes: DataFrame, subjects: DataFrame, teachers: DataFrame,
                  rooms: DataFrame) -> DataFrame:
    parts = [
        programs.agg(_count().alias("programs")),
        classes.agg(_count().alias("classes")),
        subjects.agg(_count().alias("subjects")),
        teachers.agg(_count().alias("teachers")),
        rooms.agg(_count().alias("rooms"), F.count_if(F.col("available")).alias("available_rooms")),
    ]
    return one_row(parts)


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Side-by-side combination of one-row frames (each side is a single row, broadcast)."""
    out = parts[0].withColumn("_one", F.lit(1))
    for part in parts[1:]:
        out = out.join(F.broadcast(part.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def status_counts(slots: DataFrame) -> list[Column]:
    return [
        F.count_if(F.col("status") == s).alias(s) for s in model.SLOT_STATUSES
    ] + [_count().alias("total")]


def week_status_counts(slots: DataFrame, as_of: dt.date) -> DataFrame:
    monday, sunday = week_bounds(as_of)
    week = slots.where(in_week(F.lit(monday), F.lit(sunday)))
    return week.agg(*status_counts(week))


def pending_absences(absences: DataFrame) -> DataFrame:
    return absences.agg(F.count_if(F.col("status") == model.PENDING).alias("pending"))


def program_distribution(programs: DataFrame, classes: DataFrame, slots: DataFrame) -> DataFrame:
    """Per program: active slots of its classes and its classes, busiest first."""
    per_class = usage_count(classes.select("id", "program_id"), active_slots(slots), "class_id")
    per_program = per_class.groupBy(F.col("program_id").alias("_pid")).agg(
        F.sum("slot_count").alias("slot_count"), _count().alias("class_count")
    )
    rows = programs.join(per_program, programs["id"] == per_program["_pid"], "left").select(
        "id", "code", "label", "color",
        F.coalesce("slot_count", F.lit(0)).cast("bigint").alias("slot_count"),
        F.coalesce("class_count", F.lit(0)).cast("bigint").alias("class_count"),
    )
    out = number_rows(rows, [F.col("slot_count").desc(), F.col("id")])
    return out.select(F.col("position").cast("int"), "id", "code", "label", "color", "slot_count", "class_count")


def week_slot_counts(slots: DataFrame, as_of: dt.date) -> DataFrame:
    monday, sunday = week_bounds(as_of)
    week = active_slots(slots).where(in_week(F.lit(monday), F.lit(sunday)))
    return week.groupBy("teacher_id").agg(_count().alias("slot_count"))


def top_teachers(teachers: DataFrame, slots: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """The k teachers with the most active slots in the week (slots, not hours); ties by smaller id."""
    counts = week_slot_counts(slots, as_of)
    rows = teachers.join(counts, teachers["id"] == counts["teacher_id"], "left").select(
        "id", "last_name", "first_name", "staff_no", "status",
        F.coalesce("slot_count", F.lit(0)).cast("bigint").alias("slot_count"),
    )
    # A distributed top-k: each partition keeps its best k, then k rows are merged.
    top = rows.orderBy(F.col("slot_count").desc(), "id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("slot_count").desc(), "id")).cast("int"))
    return ranked.select("rank", "id", "last_name", "first_name", "staff_no", "status", "slot_count")


def week_starts(spark, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """One row per Monday from ``first_monday`` to ``last_monday``, generated by Spark."""
    days = (last_monday - first_monday).days // 7
    return spark.range(0, days + 1).select(
        F.date_add(F.lit(first_monday), (F.col("id") * 7).cast("int")).alias("week_start")
    )


def slot_weeks(slots: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Each slot once per week it belongs to: its range contains the week's Monday or its Sunday."""
    lo = F.greatest(F.date_sub(F.col("valid_from"), 6), F.lit(first_monday))
    hi = F.least(F.col("valid_to"), F.lit(last_monday))
    # First Monday on or after lo (weeks start on Monday).
    first = F.date_add(F.date_trunc("week", lo).cast("date"), F.when(F.dayofweek(lo) == 2, 0).otherwise(7))
    mondays = F.when(first <= hi, F.sequence(first, hi, F.expr("INTERVAL 7 DAYS")))
    exploded = slots.where(F.col("valid_from") <= F.col("valid_to")).select(
        "*", F.explode(mondays).alias("week_start")
    )
    return exploded.where(
        F.col("week_start").between(F.col("valid_from"), F.col("valid_to"))
        | F.date_add(F.col("week_start"), 6).between(F.col("valid_from"), F.col("valid_to"))
    )


def weekly_status_series(slots: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Week status counts for every week of the span, weeks without slots included."""
    weeks = slot_weeks(slots.select("status", "valid_from", "valid_to"), first_monday, last_monday)
    counts = weeks.groupBy("week_start").agg(*status_counts(weeks))
    out = week_starts(slots.sparkSession, first_monday, last_monday).join(counts, "week_start", "left")
    return out.select(
        "week_start", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in model.SLOT_STATUSES + ["total"]]
    )


def weekly_top_teachers(teachers: DataFrame, slots: DataFrame, first_monday: dt.date, last_monday: dt.date,
                        k: int = 5) -> DataFrame:
    """For every week, the k teachers with the most active slots; teachers with none fill by id."""
    weeks = slot_weeks(active_slots(slots).select("teacher_id", "valid_from", "valid_to"), first_monday, last_monday)
    counts = weeks.groupBy("week_start", "teacher_id").agg(_count().alias("slot_count"))
    rank_w = Window.partitionBy("week_start").orderBy(F.col("slot_count").desc(), "teacher_id")
    # row_number() <= k lets Spark keep only k rows per week in each partition before the shuffle.
    busy = counts.withColumn("_r", F.row_number().over(rank_w)).where(F.col("_r") <= k).drop("_r")
    # The k smallest teacher ids (a distributed top-k, k rows) fill weeks with fewer than k busy teachers.
    smallest = teachers.select(F.col("id").alias("teacher_id")).orderBy("teacher_id").limit(k)
    smallest = smallest.agg(F.collect_list("teacher_id").alias("ids")).withColumn("_one", F.lit(1))
    fill = (
        week_starts(slots.sparkSession, first_monday, last_monday)
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(smallest), "_one")
        .select("week_start", F.explode("ids").alias("teacher_id"))
        .join(counts, ["week_start", "teacher_id"], "left")
        .select("week_start", "teacher_id", F.coalesce("slot_count", F.lit(0)).cast("bigint").alias("slot_count"))
    )
    candidates = busy.unionByName(fill).dropDuplicates(["week_start", "teacher_id"])
    ranked = candidates.withColumn("rank", F.row_number().over(rank_w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("week_start", "rank", "teacher_id", F.col("slot_count").cast("bigint"))


def dashboard(programs: DataFrame, classes: DataFrame, subjects: DataFrame, teachers: DataFrame, rooms: DataFrame,
              slots: DataFrame, absences: DataFrame, as_of: dt.date, generated_at: dt.datetime) -> DataFrame:
    """The whole dashboard in one row, every figure from the same snapshot."""
    monday, sunday = week_bounds(as_of)
    totals = entity_totals(programs, classes, subjects, teachers, rooms)
    week = week_status_counts(slots, as_of)
    conflict = conflicts.conflict_count(slots)
    dist = program_distribution(programs, classes, slots).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "code", "label", "color", "slot_count", "class_count"))),
            lambda x: F.struct(x["code"].alias("code"), x["label"].alias("label"), x["color"].alias("color"),
                               x["slot_count"].alias("slot_count"), x["class_count"].alias("class_count")),
        ).alias("programs")
    )
    top = top_teachers(teachers, slots, as_of).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "last_name", "first_name", "staff_no", "status", "slot_count"))),
            lambda x: F.struct(x["last_name"].alias("last_name"), x["first_name"].alias("first_name"),
                               x["staff_no"].alias("staff_no"), x["status"].alias("status"),
                               x["slot_count"].alias("slot_count")),
        ).alias("top_teachers")
    )
    pending = pending_absences(absences)
    parts = [
        totals.select(F.struct(*totals.columns).alias("totals")),
        week.select(F.struct(*week.columns).alias("week")),
        conflict,
        dist,
        top,
        pending.select(F.col("pending").alias("pending_absences")),
    ]
    out = one_row(parts)
    return out.select(
        F.lit(monday).alias("week_start"), F.lit(sunday).alias("week_end"), "totals", "week", "conflict_count",
        "programs", "top_teachers", "pending_absences", F.lit(generated_at).cast("timestamp").alias("generated_at"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the jobs return.

ENTITY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM programs)::BIGINT AS programs, (SELECT count(*) FROM classes)::BIGINT AS classes,
       (SELECT count(*) FROM subjects)::BIGINT AS subjects, (SELECT count(*) FROM teachers)::BIGINT AS teachers,
       (SELECT count(*) FROM rooms)::BIGINT AS rooms,
       (SELECT count(*) FROM rooms WHERE available)::BIGINT AS available_rooms
"""

_IN_WEEK_SQL = (
    "((valid_from <= {m} AND valid_to >= {m}) OR (valid_from <= {m} + 6 AND valid_to >= {m} + 6))"
)

WEEK_STATUS_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'planifie')::BIGINT AS planifie,
       count(*) FILTER (WHERE status = 'confirme')::BIGINT AS confirme,
       count(*) FILTER (WHERE status = 'annule')::BIGINT AS annule,
       count(*)::BIGINT AS total
FROM slots WHERE {_IN_WEEK_SQL.format(m="DATE '2024-03-11'")}
"""

PENDING_ABSENCES_SQL = "SELECT count(*) FILTER (WHERE status = 'en_attente')::BIGINT AS pending FROM absences"

PROGRAM_DISTRIBUTION_SQL = """
WITH per_class AS (
  SELECT c.id, c.program_id, (SELECT count(*) FROM slots s WHERE s.class_id = c.id AND s.status <> 'annule') AS n
  FROM classes c
), per_program AS (
  SELECT program_id, sum(n)::BIGINT AS slot_count, count(*)::BIGINT AS class_count FROM per_class GROUP BY program_id
)
SELECT CAST(row_number() OVER (ORDER BY coalesce(slot_count, 0) DESC, p.id) AS INTEGER) AS position,
       p.id, p.code, p.label, p.color, coalesce(slot_count, 0)::BIGINT AS slot_count,
       coalesce(class_count, 0)::BIGINT AS class_count
FROM programs p LEFT JOIN per_program pp ON pp.program_id = p.id
"""

TOP_TEACHERS_SQL = f"""
WITH counts AS (
  SELECT teacher_id, count(*) AS n FROM slots
  WHERE status <> 'annule' AND {_IN_WEEK_SQL.format(m="DATE '2024-03-11'")} GROUP BY teacher_id
)
SELECT CAST(row_number() OVER (ORDER BY coalesce(n, 0) DESC, t.id) AS INTEGER) AS rank, t.id, t.last_name,
       t.first_name, t.staff_no, t.status, coalesce(n, 0)::BIGINT AS slot_count
FROM teachers t LEFT JOIN counts c ON c.teacher_id = t.id
ORDER BY slot_count DESC, t.id LIMIT 5
"""

_WEEKS_SQL = "SELECT CAST(w AS DATE) AS week_start FROM range(DATE '2019-09-02', DATE '2027-07-27', INTERVAL 7 DAY) t(w)"

WEEKLY_STATUS_SERIES_SQL = f"""
WITH weeks AS ({_WEEKS_SQL})
SELECT w.week_start,
       count(s.id) FILTER (WHERE s.status = 'planifie')::BIGINT AS planifie,
       count(s.id) FILTER (WHERE s.status = 'confirme')::BIGINT AS confirme,
       count(s.id) FILTER (WHERE s.status = 'annule')::BIGINT AS annule,
       count(s.id)::BIGINT AS total
FROM weeks w LEFT JOIN slots s
  ON (s.valid_from <= w.week_start AND s.valid_to >= w.week_start)
  OR (s.valid_from <= w.week_start + 6 AND s.valid_to >= w.week_start + 6)
GROUP BY w.week_start
"""

WEEKLY_TOP_TEACHERS_SQL = f"""
WITH weeks AS ({_WEEKS_SQL}),
counts AS (
  SELECT w.week_start, s.teacher_id, count(*) AS n FROM weeks w JOIN slots s
    ON s.status <> 'annule' AND ((s.valid_from <= w.week_start AND s.valid_to >= w.week_start)
    OR (s.valid_from <= w.week_start + 6 AND s.valid_to >= w.week_start + 6))
  GROUP BY ALL
),
grid AS (
  SELECT w.week_start, t.id AS teacher_id, coalesce(c.n, 0) AS n FROM weeks w CROSS JOIN teachers t
  LEFT JOIN counts c ON c.week_start = w.week_start AND c.teacher_id = t.id
),
ranked AS (
  SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n DESC, teacher_id) AS INTEGER) AS rank,
         teacher_id, n::BIGINT AS slot_count FROM grid
)
SELECT * FROM ranked WHERE rank <= 5
"""
