"""Interval-overlap joins between weekly bookings.

A booking is a rectangle on one weekday: the half-open time interval ``[start_sec, end_sec)``
times the closed date interval ``[valid_from, valid_to]``. Two bookings overlap when

    same weekday
    and a.start_sec  <  b.end_sec   and b.start_sec  <  a.end_sec
    and a.valid_from <= b.valid_to  and b.valid_from <= a.valid_to

Rows with reversed or empty ranges are taken as stored and go through the same predicate.

Plan. Each booking is expanded into *claims*, one per resource kind it books (teacher, room,
class). Claims are joined on ``(kind, resource_id, weekday, date bucket, time bucket)``: the date
range and the time of day are cut into fixed buckets and every claim is repeated in each bucket
its ranges touch. The equi-keys
keep the join a hash or sort-merge join (never a nested loop), the bucket splits a hot resource
(one room may hold a tenth of all bookings) into many small join groups, and the rest of the
predicate is a residual filter. Because a booking's range is short next to the whole calendar,
each group holds only the bookings that are live in that stretch of time.

A pair is reported once: in the bucket holding the later of the two range starts (for dates and
for times). Both ranges contain that point whenever they overlap, including rows whose range is
reversed, so the pair meets there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellgrid import model

# Default width of a date bucket, in days; near the typical length of a booking's range.
DATE_BUCKET_DAYS = 64

# Width of a time-of-day bucket, in seconds. Bookings at different times of the same day then
# meet in different join groups, so a crowded resource is cut by time as well as by date.
TIME_BUCKET_SEC = 4 * 3600

# Width of a date bucket where one partner is enough. The search ends at the first, so larger groups cost little, while
# narrow buckets would repeat each claim several times in the shuffle. Times of day are not cut at all.
FIRST_MATCH_DAYS = 512

# Lengths of date ranges, in days, by which stored claims are told apart when calls look them up.
STRETCH_DAYS = (64, 128, 256, 512, 4096)

SHAPE = ["weekday", "start_sec", "end_sec", "valid_from", "valid_to"]


def spread(df: DataFrame) -> DataFrame:
    """Deals bookings evenly by id before the claim expansion.

    Tables may come in few large files, and each claim is repeated in every bucket it touches; adaptive
    execution then picks the number of tasks from the real size.
    """
    return df.repartition("id")


def claims(bookings: DataFrame, kinds: Sequence[str] = tuple(model.KIND_ORDER), keep: Sequence[str] = ("id",)) -> DataFrame:
    """One row per booking and resource kind: ``kind, resource_id``, the kept columns and the shape."""
    pairs = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(model.KIND_COLUMNS[kind]).cast("bigint").alias("resource_id"))
            for kind in kinds
        ]
    )
    return bookings.select(F.inline(pairs), *keep, *SHAPE)


def _lo_day(prefix: str = "") -> Column:
    return F.unix_date(F.least(F.col(prefix + "valid_from"), F.col(prefix + "valid_to")))


def _hi_day(prefix: str = "") -> Column:
    return F.unix_date(F.greatest(F.col(prefix + "valid_from"), F.col(prefix + "valid_to")))


def in_date_buckets(df: DataFrame, bucket_days: int = DATE_BUCKET_DAYS) -> DataFrame:
    """Repeat each claim once per date bucket its range touches (``dbucket``).

    Ranges are taken from their smaller to their larger end, so reversed rows are covered too.
    """
    first = F.floor(_lo_day() / bucket_days)
    last = F.floor(_hi_day() / bucket_days)
    return df.withColumn("dbucket", F.explode(F.sequence(first, last)))


def bucketed(df: DataFrame, bucket_days: int = DATE_BUCKET_DAYS) -> DataFrame:
    """Repeat each claim once per date bucket and time bucket its ranges touch (``dbucket``, ``tbucket``)."""
    t_first = F.floor(F.least("start_sec", "end_sec") / TIME_BUCKET_SEC)
    t_last = F.floor(F.greatest("start_sec", "end_sec") / TIME_BUCKET_SEC)
    return in_date_buckets(df, bucket_days).withColumn("tbucket", F.explode(F.sequence(t_first, t_last)))


def dealt_once(stored: DataFrame, widths: Sequence[int] = STRETCH_DAYS) -> DataFrame:
    """Puts each claim into one stretch of the calendar, by the length and the start of its range (``width, stretch``).

    The other side of the join then looks into every stretch that may hold a partner: see :func:`looking_up`.
    """
    lo, days = _lo_day(), _hi_day() - _lo_day()
    width, stretch = F.when(F.lit(False), F.lit(0)), F.when(F.lit(False), F.lit(0).cast("bigint"))
    for w in widths:
        width, stretch = width.when(days <= w, w), stretch.when(days <= w, F.floor(lo / w))
    return stored.select("*", width.otherwise(0).alias("width"), stretch.otherwise(0).alias("stretch"))


def looking_up(calls: DataFrame, widths: Sequence[int] = STRETCH_DAYS) -> DataFrame:
    """Repeats each claim in every stretch where :func:`dealt_once` may have put a claim whose range meets its own.

    A range of at most ``w`` days that reaches into ``[lo, hi]`` starts no more than ``w`` days before ``lo``. Ranges longer
    than all widths lie together.
    """
    def places(w: int) -> Column:
        reached = F.sequence(F.floor(_lo_day() / w) - 1, F.floor(_hi_day() / w))
        return F.transform(reached, lambda s: F.struct(F.lit(w).alias("width"), s.alias("stretch")))

    rest = F.array(F.struct(F.lit(0).alias("width"), F.lit(0).cast("bigint").alias("stretch")))
    return calls.select("*", F.inline(F.concat(rest, *map(places, widths))))


def overlap_condition(a: str, b: str) -> Column:
    """The overlap predicate between two column prefixes (weekday equality comes from the join key)."""
    return (
        (F.col(a + "start_sec") < F.col(b + "end_sec"))
        & (F.col(b + "start_sec") < F.col(a + "end_sec"))
        & (F.col(a + "valid_from") <= F.col(b + "valid_to"))
        & (F.col(b + "valid_from") <= F.col(a + "valid_to"))
    )


def _prefixed(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keys else prefix + c) for c in df.columns])


KEYS = ["kind", "resource_id", "weekday", "dbucket", "tbucket"]
LOOKUP_KEYS = ["kind", "resource_id", "weekday", "width", "stretch"]


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    bucket_days: int = DATE_BUCKET_DAYS,
    extra: Column | None = None,
) -> DataFrame:
    """Every (left claim, right claim) pair that shares kind, resource and weekday and overlaps.

    Columns: ``kind, resource_id, weekday`` and every other column of each side prefixed with
    ``a_`` (left) or ``b_`` (right). ``extra`` is an additional filter over those prefixed columns.
    Each matching pair appears exactly once.
    """
    a = _prefixed(bucketed(left, bucket_days), "a_", KEYS)
    b = _prefixed(bucketed(right, bucket_days), "b_", KEYS)
    anchor = F.floor(
        F.greatest(
            F.unix_date(F.least("a_valid_from", "a_valid_to")),
            F.unix_date(F.least("b_valid_from", "b_valid_to")),
        )
        / bucket_days
    )
    t_anchor = F.floor(
        F.greatest(F.least("a_start_sec", "a_end_sec"), F.least("b_start_sec", "b_end_sec")) / TIME_BUCKET_SEC
    )
    cond = overlap_condition("a_", "b_") & (F.col("dbucket") == anchor) & (F.col("tbucket") == t_anchor)
    if extra is not None:
        cond = cond & extra
    # The planner's estimate leaves out how often claims are repeated, so it might broadcast a very large side.
    joined = a.join(b.hint("merge"), KEYS, "inner").where(cond)
    return joined.drop("dbucket", "tbucket")


def stored_partners(calls: DataFrame, stored: DataFrame, extra: Column | None = None) -> DataFrame:
    """The pairs of :func:`overlap_pairs`, for a batch of calls against a whole table.

    Calls are few next to stored claims, so only calls are repeated: every stored claim is shuffled once. Each stored claim
    is followed by all the calls that it meets, so its columns repeat from row to row and take hardly any room when written.
    """
    a, b = _prefixed(looking_up(calls), "a_", LOOKUP_KEYS), _prefixed(dealt_once(stored), "b_", LOOKUP_KEYS)
    cond = overlap_condition("a_", "b_")
    return b.join(a.hint("merge"), LOOKUP_KEYS).where(cond if extra is None else cond & extra).drop("width", "stretch")


def met_by_calls(calls: DataFrame, stored: DataFrame, extra: Column | None = None) -> DataFrame:
    """The stored claims that have a partner in :func:`stored_partners`, each once and with its own columns only.

    Few stored claims are met by any call, so what is only needed for those is better looked up afterwards.
    """
    a, b = _prefixed(looking_up(calls), "a_", ()), _prefixed(dealt_once(stored), "b_", LOOKUP_KEYS)
    cond = overlap_condition("a_", "b_")
    keys = [F.col(k) == F.col("a_" + k) for k in LOOKUP_KEYS]
    met = b.join(a.hint("merge"), [*keys, cond if extra is None else cond & extra], "left_semi")
    return met.select(*(F.col(c if c in LOOKUP_KEYS else "b_" + c).alias(c) for c in stored.columns))


def overlapping_claims(
    left: DataFrame,
    right: DataFrame,
    bucket_days: int = FIRST_MATCH_DAYS,
    distinct_ids: bool = False,
    extra: Column | None = None,
    skip_same_id: bool = True,
    stored_right: bool = False,
) -> DataFrame:
    """Left claims that overlap at least one right claim (with a different ``id`` by default).

    A semi join: each left row stops at its first match, so a crowded group costs little when
    most of its rows clash. ``extra`` is a further condition over the ``a_`` (left) and ``b_``
(right) prefixed columns.
    Returns the left columns, once per matching date bucket (``distinct_ids`` keeps one row per
    kind and id). ``stored_right``: the left side is a batch of calls and the right side a whole table, whose claims are
    then shuffled once, as in :func:`stored_partners`.
    """
    shared = LOOKUP_KEYS if stored_right else [k for k in KEYS if k != "tbucket"]
    a = _prefixed(looking_up(left) if stored_right else in_date_buckets(left, bucket_days), "a_", shared)
    b = _prefixed(dealt_once(right) if stored_right else in_date_buckets(right, bucket_days), "b_", ())
    keys = [F.col(k) == F.col("b_" + k) for k in shared]
    cond = overlap_condition("a_", "b_")
    if skip_same_id:
        cond = cond & (F.col("a_id") != F.col("b_id"))
    if extra is not None:
        cond = cond & extra
    hits = a.join(b.hint("merge"), keys + [cond], "left_semi")
    out = hits.select(*[F.col(c if c in shared else "a_" + c).alias(c) for c in left.columns])
    return out.dropDuplicates(["kind", "id"]) if distinct_ids else out


def clashing_claims(claims: DataFrame, bucket_days: int = FIRST_MATCH_DAYS) -> DataFrame:
    """Claims of one table that overlap another one of the same table, once per date bucket in which they do.

    Both sides of the join are the same columns of the same rows, so they are shuffled once for both.
    """
    rows = in_date_buckets(claims, bucket_days)
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in KEYS if k != "tbucket"]
    cond = overlap_condition("a.", "b.") & (F.col("a.id") != F.col("b.id"))
    return rows.alias("a").join(rows.alias("b").hint("merge"), [*same, cond], "left_semi").select(*claims.columns)
