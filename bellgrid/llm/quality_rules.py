"""Quality rules whose cutoffs keep the number of good documents they reject under control.

Each rule compares one measured share with a cutoff. Cutoffs are not set by hand: labelled documents tell,
per language, how many good ones every possible cutoff would reject, and an exact binomial test tells
whether the true rate can still be above the allowed risk. Only cutoffs that pass with the significance
level divided by the number of all tests are used, so all chosen cutoffs hold together.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The measured shares, in percent, and the cutoffs tried for each: a share above the cutoff rejects the document.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
CUTOFFS = (0.5, 1.0, 2.0, 3.0, 5.0, 8.0, 12.0, 20.0, 35.0, 50.0)

# One rule may reject at most this share of a language's good documents; the significance covers all tests together.
RISK = 0.01
SIGNIFICANCE = 0.05
# A rule is used where it rejects bad documents at least this many times as often as good ones.
LIFT = 5.0


def _window_hashes(words: Column, width: int) -> Column:
    """One hash per window of ``width`` words; ``words`` must be a plain column, since it is read ``width`` times."""
    count = F.greatest(F.size(words) - width + 1, F.lit(0))
    shifted = F.arrays_zip(*(F.slice(words, i + 1, count) for i in range(width)))
    return F.transform(shifted, lambda w: F.xxhash64(*(w[str(i)] for i in range(width))))


def _shift(items: Column, empty: Column) -> tuple[Column, Column]:
    """``items`` moved one place to the right and one to the left, with ``empty`` in the free place."""
    size = F.greatest(F.size(items) - 1, F.lit(0))
    return F.concat(F.array(empty), F.slice(items, 1, size)), F.concat(F.slice(items, 2, size), F.array(empty))


def measure(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc_id, lang``, the counts and ``base_failed`` for every whole text; a null text has no words.

    Words in repeated windows: windows are sorted by hash and place, those with an equal neighbour are
    repeats, and in order of place each covers ``width`` words or as many as lie before the next. Only
    texts with fewer distinct windows than windows go through the sort.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = documents.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"))
    df = df.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("words"), width).alias("windows"),
    )
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    df = df.withColumn("placed", F.when(some, placed)).drop("windows")
    nothing = F.lit(None).cast("struct<hash:bigint,place:int>")
    left, right = _shift(F.col("placed"), nothing)
    df = df.withColumns({"left": left, "right": right})
    twice = F.filter(F.arrays_zip("placed", "left", "right"), lambda w: (
        w["placed"]["hash"].eqNullSafe(w["left"]["hash"]) | w["placed"]["hash"].eqNullSafe(w["right"]["hash"])))
    df = df.withColumn("places", F.array_sort(F.transform(twice, lambda w: w["placed"]["place"]))).drop("placed", "left", "right")
    df = df.withColumn("next", _shift(F.col("places"), F.lit(None).cast("int"))[1])
    covered = F.aggregate(
        F.arrays_zip("places", "next"), F.lit(0),
        lambda total, w: total + F.coalesce(F.least(w["next"] - w["places"], F.lit(width)), F.lit(width)),
    )
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places", "next")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed)


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, 100.0 * F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _log_chance(k: Column, n: Column, p: float) -> Column:
    """The logarithm of the binomial chance of at most ``k`` hits in ``n`` trials of probability ``p``.

    Terms follow from one another and are added as logarithms, so large samples do not underflow.
    """
    first = n * F.lit(math.log1p(-p))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + F.lit(math.log(p / (1 - p)))
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: s["total"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, significance: float = SIGNIFICANCE) -> DataFrame:
    """``lang, cutoffs`` (a map from rule to cutoff), learned from ``labels`` (``doc_id, quality``).

    A language, rule and cutoff is one test: with ``n`` good documents of which the cutoff rejects ``k``, a
    true rate above ``risk`` must be refuted by the exact chance of ``k`` or fewer. Where several cutoffs of
    a rule pass, the one that rejects most bad documents is taken. Without enough labels no cutoff passes.
    """
    levels = [F.when(F.col("share") > c, F.lit(1)).otherwise(F.lit(0)) for c in CUTOFFS]
    shares = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), _share(r).alias("share")) for r in RULES)))
    counted = (
        measured.where(~F.col("base_failed"))
        .join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
        .select(F.coalesce("lang", F.lit("")).alias("lang"), "quality", shares.alias("_s"))
        .select("lang", "quality", "_s.*")
        .groupBy("lang", "rule", reduce(lambda a, b: a + b, levels).alias("above"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    # From documents by how many cutoffs they exceed to the documents that each cutoff rejects.
    grid = F.explode(F.array(*(F.struct(F.lit(i + 1).alias("level"), F.lit(c).alias("cutoff")) for i, c in enumerate(CUTOFFS))))
    tests = (
        counted.select("*", grid.alias("_g")).select("*", "_g.*")
        .groupBy("lang", "rule", "cutoff")
        .agg(
            F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"),
            F.sum(F.when(F.col("above") >= F.col("level"), F.col("good")).otherwise(0)).alias("good_hit"),
            F.sum(F.when(F.col("above") >= F.col("level"), F.col("bad")).otherwise(0)).alias("bad_hit"),
        )
        .withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
        .where(F.col("good_hit") < risk * F.col("n_good"))
    )
    passed = tests.where(
        (_log_chance(F.col("good_hit"), F.col("n_good"), risk) <= F.log(F.lit(significance) / F.col("tests")))
        & (F.col("bad_hit") > 0)
        & (F.col("bad_hit") * F.col("n_good") >= LIFT * F.col("good_hit") * F.col("n_bad"))
    )
    best = passed.groupBy("lang", "rule").agg(F.max_by("cutoff", F.struct("bad_hit", "cutoff")).alias("cutoff"))
    return best.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts, ``base_failed``, the names of the rules that ``rejected`` it, and ``kept``.

    Languages without chosen cutoffs, null ones included, are judged by the base rules only. Repeated rows
    are judged each.
    """
    measured = written(measure(documents), "quality-measures")
    cutoffs = written(choose_cutoffs(measured, labels), "quality-cutoffs").withColumnRenamed("lang", "_lang")
    hits = F.array_compact(F.array(*(
        F.when(_share(r) > F.try_element_at("cutoffs", F.lit(r)), F.lit(r)) for r in RULES)))
    return (
        measured.join(cutoffs, F.coalesce("lang", F.lit("")) == F.col("_lang"), "left")
        .withColumn("rejected", hits)
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected") == 0))
        .drop("_lang", "cutoffs")
    )
