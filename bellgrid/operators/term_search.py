"""Search for a whole table of terms at once, by the rules of the catalogue's search box.

Each term is looked up by its rarest run of three letters in a table of such runs, and only the rows found there are
compared with the whole term. Shorter terms, and those that wildcards cut into shorter runs, use runs of that length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellgrid.functions import text
from bellgrid.sources.snapshot import kept_table

RUN = 3


def _runs(value: Column, length: Column) -> Column:
    """All stretches of ``length`` characters in ``value``."""
    last = F.char_length(value) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substr(value, i, length))


def search_terms(rows: DataFrame, columns: Sequence[str], terms: DataFrame) -> DataFrame:
    """``term, id`` for each of the distinct, trimmed ``terms`` and each row in which a listed column contains it.

    Case and accents don't matter; '%' and '_' in a term are SQL wildcards. Null columns never match.
    """
    literal = F.split(text.fold(F.col("term")), "[%_]")
    length = F.least(F.lit(RUN), F.array_max(F.transform(literal, F.char_length)))
    asked = terms.select("term", literal.alias("_literal"), length.alias("_length")).select(
        "term", F.explode(F.array_distinct(F.flatten(F.transform("_literal", lambda part: _runs(part, F.col("_length")))))).alias("run"))
    folded = F.array_compact(F.array(*(text.fold(F.col(c)) for c in columns)))
    held = F.flatten(F.transform(folded, lambda value: F.flatten(F.array(*(_runs(value, F.lit(n)) for n in range(RUN + 1))))))
    postings = kept_table(rows.select("id", F.explode(F.array_distinct(held)).alias("run")).join(
        asked.select("run").distinct(), "run", "left_semi"), "term-postings")

    counts = postings.groupBy("run").agg(F.count(F.lit(1)).alias("_n"))
    # A run that no row holds rules its term out, so it counts as the rarest.
    rarest = asked.join(counts, "run", "left").groupBy("term").agg(
        F.min_by("run", F.struct(F.coalesce("_n", F.lit(0)), "run")).alias("run"))
    found = rarest.join(postings, "run").join(rows.select("id", *columns), "id")
    term = F.col("term")
    plain = ~term.rlike("[%_]")
    hits = (F.coalesce(F.when(plain, F.contains(text.fold(F.col(c)), text.fold(term))).otherwise(text.like_contains(F.col(c), term)), F.lit(False))
            for c in columns)
    return found.where(F.array_contains(F.array(*hits), True)).select("term", "id")


def match_specialties(teachers: DataFrame, subjects: DataFrame) -> DataFrame:
    """``term, subject_id``: the subjects whose code or title contains a specialty from the teachers' comma-separated lists."""
    pieces = teachers.select(F.explode(F.transform(F.split("specialty", ","), text.trim_text)).alias("term"))
    found = search_terms(subjects, ["code", "title"], pieces.where("term <> ''").distinct())
    return found.withColumnRenamed("id", "subject_id")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the job returns.

MATCH_SPECIALTIES_SQL = """
WITH terms AS (
    SELECT DISTINCT trim(piece, ' ' || chr(9) || chr(10) || chr(11) || chr(13)) AS term
    FROM (SELECT unnest(string_split(specialty, ',')) AS piece FROM teachers))
SELECT term, s.id AS subject_id FROM terms JOIN subjects s
    ON strip_accents(lower(s.code)) LIKE '%' || strip_accents(lower(term)) || '%'
    OR strip_accents(lower(s.title)) LIKE '%' || strip_accents(lower(term)) || '%'
WHERE term <> ''"""
