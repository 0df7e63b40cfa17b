"""Allow or block urls: host and path rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, learned from a small
table of labelled urls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

GRAM_SIZES = (3, 4)
FEATURES = 1 << 14
# The labelled table stays small: at most about this many urls are learned from.
TRAINING_URLS = 20_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z only)."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``(verdict, rule)`` that fits, as a struct; null when none does.

    A rule is a host and a path prefix like ``example.org/en/``; it fits that host and its subdomains.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def grams(host: Column, path: Column, sizes: Sequence[int] = GRAM_SIZES) -> Column:
    """Character n-grams of host and path; digits count as one sign, since numbers name pages and not kinds."""
    text = F.concat(F.lit("^"), host, F.regexp_replace(path, "[0-9]+", "0"), F.lit("$"))

    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, size))

    return F.concat(*(of(size) for size in sizes))


def train(labelled: DataFrame, most: int = TRAINING_URLS):
    """Fit the model on ``labelled`` (``host, path, block`` with 1.0 for block); None without both labels.

    At most about ``most`` rows are used, drawn by the url's hash, with an equal share of either label.
    """
    sizes = {row["block"]: row["n"] for row in labelled.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes.get(0.0) or not sizes.get(1.0):
        return None
    draw = F.shiftrightunsigned(F.xxhash64("host", "path"), 11) / F.lit(float(2**53))
    share = F.when(F.col("block") == 1.0, F.lit(most / 2 / sizes[1.0])).otherwise(F.lit(most / 2 / sizes[0.0]))
    weight = F.when(F.col("block") == 1.0, F.lit(max(1.0, sizes[0.0] / sizes[1.0]))).otherwise(
        F.lit(max(1.0, sizes[1.0] / sizes[0.0])))
    rows = labelled.where(draw < share).select("block", weight.alias("weight"), grams(F.col("host"), F.col("path")).alias("grams"))
    features = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(labelCol="block", weightCol="weight", regParam=0.01, maxIter=30)
    return learner.fit(features.transform(written(rows, "labelled-urls")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every page.

    Urls that a rule decides take its verdict; the model learned from ``labelled`` (``url``, boolean
    ``block``) judges the others, and allows them all when the labels are missing or all alike. A null url,
    or one without ``://``, has an empty host and path and is judged like the rest. Repeated rows are judged
    each.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    model = train(labelled.where("block IS NOT NULL").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("block").cast("double").alias("block")))
    if model is None:
        scored = parts.withColumn("block_probability", F.lit(0.0))
    else:
        features = HashingTF(inputCol="_grams", outputCol="features", numFeatures=FEATURES, binary=True)
        scored = model.transform(features.transform(parts.withColumn("_grams", grams(F.col("host"), F.col("path")))))
        scored = scored.withColumn("block_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("block_probability") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"), "block_probability",
    )
