"""Sharding, quality rules, url filter, classifier and mixing. All texts, labels and urls are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bellgrid.llm import mixing, quality_classifier, quality_rules, sharding, url_filter

DOCS = "doc_id bigint, text string, lang string, source string, extra string"


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, rng.randint(1, 60)), rng.choice(["en", "fr"]), rng.choice("aaab"), "x") for i in range(300)]
    rows += [(1000, None, None, None, None), (1001, "", "en", "a", None), (1002, " \n\t", "en", "a", ""), (5, rows[5][1], rows[5][2], rows[5][3], "x")]
    rows += [(1003, "word " * 5000, "en", "a", "long"), (1004, "a b c d e a b c d e f\nx y\nx y\n\né # $|", "en", None, "")]
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(docs):
    out = sharding.shard_documents(docs, dict.fromkeys(range(4), 1.0), dict.fromkeys(range(5), 1.0)).toPandas()
    assert len(out) == docs.count()
    for _, shard in out.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    moved = out[out["shard"] != out["grown_shard"]]
    assert len(moved) and set(moved["grown_shard"]) == {4}


def test_shard_sizes_and_checksums(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    for row in sharding.shard_documents(docs, {0: 1.0}, {0: 1.0, 1: 1.0}).collect():
        assert (row["size"], row["text_crc32"]) == (len(texts[row["doc_id"]]) + 1, zlib.crc32(texts[row["doc_id"]]))


def test_shards_follow_their_weights(spark):
    keys = spark.range(20_000).select(sharding.shard_of(F.col("id"), {0: 1.0, 1: 3.0}).alias("s")).groupBy("s").count()
    share = {r["s"]: r["count"] / 20_000 for r in keys.collect()}
    assert share[1] == pytest.approx(0.75, abs=0.02)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in quality_rules.measure(docs).collect():
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert found == plain_measures(texts[r["doc_id"]]), r["doc_id"]


def test_cutoffs_reject_junk_and_keep_the_risk(spark):
    rng = random.Random(4)
    good = [(i, made_up_text(rng, 40), "en", "a", "") for i in range(1500)]
    junk = [(i, made_up_text(rng, 40).replace(" ", "### "), "en", "a", "") for i in range(1500, 1800)]
    docs = spark.createDataFrame(good + junk, DOCS)
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1800)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, labels).collect()}
    assert all(kept[i] for i in range(1500)) and not any(kept[i] for i in range(1500, 1800))
    # Too few labels prove nothing, so nothing but the base rules applies.
    few = quality_rules.judge_documents(docs, labels.where("doc_id % 100 = 0"))
    assert few.where("kept = base_failed").count() == 0


def test_binomial_chance(spark):
    row = spark.range(1).select(*(
        F.exp(quality_rules._log_chance(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.1)) for k, n in ((0, 10), (2, 10), (3, 4)))).first()
    assert list(row) == pytest.approx([0.9**10, 0.9**10 + 10 * 0.1 * 0.9**9 + 45 * 0.01 * 0.9**8, 1 - 0.1**4])


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    rng = random.Random(5)
    labelled = [(f"http://{'win-casino' if b else 'news'}{rng.randint(0, 99)}.test/{i}", b) for i, b in enumerate([True, False] * 60)]
    urls = [None, "", "no scheme", "HTTP://Sub.Example.ORG/es/1?x#y", "http://a.org", "http://a.org/x", "http://big-casino7.test/q", "http://news5.test?a=/b", "x://h#://z/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    out = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, spark.createDataFrame(labelled, "url string, block boolean")).collect()}
    assert [(out[i]["host"], out[i]["path"]) for i in range(9)] == [
        ("", ""), ("", ""), ("", ""), ("sub.example.org", "/es/1"), ("a.org", ""), ("a.org", "/x"), ("big-casino7.test", "/q"), ("news5.test", ""), ("h", "")]
    assert [out[i]["rule"] for i in range(3, 6)] == ["example.org/es/", None, "org/"]
    assert [out[i]["verdict"] for i in (3, 5, 6, 7)] == ["block", "allow", "block", "allow"]
    unlabelled = url_filter.judge_urls(pages, rules, spark.createDataFrame([], "url string, block boolean"))
    assert unlabelled.where("rule IS NULL AND verdict != 'allow'").count() == 0


def test_classifier_tells_held_out_documents_apart(spark, docs):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, 30) if i % 2 else made_up_text(rng, 30).replace("a", "zz"), "en", "a", "") for i in range(400)]
    texts = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, quality int")
    model = quality_classifier.train(texts, labels)
    held_out = quality_classifier.score_documents(texts, model).where(quality_classifier.held_out(F.col("doc_id")))
    right = [r["predicted"] == r["doc_id"] % 2 for r in held_out.collect()]
    assert len(right) > 40 and sum(right) / len(right) > 0.95
    odd = quality_classifier.score_documents(docs.withColumn("score", F.lit("clash")), model)
    assert odd.where("score BETWEEN 0 AND 1").count() == docs.count()


def test_mix_fits_all_marginals(spark):
    cells = spark.createDataFrame(
        [("a", "en", "x", 900), ("a", "fr", "x", 100), ("b", "en", "y", 50), ("b", "fr", "x", 150), ("a", "en", "y", 20), ("b", "en", "x", 70), ("b", "de", "x", 0)],
        "source string, lang string, topic string, tokens bigint")
    out = mixing.rake(cells, targets={"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "fr": 0.4, "de": 0.0}}, sweeps=20).toPandas()
    for name, wanted in (("source", {"a": 0.5, "b": 0.5}), ("lang", {"en": 0.6, "fr": 0.4, "de": 0.0})):
        share = out.groupby(name)["weight"].sum() / out["weight"].sum()
        assert share.to_dict() == pytest.approx(wanted, abs=0.01)


def test_a_rare_value_does_not_shrink_the_mix(spark):
    rows = [(i, "word " * 50, "en" if i % 3 else "fr", "ab"[i % 7 == 0], "") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, "rare " * 300, None, "a", "")], DOCS)
    out = mixing.mix_documents(docs, budget=0.7).toPandas()
    assert out["tokens"][out["kept"]].sum() / out["tokens"].sum() == pytest.approx(0.7, abs=0.03)
    assert out.set_index("doc_id")["probability"][9000] == pytest.approx(1)
    # Targets that one source cannot fill: it is kept whole, and the other source fills the budget.
    short = mixing.mix_documents(docs, {"source": {"a": 0.5, "b": 0.5}}, budget=0.7).toPandas()
    assert short["tokens"][short["kept"]].sum() / short["tokens"].sum() == pytest.approx(0.7, abs=0.03)
    assert short["probability"][short["source"] == "b"].min() > 0.99


def test_mix_of_odd_and_empty_tables(docs):
    out = mixing.mix_documents(docs)
    assert out.count() == docs.count() and out.where("probability IS NULL OR probability > 1 OR kept IS NULL").count() == 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("job", [
    lambda d: sharding.shard_documents(d, {0: 1.0}, {0: 1.0, 1: 1.0}),
    lambda d: quality_rules.judge_documents(d, d.select("doc_id", F.lit(1).alias("quality"))),
    lambda d: quality_classifier.score_documents(d, quality_classifier.train(d, d.select("doc_id", F.lit(1).alias("quality")))),
])
def test_empty_tables(docs, job):
    assert job(docs.where("false")).count() == 0
