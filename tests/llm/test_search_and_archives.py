"""Web archives, hard negatives and ranked word search. All rows are made up for the tests."""

import gzip
import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from bellgrid.llm import lexical, negatives, warc


# ---------------------------------------------------------------- web archives

PAGES = [(i, f"https://example.org/{i}", f"<p>page {i % 7}</p>" * (i % 5)) for i in range(60)]
PAGES += [(100, None, None), (101, "", ""), (102, "https://example.org/é x\r\nWARC-Type: revisit", "é" * 50_000), PAGES[3], (None, "u", "only here")]


@pytest.mark.parametrize("least", [0, 20])
def test_archives_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "record_id bigint, url string, payload string, record_type string")
    warc.write_archives(pages, f"{tmp_path}/a", least_bytes=least)
    last = {}
    for page_id, _, html in PAGES:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    expected = Counter()
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        refers = last[html or ""] if len(payload) >= least and page_id is not None and last[html or ""] != page_id else None
        url = None if url is None else re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
        expected[page_id, "response" if refers is None else "revisit", refers, url, len(payload), warc.digest(payload), None if refers is not None else payload] += 1
    # Ranges far smaller than a record, and one for each whole file.
    for size in (1 << 30, 100):
        rows = warc.read_archives(spark, f"{tmp_path}/a", range_bytes=size).collect()
        assert Counter((*r[:6], None if r[6] is None else bytes(r[6])) for r in rows) == expected
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1") for f in Path(tmp_path).rglob("*.gz") if f.stat().st_size)


def test_archives_of_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "record_id bigint, url string, payload string"), f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").collect() == []


def test_what_only_looks_like_a_record_is_passed_over():
    real = warc.member(1, "u", b"x" * 100, None, "")
    data = warc.MAGIC + b"junk" + zlib.compressobj(wbits=31).flush() + gzip.compress(b"other") + real + real[:60]
    def read(at, length):
        return data[at : at + length]

    assert [warc.parse(r)[0] for r in warc.members(read, 0, len(data))] == [1]


# ---------------------------------------------------------------- hard negatives


def brute_negatives(rows, anchors):
    score = lambda a, b: int(np.dot(a, b))
    out = set()
    for a in anchors:
        others = [(-score(rows[a][0], v), i, label) for i, (v, label) in rows.items() if i != a]
        others.sort()
        for p, positive, _ in [o for o in others if o[2] == rows[a][1]][:5]:
            fit = [o for o in others if o[2] != rows[a][1] and 80 * -p <= 100 * -o[0] <= 100 * -p][:5]
            out |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("seed,width", [(0, 20), (1, 3)])
def test_negatives_equal_a_plain_scan(spark, monkeypatch, seed, width):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 40)
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, width))
    rows = [(i, (centers[i % 6] + rng.normal(size=width) * 0.4).astype("f4").tolist(), int(rng.integers(4)), "x") for i in range(600)]
    rows[7] = (7, [0.0] * width, 1, "x")
    rows += [(1000 + i, rows[3][1], i % 3, "x") for i in range(30)]
    odd = [(2000, None, 1, "x"), (2001, [None] * width, 1, "x"), (2002, [float("nan")] * width, 1, "x"), (2003, rows[1][1], None, "x"), (None, rows[1][1], 1, "x"), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, rank string").repartition(5)
    whole = {i: (np.floor(np.array(v, "f8") * 256), label) for i, v, label, _ in rows}
    found = negatives.mine(df, F.col("vec_id") % 7 == 0).collect()
    expected = brute_negatives(whole, [i for i in whole if i % 7 == 0])
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_negatives_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert negatives.mine(df, F.col("vec_id") % 7 == 0).collect() == []


# ---------------------------------------------------------------- ranked word search


def brute_ranking(documents, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    split = lambda text: pattern.findall((text or "").translate(lower))
    counts = [(i, Counter(split(text))) for i, text in documents]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = set()
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in set(split(text))}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c), doc_id))
        out |= {(item_id, rank + 1, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])}
    return out


@pytest.mark.parametrize("k", [1, 10, 500])
def test_ranking_equals_a_plain_scan(spark, monkeypatch, k):
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 60)
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 12)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(600)] + ["É", "İx", "don't", "A-b", "naïve", "\x1fz"]
    pick = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.01)), 605)] for _ in range(n))
    documents = [(i, pick(rng.choice([1, 5, 40, 200]))) for i in range(300)]
    documents += [(1000, None), (1001, ""), (1002, " .,\n"), (1003, documents[4][1]), (1004, pick(20_000)), (1005, "w1 " * 500)]
    items = [(i, pick(15)) for i in range(25)] + [(50, None), (51, ""), (52, "nowhere"), (53, documents[7][1]), (54, "W1 É é")]
    docs = spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, score string").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    found = lexical.search(docs, asked, k).collect()
    expected = brute_ranking(documents, items, k)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_ranking_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert lexical.search(docs, spark.createDataFrame([(1, "a")], "item_id bigint, text string")).collect() == []
