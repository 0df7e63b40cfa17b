"""Near-duplicate groups, repeated passages, packing, metric search, licences. All rows are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bellgrid.llm import licenses, metric_search, packing, repeats, similar
from bellgrid.llm.components import components

DOCS = "doc_id bigint, text string, spans string, n_removed string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, shared passages, repeats, nulls and a very long text."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Ab", "don't"]
    texts = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 12, 13, 40, 150]))] for _ in range(120)]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    for _ in range(120):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(words + passage * rng.choice([0, 0, 1]))
    rows = [(i * 3, " ".join(w) if i % 2 else "\n".join(w), "x", "y") for i, w in enumerate(texts)]
    rows += [(1001, None, None, None), (1003, "", "x", None), (1004, " \t\n", "x", None), rows[7],
             (1005, " ".join(rng.choice(vocabulary) for _ in range(30_000)), "x", None), (1006, "W1 w2", "x", None), (1007, "w1 W2", "x", None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_all_pairs(docs, words, percent):
    sets, group = {}, {}
    for r in docs.collect():
        w = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
        group[r["doc_id"]] = r["doc_id"]
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(docs, words, percent).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert len({g for g in group.values()}) < len(group)


@pytest.mark.parametrize("percent", [50, 60, 80, 90])
def test_sets_at_the_edges_of_size_bands_are_linked(spark, percent):
    """Pairs of sets, one inside the other: the largest that is still similar, and one more word."""
    sizes = {s for n in range(9) for edge in similar.band(n, percent)[:2] for s in (edge - 1, edge, edge + 1) if s}
    rows, expected = [], {}
    for pair, (size, more) in enumerate((s, more) for s in sorted(sizes) for more in (0, 1)):
        words = [f"p{pair}w{i}" for i in range(100 * size // percent + more)]
        rows += [(2 * pair, " ".join(words[:size])), (2 * pair + 1, " ".join(words))]
        expected |= {2 * pair: 2 * pair, 2 * pair + 1: 2 * pair + more}
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 1, percent)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in similar.similar_groups(docs, 3, 60).collect()}
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 3)
    assert {tuple(r) for r in similar.similar_groups(docs, 3, 60).collect()} == whole


def test_chains_of_common_passages_do_not_merge_candidate_groups(spark):
    """Each text shares three of its four passages with the next one: too few for a link, enough to be compared."""
    passages = [" ".join(f"p{p}w{i}" for i in range(50)) for p in range(103)]
    docs = spark.createDataFrame([(i, " ".join(passages[i : i + 4])) for i in range(100)], "doc_id bigint, text string")
    sizes = [r["count"] for r in similar._members(similar._candidates(docs, 5, 80, 8)).groupBy("holder").count().collect()]
    assert 1 < max(sizes) <= 7
    assert similar.similar_groups(docs).where("component_id != doc_id").isEmpty()


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(edges.unionByName(spark.createDataFrame([(500, 501), (501, 500)], "a bigint, b bigint")), "a", "b")
    assert {(r["id"], r["component"]) for r in found.collect()} == {(i, 0) for i in range(200)} | {(500, 500), (501, 500)}


def test_removed_words_equal_a_plain_search(docs):
    texts = {r["doc_id"]: (r["text"] or "").split() for r in docs.collect()}
    first = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][j : j + 13]), i)
    removed = 0
    for r in repeats.remove_repeats(docs).collect():
        words = texts[r["doc_id"]]
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < r["doc_id"] for k in range(j, j + 13)}
        assert (r["text"] or "").split() == [w for j, w in enumerate(words) if j not in gone]
        assert (r["n_removed"] or 0) == len(gone)
        for span in r["spans"] or []:
            own = words[span["start"] : span["start"] + span["count"] + 12]
            assert own == texts[span["source"]][span["source_start"] : span["source_start"] + span["count"] + 12]
        removed += len(gone)
    assert removed


def test_packed_sequences_hold_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    more = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(
        [(2000, "I'VE x\x1cy İstanbul ΣΑΣ. é <|endoftext|> ½ 日本語"), (2001, "ŉ ß ÀÉ it's 1234")], "doc_id bigint, text string"))
    pieces = packing.tokenize(more, path, length=64)
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        ids.setdefault(r["doc_id"], []).append(np.frombuffer(r["ids"], "<u4").tolist())
    for r in more.dropDuplicates(["doc_id"]).collect():
        if r["doc_id"] != 21:  # this row is there twice
            assert sum(ids[r["doc_id"]], []) == plain.encode(r["text"] or "", add_special_tokens=False).ids + [0]
            assert all(len(p) == 64 for p in ids[r["doc_id"]][:-1])
    packed = packing.pack_documents(more, path, length=64).toPandas()
    assert packed["pieces"].map(len).sum() == pieces.count()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()][:-1] and rows["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.03 * packed["length"].sum() / 64 + 1


def test_filled_sequences_hold_the_ids_of_their_pieces(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = sorted((r["doc_id"], r["piece"], r["ids"]) for r in packing.tokenize(docs, path, length=64).collect())
    found = []
    for row in packing.fill_sequences(packing.pack_documents(docs, path, length=64)).collect():
        assert len(row["ids"]) == 4 * row["length"] == 4 * sum(p["length"] for p in row["pieces"]) <= 4 * 64
        found += [(p["doc_id"], p["piece"], row["ids"][4 * p["offset"] : 4 * (p["offset"] + p["length"])]) for p in row["pieces"]]
    assert sorted(found) == expected


def test_items_that_cannot_share_and_empty_tables(spark):
    items = spark.range(500).withColumn("n", F.lit(40).cast("int"))
    assert packing.pack(items, "n", 64).select("sequence_id").distinct().count() == 500
    assert packing.pack(items.limit(0), "n", 64).count() == 0


def test_a_task_packs_all_its_items_together(spark):
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, "3")
    try:
        # Four large and four small items that only fit in pairs of one each.
        items = spark.createDataFrame([(i, 40 if i < 4 else 24) for i in range(8)], "id int, n int").coalesce(1)
        assert packing.pack(items, "n", 64).select("sequence_id").distinct().count() == 4
    finally:
        spark.conf.set(rows, before)


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "BLOCK_VECTORS", 200)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, [0.5] * 6) for i in range(150)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd + rows[:3] + [(2010, []), (2020, [9.0])], "vec_id bigint, embedding array<double>")
    held = {i: np.pad(np.floor(np.array(v) * 256), (0, 6 - len(v))) for i, v in rows + [(2010, []), (2020, [9.0])]}
    expected = set()
    for q in (i for i in held if i % 10 == 0):
        best = sorted(((-int(held[q] @ v), i) for i, v in held.items() if i != q))[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in metric_search.search(table, F.col("vec_id") % 10 == 0, 5).collect()} == expected
    assert metric_search.search(table.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    notice = "Some words before.\nReleased under the MIT License."
    files = spark.createDataFrame([
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "no notice"), ("a/b/COPYING.txt", notice), ("a/b/c/y.py", ""),
        ("a/b/c/z.py", "# Licensed under the GNU General Public License, version 3."), ("q/LICENSE", "nothing here"), ("q/w.py", None), (None, notice), (None, None), ("top.py", "the license"),
    ], "path string, text string")
    found = {r["path"]: (r["license"], r["license_path"]) for r in licenses.scan(files).collect() if r["path"]}
    assert found == {
        "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/x.py": ("Apache-2.0", "a/LICENSE"), "a/b/COPYING.txt": ("MIT", "a/b/COPYING.txt"),
        "a/b/c/y.py": ("MIT", "a/b/COPYING.txt"), "a/b/c/z.py": ("GPL-3.0", "a/b/c/z.py"), "q/LICENSE": (None, None), "q/w.py": (None, None), "top.py": (None, None)}
    assert licenses.scan(files.limit(0)).count() == 0


def found_licence(text, common=()):
    """The licence found in ``text`` where the terms in ``common`` are in every file and all others in few."""
    return licenses.Matcher(dict.fromkeys(common, 1.0), 1 - np.log(licenses.RAREST)).best(text)[0]


def test_ordinary_words_weigh_little_among_many_files(spark):
    texts = [("x/%d" % i, "this project is here and the source code of it") for i in range(3000)]
    notices = [("a", "This project is licensed under the Apache License, Version 2.0"), ("b", "The source code here is released under the MIT License")]
    found = {r["path"]: r["own_license"] for r in licenses.scan(spark.createDataFrame(texts + notices, "path string, text string")).where("path < 'x'").collect()}
    assert found == {"a": "Apache-2.0", "b": "MIT"}


@pytest.mark.parametrize("sign", ["# ", " * ", "// ", "REM ", "dnl "])
def test_wrapped_notices_are_found(sign):
    lines = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
             "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    assert found_licence("int x;\n" + "".join(f"{sign}{line}\n" for line in lines) + "int y;") == "GPL-3.0"


@pytest.mark.parametrize("text,licence", [
    ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"), ("Licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("Licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"), ("Licensed under the Mozilla Public License, Version 2.0", "MPL-2.0"),
    ("Licensed under the ISC License", "ISC"), ("Licensed under the Made-Up License, Version 2.0", None)])
def test_related_licences_are_told_apart(text, licence):
    assert found_licence(text, ["the", "under"]) == licence


COMMON_LICENCES = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(COMMON_LICENCES), reason="no licence texts on this machine")
@pytest.mark.parametrize("file,licence", [
    ("Apache-2.0", "Apache-2.0"), ("Artistic", "Artistic-1.0"), ("BSD", "BSD-3-Clause"), ("CC0-1.0", "CC0-1.0"), ("GFDL-1.3", "GFDL-1.3"),
    ("GPL-1", "GPL-1.0"), ("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0"), ("LGPL-2", "LGPL-2.0"), ("LGPL-2.1", "LGPL-2.1"), ("LGPL-3", "LGPL-3.0"),
    ("MPL-1.1", "MPL-1.1"), ("MPL-2.0", "MPL-2.0")])
def test_whole_licence_texts_give_their_own_name(file, licence):
    path = os.path.join(COMMON_LICENCES, file)
    if not os.path.exists(path):
        pytest.skip("no such text on this machine")
    with open(path, encoding="utf-8", errors="replace") as text:
        assert found_licence(text.read(), ["the", "of", "license"]) == licence


def test_bsd_licences_are_told_apart():
    binary = "in the documentation and/or other materials provided with the distribution.\n"
    names = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived\n"
             "from this software without specific prior written permission.\n")
    disclaimer = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    assert (found_licence(binary + disclaimer), found_licence(binary + names + disclaimer)) == ("BSD-2-Clause", "BSD-3-Clause")


def test_an_unknown_licence_file_stops_inheritance(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License"), ("a/b/LICENSE", "Do as you like."), ("a/b/c/x.py", "x"), ("a/d/LICENSE", ""), ("a/d/y.py", "y")],
        "path string, text string")
    found = {r["path"]: (r["license"], r["license_path"], r["unknown_license_path"]) for r in licenses.scan(files).collect()}
    assert found["a/b/c/x.py"] == (None, None, "a/b/LICENSE") and found["a/d/y.py"] == ("MIT", "a/LICENSE", None)


@pytest.mark.parametrize("job", [similar.similar_groups, repeats.remove_repeats])
def test_empty_tables(docs, job):
    assert job(docs.where("false")).count() == 0
