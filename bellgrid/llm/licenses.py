"""Find the licence of every file: its own notice, or that of the nearest directory above with a licence file.

Windows of a file's terms are compared with template notices by the cosine of their TF-IDF vectors. Term weights
come from all files. Files without a notice of their own inherit along their path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

# Public notices as they stand in file headers and licence files, each with the terms without which it is another licence's.
TEMPLATES = (
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "apache 2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "Licensed under the MIT License"),
    ("MIT", "hereby charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "isc", "Licensed under the ISC License"),
    ("ISC", "fee hereby", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "bsd 2-clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3-clause", "Licensed under the BSD 3-Clause License"),
    # With two clauses the disclaimer follows at once; with three the names come first.
    ("BSD-2-Clause", "distribution holders", "in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors"),
    ("BSD-3-Clause", "endorse neither", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "mozilla 2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "eclipse 2.0", "Licensed under the Eclipse Public License, Version 2.0"),
    *(
        (f"{short}-{version}", f"{family.lower()} general {number}", notice.format(family=family, number=number))
        for short, family, number, version in (
            ("GPL", "GNU", "2", "2.0"), ("GPL", "GNU", "3", "3.0"), ("GPL", "GNU", "2.0", "2.0"), ("GPL", "GNU", "3.0", "3.0"), ("LGPL", "GNU Library", "2", "2.0"), ("LGPL", "GNU Lesser", "2.1", "2.1"),
            ("LGPL", "GNU Lesser", "3", "3.0"), ("AGPL", "GNU Affero", "3", "3.0"))
        for notice in (
            "Licensed under the {family} General Public License, version {number}",
            "{family} General Public License Version {number}",
            "you can redistribute it and/or modify it under the terms of the {family} General Public License as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
        )
    ),
    *(
        (f"CC-{kind}-{version}", f"{mark} {version}", notice.format(kind=kind, name=name, version=version))
        for kind, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
        for version in ("3.0", "4.0")
        for mark, notice in (
            (f"cc {kind.lower()}", "Licensed under CC {kind} {version}"),
            (name.lower(), "Creative Commons {name} {version} International"),
            (name.lower(), "This work is licensed under a Creative Commons {name} {version} International License"))
    ),
    ("CC0-1.0", "cc0 1.0", "Licensed under CC0 1.0"),
    # Titles of whole licence texts, which may name other licences farther down.
    ("CC0-1.0", "cc0 1.0", "CC0 1.0 Universal"),
    ("MPL-1.1", "mozilla 1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "mozilla 2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "eclipse 2.0", "Eclipse Public License v 2.0"),
    ("GPL-1.0", "gnu general 1", "GNU General Public License Version 1"),
    *((f"GFDL-{version}", f"documentation {version}", f"GNU Free Documentation License Version {version}") for version in ("1.1", "1.2", "1.3")),
    ("Artistic-1.0", "artistic preamble", "The Artistic License Preamble"),
    ("Artistic-2.0", "artistic 2.0", "The Artistic License 2.0"),
    ("BSL-1.0", "boost 1.0", "Boost Software License Version 1.0"),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
)
LEAST_COSINE = 0.7
# How many terms a window may be moved from where a template's term falls on its own place.
SLACK = 3
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
# Files by these names hold a licence even if it is none of the templates'.
WHOLE_LICENCE = r"(?i)^(licen[cs]e|copying)([-._].*)?$"

TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
# Comment signs that are words; all others are no terms anyway.
COMMENT = re.compile(r"(?m)^[ \t]*(?:rem|dnl)\b")
# Terms in fewer than this share of the files weigh as if they were in that share, so that a notice scores the
# same among few files and many, and only a bounded number of terms needs a weight of its own.
RAREST = 0.001


def _terms(text: str | None) -> list[str]:
    return TERM.findall(COMMENT.sub("", (text or "").lower()))


class Matcher:
    """Scores windows of a text against the templates, with ``weights`` for common terms and ``other`` for the rest."""

    def __init__(self, weights: Mapping[str, float], other: float):
        self.weights, self.other = weights, other
        self.templates = []
        # For each template's rarest needed term, where in the template it stands.
        self.anchors: dict[str, list[tuple[int, int]]] = {}
        for number, (name, needed, text) in enumerate(TEMPLATES):
            terms = _terms(text)
            vector = self._vector(terms)
            self.templates.append((name, frozenset(needed.split()), len(terms), vector))
            anchor = max(needed.split(), key=lambda t: (self._weight(t), t))
            for place in (i for i, t in enumerate(terms) if t == anchor):
                self.anchors.setdefault(anchor, []).append((number, place))

    def _weight(self, term: str) -> float:
        return self.weights.get(term, self.other)

    def _vector(self, terms: list[str]) -> dict[str, float]:
        vector = {t: n * self._weight(t) for t, n in Counter(terms).items()}
        length = math.sqrt(sum(w * w for w in vector.values()))
        return {t: w / length for t, w in vector.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose template comes closest to some window of its length, and the cosine; none below the least.

        Windows run across line ends, since notices are wrapped. They are laid so that a template's rarest needed
        term falls on its own place, and a few terms earlier and later for notices worded a little differently.
        """
        name, high = None, LEAST_COSINE
        lowered = (text or "").lower()
        if not any(t in lowered for t in self.anchors):
            return None, 0.0
        terms = _terms(text)
        for at, term in enumerate(terms):
            for number, place in self.anchors.get(term, ()):
                licence, needed, size, template = self.templates[number]
                if not needed.issubset(terms[max(at - place - SLACK, 0) : at - place + size + SLACK]):
                    continue
                for start in range(at - place - SLACK, at - place + SLACK + 1):
                    window = terms[max(start, 0) : max(start + size, 0)]
                    if needed.issubset(window):
                        cosine = sum(w * template.get(t, 0.0) for t, w in self._vector(window).items())
                        # Of equally close ones the first counts.
                        if cosine > high + 1e-9:
                            name, high = licence, cosine
        return name, min(high, 1.0) if name else 0.0


def term_weights(files: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequencies of all terms that are not among the rarest, and the weight of those that are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = Counter(t for text in batch["text"] for t in set(_terms(text)))
            held[""] = len(batch)
            yield pd.DataFrame(list(held.items()), columns=["term", "files"])

    counts = written(
        files.select("text").mapInPandas(count, "term string, files bigint").groupBy("term").agg(F.sum("files").alias("files")),
        "license-terms")
    total = sum(r["files"] for r in counts.where("term = ''").collect())
    # At most 1 / RAREST times the terms of an average file.
    common = counts.where((F.col("term") != "") & (F.col("files") > RAREST * total)).collect()
    return {r["term"]: 1 + math.log(total / r["files"]) for r in common}, 1 - math.log(RAREST)


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def scan(files: DataFrame) -> DataFrame:
    """Add ``own_license``, ``cosine``, ``license``, ``license_path`` and ``unknown_license_path`` to ``files`` (``path, text``).

    A file's own notice counts first. Otherwise it takes the licence of the nearest directory above (or its own)
    with a licence file that has a notice; of several there, the closest match, then the first path. If the nearest
    licence file has a text that no template matches, the licence is unknown: ``license`` stays null, whatever the
    directories farther up grant, and ``unknown_license_path`` names that file. Null and
    empty texts have no notice; null paths inherit nothing. Equal rows get equal answers. The text is dropped;
    other columns pass through, but for any named like the new ones.
    """
    shared = files.sparkSession.sparkContext.broadcast(term_weights(files))

    @F.pandas_udf("own_license string, cosine double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(*shared.value)
        for texts in batches:
            yield pd.DataFrame([matcher.best(t) for t in texts], columns=["own_license", "cosine"])

    file_name = F.regexp_extract("path", r"([^/]*)$", 1)
    scanned = written(
        files.withColumn("_match", match("text")).withColumns({
            "own_license": F.col("_match.own_license"), "cosine": F.col("_match.cosine"), "_directory": _directory(F.col("path")),
            "_unknown": F.col("_match.own_license").isNull() & file_name.rlike(WHOLE_LICENCE) & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)),
        }).drop("_match", "text"), "license-scan")
    granted = scanned.where(file_name.rlike(LICENCE_FILE) & (F.col("own_license").isNotNull() | F.col("_unknown"))).groupBy(F.col("_directory").alias("_above")).agg(
        F.min_by(F.struct(F.col("own_license").alias("license"), F.col("path").alias("license_path")),
                 F.struct(-F.col("cosine"), "path")).alias("_granted"))
    # Each directory once, with all directories above it.
    steps = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = scanned.where("_directory IS NOT NULL").select("_directory").distinct()
    inherited = (
        directories.select("_directory", F.explode(above).alias("_above")).distinct().join(granted, "_above")
        .groupBy("_directory").agg(F.max_by("_granted", F.length("_above")).alias("_granted"))
    )
    own = F.col("own_license").isNotNull()
    return scanned.join(inherited, "_directory", "left").withColumns({
        "license": F.when(own, F.col("own_license")).otherwise(F.col("_granted.license")),
        "license_path": F.when(own, F.col("path")).when(F.col("_granted.license").isNotNull(), F.col("_granted.license_path")),
        "unknown_license_path": F.when(~own & F.col("_granted.license").isNull(), F.col("_granted.license_path")),
    }).drop("_directory", "_granted", "_unknown")
