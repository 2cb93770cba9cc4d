"""License notices in documents: MinHash bands over text windows retrieve templates, shingles confirm them.

A document is read in overlapping windows of words, and so are the templates. Windows with similar
five-word shingles agree in some MinHash value with high probability, so templates are retrieved by
an equi-join on (band, value). The number of bands follows from the shortest template, see `bands`.
A retrieved template counts only if enough of its shingles really occur in the document.

A match needs most shingles of a template, and therefore at least one word from a short list of
anchor words. Documents and windows without any are left out before hashing.

Notices of fewer than five words have no such shingles and are looked up as they stand.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE = 5
#: Share of a template's shingles that a document must hold.
CONTAINMENT = 0.75
#: Words of a window, and words from one window's start to the next. Any passage of
#: ``WINDOW - STRIDE`` words lies inside some window.
WINDOW, STRIDE = 24, 12
#: Probability with which a window that holds a template (or a piece of it) retrieves it.
RECALL = 0.999

TEMPLATE_SCHEMA = T.StructType([T.StructField("license", T.StringType()), T.StructField("notice", T.StringType()),
                                T.StructField("starts", T.ArrayType(T.IntegerType()))])
#: Usual notices, and sentences that only the text of one license has: (license, text).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("Proprietary", "All rights reserved. Unauthorized copying of this file is strictly prohibited"),
    ("Proprietary", "All rights reserved"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("BSD", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", "the GNU General Public License is intended to guarantee your freedom to share and change free software--to "
                "make sure the software is"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license"),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software packages"),
]
for _name, _title, _version in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
                                ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]:
    _number = _version.removesuffix(".0")
    NOTICES += [(f"{_name}-{_version}", notice) for notice in (
        f"This work is licensed under the GNU {_title} Public License, version {_number}",
        f"terms of the GNU {_title} Public License as published by the Free Software Foundation, either version {_number}")]


def bands(shingles: int, containment: float = CONTAINMENT, recall: float = RECALL) -> int:
    """Bands of one MinHash value that retrieve a piece of so many shingles with probability ``recall``.

    A full window has ``WINDOW - SHINGLE + 1`` shingles. If it holds ``containment`` of the piece,
    two MinHash values agree with at least the probability ``similarity`` below.
    """
    held = math.ceil(containment * shingles)
    similarity = held / (WINDOW - SHINGLE + 1 + shingles - held)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity)) if similarity < 1 else 1


def anchors(notices: list[str], containment: float = CONTAINMENT) -> list[str]:
    """Words of which any document with enough of a notice must hold at least one.

    A document may lack some shingles of a notice, but not one more than that. So for each notice it
    suffices to take that many shingles, and of each its longest word.
    """
    found = set()
    for notice in notices:
        words = re.findall("[a-z0-9]+", notice.lower())
        longest = [max(words[i:i + SHINGLE], key=lambda w: (len(w), w)) for i in range(len(words) - SHINGLE + 1)]
        missing = len(longest) - math.ceil(containment * len(longest))
        found.update(sorted(longest, key=lambda w: (-len(w), w))[:missing + 1])
    return sorted(found)


def version_starts(notice: str) -> list[int]:
    """Where the shingles begin that hold the notice's first number, such as 2.1; a final .0 may be missing.

    One word tells the versions of a license apart, so a document must hold one of these.
    """
    words = re.findall("[a-z0-9]+", notice.lower())
    first = next((i for i, word in enumerate(words) if word.isdigit()), None)
    if first is None:
        return []
    end = first + 1
    while end < len(words) and words[end].isdigit():
        end += 1
    while end > first + 1 and words[end - 1] == "0":
        end -= 1
    return list(range(max(0, end - SHINGLE), min(first, len(words) - SHINGLE) + 1))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order."""
    count = F.size(words) - SHINGLE + 1
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))


def _windows(words: Column, size: int, stride: int) -> Column:
    last = F.greatest(F.size(words) - F.lit(size - stride), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last, F.lit(stride)), lambda i: F.slice(words, i, size))


def _signature(shingles: Column, count: int) -> Column:
    """(band, MinHash value) for each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(count)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band))).alias("value")))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, doc_id: str = "doc_id",
                  text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """One row per row of ``docs``: its id and ``licenses``, the sorted names of licenses it mentions.

    ``notices`` are (license, text) pairs. Those of fewer than five words must occur word for word,
    and count only in documents without a longer one: "All rights reserved" also stands above the
    text of free licenses. A null or empty text has no license. Rows that share an id share their
    result; other columns are left out.
    """
    notices = NOTICES if notices is None else notices
    sizes = [len(re.findall("[a-z0-9]+", notice.lower())) for _, notice in notices]
    if min(sizes) < 1:
        raise ValueError("a notice has no words")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    short = [notice for notice, size in zip(notices, sizes) if size < SHINGLE]
    long = [notice for notice, size in zip(notices, sizes) if size >= SHINGLE]
    parts = [find(texts, some) for find, some in (
        (_find_short, short), (lambda rows, some: _find_long(rows, some, containment), long)) if some]
    grouped = reduce(DataFrame.unionByName, parts).groupBy("id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("short") == is_short, F.col("license")))).alias(name)
        for name, is_short in (("shorter", True), ("longer", False))])
    found = grouped.select("id", F.when(F.size("longer") > 0, F.col("longer")).otherwise(F.col("shorter")).alias("licenses"))
    rows = docs.select(F.col(doc_id).alias("doc_id"))
    return rows.join(found, rows["doc_id"].eqNullSafe(found["id"]), "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))


def _find_short(texts: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """(id, license, short) for notices that occur word for word."""
    def said(notice: str) -> Column:
        words = "[^a-z0-9]+".join(re.findall("[a-z0-9]+", notice.lower()))
        return F.lower("text").rlike(f"(?<![a-z0-9]){words}(?![a-z0-9])")

    names = F.array(*[F.when(said(notice), F.lit(name)) for name, notice in notices])
    return texts.select("id", F.explode(names).alias("license"), F.lit(True).alias("short")).filter("license IS NOT NULL")


def _find_long(texts: DataFrame, notices: list[tuple[str, str]], containment: float) -> DataFrame:
    """(id, license, short) for notices with enough of their shingles in a document."""
    spark = texts.sparkSession
    words_in = {notice: len(re.findall("[a-z0-9]+", notice.lower())) for _, notice in notices}
    # Long notices are retrieved by pieces that fit into any window.
    piece = WINDOW - STRIDE
    count = max(bands(min(n, piece) - SHINGLE + 1, containment) for n in words_in.values())
    marks = anchors(list(words_in), containment)

    templates = spark.createDataFrame([(*notice, version_starts(notice[1])) for notice in notices], TEMPLATE_SCHEMA).select(
        "license", "starts", _words(F.col("notice")).alias("words")).withColumn("all", _shingles(F.col("words")))
    templates = templates.select("license", "words", F.array_distinct("all").alias("template"),
                                 F.transform("starts", lambda i: F.get("all", i)).alias("version"))
    wanted = templates.select("license", "template", "version", F.explode(_windows(F.col("words"), piece, piece - SHINGLE + 1)).alias("piece"))
    wanted = wanted.select("license", "template", "version", F.inline(_signature(_shingles(F.col("piece")), count)))
    wanted = wanted.filter(F.col("value").isNotNull()).distinct()

    hinted = texts.filter(F.lower("text").rlike("|".join(marks)))
    read = hinted.select("id", _words(F.col("text")).alias("words")).withColumn("held", _shingles(F.col("words")))
    windows = read.select("id", "held", F.explode(_windows(F.col("words"), WINDOW, STRIDE)).alias("window"))
    windows = windows.filter(F.arrays_overlap("window", F.array(*[F.lit(mark) for mark in marks])))
    # Only template shingles matter for the check, so only they travel on.
    known = F.array(*[F.lit(row.h) for row in templates.select(F.explode("template").alias("h")).distinct().collect()])
    signed = windows.select("id", F.array_intersect("held", known).alias("held"),
                            F.inline(_signature(_shingles(F.col("window")), count)))
    retrieved = signed.join(wanted, ["band", "value"]).filter(
        F.size(F.array_intersect("held", "template")) >= F.lit(containment) * F.size("template"))
    retrieved = retrieved.filter((F.size("version") == 0) | F.arrays_overlap("held", "version"))
    return retrieved.select("id", "license", F.lit(False).alias("short"))
