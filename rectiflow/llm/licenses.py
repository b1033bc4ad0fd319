"""Scans texts for license notices with MinHash bands over overlapping windows.

1. A text's words (ASCII letters and digits, in lower case) form five-word
   shingles.  A notice of fewer words is one shingle of its own length, and texts
   form shingles of that length too.  Only shingles that occur in some notice are
   kept: windows without any of them have nothing in common with a notice.
2. The kept shingles are dealt to windows that overlap by half.  There is a
   window length for every power of two, and a notice is looked for in windows
   at least twice as long, so each occurrence lies whole in one of them.  Each
   length of shingles has windows of its own.
3. Sixteen hash functions take a minimum over each window.  Each is a band of its
   own: a window that shares half of its kept shingles with a notice misses all
   of them once in 65,536 times.
4. A notice is reported where at least 80% of its shingles are in the window.

Everything is DataFrame expressions.  Null and empty texts have no notices, and
equal rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 16

# Short notices and the standing paragraphs of common licenses, by SPDX name.
# LicenseRef- begins names that are not on the SPDX list.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
                   "express or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "Apache-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "BSD-2-Clause",
        "BSD-3-Clause", "ISC", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")],
]


def notice_words(text: Column) -> Column:
    """Words of ASCII letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def shingle_hashes(words: str, size: int) -> Column:
    """A hash for every word and the ``size - 1`` after it; null near the end.

    ``words`` names a column: an expression would be worked out for every word.
    """
    def one(word: Column, at: Column) -> Column:
        return F.when(at + size <= F.size(words),
                      F.xxhash64(word, *[F.get(words, at + i) for i in range(1, size)]))
    return F.transform(F.col(words), one)


def minima(hashes: Column) -> list[Column]:
    """The least value of each hash function over a group's hashes."""
    return [F.min(F.xxhash64(F.lit(i), hashes)).alias(f"band{i}") for i in range(BANDS)]


def _banded(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per band of each row: its number and value."""
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col(f"band{i}").alias("least")) for i in range(BANDS)])
    return df.select(*columns, F.inline(bands))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]], size: int) -> DataFrame:
    """Per notice: its distinct shingles, their length (``size`` words, or all
    words of a shorter notice) and the window length it is sought in."""
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(notices)],
                                 "notice INT, license STRING, notice_text STRING")
    words = rows.withColumn("words", notice_words(F.col("notice_text")))
    window = F.pow(F.lit(2), F.ceil(F.log2(F.size("words"))) + 1).cast("int")
    shingles = F.coalesce(*[F.when(F.size("words") >= n, F.array_distinct(F.array_compact(shingle_hashes("words", n))))
                            for n in range(size, 0, -1)])
    return words.select("notice", "license", F.least(F.size("words"), F.lit(size)).alias("length"),
                        window.alias("window"), shingles.alias("notice_shingles"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, size: int = SHINGLE_WORDS,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Per document (``doc_id``, ``text``) and license found in it: ``license``,
    ``containment`` (the best share of a notice found), and ``first_word`` and
    ``last_word`` (where its shingles begin)."""
    # A few rows for a fixed list: never more than the notices given.
    known = notice_table(docs.sparkSession, notices or NOTICES, size).where(F.size("notice_shingles") > 0).cache()
    facts = known.select(F.collect_set(F.struct("length", "window")),
                         F.array_distinct(F.flatten(F.collect_list("notice_shingles")))).first()
    windows, wanted = sorted(facts[0]), facts[1]
    lengths = sorted({length for length, _ in windows})

    def placed(length: int) -> Column:
        """The wanted shingles of a length, with their places."""
        return F.filter(F.transform(F.col(f"hashes{length}"), lambda h, at: F.struct(
            F.lit(length).alias("length"), h.alias("hash"), at.alias("at"))), lambda s: s["hash"].isin(wanted))

    found = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), notice_words(F.col("text")).alias("words"))
             .select("doc_id", "text_hash", *[shingle_hashes("words", n).alias(f"hashes{n}") for n in lengths])
             .select("doc_id", "text_hash", F.inline(F.concat(*[placed(n) for n in lengths]))))
    # Each shingle lies in two windows of every length, half a window apart.
    spread = F.coalesce(*[F.when(F.col("length") == n, F.array(*[
        F.struct(F.lit(w).alias("window"), (F.floor(F.col("at") / (w // 2)) - back).alias("start"))
        for of, w in windows if of == n for back in (0, 1)])) for n in lengths])
    in_windows = (found.select("doc_id", "text_hash", "length", "hash", "at", F.inline(spread))
                  .groupBy("doc_id", "text_hash", "length", "window", "start")
                  .agg(F.collect_set(F.struct("hash", "at")).alias("shingles"), *minima(F.col("hash"))))
    templates = known.select("notice", "length", "window", F.explode("notice_shingles").alias("hash")).groupBy(
        "notice", "length", "window").agg(*minima(F.col("hash")))
    key = ["doc_id", "text_hash", "length", "window", "start"]
    retrieved = (_banded(in_windows, [*key, "shingles"])
                 .join(F.broadcast(_banded(templates, ["notice", "length", "window"])),
                       ["length", "window", "band", "least"])
                 .groupBy(*key, "notice").agg(F.first("shingles").alias("shingles")))
    own = F.filter("shingles", lambda s: F.array_contains("notice_shingles", s["hash"]))
    share = F.size(F.array_distinct(F.transform("own", lambda s: s["hash"]))) / F.size("notice_shingles")
    return (retrieved.join(F.broadcast(known.drop("length", "window")), "notice")
            .withColumn("own", own).withColumn("share", share).where(F.col("share") >= containment)
            .groupBy("doc_id", "text_hash", "license")
            .agg(F.max("share").alias("containment"), F.min(F.array_min(F.col("own.at"))).alias("first_word"),
                 F.max(F.array_max(F.col("own.at"))).alias("last_word"))
            .drop("text_hash"))
