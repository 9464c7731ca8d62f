"""License notices in whole documents, by MinHash retrieval and exact containment.

A notice is the set of its five-word shingles, with case and punctuation
ignored.  Overlapping windows of a text, as long as the notice, are
compared with it on ``BANDS`` bands of one MinHash value each.  A window
agrees on a band only if it holds the notice's smallest shingle under that
band's hash function, so the windows to look at are found by looking for
these few shingles, and no signature of other windows is needed.  A window
that contains a share ``c`` of a notice is missed with a probability of
``(1 - c) ** BANDS``, below 3 in a million at 0.8.  The windows found are
then compared with the notice exactly.

All work is done by DataFrame functions, in the task that reads the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

WIDTH = 5
BANDS = 8

#: Names of licenses and the wording of notices that refer to them, or of the sentence by which their text is known.
NOTICES = [
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("All rights reserved", "All rights reserved"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Names that source files give after "SPDX-License-Identifier:".
IDENTIFIERS = [
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]

#: Fingerprint of the shingle that begins at word i of the array ``words``.
SHINGLE = "xxhash64(" + ", ".join(f"words[i + {k}]" for k in range(WIDTH)) + ")"


#: Lower-case words of ``text``; null has none.
WORDS = r"split(trim(regexp_replace(lower(coalesce(text, '')), '[^\\p{L}\\p{N}]+', ' ')), ' ')"


def bound(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value``, evaluated once, under ``name``.

    A column that a lambda refers to may be inlined into it and computed
    again for every element.
    """
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def default_notices(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of ``NOTICES``, and of a line with each of ``IDENTIFIERS``."""
    lines = [(name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS]
    return spark.createDataFrame(NOTICES + lines, "license string, text string")


def find_notices(docs: DataFrame, notices: DataFrame, least: float = 0.8) -> DataFrame:
    """License notices that ``docs`` (``doc_id``, ``text``) contain.

    One row per document and license: ``doc_id``, ``license``,
    ``first_word`` (number, from 0, of the word at which the first matching
    window begins), ``containment`` (largest share of the notice's shingles
    in one window, at least ``least``).  A notice of fewer than five words is
    one shingle of its own length.  The notices' ``BANDS`` smallest shingles
    and all short notices go to the driver, so ``notices`` is a list of
    wordings, not a corpus.
    """
    notices = notices.where("license is not null").select("license", F.expr(WORDS).alias("words")).where("words != array('')")
    short = find_phrases(docs, notices.where(F.size("words") < WIDTH))
    long = find_wordings(docs, notices.where(F.size("words") >= WIDTH), least)
    return long.union(short).groupBy("doc_id", "license").agg(F.min("first_word").alias("first_word"), F.max("containment").alias("containment"))


def find_phrases(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``find_notices`` for notices of fewer than ``WIDTH`` ``words``, which must occur as they are."""
    phrases = [F.struct(F.lit(r.license).alias("license"), F.lit(" ".join(r.words)).alias("phrase")) for r in notices.distinct().collect()]
    if not phrases:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_word"), F.lit(0.0).alias("containment")).limit(0)
    # Between spaces, a phrase is found only where whole words match.
    text = F.concat(F.lit(" "), F.array_join(F.expr(WORDS), " "), F.lit(" "))
    places = F.transform(F.array(*phrases), lambda p: F.struct(p["license"].alias("license"), F.call_function("instr", F.col("spaced"), F.concat(F.lit(" "), p["phrase"], F.lit(" "))).alias("at")))
    found = docs.select("doc_id", text.alias("spaced")).select("doc_id", "spaced", F.inline(places)).where("at > 0")
    before = F.substring("spaced", F.lit(1), F.col("at"))
    return found.select("doc_id", "license", (F.length(before) - F.length(F.translate(before, " ", "")) - 1).alias("first_word"), F.lit(1.0).alias("containment"))


def find_wordings(docs: DataFrame, notices: DataFrame, least: float) -> DataFrame:
    """``find_notices`` for notices of ``WIDTH`` ``words`` or more; a license may have several rows."""
    notices = notices.select("license", "words", F.expr(f"array_distinct(transform(sequence(0, size(words) - {WIDTH}), i -> {SHINGLE}))").alias("shingles"))
    smallest = [F.expr(f"array_min(transform(shingles, s -> struct(xxhash64(s, {band}) as low, s))).s") for band in range(BANDS)]
    bands = notices.select("license", "shingles", F.size("words").alias("length"), F.explode(F.array_distinct(F.array(*smallest))).alias("shingle"))
    known = bands.agg(F.collect_set("shingle").alias("all"), F.max("length").alias("longest")).first()
    if not known["all"]:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_word"), F.lit(0.0).alias("containment")).limit(0)

    longest, wanted = known["longest"], ", ".join(f"{s}L" if s > -(2**63) else "bigint('-9223372036854775808')" for s in known["all"])
    # Around each place of a wanted shingle, the words of every window that can hold it.
    places = f"filter(if(size(words) < {WIDTH}, array(), sequence(0, size(words) - {WIDTH})), i -> {SHINGLE} in ({wanted}))"
    around = (
        f"transform({places}, i -> struct(i as place, {SHINGLE} as shingle, greatest(0, i - {longest}) as start, "
        f"slice(words, greatest(0, i - {longest}) + 1, 2 * {longest} + {WIDTH}) as words))"
    )
    near = docs.select("doc_id", F.explode(F.expr(bound("words", WORDS, around))).alias("near")).select("doc_id", "near.*")
    found = near.join(bands, "shingle")
    # Windows as long as the notice that hold the place, each beginning one word after the last.
    here = f"transform(sequence(0, size(words) - {WIDTH}), i -> {SHINGLE})"
    window = f"slice(here, w - start + 1, length - {WIDTH - 1})"
    held = found.withColumn("best", F.expr(bound("here", here, (
        f"array_max(transform(sequence(greatest(start, place - length + {WIDTH}), place), "
        f"w -> struct(size(array_intersect(shingles, {window})) / size(shingles) as containment, -w as back)))"
    )))).where(F.col("best.containment") >= least)
    return held.select("doc_id", "license", (-F.col("best.back")).alias("first_word"), F.col("best.containment").alias("containment"))
