"""Licence notices in documents, by the Dice coefficient of their word pairs with licence templates."""

from __future__ import annotations

import functools
import math
import operator

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices as licensors ask authors to write them, with the licence's SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                         "of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation; either version 2 "
                         "of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                          "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                          "2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU Affero General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-3.0", "This work is licensed under CC BY 3.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
)


#: A word as in ``word_pairs``, and the same with what stands around it up to the next word.
WORD = r"[\p{L}\p{N}]+(?:[.-]+[\p{L}\p{N}]+)*"
PIECE = rf"(?:^[^\p{{L}}\p{{N}}]+)?{WORD}[^\p{{L}}\p{{N}}]*"


def word_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words: letters and digits in lower case, with dots and hyphens inside words."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])", " ")
    words = F.split(F.trim(F.regexp_replace(plain, " +", " ")), " ")
    return F.transform(F.array(words), neighbours)[0]


def neighbours(words: Column) -> Column:
    """Distinct pairs of neighbouring words of an array."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def version_words(text: str) -> list[str]:
    """Words of a template that begin with a digit; a notice has to hold them, as other versions are other licences."""
    return sorted({word for word in regex.findall(WORD, text.lower()) if word[0].isdigit()})


def telling_words(pairs: list[str], least: float, known: set[str] = frozenset()) -> set[str]:
    """Words of which a passage has at least one if its Dice coefficient with ``pairs`` is at least ``least``.

    Such a passage holds least / (2 - least) of the pairs, so words that take part in all the others will do. Words
    that are ``known`` from other templates come first, then long ones, as they are rarer.
    """
    spare = len(pairs) - math.ceil(least / (2 - least) * len(pairs) - 1e-9)
    chosen, covered = set(), set()
    for word in sorted({w for pair in pairs for w in pair.split(" ")}, key=lambda w: (w not in known, -len(w), w)):
        if len(covered) > spare:
            break
        chosen.add(word)
        covered |= {pair for pair in pairs if word in pair.split(" ")}
    return chosen


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence notices in ``docs``: ``doc_id``, ``line`` (from 0), ``license``, ``dice`` and ``notice``.

    Compared are each line, and each block of lines up to a blank one, which counts from its first line. A passage
    matches the template with the largest Dice coefficient of at least ``least``; ties go to the first template. It has
    to hold the template's version numbers.
    Notices among other words are found by windows of a template's length around its telling words; of those that
    overlap, the nearest to its template counts, unless a line or block that it touches matches as a whole.
    With a and b word pairs, the coefficient is at most 2 min(a, b) / (a + b), so only templates of a size within
    that bound are compared, and only passages with one of their telling words. Null and empty texts have no notices;
    repeated rows are each searched.
    """
    made = docs.sparkSession.createDataFrame([(k, *t) for k, t in enumerate(templates)], "rank int, license string, text string")
    known = [(r.rank, r.license, r.pairs) for r in made.select("rank", "license", word_pairs(F.col("text")).alias("pairs")).collect()]
    sizes = [len(pairs) for *_, pairs in known]
    low, high = least / (2 - least) * min(sizes), (2 - least) / least * max(sizes)
    telling = []
    for *_, pairs in known:
        telling.append(telling_words(pairs, least, set().union(*telling)))
    words = sorted(set().union(*telling))

    def may_match(text: str) -> Column:
        # the array makes the text lower-case once, not once for each word
        return F.exists(F.array(F.lower(text)), lambda plain: functools.reduce(operator.or_, (plain.contains(word) for word in words)))

    blocks = F.split("text", r"\n(?=[ \t\r]*\n)")
    starts = F.aggregate(F.transform(blocks, lambda b: F.size(F.split(b, "\n"))), F.array(F.lit(0)),
                         lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    several = F.filter(F.zip_with(starts, blocks, lambda line, b: F.struct(line.alias("line"), b.alias("notice"))),
                       lambda x: F.trim(x["notice"]).contains("\n"))
    single = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("notice")))
    many = F.when(F.col("text").rlike(r"\n[ \t\r]*\n"), several).otherwise(F.slice(several, 1, 1))
    passages = (docs.filter(may_match("text")).select("doc_id", F.explode(F.concat(single, many)).alias("passage")).select("doc_id", "passage.*")
                .filter(may_match("notice")).filter(F.regexp_count("notice", F.lit(r"[^\p{L}\p{N}.-]+")) >= int(low)))
    sized = passages.withColumn("pairs", word_pairs(F.col("notice"))).filter(F.size("pairs").between(low, high))

    def dice(own: Column, rank: int, name: str, pairs: list[str]) -> Column:
        n, versions = F.size(own), version_words(templates[rank][1])
        score = 2 * F.size(F.array_intersect(own, F.array(*map(F.lit, pairs)))) / (n + len(pairs))
        fits = n.between(least / (2 - least) * len(pairs), (2 - least) / least * len(pairs))
        for word in versions:
            fits &= F.array_join(F.concat(F.array(F.lit("")), own, F.array(F.lit(""))), " ").contains(f" {word} ")
        return F.when(fits, F.struct(score.alias("dice"), F.lit(-rank).alias("rank"), F.lit(name).alias("license")))

    best = lambda own: F.array_max(F.array(*(dice(own, *t) for t in known)))
    whole = (sized.withColumn("best", best(F.col("pairs"))).filter(F.col("best.dice") >= least)
             .select("doc_id", "line", "best.license", "best.dice", "notice"))

    parts = F.zip_with(F.slice(starts, 1, F.size(blocks)), blocks, lambda line, b: F.struct(line.alias("start"), b.alias("block")))
    searched = (docs.filter(may_match("text")).select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*")
                .filter(may_match("block")))
    among = _windows(searched, known, [text for _, text in templates], telling, least)
    touched = F.concat(F.slice(F.split("block", "\n"), F.col("skipped") + 1, F.size(F.split("notice", "\n"))), F.array("block"))
    matches = lambda passage: F.transform(F.array(word_pairs(passage)), lambda own: F.coalesce(best(own)["dice"] >= least, F.lit(False)))[0]
    return whole.unionByName(among.filter(~F.exists(touched, matches)).select(
        "doc_id", (F.col("start") + F.col("skipped")).alias("line"), "license", "dice", "notice"))


def _windows(blocks: DataFrame, known: list[tuple[int, str, list[str]]], texts: list[str],
             telling: list[set[str]], least: float) -> DataFrame:
    """Runs of words in ``block`` that match a template, with the number of line ends ``skipped`` before each."""
    anchors = {}
    for rank, text in enumerate(texts):
        words = regex.findall(WORD, text.lower())
        for offset, word in enumerate(words):
            if word in telling[rank]:
                anchors.setdefault(word, []).append((rank, offset, len(words)))
    made = [F.array(*(F.struct(*(F.lit(x).alias(name) for x, name in zip(place, ("rank", "offset", "size"), strict=True)))
                      for place in places)) for places in anchors.values()]
    where = F.map_from_arrays(F.array(*map(F.lit, anchors)), F.array(*made))
    pairs_of = F.array(*(F.array(*map(F.lit, pairs)) for *_, pairs in known))
    names = F.array(*(F.lit(name) for _, name, _ in known))
    versions = F.array(*(F.array(*map(F.lit, version_words(text))).cast("array<string>")
                         for text in texts))

    # each explode of a one-element array makes its content once a row, not once a use
    once = lambda value, name: F.explode(F.array(value)).alias(name)
    cut = blocks.select("*", once(F.regexp_extract_all(F.lower("block"), F.lit(WORD), F.lit(0)), "words"))
    spots = F.filter(F.transform("words", lambda word, i: F.when(word.isin(*anchors), F.struct(i.alias("at"), word.alias("word")))),
                     lambda x: x.isNotNull())
    begins = F.array_distinct(F.flatten(F.transform(spots, lambda x: F.transform(F.element_at(where, x["word"]), lambda a: F.struct(
        F.greatest(x["at"] - a["offset"], F.lit(0)).alias("first"), a["rank"].alias("rank"), a["size"].alias("size"))))))

    def score(x: Column) -> Column:
        def share(own: Column) -> Column:
            pairs = F.get(pairs_of, x["rank"])
            return 2 * F.size(F.array_intersect(own, pairs)) / (F.size(own) + F.size(pairs))
        own = F.slice("words", x["first"] + 1, x["size"])
        value = F.when(F.size(F.array_except(F.get(versions, x["rank"]), own)) == 0,
                       F.transform(F.array(neighbours(own)), share)[0]).otherwise(0.0)
        return F.struct((-value).alias("far"), (-x["size"]).alias("short"), x["rank"].alias("rank"), x["first"].alias("first"))

    hits = F.array_sort(F.filter(F.transform(begins, score), lambda x: x["far"] <= -least))
    apart = lambda a, b: (a["first"] >= b["first"] - b["short"]) | (b["first"] >= a["first"] - a["short"])
    chosen = F.aggregate("hits", F.slice("hits", 1, 0), lambda done, x: F.when(
        F.forall(done, lambda y: apart(x, y)), F.concat(done, F.array(x))).otherwise(done))
    found = (cut.select("doc_id", "start", "block", once(hits, "hits")).filter(F.size("hits") > 0)
             .select("*", once(F.regexp_extract_all("block", F.lit(PIECE), F.lit(0)), "pieces")).select("*", F.explode(chosen).alias("hit")))
    raw = F.array_join(F.slice("pieces", F.col("hit.first") + 1, -F.col("hit.short")), "")
    before = F.concat(F.array_join(F.slice("pieces", 1, F.col("hit.first")), ""), F.regexp_extract(raw, r"^\s*", 0))
    return found.select("doc_id", "start", "block", (F.size(F.split(before, "\n")) - 1).alias("skipped"),
                        F.get(names, F.col("hit.rank")).alias("license"), (-F.col("hit.far")).alias("dice"),
                        F.regexp_replace(raw, r"^\s+|\s+$", "").alias("notice"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
