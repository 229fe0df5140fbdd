"""Licence notices against Dice coefficients worked out in Python."""

import os
import re

from pyspark.sql import functions as F

from footfall.llm.licenses import TEMPLATES, find_licenses


def pairs(text):
    words = re.findall(r"[^\W_]+(?:[.-]+[^\W_]+)*", text.lower())
    return set(zip(words, words[1:]))


def versions(text):
    return {word for pair in pairs(text) for word in pair if word[0].isdigit()}


def dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0


def test_notices_are_found(spark):
    mit, apache = TEMPLATES[1][1], TEMPLATES[2][1]
    wrapped = re.sub(r"(.{40,60}) ", r"\1\n", mit)
    rows = [(1, f"Some text.\n{apache.upper()}\nMore."), (2, f"Title\n\n{wrapped}\n\nThe end"), (3, wrapped), (4, None),
            (5, ""), (6, "license\n\n\n"), (7, "Licensed under the Apache License, Version 1.1, says nobody here"), (None, apache),
            (8, "word " * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit("x"), "dice": F.lit(0)})
    got = sorted(((r.doc_id or 0, r.line, r.license, round(r.dice, 3)) for r in find_licenses(df).collect()))
    assert got == [(0, 0, "Apache-2.0", 1), (1, 1, "Apache-2.0", 1), (2, 1, "MIT", 1), (3, 0, "MIT", 1)]
    assert find_licenses(df.limit(0)).collect() == []


def test_notices_among_other_words_are_found(spark):
    apache = re.sub(r"(.{40,60}) ", r"# \1\n", TEMPLATES[3][1])
    mit = re.sub(r"(.{40,60}) ", r"\1\n", TEMPLATES[1][1])
    other = "".join(f"print{k}(value{k}, name{k})\n" for k in range(40))
    rows = [(1, "Title\n\nCopyright 2020 Acme. All rights reserved."), (2, f"{apache}\nimport os\n" + other),
            (3, f"Some words before it\n{mit}\n" + other),
            (4, "All seats are reserved. He has rights, all the same."), (5, "<p>All rights reserved.</p> Released under the MIT License. Enjoy it.")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "proprietary"), (2, "Apache-2.0"), (3, "MIT"), (5, "proprietary"), (5, "MIT")}
    assert [(r.line, r.notice) for r in found if r.doc_id == 1] == [(2, "All rights reserved.")]
    assert [(r.line, r.notice) for r in found if r.doc_id == 3] == [(1, mit)]


def test_versions_and_separators(spark):
    rows = ["Licensed under the Apache License, Version 1.1.", "This work is licensed under the GNU General Public License, version 2.",
            "This work is licensed under CC BY 3.0.", "All\trights\treserved.", "All\nrights\nreserved.",
            "This work is licensed under the GNU General Public License, version 3.", "This work is licensed under CC BY 2.5.",
            "This work is licensed under the GNU Lesser General Public License, version 3.", "Title. It is licensed under CC BY 2.0, he says."]
    found = find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "GPL-2.0"), (2, "CC-BY-3.0"), (3, "proprietary"), (4, "proprietary"), (5, "GPL-3.0"), (7, "LGPL-3.0")]


def test_every_template_is_found_as_itself(spark):
    rows = [(k, f"Some words.\n{text}\nMore of them.") for k, (_, text) in enumerate(TEMPLATES)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(k, name) for k, (name, _) in enumerate(TEMPLATES)}


def test_notices_equal_all_comparisons(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    want = set()
    for r in docs.collect():
        whole = [(0, r.text)] if "\n" in r.text.strip() else []
        for k, line in [*enumerate(r.text.split("\n")), *whole]:
            best = max((round(dice(pairs(line), pairs(text)), 6) if versions(text) <= versions(line) else 0, -i)
                       for i, (_, text) in enumerate(TEMPLATES))
            if best[0] >= 0.8:
                want.add((r.doc_id, k, TEMPLATES[-best[1]][0], best[0]))
    assert want
    assert {(r.doc_id, r.line, r.license, round(r.dice, 6)) for r in find_licenses(docs).collect()} == want


def test_texts_are_made_lower_case_once_to_look_for_telling_words(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string")
    plan = find_licenses(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("lower(text") <= 2
