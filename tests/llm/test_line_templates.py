"""Recurring lines, on small documents made for the purpose and on a whole table."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from footfall.llm.line_templates import drop_recurring_lines


def cleaned(df):
    return {r.doc_id: r.text for r in drop_recurring_lines(df).collect()}


def own(k):
    return f"Only text number {'abcdefghijklmnop'[k]} tells this story of {'qwertyuiopasdfgh'[k]} in its own long words"


def test_variable_fields_dont_hide_a_line(spark):
    bought = "On Monday the shop sold {} red apples to {} who paid at once in cash"
    rows = [(k, "\n".join((own(k), bought.format(k + 3, name), "Page 3", own(k + 5))))
            for k, name in enumerate(("Ann", "Bob", "Eve"))]
    got = cleaned(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert all(own(k) in got[k] and own(k + 5) in got[k] for k in range(3))
    assert sum("On Monday" in text for text in got.values()) == sum("Page" in text for text in got.values()) == 1


def test_lines_that_differ_in_their_numbers_stay(spark):
    lines = ["公司在{}年卖出了苹果和梨", "https://example.org/item/{}", "{} 17 4.5 8", "| {} | 5 | 7 | 8 | 10 |", "Total {}",
             "2020 5 7 8 10 12 14 {} 18", "version{}alpha"]
    rows = [(k, "\n".join((own(k), *(line.format(k + 31) for line in lines), own(k + 5)))) for k in range(4)]
    assert cleaned(spark.createDataFrame(rows, "doc_id long, text string")) == dict(rows)


def test_odd_rows(spark):
    shared = "This very line is in many documents and says nothing new at all"
    rows = [(1, f"{shared}\n\n{own(1)}\n\n{shared}"), (2, None), (3, ""), (4, "\n\n"), (None, shared), (5, shared),
            (6, f"{shared}\n\n{own(2)}\n"), (6, f"{own(3)}\n{shared}"), (7, f"{own(4)}\n" * 3000 + shared)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_first": F.lit(1), "line": F.lit("x")})
    out = drop_recurring_lines(df)
    assert out.columns == df.columns
    got, want = defaultdict(set), defaultdict(set)
    for r in out.collect():
        got[r.doc_id].add(r.text)
    for i, text in rows:
        want[i].add(text)
    assert all(got[i] == want[i] for i in (2, 3, 4, None, 5))  # a text that is nothing but a shared line is a copy
    without = {1: {f"\n{own(1)}\n"}, 6: {f"\n{own(2)}\n", own(3)}, 7: {(f"{own(4)}\n" * 3000)[:-1]}}
    assert all(text in without[i] | want[i] for i in without for text in got[i])
    assert sum(shared in text for i in without for text in got[i]) <= 1
    assert drop_recurring_lines(df.limit(0)).collect() == []


def test_passages_go_from_texts_with_little_else(spark):
    long = " ".join(f"{word}{end}" for word in ("stone", "river", "cloud", "amber", "field", "night") for end in "abcdefghi")
    passages = [long, f"{long} north", f"{long} south east", f"{long} west by far away"]
    rows = [(k, f"{passages[0]}\n{own(k)}") for k in range(8)]
    rows += [(10 + k, f"{passage}\n{own(8 + k)}") for k, passage in enumerate(passages[1:])]
    rows += [(20, "\n".join(passages[1:]))]
    copy = "\n".join(f"{own(k)} and ends" for k in range(11, 16))
    rows += [(30, copy), (31, f"{copy}\nA last word")]
    got = cleaned(spark.createDataFrame(rows, "doc_id long, text string"))
    lines = [line for text in got.values() for line in text.split("\n")]
    assert all(lines.count(passage) == 1 for passage in passages)
    assert all(own(k) in got[k] for k in range(8))
    assert copy in got[30] and copy in got[31]


def test_long_passages_stay_in_one_document_only(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    before = {r.doc_id: r.text for r in docs.collect()}
    after = cleaned(docs)
    assert before.keys() == after.keys()
    texts, keepers = defaultdict(set), defaultdict(set)
    for i, text in before.items():
        for line in set(text.split("\n")):
            texts[line].add(text)
    for i, text in after.items():
        assert set(text.split("\n")) <= set(before[i].split("\n"))
        if text != before[i]:
            for line in set(text.split("\n")):
                keepers[line].add(before[i])
        alone = {x for x in before[i].split("\n") if len(texts[x]) == 1 and 0 < len(x.split()) < 8 and not set("0123456789") & set(x)}
        assert alone <= set(text.split("\n"))
    shared = [x for x in texts if len(texts[x]) > 1 and x.strip()]
    assert shared and all(len(keepers[x]) <= 1 for x in shared)


def test_columns_of_any_name_come_back(spark):
    line = "This line stands in each of the two texts"
    rows = [(k, f"{line}\nOwn words of text {k} and {'abc'[k]}", k, k, k, k) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _print long, _drop long, _with long, _again long")
    made = drop_recurring_lines(docs)
    assert made.columns == docs.columns
    assert {tuple(r)[:1] + tuple(r)[2:] for r in made.collect()} == {(k,) * 5 for k in range(2)}
    assert sum(line in r.text for r in made.collect()) == 1
