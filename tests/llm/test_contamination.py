"""Leaked benchmark items: exact ones, re-parameterised ones, and texts that only look alike."""

import os

from pyspark.sql import functions as F

from footfall.llm.contamination import benchmark_leaks, drop_contaminated, mark_leaks

ITEM = "On Monday the farmer Smith sold 12 apples for 30 dollars and then Smith gave 12 pears to his neighbour Jones."


def test_changed_questions_are_found(spark):
    changed = ITEM.replace("12", "7").replace("Smith", "Miller").replace("30 dollars", "45 euros")
    mixed = ITEM.replace("12 apples", "7 apples").replace("12 pears", "8 pears").replace("then Smith", "then Baker")
    other = "The farmer sold his land and moved to the city, where he never saw an apple again in his life."
    padding = "Some other words stand here and there without any meaning at all. " * 2000
    rows = [(1, ITEM), (2, f"{padding}{changed} {padding}"), (3, mixed), (4, other), (5, None), (6, ""), (7, " \n"),
            (None, ITEM), (1, ITEM), (8, ITEM.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"item_id": F.lit("x"), "leaks": F.lit(0)})
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, ""), (13, "one two"), (10, ITEM)], "item_id long, text string")
    found = {(r.doc_id, leak.item_id, leak.changed) for r in mark_leaks(docs, items).collect() for leak in r.leaks}
    assert found == {(1, 10, 0), (2, 10, 4), (None, 10, 0)} | {x for x in found if x[0] == 8}
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {3, 4, 5, 6, 7} <= {r.doc_id for r in left.collect()} <= {3, 4, 5, 6, 7, 8}
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert mark_leaks(docs.limit(0), items).collect() == []


def test_names_that_begin_sentences_can_change(spark):
    item = "Anna has 5 apples. Anna buys 7 more. How many apples does Anna have?"
    rows = [(1, item.replace("Anna", "Tom")), (2, f"The Who came. {item} Then they left."), (3, f"He said that {item.replace('Anna', 'Tom')}"),
            (4, "Anna has 5 apples. Tom buys 7 more. How many apples does Eve have?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = {r.doc_id: r.leaks[0].changed for r in mark_leaks(docs, items).collect() if r.leaks}
    assert found == {1: 1, 2: 0, 3: 1}


def test_unbroken_parts_are_found(spark):
    words = ITEM.split()
    rows = [(1, f"Here it says {' '.join(words[4:17])} and no more."), (2, f"Here it says {' '.join(words[4:16])} or so."),
            (3, " ".join((*words[:8], "quickly", *words[8:12])))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 3}


def test_small_blocks_find_the_same(spark, small_dir, monkeypatch):
    def leaks():
        return sorted((r.doc_id, r.item_id) for r in benchmark_leaks(spark, small_dir).collect())

    whole = leaks()
    monkeypatch.setattr("footfall.llm.contamination.BLOCK_CHARS", 1500)
    assert leaks() == whole


def test_every_quoted_item_is_found(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).collect()
    items = spark.read.parquet(os.path.join(medium_dir, "benchmark.parquet")).collect()
    want = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    assert want and want == {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, medium_dir).collect()}
