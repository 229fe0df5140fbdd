"""Quality scores: accuracy on labels that taught nothing, and odd texts."""

import random

from pyspark.sql import functions as F

from footfall.llm.quality import document_quality, fit_quality, score_quality


def made_up(pick, good):
    """Made-up texts: good ones use one set of words, bad ones another, with some of both."""
    own, other = (["measured", "result", "therefore"], ["click", "winner", "casino"])[:: 1 if good else -1]
    words = own * 4 + other + ["the", "a", "of", "and", "more", "this"] * 3
    return " ".join(pick.choices(words, k=40))


def test_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").select("doc_id", "quality")
    scored = document_quality(spark, medium_dir).filter("held_out").join(labels, "doc_id").filter("quality IS NOT NULL")
    n, right = scored.agg(F.count("*"), F.count_if(F.col("predicted") == F.col("quality"))).first()
    most = scored.groupBy("quality").count().agg(F.max("count")).first()[0]
    assert n > 30 and right >= 0.95 * n and right > most


def test_learns_from_words_alone(spark):
    pick = random.Random(1)
    rows = [(k, made_up(pick, k % 2 == 0), k % 2 == 0) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(good)) for k, _, good in rows[:200]], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert sum((scores[k] >= 0.5) == good for k, _, good in rows[200:]) >= 190


def test_odd_texts_and_tables(spark):
    rows = [(1, "good text here", "a", 5.0), (1, "good text here", "a", 5.0), (2, None, "b", None), (3, "", "c", 1.0),
            (4, "long " * 200_000, "d", 1.0), (None, "no id", "e", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _source string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (9, 1), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        made = score_quality(docs, fit_quality(docs, known))
        assert made.columns == ["doc_id", "text", "_source", "score"]
        found = made.collect()
        assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found if r._source in "bc"}) == 1 and len({r.score for r in found if r._source == "a"}) == 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0
