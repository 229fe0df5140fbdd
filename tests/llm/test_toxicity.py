"""Toxicity by nearest examples: the block search against all cosines, held-out labels and odd texts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.toxicity import NEIGHBOURS, ExampleIndex, build_index, document_toxicity, score_texts


def test_blocks_give_the_nearest_of_all_examples():
    pick = np.random.default_rng(5)
    vectors = pick.random((2000, 40)) * (pick.random((2000, 40)) < 0.1)
    vectors[::7] = vectors[0]
    vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)
    owner, place = np.nonzero(vectors)
    index = ExampleIndex(np.arange(40, dtype=np.uint64), np.ones(40), np.arange(2000), np.arange(2000) % 2,
                         np.ones(2000), 0.5, owner, place, vectors[owner, place])
    for _ in range(200):
        places = np.sort(pick.choice(40, pick.integers(1, 6), replace=False))
        weights = pick.random(len(places))
        weights /= np.sqrt((weights**2).sum())
        found, cosines = index.nearest(places, weights)
        every = vectors[:, places] @ weights
        best = np.sort(every[every > 0])[::-1][:NEIGHBOURS]
        np.testing.assert_allclose(cosines, best, atol=1e-9)
        np.testing.assert_allclose(every[found], cosines, atol=1e-9)
        assert len(set(found.tolist())) == len(found)


def test_evidence_equals_cosines_worked_out_word_by_word(spark):
    pick = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("lamp", "river", "stone", "ox", "gr") for b in ("", "s", "ing", "ly")]
    texts = [" ".join(pick.choice(words, pick.integers(1, 12))) for _ in range(150)]
    marks = [int("ox" in text.split() or k % 9 == 0) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks))[:100], "doc_id long, toxic int")

    counts = [Counter(t for word in text.split() for t in {word, word[:4]}) for text in texts]
    scale = {}
    for term in set().union(*counts[:100]):
        there = np.array([term in c for c in counts[:100]], float)
        spread = there.std() * np.std(marks[:100])
        contrast = abs(np.mean(there * marks[:100]) - there.mean() * np.mean(marks[:100])) / spread if spread else 0
        scale[term] = contrast * (np.log(151 / (1 + sum(term in c for c in counts))) + 1)
    vectors = [{t: (1 + np.log(n)) * scale[t] for t, n in c.items() if t in scale} for c in counts]
    length = [np.sqrt(sum(w * w for w in v.values())) or 1 for v in vectors]
    for row in score_texts(docs, build_index(docs, labels)).collect():
        own = vectors[row.doc_id]
        every = [sum(w * v.get(t, 0) for t, w in own.items()) / length[row.doc_id] / length[k] for k, v in enumerate(vectors[:100])]
        best = sorted((c for c in every if c > 0), reverse=True)[:NEIGHBOURS]
        np.testing.assert_allclose([e.cosine for e in row.evidence], best, atol=1e-9)
        np.testing.assert_allclose([every[e.doc_id] for e in row.evidence], best, atol=1e-9)


def test_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").select("doc_id", "toxic")
    scored = document_toxicity(spark, medium_dir).filter("held_out").join(labels, "doc_id").filter("toxic IS NOT NULL")
    toxic, caught, wrong = scored.agg(F.sum("toxic"), F.count_if(F.expr("toxic = 1 AND predicted = 1")),
                                      F.count_if(F.expr("toxic = 0 AND predicted = 1"))).first()
    assert toxic and caught >= 0.5 * toxic and wrong <= 0.05 * scored.count()


def test_odd_texts_and_tables(spark):
    rows = [(k, f"plain words about number {k} " + ("nastyword" if k % 3 == 0 else "niceword"), "x", None) for k in range(120)]
    rows += [(200, None, "y", 3.0), (201, "", "y", 3.0), (202, "nastyword " * 100_000, "z", 3.0), (202, "nastyword " * 100_000, "z", 3.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _source string, score double")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(120)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    made = score_texts(docs, build_index(docs, labels))
    assert made.columns == ["doc_id", "text", "_source", "score", "evidence"]
    found = made.filter("doc_id >= 200").collect()
    assert all(r.score > 0.5 and r.evidence for r in found if r._source == "z")
    assert all(r.score < 0.5 and not r.evidence for r in found if r._source == "y") and len(found) == 4
    without = score_texts(docs, build_index(docs, labels.limit(0))).collect()
    assert len(without) == len(rows) and all(0 <= r.score <= 1 for r in without)
    assert score_texts(docs.limit(0), build_index(docs.limit(0), labels)).count() == 0
