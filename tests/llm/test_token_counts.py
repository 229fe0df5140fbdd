"""Piece counts against a greedy matcher that builds the pieces."""

import os
import random

from pyspark.sql import functions as F

from footfall.llm.token_counts import PieceCounter, count_pieces, document_token_counts


def greedy(pieces, word):
    at, count = 0, 0
    while at < len(word):
        ends = [e for e in range(len(word), at, -1) if word[at:e] in pieces and (at == 0) == word[at:e].startswith("_")]
        if not ends:
            return 1
        at, count = ends[0], count + 1
    return count


def test_counts_equal_greedy_pieces():
    rng = random.Random(2)
    for _ in range(60):
        made = lambda n: "".join(rng.choice("abc") for _ in range(rng.randrange(1, n)))
        pieces = {made(6) for _ in range(12)} | {"_" + made(5) for _ in range(8)} | {"_", "a", "b"}
        counter = PieceCounter(sorted(pieces), "_")
        for _ in range(200):
            word = made(15)
            assert counter[word] == greedy(pieces, "_" + word), (pieces, word)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "ab ab"), (None, "abz"), (4, "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("x"))
    got = count_pieces(docs, ["_", "a", "ab", "_a"], "_", as_bytes=False).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 2), (None, 1, 1), (4, 1, 100_000)]
    assert count_pieces(docs.limit(0), ["_a"]).collect() == []


def test_every_document_is_counted(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    for r in document_token_counts(spark, small_dir, path).collect():
        assert r.n_words == len(texts.pop(r.doc_id).split()) and r.n_pieces >= r.n_words
    assert not texts
