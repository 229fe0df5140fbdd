"""Jaccard grouping against a brute-force comparison of all pairs."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.near_text import _sharing, drop_near_duplicates, jaccard_components, segment_keys


def shingle_set(text, width):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", folded)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    """Component of each id, comparing every pair of texts."""
    sets = [(i, shingle_set(t, width)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: top(i) for i, _ in rows}


def made_up_texts(seed, n, edits):
    """Invented texts: chains of copies that drift apart by replaced, added and dropped words."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = []
    while len(texts) < n:
        words = [rng.choice(vocabulary) for _ in range(rng.choice((1, 2, 3, 4, 9, 12, 25, 60, 150, 400)))]
        for _ in range(rng.choice((1, 1, 2, 5, 12))):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(edits)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words.append("more")
    rng.shuffle(texts)
    return list(enumerate(texts[:n]))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_equal_all_pairs(spark, width, percent):
    rows = made_up_texts(width, 500, 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, width, percent).collect()}
    want = brute_force(rows, width, percent)
    assert got == {i: (len(shingle_set(t, width)), want[i]) for i, t in rows}
    assert len(set(want.values())) < len(rows)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("footfall.llm.near_text.BLOCK_SHINGLES", 300)
    rows = made_up_texts(7, 300, 4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_components(docs, 3, 80).collect()} == brute_force(rows, 3, 80)


def test_every_similar_pair_shares_a_key():
    """Also for sets that leave most segments empty."""
    import numpy as np

    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 9, 10, 11, 19, 20, 40, 99, 300):
        for spread in (64, 8):
            for _ in range(60):
                one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) >> np.uint64(64 - spread if size < 100 else 0))
                other = one[rng.random(len(one)) > 0.08]
                common, union = len(other), len(one)
                if common and 100 * common >= 80 * union:
                    assert set(segment_keys(one, 80)) & set(segment_keys(other, 80))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "a b c d"), (6, "a b c d"), (7, "x y z "),
            (8, "long " * 50_000), (9, "LONG " * 49_000), (None, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"component_id": F.lit("mine"), "key": F.lit(None), "pivot": F.lit(0)})
    got = sorted(jaccard_components(docs, 3, 90).collect())
    assert [tuple(r) for r in got] == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 2, 6), (6, 2, 6),
                                       (7, 1, 7), (8, 1, 8), (9, 1, 8)]
    left = drop_near_duplicates(docs, 3, 90)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in left.collect())) == [0, 1, 2, 3, 4, 6, 6, 7, 8]
    assert jaccard_components(docs.limit(0)).collect() == []


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert {r.doc_id: r.component_id for r in jaccard_components(docs).collect()} == brute_force(rows, 5, 80)


def test_repeated_ids_keep_links_of_each_text(spark):
    first, other = (" ".join(f"{letter}{k}" for k in range(104)) for letter in "ab")
    docs = spark.createDataFrame([(1, first), (1, other), (2, f"{first} end")], "doc_id long, text string")
    assert {r.component_id for r in jaccard_components(docs).collect()} == {1}


def test_first_document_of_each_shared_key_over_batch_borders():
    pick = np.random.default_rng(4)
    rows = sorted({(int(k), int(d)) for k, d in zip(pick.integers(0, 40, 150), pick.integers(0, 900, 150))})
    rows += [(99, d) for d in range(20)]
    by_key = {}
    for k, d in rows:
        by_key.setdefault(k, []).append(d)
    expected = sorted((d, own[0]) for own in by_key.values() if len(own) > 1 for d in own)
    for size in (1, 2, 7, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows[at : at + size]], pa.int64()) for c in (0, 1)],
                                              ["key", "doc_id"]) for at in range(0, len(rows), size)]
        made = [(d, p) for b in _sharing(iter(batches)) for d, p in zip(*(c.to_pylist() for c in b.columns))]
        assert sorted(made) == expected
    assert list(_sharing(iter([]))) == []
