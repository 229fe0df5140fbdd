"""Importance resampling against a plain version over small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from footfall.llm.resampling import Features, resample


def plain(docs, target, percent, width, buckets, least_words):
    """Rows ``(doc_id, n_features, weight, score, rank)`` for distinct ids."""
    def features(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[k : k + n]) for n in range(1, width + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = {k: features(text) for k, text in docs}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = {}
    for k, (n, f) in own.items():
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[k] = [k, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    drawn = sorted((k for k, (n, _) in own.items() if n >= least_words), key=lambda k: (-rows[k][3], k))
    for rank, k in enumerate(drawn[: percent * len(drawn) // 100], 1):
        rows[k][4] = rank
    return sorted(map(tuple, rows.values()))


@pytest.mark.parametrize("width,buckets", [(1, 50), (3, 100_000)])
def test_weights_and_draw_as_the_plain_version(spark, width, buckets):
    pick = random.Random(width)
    words = [f"Word{k}" for k in range(40)] + ["É", "漢字", "x-y", "\x00", "!!"]
    docs = [(k, " ".join(pick.choices(words, k=pick.randint(0, 40)))) for k in range(300)] + [(900, None), (901, "")]
    target = [" ".join(pick.choices(words[:10], k=30)) for _ in range(20)] + [None]
    table = spark.createDataFrame([(k, text, 1, "x") for k, text in docs], "doc_id long, text string, score int, part string")
    made = resample(table, spark.createDataFrame([(x,) for x in target], "text string"), 30, width, buckets, 5)
    assert sorted(tuple(r) for r in made.collect()) == plain(docs, target, 30, width, buckets, 5)


def test_ties_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(7, "a b c")] * 4 + [(None, "a b c")], "doc_id long, text string")
    none = rows.limit(0)
    made = resample(rows, none, 50, least_words=3)
    assert made.count() == 5 and sorted(r.rank for r in made.collect() if r.rank) == [1, 2]
    assert resample(none, rows).count() == 0


def test_long_texts_are_cut_between_words():
    text = "word, " * 50_000 + "x" * 200_000 + " end"
    spans = list(Features(1, 10).spans(text))
    assert [text[a:b] for a, b in spans] == re.findall(r"\w+", text)


def test_draw_prefers_documents_like_the_target(spark):
    docs = [(k, ("law court judge " if k % 4 == 0 else "ball goal team ") * 10) for k in range(400)]
    made = resample(spark.createDataFrame(docs, "doc_id long, text string"),
                    spark.createDataFrame([("the judge of the court",)], "text string"), 10)
    drawn = [r.doc_id for r in made.collect() if r.rank]
    assert len(drawn) == 40 and all(k % 4 == 0 for k in drawn)
