"""Properties of the shared operators on small inputs built here, odd rows included."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F
from footfall.operators.relational import first_per_key, hash_split
from footfall.operators.similarity import co_occurrence, cosine_similarity, most_similar


def test_hash_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    train, test = hash_split(df, ["k"], 7, 5)
    a, b = {r.k for r in train.collect()}, {r.k for r in test.collect()}
    assert not a & b and len(a | b) == 2000
    assert 300 < len(b) < 500
    assert {r.k for r in hash_split(df.repartition(5), ["k"], 7, 5)[1].collect()} == b


def test_first_per_key_orders_nulls_and_breaks_ties(spark):
    rows = [("p", 3, "x"), ("p", None, "a"), ("p", 3, "b"), ("q", None, "c"), (None, 1, "d"), (None, 2, "e")]
    df = spark.createDataFrame(rows, "k string, t int, name string")
    latest = {r.k: (r.t, r.name) for r in first_per_key(df, ["k"], [("t", False, False), ("name", True, True)])
              .collect()}
    assert latest == {"p": (3, "b"), "q": (None, "c"), None: (2, "e")}
    earliest = {r.k: r.t for r in first_per_key(df, ["k"], [("t", True, True)]).collect()}
    assert earliest == {"p": None, "q": None, None: 1}


def _brute_common(pairs):
    users = {}
    for u, i in pairs:
        users.setdefault(u, set()).add(i)
    common = {}
    for items in users.values():
        for a, b in itertools.permutations(sorted(items), 2):
            common[(a, b)] = common.get((a, b), 0) + 1
    return common


def test_salted_co_occurrence_matches_brute_force(spark):
    # One crawler-like user touches every item; small chunks force the salted path.
    pairs = [("crawler", f"i{k}") for k in range(12)] + [("u1", "i1"), ("u1", "i2"), ("u2", "i2"), ("u2", "i3"),
                                                         ("u3", "i5"), ("u4", "i11")]
    df = spark.createDataFrame(pairs, "user string, item string")
    for chunk in (1, 3, 100):
        got = {(r.item, r.other): r.common for r in co_occurrence(df, "user", "item", chunk).collect()}
        assert got == _brute_common(pairs)


def test_cosine_is_symmetric_bounded_and_matches_numpy(spark):
    pairs = [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "c"), ("u3", "a"), ("u3", "b"), ("u3", "c"), ("u4", "d")]
    df = spark.createDataFrame(pairs, "user string, item string")
    sims = {(r.item, r.other): r.similarity for r in cosine_similarity(df, "user", "item", 2).collect()}
    users, items = sorted({u for u, _ in pairs}), sorted({i for _, i in pairs})
    m = np.zeros((len(users), len(items)))
    for u, i in pairs:
        m[users.index(u), items.index(i)] = 1
    norms = np.sqrt(m.sum(axis=0))
    dense = (m.T @ m) / np.outer(norms, norms)
    for (a, b), v in sims.items():
        assert 0 < v <= 1 and math.isclose(v, sims[(b, a)])
        assert math.isclose(v, dense[items.index(a), items.index(b)])
    expected_pairs = {(a, b) for a in items for b in items if a != b and dense[items.index(a), items.index(b)] > 0}
    assert set(sims) == expected_pairs
    nearest = {r.item: r.nearest for r in most_similar(cosine_similarity(df, "user", "item")).collect()}
    assert nearest == {"a": "b", "b": "a", "c": "a"}


def test_similarity_of_odd_rows(spark):
    """Rows without a user count for their item but link nothing; repeated rows count each time."""
    rows = [("u", None), ("u", "a"), ("u", "b"), (None, "a"), (None, "b"), ("v", "a"), ("v", "a"), ("v", "b"), ("w", "c")]
    df = spark.createDataFrame(rows, "user string, item string")
    got = {tuple(r) for r in cosine_similarity(df, "user", "item").collect()}
    assert got == {("a", "b", 3 / math.sqrt(12), 3, 4, 3), ("b", "a", 3 / math.sqrt(12), 3, 3, 4)}
    assert cosine_similarity(df.limit(0), "user", "item").collect() == []


def test_pairs_are_counted_by_id_in_all_partitions(spark, monkeypatch):
    counted = []

    def kept(*how):
        counted.append(co_occurrence(*how))
        return counted[-1]

    monkeypatch.setattr("footfall.operators.similarity.co_occurrence", kept)
    df = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "a")], "user string, item string")
    assert cosine_similarity(df, "user", "item").count() == 2
    assert dict(counted[0].dtypes) == {"item": "int", "other": "int", "common": "bigint"}
    plan = counted[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_salted_join_equals_plain_join(spark):
    from footfall.operators.skew import key_rows, salt_plan, salted_join
    # One key holds most rows; NULL keys and a key missing on the right are included.
    big = spark.createDataFrame([(("hot" if i % 4 else f"k{i % 7}") if i % 13 else None, i) for i in range(600)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("absent", 4)], "k string, n int")
    plan = {r.k: r._buckets for r in salt_plan(key_rows(big, ["k"]), ["k"], 8).collect()}
    assert plan == {"hot": 6}
    for how in ("left", "inner", "left_semi", "left_anti"):
        want = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=repr)
        got = sorted(map(tuple, salted_join(big, small, ["k"], how, partitions=8).collect()), key=repr)
        assert got == want, how
