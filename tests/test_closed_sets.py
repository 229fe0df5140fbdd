"""Closed item sets against a brute force over all subsets, and against the frequent sets."""

import itertools
import random
from collections import Counter

import pytest

from footfall.operators.closed_sets import closed_sets
from footfall.operators.itemsets import fit_fpgrowth, frequent_itemsets
from footfall.plans import recommend


def brute_force(baskets, min_support):
    need = max(1, -(-int(min_support * 1000) * len(baskets) // 1000))
    counts = Counter()
    for basket in baskets:
        own = sorted({x for x in basket or () if x is not None})
        for n in range(1, len(own) + 1):
            counts.update(itertools.combinations(own, n))
    larger = {}
    for items, n in counts.items():
        for k in range(len(items)):
            less = items[:k] + items[k + 1 :]
            larger[less] = max(larger.get(less, 0), n)
    return {(items, n) for items, n in counts.items() if n >= need and larger.get(items, 0) < n}


@pytest.mark.parametrize("seed,task_baskets", [(1, 0), (2, 5), (3, 10_000)])
def test_all_closed_sets_once(spark, seed, task_baskets):
    pick = random.Random(seed)
    baskets = [pick.sample("abcdefgh", pick.randint(1, 6)) for _ in range(30)] * 2 + [["a", None], [], None]
    if seed == 2:
        baskets = [[*(b or []), "always"] for b in baskets]
    df = spark.createDataFrame([(b, 1) for b in baskets], "urls array<string>, n int")
    made = [(tuple(r["items"]), r.freq) for r in closed_sets(df, "urls", 0.1, task_baskets).collect()]
    assert len(made) == len(set(made))
    assert set(made) == brute_force(baskets, 0.1)


def test_no_baskets(spark):
    assert closed_sets(spark.createDataFrame([], "urls array<string>"), "urls", 0.5).count() == 0


def test_page_sets_where_all_subsets_would_be_too_many(spark, small_dir):
    made = [r["items"] for r in recommend.closed_url_sets(spark, small_dir).collect()]
    assert max(map(len, made)) > 30


def test_closed_page_sets_give_all_frequent_ones(spark, medium_dir):
    baskets = recommend.user_baskets(spark, medium_dir).checkpoint()
    closed = [(set(r["items"]), r.freq) for r in closed_sets(baskets, "url_sets", 0.02).collect()]
    frequent = {tuple(r["items"]): r.freq for r in frequent_itemsets(fit_fpgrowth(baskets, "url_sets", 0.02, 0.5)).collect()}
    assert frequent and all(tuple(sorted(items)) in frequent for items, _ in closed)
    holding = {}
    for items, n in closed:
        for x in items:
            holding.setdefault(x, []).append((items, n))
    for items, n in frequent.items():
        assert n == max(count for own, count in holding[items[0]] if own.issuperset(items))
