"""Frequent sets, rules and rule recommendations against a brute-force count."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from footfall.operators.itemsets import (
    association_rules, fit_fpgrowth, frequent_itemsets, one_item_rules, recommend_by_rules)
from footfall.plans import recommend

BASKETS = [
    ("u1", ["a", "b", "c"]),
    ("u2", ["a", "b"]),
    ("u3", ["a", "c", "d"]),
    ("u4", ["b", "c"]),
    (None, ["a", "b", "c", "d"]),
    ("u6", ["d", "e"]),
    ("u7", ["a", "b", "c", "e"]),
]


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    sets = [set(b) for _, b in baskets]
    universe = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(universe) + 1):
        level = False
        for combo in itertools.combinations(universe, k):
            freq = sum(1 for s in sets if set(combo) <= s)
            if freq >= need:
                out[combo] = freq
                level = True
        if not level:
            break
    return out


def brute_rules(itemsets, n, min_confidence):
    rules = {}
    for items, freq in itemsets.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(x for x in items if x != c)
            conf = freq / itemsets[ante]
            if conf >= min_confidence:
                rules[(ante, (c,))] = (conf, conf / (itemsets[(c,)] / n), freq / n)
    return rules


def brute_predictions(baskets, rules):
    out = {}
    for key, items in baskets:
        fired = {c for (ante, (c,)) in rules if set(ante) <= set(items)}
        out[key] = sorted(fired - set(items))
    return out


@pytest.fixture
def basket_df(spark):
    return spark.createDataFrame(BASKETS, "userid string, url_sets array<string>")


@pytest.mark.parametrize("min_support,min_confidence", [(0.3, 0.1), (0.3, 0.7), (0.15, 0.5)])
def test_itemsets_rules_and_predictions_match_brute_force(basket_df, min_support, min_confidence):
    model = fit_fpgrowth(basket_df, "url_sets", min_support, min_confidence)
    want_sets = brute_itemsets(BASKETS, min_support)
    got_sets = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(model).collect()}
    assert got_sets == want_sets

    want_rules = brute_rules(want_sets, len(BASKETS), min_confidence)
    got_rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"])
                 for r in association_rules(model).collect()}
    assert got_rules.keys() == want_rules.keys()
    for k, v in want_rules.items():
        assert got_rules[k] == pytest.approx(v)

    from footfall.operators.itemsets import rules_from_itemsets
    direct = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"])
              for r in rules_from_itemsets(frequent_itemsets(model), len(BASKETS), min_confidence).collect()}
    assert direct.keys() == want_rules.keys()
    for k, v in want_rules.items():
        assert direct[k] == pytest.approx(v)

    want_pred = brute_predictions(BASKETS, want_rules)
    rules_df = association_rules(model)
    if min_confidence <= min_support:
        rules_df = one_item_rules(frequent_itemsets(model), min_confidence)
    got = recommend_by_rules(basket_df, "userid", "url_sets", rules_df, min_support, min_confidence).collect()
    assert {r["userid"]: list(r["prediction"]) for r in got} == want_pred
    general = recommend_by_rules(basket_df, "userid", "url_sets", association_rules(model)).collect()
    assert {r["userid"]: list(r["prediction"]) for r in general} == want_pred


def test_web_log_itemsets_match_brute_force(spark, medium_dir):
    baskets = [(r["userid"], list(r["url_sets"])) for r in recommend.user_baskets(spark, medium_dir).collect()]
    assert baskets
    got = {tuple(r["items"]): r["freq"] for r in recommend.frequent_url_sets(spark, medium_dir).collect()}
    # Apriori by brute force is exponential in the widest basket, so only the first two levels are compared.
    want = {k: v for k, v in brute_itemsets_limited(baskets, recommend.MIN_SUPPORT, 2).items()}
    assert {k: v for k, v in got.items() if len(k) <= 2} == want


def brute_itemsets_limited(baskets, min_support, max_len):
    need = math.ceil(min_support * len(baskets))
    counts = {}
    for _, items in baskets:
        for k in range(1, max_len + 1):
            for combo in itertools.combinations(sorted(set(items)), k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= need}


def test_rule_recommendations_exclude_held_items(spark, medium_dir):
    rows = recommend.rule_recommendations(spark, medium_dir).collect()
    assert rows
    for r in rows:
        assert not set(r["prediction"]) & set(r["url_sets"])
        assert list(r["prediction"]) == sorted(set(r["prediction"]))
    assert spark.createDataFrame(rows).filter(F.size("prediction") > 0).count() > 0


def test_rule_recommendations_equal_pair_counts(spark, small_dir):
    """Also where a single basket meets the support."""
    rows = recommend.rule_recommendations(spark, small_dir).collect()
    counts = brute_itemsets_limited([(r["userid"], r["url_sets"]) for r in rows], recommend.MIN_SUPPORT, 2)
    follows = {}
    for x, y in (k for k in counts if len(k) == 2):
        for a, c in ((x, y), (y, x)):
            if counts[x, y] / counts[a,] >= recommend.MIN_CONFIDENCE:
                follows.setdefault(a, set()).add(c)
    for r in rows:
        held = set(r["url_sets"])
        assert r["prediction"] == sorted(set().union(*(follows.get(a, set()) for a in held)) - held)


def test_web_log_rules_agree_with_spark_ml(spark, medium_dir):
    from footfall.operators.itemsets import association_rules as ml_rules
    from footfall.operators.itemsets import frequent_itemsets, rules_from_itemsets
    basket_rows = recommend.user_baskets(spark, medium_dir)
    model = fit_fpgrowth(basket_rows, "url_sets", 0.02, 0.003)

    def rounded(rules):
        return {("|".join(r.antecedent), r.consequent[0], round(r.confidence, 9), round(r.lift, 6), round(r.support, 9))
                for r in rules.collect()}

    want = rounded(ml_rules(model))
    assert want and rounded(rules_from_itemsets(frequent_itemsets(model), basket_rows.count(), 0.003)) == want
