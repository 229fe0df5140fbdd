"""Frequent URL sets, association rules and rule-based recommendations."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.similarity import co_occurrence


def fit_fpgrowth(baskets: DataFrame, items: str, min_support: float, min_confidence: float):
    """Parallel FP-growth over ``baskets``.

    The number of frequent sets depends on ``min_support`` alone: where a single basket of ``n`` items meets it,
    all its ``2**n`` subsets are frequent.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    return FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_pairs(baskets: DataFrame, key: str, items: str, min_support: float) -> DataFrame:
    """``items`` (sorted) and ``freq`` of the frequent sets of one or two items, counted without longer sets.

    ``key`` tells the baskets apart; a NULL key is one basket.
    """
    need = math.ceil(min_support * baskets.count())
    basket = F.concat(F.when(F.col(key).isNull(), "-").otherwise("+"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    held = baskets.select(basket.alias("basket"), F.explode(items).alias("item"))
    singles = held.groupBy("item").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= need)
    common = held.join(singles.select("item"), "item", "left_semi")
    pairs = co_occurrence(common, "basket", "item").filter((F.col("item") < F.col("other")) & (F.col("common") >= need))
    return singles.select(F.array("item").alias("items"), "freq").unionByName(
        pairs.select(F.array("item", "other").alias("items"), F.col("common").alias("freq")))


def frequent_itemsets(model) -> DataFrame:
    """``items`` (sorted) and ``freq`` of every frequent set."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(model) -> DataFrame:
    """``antecedent, consequent, confidence, lift, support`` with the antecedent sorted."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent",
        F.col("confidence").cast("double"), F.col("lift").cast("double"), F.col("support").cast("double"))


def rules_from_itemsets(itemsets: DataFrame, n_baskets, min_confidence: float) -> DataFrame:
    """Rules ``S minus c -> c`` for every frequent set ``S`` of two or more items and every ``c`` in it.

    Each set is exploded into its candidate rules and joined to the set table
    on the antecedent (frequent by downward closure) and to the single-item
    sets for the lift; ``n_baskets`` may be a number or a scalar column. The
    antecedent keeps the set's sorted order.
    """
    n = F.lit(n_baskets) if not isinstance(n_baskets, F.Column) else n_baskets
    candidates = (itemsets.filter(F.size("items") >= 2)
                  .select("items", F.col("freq").alias("_fs"), F.explode("items").alias("_c"))
                  .select(F.array_except("items", F.array("_c")).alias("antecedent"),
                          F.array("_c").alias("consequent"), "_fs", "_c"))
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    singles = itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("_c"), F.col("freq").alias("_fc"))
    confidence = F.col("_fs") / F.col("_fa")
    return (candidates.join(antecedents, "antecedent").join(singles, "_c")
            .filter(confidence >= min_confidence)
            .select("antecedent", "consequent", confidence.cast("double").alias("confidence"),
                    (confidence / (F.col("_fc") / n)).cast("double").alias("lift"),
                    (F.col("_fs") / n).cast("double").alias("support")))


def one_item_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules ``{a} -> c`` straight from the frequent pairs and singletons, without the full rule set."""
    singles = itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("a"), F.col("freq").alias("fa"))
    pairs = itemsets.filter(F.size("items") == 2).select(
        F.col("items")[0].alias("x"), F.col("items")[1].alias("y"), F.col("freq").alias("fs"))
    directed = pairs.select(F.col("x").alias("a"), F.col("y").alias("c"), "fs").unionByName(
        pairs.select(F.col("y").alias("a"), F.col("x").alias("c"), "fs"))
    return (directed.join(singles, "a")
            .filter(F.col("fs") / F.col("fa") >= min_confidence)
            .select(F.array("a").alias("antecedent"), F.array("c").alias("consequent")))


def recommend_by_rules(baskets: DataFrame, key: str, items: str, rules: DataFrame,
                       min_support: float | None = None, min_confidence: float | None = None) -> DataFrame:
    """``key, items, prediction``: consequents of rules whose antecedent lies inside the basket.

    Written as joins rather than a broadcast of the rule set. Rules with one
    antecedent item fire by a plain join on that item. A longer rule fires for
    a basket when all of its antecedent items met the basket. Fired
    consequents not already in the basket are collected, sorted and
    de-duplicated; baskets without any fired rule get an empty array. A NULL
    basket key is a key like any other.

    When ``min_confidence <= min_support`` every rule of a frequent set passes
    (confidence = freq(S) / freq(A) >= freq(S) / N >= min_support), so any
    longer rule ``A -> c`` inside a basket is matched by the one-item rule
    ``{a} -> c`` for each ``a`` in ``A``: the one-item rules alone give the
    same predictions, without the join that grows with antecedent length.
    """
    basket_items = baskets.select(F.col(key).alias("_key"), F.explode(items).alias("_item"))
    single = rules.filter(F.size("antecedent") == 1).select(
        F.col("antecedent")[0].alias("_item"), F.explode("consequent").alias("_new"))
    fired = basket_items.join(single, "_item").select("_key", "_new")
    shortcut = min_support is not None and min_confidence is not None and min_confidence <= min_support
    if not shortcut:
        longer = rules.filter(F.size("antecedent") > 1)
        rule_items = longer.select("antecedent", "consequent", F.explode("antecedent").alias("_item"))
        fired_longer = (basket_items.join(rule_items, "_item")
                        .groupBy("_key", "antecedent", "consequent").agg(F.count(F.lit(1)).alias("_met"))
                        .filter(F.col("_met") == F.size("antecedent"))
                        .select("_key", F.explode("consequent").alias("_new")))
        fired = fired.unionByName(fired_longer)
    held = basket_items.select(F.col("_key").alias("_hk"), F.col("_item").alias("_hi"))
    new_items = fired.join(
        held, F.col("_key").eqNullSafe(F.col("_hk")) & (F.col("_new") == F.col("_hi")), "left_anti")
    per_basket = new_items.groupBy("_key").agg(F.array_sort(F.collect_set("_new")).alias("prediction"))
    joined = baskets.join(per_basket, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(key, items, F.coalesce("prediction", F.array().cast("array<string>")).alias("prediction"))
