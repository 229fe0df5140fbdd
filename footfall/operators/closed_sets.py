"""Closed item sets: the largest sets that the same baskets hold.

All subsets of a closed set that no other closed set explains have its count, so the closed sets say everything that
the frequent sets do, in far fewer rows. Where one basket of 44 items meets the required support, it has 2**44
frequent subsets but is one closed set.

A closed set grows by one item to the set of all items that its remaining baskets share. Each set is reached once:
the growth counts only if the shared items add none before the new one. Large groups of baskets grow by Spark's
aggregates, one item at a time; groups that fit into a task are searched there to the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.dense_ids import dense_ids
from footfall.operators.relational import scalar
from footfall.session import ensure_checkpoint_dir

#: Different baskets that a task searches on its own.
TASK_BASKETS = 20_000
SETS = "closed array<int>, freq long"


def closed_sets(baskets: DataFrame, items: str, min_support: float, task_baskets: int = TASK_BASKETS) -> DataFrame:
    """``items`` (ascending) and ``freq`` of every non-empty closed set in at least a share ``min_support`` of all baskets.

    ``baskets`` has one row per basket with an array of distinct items; null items count for nothing. At most
    average basket size / ``min_support`` items are frequent, which bounds the number of columns of a task's table.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    ensure_checkpoint_dir(baskets.sparkSession)
    rows = baskets.select(F.monotonically_increasing_id().alias("basket"), F.array_distinct(items).alias("items")).checkpoint()
    n = rows.count()
    need = max(1, math.ceil(min_support * n))
    held = rows.select("basket", F.explode("items").alias("item")).filter("item IS NOT NULL")
    frequent = held.groupBy("item").agg(F.count("*").alias("n")).filter(F.col("n") >= need)
    names = dense_ids(frequent.select("item"), "item", "id").checkpoint()
    # baskets that are equal in their frequent items become one row with a weight
    group = (held.join(names, "item").groupBy("basket").agg(F.array_sort(F.collect_list("id")).alias("items"))
             .groupBy("items").agg(F.count("*").alias("weight")))
    shared = names.join(frequent.filter(F.col("n") == n), "item").agg(F.array_sort(F.collect_list("id")).alias("closed"))
    group = group.select(scalar(shared).alias("closed"), F.lit(-1).alias("core"), "items", "weight").checkpoint()
    found = [shared.filter("size(closed) > 0").select("closed", F.lit(n).cast("long").alias("freq"))]
    while not group.isEmpty():
        grown, group = _grow(group, need)
        found.append(grown.select("closed", "freq"))
        small = F.col("baskets") <= task_baskets
        group = group.join(grown.select("closed", "baskets"), "closed")
        found.append(group.filter(small).drop("baskets").groupBy("closed", "core").applyInPandas(_searched(need), SETS))
        group = group.filter(~small).drop("baskets").checkpoint()
    sets = found[0]
    for more in found[1:]:
        sets = sets.unionByName(more)
    return (sets.select("closed", "freq", F.explode("closed").alias("id")).join(names, "id")
            .groupBy("closed", "freq").agg(F.array_sort(F.collect_list("item")).alias("items")).select("items", "freq"))


def _grow(group: DataFrame, need: int) -> tuple[DataFrame, DataFrame]:
    """All closed sets that one more item leads to, and their baskets.

    ``group`` has the baskets of each closed set with ``core``, the item that led to it.
    """
    new = F.col("new")
    grown = group.withColumn("new", F.explode("items")).filter((new > F.col("core")) & ~F.array_contains("closed", new))
    counts = (grown.select("closed", "new", "weight", F.explode("items").alias("other"))
              .groupBy("closed", "new", "other").agg(F.sum("weight").alias("n"), F.count("*").alias("baskets")))
    every = (counts.groupBy("closed", "new")
             .agg(F.max("n").alias("freq"), F.max("baskets").alias("baskets"), F.collect_list(F.struct("other", "n")).alias("others"))
             .filter(F.col("freq") >= need)
             .withColumn("next", F.array_sort(F.transform(F.filter("others", lambda x: x["n"] == F.col("freq")), lambda x: x["other"])))
             .filter(~F.exists(F.array_except("next", "closed"), lambda x: x < new)).drop("others")).checkpoint()
    rows = (grown.select("closed", "new", "items", "weight").join(every.select("closed", "new", "next"), ["closed", "new"])
            .select(F.col("next").alias("closed"), new.alias("core"), "items", "weight"))
    return every.select(F.col("next").alias("closed"), "freq", "baskets"), rows


def _searched(need: int):
    """A search for all larger closed sets of one group of baskets."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["items"].map(len).to_numpy()
        items, column = np.unique(np.concatenate(rows["items"].to_numpy()), return_inverse=True)
        held = np.zeros((len(rows), len(items)), bool)
        held[np.repeat(np.arange(len(rows)), sizes), column] = True
        closed = np.isin(items, rows["closed"].iloc[0])
        core = int(np.searchsorted(items, rows["core"].iloc[0]))
        made = [(items[own], freq) for own, freq in _larger(held, rows["weight"].to_numpy(float), closed, core, need)]
        return pd.DataFrame({"closed": pd.Series([own for own, _ in made], dtype=object),
                             "freq": pd.Series([freq for _, freq in made], dtype="int64")})

    return search


def _larger(held: np.ndarray, weight: np.ndarray, closed: np.ndarray, core: int, need: int) -> Iterator[tuple[np.ndarray, int]]:
    open_sets = [(held, weight, closed, core)]
    while open_sets:
        held, weight, closed, core = open_sets.pop()
        counts = weight @ held
        for new in np.flatnonzero((counts >= need) & ~closed):
            if new <= core:
                continue
            own = held[:, new]
            left, left_weight = held[own], weight[own]
            grown = left.all(axis=0)
            if not (grown[:new] & ~closed[:new]).any():
                yield grown, int(counts[new])
                open_sets.append((left, left_weight, grown, new))
