"""Most similar items by shared users, exactly, without writing out pairs of items.

The cosine of two items is their number of common users over the root of the product of their user counts. Each user's
list of items is sent to the tasks that hold some of them, and a task counts there, for one item after the other, how
often other items stand in the lists of its users. So what is shuffled grows with the lists, not with their squares.

Lists are sorted by the items' numbers of users. For one item, others order by the square of the common users over
their own users. Another item that shares only ``m`` wide users, who touched very many items, reaches at most ``m**2``
over its users, so only the beginnings of such long lists can hold one of the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.dense_ids import dense_ids
from footfall.operators.skew import salted_join
from footfall.session import ensure_checkpoint_dir

#: Items from which on a user is wide, and how many of its rarest items are looked at first.
WIDE_USER, RAREST = 200, 40
#: An item in a user's list is its number of users, shifted by so many bits, and its id.
BITS = 32


def related_items(incidence: DataFrame, user: str, item: str, k: int = 10, wide: int = WIDE_USER,
                  rarest: int = RAREST) -> DataFrame:
    """``item, related, similarity``: the ``k`` items of the highest cosine above 0 for each item, ties to the smallest.

    ``incidence`` holds distinct pairs; rows with a null are left out. ``wide`` and ``rarest`` change the time that it
    takes, not the result.
    """
    spark = incidence.sparkSession
    ensure_checkpoint_dir(spark)
    incidence = incidence.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna()
    names = dense_ids(incidence, "item", "id").checkpoint()
    users = incidence.groupBy("item").agg(F.count("*").alias("n")).join(names, "item").select(
        "item", (F.shiftleft("n", BITS) + F.col("id")).alias("key"))
    lists = (salted_join(incidence, users, ["item"], "inner").groupBy("user")
             .agg(F.array_sort(F.collect_list("key")).alias("keys")).filter(F.size("keys") > 1))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = lists.select("keys", F.explode(F.array_distinct(F.transform(
        "keys", lambda key: F.pmod(key.bitwiseAND((1 << BITS) - 1), F.lit(parts)).cast("int")))).alias("part"))

    def best_of_part(table: pa.Table) -> pa.Table:
        return _best_of_part(table, parts, k, wide, max(rarest, k + 1))

    best = dealt.groupBy("part").applyInArrow(best_of_part, "a int, b int, similarity double")
    return (best.join(names.select(F.col("id").alias("a"), "item"), "a")
            .join(names.select(F.col("id").alias("b"), F.col("item").alias("related")), "b").select("item", "related", "similarity"))


def _best_of_part(table: pa.Table, parts: int, k: int, wide: int, rarest: int) -> pa.Table:
    """The most similar items of those whose id leaves the remainder ``part``, from the lists of all their users."""
    column = table.column("keys").combine_chunks()
    keys = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    ids = keys & ((1 << BITS) - 1)
    users = np.ones(ids.max() + 1)
    users[ids] = keys >> BITS
    own = np.flatnonzero(ids % parts == table.column("part")[0].as_py())
    own = own[np.argsort(ids[own], kind="stable")]
    rows, items = np.searchsorted(ends, own, "right"), ids[own]
    lists = np.split(keys, ends[:-1])
    found = []
    borders = np.flatnonzero(np.diff(items, prepend=-1))
    for start, end in zip(borders, [*borders[1:], len(items)], strict=True):
        others, common = _closest(items[start], [lists[row] for row in rows[start:end]], users, k, wide, rarest)
        found.append((np.full(len(others), items[start]), others, common / np.sqrt(users[items[start]] * users[others])))
    a, b, similarity = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32), "similarity": similarity})


def _closest(item: int, lists: list[np.ndarray], users: np.ndarray, k: int, wide: int, rarest: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best others of an item and their numbers of common users, from the sorted lists of the item's users."""
    broad = [keys for keys in lists if len(keys) > wide]
    near = [keys for keys in lists if len(keys) <= wide]
    if broad:
        _, _, score = _scores(item, near + [keys[:rarest] for keys in broad], users)
        # others from this key on that share only wide users are no better than k of those just seen
        edge = 1 << 62
        if len(broad) == 1 and len(broad[0]) > rarest:
            edge = broad[0][rarest]
        elif len(score) >= k:
            edge = (int(len(broad) ** 2 / np.partition(score, -k)[-k]) + 2) << BITS
        beyond = np.unique(np.concatenate([keys[np.searchsorted(keys, edge):] for keys in near])) if near else np.empty(0, np.int64)
        if 16 * len(beyond) * len(broad) > sum(map(len, broad)):
            near += broad
        else:
            for keys in broad:
                at = np.minimum(np.searchsorted(keys, beyond), len(keys) - 1)
                near += [keys[:np.searchsorted(keys, edge)], beyond[keys[at] == beyond]]
    others, common, score = _scores(item, near, users)
    if len(score) > k:
        some = np.flatnonzero(score >= np.partition(score, -k)[-k])
        some = some[np.argsort(-score[some], kind="stable")][:k]
        return others[some], common[some]
    return others, common


def _scores(item: int, lists: list[np.ndarray], users: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Others in the lists in order of id, how often each occurs, and the square of that over its number of users.

    For one item this orders others as the cosine does, and equal ratios of whole numbers give equal results.
    """
    ids = np.concatenate(lists) & ((1 << BITS) - 1)
    if 8 * len(ids) < len(users):
        others, common = np.unique(ids, return_counts=True)
    else:
        counts = np.bincount(ids)
        others = np.flatnonzero(counts)
        common = counts[others]
    some = others != item
    others, common = others[some], common[some]
    return others, common, common.astype(float) * common / users[others]
