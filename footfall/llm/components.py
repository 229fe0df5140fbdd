"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import ensure_checkpoint_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of the nodes 0..n-1 reaches by the links a[i] - b[i]."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every node that reaches a smaller one; ``component`` is the smallest it reaches.

    ``links`` has two integer columns; a null on either side is no link. Nodes that reach no smaller node are
    not returned. Each round joins every node's neighbours to the smallest of them (first the larger
    neighbours, then the smaller ones), which shortens long chains by half or more, and writes the links to
    the checkpoint folder. Smallest neighbours are partial aggregates, so a node with very many links costs
    one row a task, and its join can be split.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"), (a != b).alias("_far"))
    links = links.filter("_far").drop("_far").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("component").alias("id"), F.col("id").alias("component")))
        lowest = both.groupBy("id").agg(F.min("component").alias("low"))
        larger = (both.join(lowest, "id").filter("component > id")
                  .select(F.col("component").alias("id"), F.least("low", "id").alias("component")).distinct())
        lowest = larger.groupBy("id").agg(F.min("component").alias("low"))
        smaller = (larger.join(lowest, "id").filter("component > low")
                   .select(F.col("component").alias("id"), F.col("low").alias("component")))
        links = smaller.unionByName(lowest.withColumnRenamed("low", "component")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first())
