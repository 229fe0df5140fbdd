"""Joins that stay balanced when one key holds a large share of the rows.

A row-to-aggregate join (every request joined to the count of its IP, every
view to its user's id) sends all rows of a key to one task. Here a key is hot
when it holds more rows than an average shuffle partition, ``total / P`` for
``P`` partitions; there can be at most ``P`` such keys, so the list of hot keys
is a proven-small broadcast. A hot key with ``n`` rows is spread over
``ceil(n / (total / P))`` salt values by a hash of the whole row, so each
salted piece is about one average partition, and the other side's rows for
that key are repeated once per salt value. Cold keys join exactly as before.
Rows with a NULL key match nothing and are spread over all partitions.
Adaptive skew-join splitting remains on as a second line of defence.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.relational import scalar

ROWS = "_rows"


def key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key of ``df``: ``keys..., _rows`` (a partial aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))


def salt_plan(counts: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """``keys..., _buckets`` for every key holding more rows than an average partition (at most ``partitions``)."""
    total = scalar(counts.agg(F.sum(ROWS)))
    target = F.greatest(total / partitions, F.lit(1.0))
    present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        present = cond if present is None else present & cond
    return (counts.filter(present & (F.col(ROWS) > target))
            .select(*keys, F.ceil(F.col(ROWS) / target).cast("long").alias("_buckets")))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                counts: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with the rows of hot keys of ``big`` spread over several tasks.

    ``counts`` gives the rows of ``big`` per key (``keys..., _rows``); when
    omitted it is computed from ``big``. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``: joins that keep each ``big`` row at most
    as often as the plain join.
    """
    keys = list(keys)
    spark = big.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = key_rows(big, keys) if counts is None else counts
    plan = F.broadcast(salt_plan(counts, keys, partitions))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    unmatched = functools.reduce(operator.or_, (F.col(k).isNull() for k in keys))
    salted_big = (big.join(plan, keys, "left")
                  .withColumn("_salt", F.when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
                              .when(unmatched, F.pmod(row_hash, F.lit(partitions).cast("long")))
                              .otherwise(F.lit(0).cast("long")))
                  .drop("_buckets"))
    spread = F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1)) \
        .otherwise(F.array(F.lit(0).cast("long")))
    salted_small = small.join(plan, keys, "left").withColumn("_salt", F.explode(spread)).drop("_buckets")
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
