"""Relational building blocks: row profiles, per-key picks, semi-joins, histograms and top-k.

All of them aggregate before they shuffle (map-side partial aggregation), so a
key that holds a third of the rows costs one partial row per map task, not one
giant task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column DataFrame used as a scalar subquery inside another plan."""
    return df.scalar()


def duplicate_counts(df: DataFrame) -> DataFrame:
    """``n_rows``, ``n_distinct`` (whole rows, NULLs equal) and ``n_duplicates`` of ``df``."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
    ).withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, n_rows`` for every value (NULL included) of each listed text column."""
    melted = df.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def _order_key(df: DataFrame, column: str, ascending: bool, nulls_first: bool) -> list[Column]:
    c = F.col(column)
    null_rank = c.isNotNull() if nulls_first else c.isNull()
    if ascending:
        return [null_rank, c]
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        value = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        value = -F.unix_date(c)
    elif isinstance(dtype, T.NumericType):
        value = -c
    else:
        raise TypeError(f"descending order is supported for numeric and time columns, not {dtype}")
    return [null_rank, value]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool, bool]]) -> DataFrame:
    """The first row of each key group under ``order``: a list of ``(column, ascending, nulls_first)``.

    Written as a ``min`` over a sort-key struct, so it runs as a partial
    aggregation: a hot key is reduced on the map side before the shuffle.
    Rows are compared on the sort key first and then on all other columns, so
    the pick is deterministic. NULL keys form one group.
    """
    payload_cols = [c for c in df.columns if c not in keys]
    sort_key = []
    for column, ascending, nulls_first in order:
        sort_key.extend(_order_key(df, column, ascending, nulls_first))
    fields = [k.alias(f"_k{i}") for i, k in enumerate(sort_key)]
    fields.append(F.struct(*payload_cols).alias("_row"))
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick._row").getField(c).alias(c) for c in payload_cols]).select(df.columns)


def keys_with_count_above(df: DataFrame, keys: Sequence[str], threshold: int,
                          counted: Column | None = None) -> DataFrame:
    """Distinct keys whose number of rows (or of non-NULL ``counted`` values) exceeds ``threshold``."""
    measure = F.count(F.lit(1)) if counted is None else F.count(counted)
    return df.groupBy(*keys).agg(measure.alias("_n")).filter(F.col("_n") > threshold).select(*keys)


def semi_join_null_safe(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; NULL matches NULL."""
    right = keys_df.select([F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        part = df[k].eqNullSafe(right[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return df.join(right, cond, "left_semi")


def count_histogram(df: DataFrame, keys: Sequence[str], size_col: str, count_col: str) -> DataFrame:
    """Group sizes and how many groups have each size: ``size_col, count_col``. NULL keys form one group."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col))
    return sizes.groupBy(size_col).agg(F.count(F.lit(1)).cast("long").alias(count_col))


def over_histogram() -> Window:
    """A window over a whole histogram of group sizes.

    Distinct group sizes s_1 < s_2 < ... < s_k over N rows satisfy
    k(k+1)/2 <= N, so a histogram has at most sqrt(2N) rows: about 1.4 million
    for a trillion rows, which one task handles easily.
    """
    return Window.partitionBy()


def share_histogram(df: DataFrame, keys: Sequence[str], size_col: str = "visits",
                    count_col: str = "n_groups") -> DataFrame:
    """Group-size histogram with ``percent`` of all groups and ``weight`` = count / histogram rows.

    Both totals come from the histogram itself (the groups are the sum of its
    counts, its rows are its length), so the input is aggregated only once.
    """
    hist = count_histogram(df, keys, size_col, count_col)
    whole = over_histogram()
    return hist.select(
        F.col(size_col).cast("long"), F.col(count_col),
        (F.col(count_col) * 100.0 / F.sum(count_col).over(whole)).cast("double").alias("percent"),
        (F.col(count_col) / F.count(F.lit(1)).over(whole)).cast("double").alias("weight"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed take-ordered: every task keeps
    its own best ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group; ``row_number() <= k`` plans as a partial group limit."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w).cast("int")).filter(F.col(position_col) <= k)


def hash_bucket(seed: int | str, *key_cols: str | Column) -> Column:
    """First 8 hex digits of the MD5 of ``'<seed>:<key1>:<key2>...'`` as an unsigned integer.

    A seeded, reproducible per-key draw: the same key always lands in the same
    bucket, however the data is partitioned or recomputed. A NULL key part
    counts as empty text.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in key_cols]
    return F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), *parts)), 1, 8), 16, 10).cast("long")


def hash_split(df: DataFrame, key_cols: Sequence[str], seed: int | str, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split into ``(train, test)``: a key is in test when its hash bucket is divisible by ``every``.

    Every row of a key lands on one side, the sides are disjoint and together
    complete, and the split is stable across re-runs and executor loss.
    """
    flag = (hash_bucket(seed, *key_cols) % every) == 0
    return df.filter(~flag), df.filter(flag)
