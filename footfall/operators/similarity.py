"""Item-to-item cosine similarity from user-item incidence, with hot users split.

``common(a, b)`` counts the users who touched both items; the cosine is
``common / sqrt(users(a) * users(b))``. The pairs come from joining the
incidence with itself on the user. One user who touched every item (a crawler)
would make a single task emit all item pairs, so users with many items are cut
into chunks on both join sides: a user with ``d`` items gets
``b = ceil(d / chunk)`` salt values per side, and every (left chunk, right
chunk) combination becomes its own join key. Each pair still meets exactly
once, and no task handles more than about ``chunk * chunk`` pairs of one user.

There are far more pairs than incidence rows, so they are counted as pairs of
integer ids, one row for both directions, and named only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.dense_ids import dense_ids
from footfall.operators.skew import salted_join

DEFAULT_CHUNK = 2000


def co_occurrence(incidence: DataFrame, user: str, item: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``item, other, common`` for every ordered pair of different items sharing at least one user.

    ``incidence`` must hold distinct ``(user, item)`` rows. Their pairs are
    always spread over all shuffle partitions: merged by the size of the rows,
    a few tasks would hold the pairs of all users.
    """
    partitions = int(incidence.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degree = incidence.groupBy(user).agg(F.count(F.lit(1)).alias("_deg"))
    salted = (incidence.join(degree, user)
              .withColumn("_b", F.greatest(F.lit(1), F.ceil(F.col("_deg") / chunk)).cast("int")))
    salt = F.pmod(F.xxhash64(F.col(item)), F.col("_b")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    left = salted.select(user, F.col(item).alias("item"), salt.alias("_s1"), every.alias("_s2"))
    right = salted.select(user, F.col(item).alias("other"), salt.alias("_s2"), every.alias("_s1"))
    keys = [user, "_s1", "_s2"]
    pairs = left.repartition(partitions, *keys).join(right.repartition(partitions, *keys), keys).filter(F.col("item") != F.col("other"))
    return pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("common"))


def cosine_similarity(incidence: DataFrame, user: str, item: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``item, other, similarity, common, users_item, users_other`` for item pairs with a shared user."""
    incidence = incidence.select(F.col(user).alias("user"), F.col(item).alias("item"))
    items = (incidence.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
             .join(dense_ids(incidence, "item", "id"), "item").checkpoint())
    encoded = salted_join(incidence, items.select("item", "id"), ["item"], "inner").select("user", "id")
    once = co_occurrence(encoded, "user", "id", chunk).filter(F.col("item") < F.col("other"))
    named = (once.join(items.select(F.col("id").alias("item"), F.col("item").alias("a"), F.col("users").alias("n_a")), "item")
             .join(items.select(F.col("id").alias("other"), F.col("item").alias("b"), F.col("users").alias("n_b")), "other"))
    both = named.select(F.inline(F.array(*(
        F.struct(F.col(x).alias("item"), F.col(y).alias("other"), "common", F.col(f"n_{x}").alias("users_item"),
                 F.col(f"n_{y}").alias("users_other")) for x, y in ("ab", "ba")))))
    return both.select(
        "item", "other",
        (F.col("common") / F.sqrt(F.col("users_item").cast("double") * F.col("users_other"))).alias("similarity"),
        "common", "users_item", "users_other")


def most_similar(similarity: DataFrame) -> DataFrame:
    """``item, nearest``: the most similar other item, ties to the smallest.

    For a fixed item the cosine orders like ``common^2 / users(other)``, a
    ratio of integers whose correctly rounded double is equal for equal
    ratios, so ties are found exactly. The pick is a partial aggregation.
    """
    key = F.col("common").cast("double") * F.col("common") / F.col("users_other")
    best = similarity.groupBy("item").agg(F.min(F.struct((-key).alias("k"), F.col("other").alias("o"))).alias("_b"))
    return best.select("item", F.col("_b.o").alias("nearest"))
