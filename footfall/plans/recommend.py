"""Recommenders over the visit log.

Item-to-item: visitors of the marriage-law topic are split into training and
test visitors; URLs are compared by the cosine of their training visitor sets
and every test visit is nominated the most similar other URL.

Matrix factorisation: consultation-page views get dense user and item ids,
visit counts become ratings from 1 to 10, and alternating least squares
recommends ten pages per user.

Association rules: each user's set of consultation pages is a basket; FP-growth
finds page sets viewed together and the rules recommend pages to baskets.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators.closed_sets import closed_sets
from footfall.operators.dense_ids import dense_ids
from footfall.operators.itemsets import (
    association_rules, fit_fpgrowth, frequent_itemsets, frequent_pairs, one_item_rules, recommend_by_rules,
    rules_from_itemsets)
from footfall.operators.related import related_items
from footfall.operators.relational import count_histogram, hash_split, over_histogram, scalar
from footfall.operators.skew import ROWS, key_rows, salted_join
from footfall.operators.similarity import cosine_similarity, most_similar
from footfall.plans import weblog
from footfall.session import ensure_checkpoint_dir, job_dir
from footfall.sources.catalog import write_table
from footfall.sources.files import load_dataset, path_exists, save_dataset, save_model
from footfall.sources.tables import read_table

SPLIT_SEED = 1780754971
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.003


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "visit_log")


# ---------------------------------------------------------------- item-to-item

def split_visitors(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test visitors: a visitor lands wholly on one side, one in five in test."""
    return hash_split(pairs, ["realip"], SPLIT_SEED, 5)


def item_similarity(pairs: DataFrame) -> DataFrame:
    return cosine_similarity(pairs, "realip", "fullurl")


def topic_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active topic (visitor, URL) pairs, materialised once: every similarity branch reads them."""
    ensure_checkpoint_dir(spark)
    return weblog.topic_pairs(_log(spark, source_dir)).checkpoint()


def item_cosine_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cosine similarity of topic URLs over all active topic visitors, both directions."""
    return item_similarity(topic_incidence(spark, source_dir)).select("item", "other", "similarity")


def nominate(nearest: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Each test visit with the most similar other URL, NULL when its URL shares no training visitor.

    ``nearest`` holds ``item, nearest``. A page that most visitors view is a
    hot key of this join; its visits are spread over several tasks.
    """
    best = nearest.select(F.col("item").alias("fullurl"), "nearest")
    return (salted_join(test_pairs.select("realip", "fullurl"), best, ["fullurl"], "left")
            .select("realip", "fullurl", F.col("nearest").alias("nomination_url")))


def nearest_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each test visit, the most similar other URL under training-visitor cosine similarity."""
    train, test = split_visitors(topic_incidence(spark, source_dir))
    return nominate(related_items(train, "realip", "fullurl", 1).withColumnRenamed("related", "nearest"), test)


def user_item_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the (visitor, URL) pairs of the training visitors, from which the item similarities are learned."""
    train, _ = split_visitors(weblog.topic_pairs(_log(spark, source_dir)))
    return save_dataset(train.select("realip", "fullurl"), f"{job_dir(spark, 'user_item_incidence', source_dir)}/pairs")


def hit_rate(nominated: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Hits (nomination among the visitor's own test URLs), rows, scored rows, accuracy and precision."""
    seen = test_pairs.select("realip", F.col("fullurl").alias("nomination_url"), F.lit(True).alias("_hit"))
    flagged = nominated.join(seen, ["realip", "nomination_url"], "left")
    counts = flagged.agg(F.count_if(F.col("_hit")).cast("long").alias("hits"),
                         F.count(F.lit(1)).cast("long").alias("n_rows"),
                         F.count("nomination_url").cast("long").alias("n_scored"))
    return counts.select("hits", "n_rows", "n_scored",
                         F.try_divide(F.col("hits").cast("double"), F.col("n_rows")).alias("accuracy"),
                         F.try_divide(F.col("hits").cast("double"), F.col("n_scored")).alias("precision"))


def weblog_item_cf_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, slice the topic, split visitors, build and store similarities, nominate and score hits."""
    out = job_dir(spark, "weblog_item_cf", source_dir)
    clean = save_dataset(weblog.clean_log(_log(spark, source_dir)), f"{out}/clean_log")
    pairs = weblog.min_activity(weblog.topic_slice(clean))
    train, test = split_visitors(pairs)
    incidence = save_dataset(train, f"{out}/train_incidence")
    similarity = save_dataset(item_similarity(incidence), f"{out}/similarity")
    return hit_rate(nominate(most_similar(similarity), test), test)


# ---------------------------------------------------------------- dense ids and ratings

def dictionaries(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense id dictionaries ``(userid, uid)`` and ``(fullurl, pid)``, NULL first then ascending."""
    return dense_ids(rows, "userid", "uid"), dense_ids(rows, "fullurl", "pid")


def dense_id_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids of consultation-page users and URLs, NULL first then ascending."""
    users, items = dictionaries(weblog.consultation_rows(_log(spark, source_dir)))
    return users.select(F.lit("user").alias("kind"), F.col("userid").alias("value"), F.col("uid").alias("id")) \
        .unionByName(items.select(F.lit("item").alias("kind"), F.col("fullurl").alias("value"),
                                  F.col("pid").alias("id")))


def encode(rows: DataFrame, users: DataFrame, items: DataFrame, user_rows: DataFrame | None = None) -> DataFrame:
    """Views with their ids: an unknown or NULL user drops the row, a NULL URL keeps a NULL item id.

    The views of hot users (a crawler) and of hot pages are spread over
    several tasks when joined to the dictionaries.
    """
    views = rows.filter(F.col("userid").isNotNull()).select("userid", "fullurl", "timestamps")
    return (salted_join(salted_join(views, users, ["userid"], "inner", counts=user_rows), items, ["fullurl"], "left",
                        counts=key_rows(views, ["fullurl"]))
            .select("userid", "fullurl", "timestamps", "uid", "pid"))


def encoded_views(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    # The narrow views feed both dictionaries, the hot-user search and the encoding: materialise them once.
    rows = weblog.consultation_rows(_log(spark, source_dir)).select("userid", "fullurl", "timestamps").checkpoint()
    per_user = key_rows(rows, ["userid"])
    users = dense_ids(per_user, "userid", "uid")
    items = dense_ids(rows, "fullurl", "pid")
    return encode(rows, users, items, per_user), users, items


def encode_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consultation-page views with their dense user and item ids."""
    return encoded_views(spark, source_dir)[0]


def click_share(encoded: DataFrame) -> DataFrame:
    """Users by number of views, with the share of users and the share of all views."""
    hist = count_histogram(encoded, ["userid"], "user_clicks", "user_clicks_count")
    whole = over_histogram()
    n_users = F.sum("user_clicks_count").over(whole)
    n_rows = F.sum(F.col("user_clicks") * F.col("user_clicks_count")).over(whole)
    return hist.select(
        F.col("user_clicks").cast("long"), "user_clicks_count",
        (F.col("user_clicks_count") * 100.0 / n_users).cast("double").alias("user_per"),
        (F.col("user_clicks") * F.col("user_clicks_count") * 100.0 / n_rows).cast("double").alias("user_click_per"))


def user_click_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users by number of consultation views, with user and view percentages."""
    return click_share(encode_interactions(spark, source_dir))


def returning_visits(encoded: DataFrame) -> DataFrame:
    """Distinct (user, item, time) visits of users with more than one visit to a known item.

    The visits of hot users are spread over several tasks in the semi-join.
    """
    ensure_checkpoint_dir(encoded.sparkSession)
    triples = encoded.select("uid", "pid", "timestamps").distinct().checkpoint()
    per_user = triples.groupBy("uid").agg(F.count("pid").alias("_n"), F.count(F.lit(1)).alias(ROWS))
    returning = per_user.filter(F.col("_n") > 1).select("uid")
    return salted_join(triples, returning, ["uid"], "left_semi", counts=per_user.select("uid", ROWS)) \
        .select("uid", "pid", "timestamps")


def returning_user_visits(spark: SparkSession, source_dir: str, table: str = "returning_user_visits") -> DataFrame:
    """Store the returning users' visits as the table the rating step reads."""
    write_table(returning_visits(encode_interactions(spark, source_dir)), table)
    return spark.read.table(table)


def ratings_from_visits(triples: DataFrame) -> DataFrame:
    """Visit count per (user, item) banded to a rating: 1-8 as is, 9-12 as 9, more as 10."""
    n = F.col("_n")
    rating = F.when(n <= 8, n).when(n <= 12, 9).otherwise(10).cast("double")
    return triples.groupBy("uid", "pid").agg(F.count(F.lit(1)).alias("_n")).select("uid", "pid", rating.alias("rating"))


def visit_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings 1-10 per user and page from the returning users' visit counts."""
    return ratings_from_visits(returning_visits(encode_interactions(spark, source_dir)))


# ---------------------------------------------------------------- matrix factorisation

def _als(rank: int, iterations: int, reg: float, implicit: bool = False, page_blocks: int = 10) -> ALS:
    return ALS(rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=implicit, userCol="uid", itemCol="pid",
               ratingCol="rating", coldStartStrategy="drop", seed=SPLIT_SEED, numItemBlocks=page_blocks)


def rating_model(ratings: DataFrame) -> ALSModel:
    """The web-log rating model: rank 10, 5 iterations, regularisation 0.01, explicit ratings."""
    return _als(10, 5, 0.01).fit(ratings)


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """80/20 split of rating rows on a seeded hash of (user, item); NULL items cannot be modelled."""
    known = ratings.filter(F.col("pid").isNotNull())
    return hash_split(known, ["uid", "pid"], SPLIT_SEED, 5)


def rmse(model: ALSModel, test: DataFrame) -> DataFrame:
    """Root mean squared error over test rows whose user and item the model knows; NULL when none."""
    scored = model.setColdStartStrategy("drop").transform(test)
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


def weblog_als_job(spark: SparkSession, source_dir: str, table: str = "weblog_recommendations") -> DataFrame:
    """Fit the rating model, save it and its test split, and store ten pages per training user."""
    encoded, users, items = encoded_views(spark, source_dir)
    ratings = ratings_from_visits(returning_visits(encoded))
    out = job_dir(spark, "weblog_als", source_dir)
    train, test = split_ratings(ratings)
    train = save_dataset(train, f"{out}/train_ratings")
    save_dataset(test, f"{out}/test_ratings")
    model = rating_model(train)
    save_model(model, f"{out}/model")
    write_table(decode_recommendations(model.recommendForAllUsers(10), users, items), table)
    return spark.read.table(table)


def decode_recommendations(recs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Flatten ``uid, recommendations[(pid, rating)]`` into rows and map the ids back to user and URL text.

    A page recommended to very many users is spread over several tasks.
    """
    ensure_checkpoint_dir(recs.sparkSession)
    flat = recs.select("uid", F.inline("recommendations")).checkpoint()
    return (salted_join(flat, items, ["pid"], "left").join(users, "uid", "left")
            .select("userid", "fullurl", F.col("rating").cast("float").alias("rating")))


def all_user_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten pages for every user by a rating model fitted on all ratings, with user ids and URLs."""
    encoded, users, items = encoded_views(spark, source_dir)
    ratings = ratings_from_visits(returning_visits(encoded)).filter("pid IS NOT NULL")
    ratings = save_dataset(ratings, f"{job_dir(spark, 'all_user_recommendations', source_dir)}/ratings")
    if ratings.isEmpty():
        return spark.createDataFrame([], "userid string, fullurl string, rating float")
    return decode_recommendations(rating_model(ratings).recommendForAllUsers(10), users, items)


def _saved_weblog_model(spark: SparkSession, source_dir: str) -> tuple[ALSModel, DataFrame]:
    out = job_dir(spark, "weblog_als", source_dir)
    if not path_exists(spark, f"{out}/model/metadata"):
        weblog_als_job(spark, source_dir)
    return ALSModel.load(f"{out}/model"), load_dataset(spark, f"{out}/test_ratings")


def als_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out error of the saved web-log rating model (trained first if none is saved)."""
    model, test = _saved_weblog_model(spark, source_dir)
    return rmse(model, test)


GRID = {"rank": (8, 10), "iterations": (5, 10), "reg": (0.01, 0.03), "implicit": (True, False)}
RATINGS_PER_BLOCK = 10_000_000


def grid_page_blocks(n_ratings: int) -> int:
    """Page blocks of each fit in the grid: two, and more once they would hold over ten million ratings each.

    Every iteration sends a user's factors to each block with a page they rated, so fewer blocks shuffle less. The
    first factors are drawn by blocks of users, not of pages: the test errors stay the same up to rounding.
    """
    return max(2, math.ceil(n_ratings / RATINGS_PER_BLOCK))


def als_grid_search(spark: SparkSession, source_dir: str, parallelism: int = 4) -> DataFrame:
    """Sixteen fits on one split; the lowest test error wins, ties to the first combination.

    Fits are independent Spark jobs over the same cached split, so up to
    ``parallelism`` of them are submitted at once, as Spark ML's tuning
    estimators do; the sixteen results are single numbers.
    """
    train, test = split_ratings(visit_ratings(spark, source_dir))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    page_blocks = grid_page_blocks(train.count())

    def evaluate(params):
        rank, iterations, reg, implicit = params
        model = _als(rank, iterations, reg, implicit, page_blocks).fit(train)
        return (rank, iterations, reg, implicit, rmse(model, test).first()["rmse"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, itertools.product(*GRID.values())))
    train.unpersist()
    test.unpersist()
    finite = [r for r in results if r[4] is not None and r[4] == r[4]]
    best = min(finite, key=lambda r: r[4]) if finite else None
    schema = T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("iterations", T.IntegerType()),
        T.StructField("reg", T.DoubleType()), T.StructField("implicit", T.BooleanType()),
        T.StructField("rmse", T.DoubleType()), T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame([(*r, r is best) for r in results], schema)


# ---------------------------------------------------------------- association rules

def baskets(rows: DataFrame) -> DataFrame:
    """Each user's (NULL as one user) distinct URLs, sorted; only users with two or more."""
    return (rows.groupBy("userid").agg(F.array_sort(F.collect_set("fullurl")).alias("url_sets"))
            .filter(F.size("url_sets") >= 2))


def user_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's set of consultation pages, for users with at least two."""
    return baskets(weblog.consultation_rows(_log(spark, source_dir)))


def _fpgrowth(spark: SparkSession, source_dir: str):
    basket_rows = user_baskets(spark, source_dir)
    return basket_rows, fit_fpgrowth(basket_rows, "url_sets", MIN_SUPPORT, MIN_CONFIDENCE)


def frequent_url_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page sets viewed together by at least 1% of the baskets, with their counts."""
    return frequent_itemsets(_fpgrowth(spark, source_dir)[1])


def closed_url_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page sets viewed together by at least 1% of the baskets, one row for all subsets that the same baskets hold.

    The non-empty subsets of these sets are the frequent page sets; the count of each is the largest among the closed
    sets that hold it.
    """
    return closed_sets(user_baskets(spark, source_dir), "url_sets", MIN_SUPPORT)


def url_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules 'page set implies one page' from the frequent page sets."""
    basket_rows, model = _fpgrowth(spark, source_dir)
    n_baskets = scalar(basket_rows.agg(F.count(F.lit(1))))
    return rules_from_itemsets(frequent_itemsets(model), n_baskets, MIN_CONFIDENCE)


def rule_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages recommended to every basket by the association rules, less the pages it holds."""
    if MIN_CONFIDENCE <= MIN_SUPPORT:
        basket_rows = user_baskets(spark, source_dir)
        rules = one_item_rules(frequent_pairs(basket_rows, "userid", "url_sets", MIN_SUPPORT), MIN_CONFIDENCE)
    else:
        basket_rows, model = _fpgrowth(spark, source_dir)
        rules = association_rules(model)
    return recommend_by_rules(basket_rows, "userid", "url_sets", rules, MIN_SUPPORT, MIN_CONFIDENCE)


# ---------------------------------------------------------------- reference SQL

_PAIRS = weblog.MIN_ACTIVITY_USERS_SQL
_TEST_VISITOR = "CAST(('0x' || substr(md5('1780754971:' || realip), 1, 8)) AS UBIGINT) % 5 = 0"

ITEM_COSINE_SIMILARITY_SQL = f"""
WITH p AS ({_PAIRS}), d AS (SELECT fullurl, count(*) AS n FROM p GROUP BY fullurl),
c AS (SELECT a.fullurl AS item, b.fullurl AS other, count(*) AS common
      FROM p a JOIN p b ON a.realip = b.realip AND a.fullurl <> b.fullurl GROUP BY 1, 2)
SELECT item, other, common / sqrt(da.n * db.n) AS similarity
FROM c JOIN d da ON da.fullurl = item JOIN d db ON db.fullurl = other
"""

USER_ITEM_INCIDENCE_SQL = f"SELECT realip, fullurl FROM ({_PAIRS}) WHERE NOT ({_TEST_VISITOR})"

_NOMINATIONS = f"""
WITH p AS ({_PAIRS}),
tr AS (SELECT realip, fullurl FROM p WHERE NOT ({_TEST_VISITOR})),
te AS (SELECT realip, fullurl FROM p WHERE {_TEST_VISITOR}),
d AS (SELECT fullurl, count(*) AS n FROM tr GROUP BY fullurl),
c AS (SELECT a.fullurl AS item, b.fullurl AS other, count(*) AS common
      FROM tr a JOIN tr b ON a.realip = b.realip AND a.fullurl <> b.fullurl GROUP BY 1, 2),
best AS (SELECT item, other FROM (
           SELECT item, other, row_number() OVER (
             PARTITION BY item ORDER BY CAST(common AS DOUBLE) * common / d.n DESC, other) AS rn
           FROM c JOIN d ON d.fullurl = other) WHERE rn = 1),
nom AS (SELECT te.realip, te.fullurl, best.other AS nomination_url FROM te LEFT JOIN best ON te.fullurl = best.item)
"""

NEAREST_ITEM_SQL = _NOMINATIONS + "SELECT realip, fullurl, nomination_url FROM nom"

WEBLOG_ITEM_CF_JOB_SQL = _NOMINATIONS + """,
f AS (SELECT nom.*, EXISTS (SELECT 1 FROM te WHERE te.realip = nom.realip AND te.fullurl = nom.nomination_url) AS hit
      FROM nom)
SELECT count_if(hit) AS hits, count(*) AS n_rows, count(nomination_url) AS n_scored,
       CASE WHEN count(*) > 0 THEN count_if(hit) / count(*) END AS accuracy,
       CASE WHEN count(nomination_url) > 0 THEN count_if(hit) / count(nomination_url) END AS precision
FROM f
"""

_CONSULTATION = f"SELECT * FROM ({weblog.CANONICAL_LOG_SQL}) WHERE fullurlid = '101003'"

_USER_IDS = f"""SELECT userid, CAST(row_number() OVER (ORDER BY userid ASC NULLS FIRST) - 1 AS INTEGER) AS uid
FROM (SELECT DISTINCT userid FROM ({_CONSULTATION}))"""
_ITEM_IDS = f"""SELECT fullurl, CAST(row_number() OVER (ORDER BY fullurl ASC NULLS FIRST) - 1 AS INTEGER) AS pid
FROM (SELECT DISTINCT fullurl FROM ({_CONSULTATION}))"""

DENSE_ID_DICTIONARY_SQL = f"""
SELECT 'user' AS kind, userid AS value, uid AS id FROM ({_USER_IDS})
UNION ALL SELECT 'item', fullurl, pid FROM ({_ITEM_IDS})
"""

ENCODE_INTERACTIONS_SQL = f"""
SELECT r.userid, r.fullurl, r.timestamps, u.uid, i.pid
FROM ({_CONSULTATION}) r JOIN ({_USER_IDS}) u ON r.userid = u.userid
LEFT JOIN ({_ITEM_IDS}) i ON r.fullurl = i.fullurl
"""

USER_CLICK_SHARE_SQL = f"""
WITH e AS ({ENCODE_INTERACTIONS_SQL}), u AS (SELECT userid, count(*) AS user_clicks FROM e GROUP BY userid)
SELECT user_clicks, count(*) AS user_clicks_count, 100.0 * count(*) / (SELECT count(*) FROM u) AS user_per,
       100.0 * user_clicks * count(*) / (SELECT count(*) FROM e) AS user_click_per
FROM u GROUP BY user_clicks
"""

RETURNING_USER_VISITS_SQL = f"""
WITH t AS (SELECT DISTINCT uid, pid, timestamps FROM ({ENCODE_INTERACTIONS_SQL}))
SELECT uid, pid, timestamps FROM t WHERE uid IN (SELECT uid FROM t GROUP BY uid HAVING count(pid) > 1)
"""

VISIT_RATINGS_SQL = f"""
SELECT uid, pid, CAST(CASE WHEN count(*) <= 8 THEN count(*) WHEN count(*) <= 12 THEN 9 ELSE 10 END AS DOUBLE) AS rating
FROM ({RETURNING_USER_VISITS_SQL}) GROUP BY uid, pid
"""

USER_BASKETS_SQL = f"""
SELECT userid, list_sort(list(DISTINCT fullurl) FILTER (WHERE fullurl IS NOT NULL)) AS url_sets
FROM ({_CONSULTATION}) GROUP BY userid HAVING count(DISTINCT fullurl) >= 2
"""
