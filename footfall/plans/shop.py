"""Shop events: parsing raw messages, interaction ratings and the shop rating model.

A raw message is one comma-separated line of eleven fields: row key (two
digits and the event's epoch seconds), shopper name, age, sex, goods number,
price, store, action (pv, scan, cart, fav, buy), phone (the shopper id),
e-mail and business date. The same parsing serves batch and stream input.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.parse import epoch_key_time, parse_double, parse_int
from footfall.operators.relational import hash_split
from footfall.operators.skew import salted_join
from footfall.session import ensure_checkpoint_dir, job_dir
from footfall.sources.files import load_dataset, path_exists, save_dataset, save_model
from footfall.sources.tables import SCHEMAS

FIELDS = ("row_key", "name", "age", "sex", "goods_no", "price", "store_id", "action", "tel", "email", "buy_date")
PURCHASE = "buy"
SPLIT_SEED = 1780754971


def _parts():
    return F.split(F.regexp_replace(F.col("line"), ",+$", ""), ",", -1)


def is_well_formed() -> F.Column:
    """A line with exactly eleven fields once trailing commas are removed."""
    return F.coalesce(F.size(_parts()) == len(FIELDS), F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed events of well-formed lines: text fields as is, age and price strictly parsed, event time."""
    parts = _parts()
    fields = {name: parts.getItem(i) for i, name in enumerate(FIELDS)}
    fields["age"] = parse_int(fields["age"])
    fields["price"] = parse_double(fields["price"])
    return messages.filter(is_well_formed()).select(
        "seq", *[fields[name].alias(name) for name in FIELDS],
        epoch_key_time(parts.getItem(0)).alias("event_time"))


def quarantined(messages: DataFrame) -> DataFrame:
    """``seq, line`` of the lines that do not have exactly eleven fields."""
    return messages.filter(~is_well_formed()).select("seq", "line")


def message_files(source_dir: str) -> str:
    """Pattern of all message files of a folder: the landed table and any later spool files."""
    return f"{source_dir.rstrip('/')}/shop_log*.parquet"


def shop_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All messages of a folder, from the same files that the streaming jobs read."""
    return spark.read.schema(SCHEMAS["shop_log"]).parquet(message_files(source_dir))


def shop_parse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every message, storing the malformed ones with their sequence number."""
    messages = shop_messages(spark, source_dir)
    save_dataset(quarantined(messages), f"{job_dir(spark, 'shop_parse', source_dir)}/quarantine")
    return parse_messages(messages)


def interaction_ratings(events: DataFrame) -> DataFrame:
    """Events per (shopper, goods), any action, with integer ids; other ids are left out."""
    ids = events.select(parse_int("tel").alias("user"), parse_int("goods_no").alias("item"))
    return (ids.filter(F.col("user").isNotNull() & F.col("item").isNotNull())
            .groupBy("user", "item").agg(F.count(F.lit(1)).cast("double").alias("rating")))


def shop_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction counts per shopper and goods item: the shop model's ratings."""
    return interaction_ratings(parse_messages(shop_messages(spark, source_dir)))


# ---------------------------------------------------------------- conversion

def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per goods item, shoppers who viewed it, then put it into the cart, then bought it, with the rates between.

    A step counts at or after the time of the step before. Order of arrival and repeated events don't matter.
    """
    ensure_checkpoint_dir(events.sparkSession)
    key, at, action = ["goods_no", "tel"], F.col("event_time"), F.col("action")
    timed = events.filter(at.isNotNull()).select(*key, "action", "event_time").distinct().checkpoint()
    ends = timed.groupBy(*key).agg(F.min(F.when(action.contains("pv"), at)).alias("viewed"),
                                   F.max(F.when(action.contains(PURCHASE), at)).alias("last_bought"))
    carted = (salted_join(timed.filter(action.contains("cart")), ends, key, "inner").filter(at >= F.col("viewed"))
              .groupBy(*key).agg(F.min(at).alias("carted")))
    counts = ends.join(carted, key, "left").groupBy("goods_no").agg(
        F.count("viewed").alias("n_viewed"), F.count("carted").alias("n_carted"),
        F.count_if(F.col("last_bought") >= F.col("carted")).alias("n_bought"))
    return counts.withColumns({"cart_rate": F.try_divide(F.col("n_carted").cast("double"), F.col("n_viewed")),
                               "buy_rate": F.try_divide(F.col("n_bought").cast("double"), F.col("n_carted"))})


def shop_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """From views to the cart to purchases, per goods item."""
    return conversion_funnel(parse_messages(shop_messages(spark, source_dir)))


# ---------------------------------------------------------------- rating model

def model_dir(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, "shop_als", source_dir)


def train_rating_model(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Rate, split 80/20 on (user, item), fit, save model and test ratings; return scored test rows."""
    ratings = interaction_ratings(parse_messages(messages))
    train, test = hash_split(ratings, ["user", "item"], SPLIT_SEED, 5)
    train = save_dataset(train, f"{out}/train_ratings")
    test = save_dataset(test, f"{out}/test_ratings")
    model = ALS(rank=10, maxIter=10, regParam=0.001, implicitPrefs=False, userCol="user", itemCol="item",
                ratingCol="rating", coldStartStrategy="drop", seed=SPLIT_SEED).fit(train)
    save_model(model, f"{out}/model")
    return ALSModel.load(f"{out}/model").setColdStartStrategy("drop").transform(test).select(
        "user", "item", "rating", "prediction")


def shop_als_train_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the whole message table as the bounded topic, fit the shop rating model and save it."""
    return train_rating_model(spark, shop_messages(spark, source_dir), model_dir(spark, source_dir))


def saved_model(spark: SparkSession, source_dir: str) -> tuple[ALSModel, DataFrame]:
    """The saved shop model and test ratings, training them first when none are saved."""
    out = model_dir(spark, source_dir)
    if not path_exists(spark, f"{out}/model/metadata"):
        shop_als_train_job(spark, source_dir)
    return ALSModel.load(f"{out}/model").setColdStartStrategy("drop"), load_dataset(spark, f"{out}/test_ratings")


def shop_als_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload model and test set from storage and report the hold-out error."""
    model, test = saved_model(spark, source_dir)
    scored = model.transform(test)
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


# ---------------------------------------------------------------- reference SQL

_SPLIT = "string_split(regexp_replace(line, ',+$', ''), ',')"

PARSED_SQL = f"""
SELECT seq, p[1] AS row_key, p[2] AS name,
       CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS age,
       p[4] AS sex, p[5] AS goods_no,
       CASE WHEN regexp_full_match(p[6], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(p[6] AS DOUBLE) END
         AS price,
       p[7] AS store_id, p[8] AS action, p[9] AS tel, p[10] AS email, p[11] AS buy_date,
       CASE WHEN regexp_full_match(p[1], '[0-9]{{12}}') THEN to_timestamp(CAST(substr(p[1], 3, 10) AS BIGINT)) END
         AS event_time
FROM (SELECT seq, {_SPLIT} AS p FROM shop_log) WHERE len(p) = 11
"""

SHOP_PARSE_EVENTS_SQL = PARSED_SQL

SHOP_RATINGS_SQL = f"""
SELECT u AS "user", i AS item, CAST(count(*) AS DOUBLE) AS rating FROM (
  SELECT CASE WHEN regexp_full_match(tel, '[+-]?[0-9]+') THEN TRY_CAST(tel AS INTEGER) END AS u,
         CASE WHEN regexp_full_match(goods_no, '[+-]?[0-9]+') THEN TRY_CAST(goods_no AS INTEGER) END AS i
  FROM ({PARSED_SQL})) WHERE u IS NOT NULL AND i IS NOT NULL GROUP BY u, i
"""

_TIMED = f"SELECT *, date_trunc('minute', event_time) AS window_start FROM ({PARSED_SQL}) WHERE event_time IS NOT NULL"

STREAM_DAILY_SALES_SQL = f"""
SELECT window_start, buy_date, coalesce(sum(CASE WHEN contains(action, 'buy') THEN price END), 0.0) AS sale_volume
FROM ({_TIMED}) GROUP BY window_start, buy_date
"""

STREAM_DAILY_VISITS_SQL = f"""
SELECT window_start, buy_date, count(*) AS visit_count FROM ({_TIMED}) GROUP BY window_start, buy_date
"""

STREAM_STORE_SALES_SQL = f"""
SELECT window_start, buy_date, store_id, coalesce(sum(price), 0.0) AS sale
FROM ({_TIMED}) WHERE contains(action, 'buy') GROUP BY window_start, buy_date, store_id
"""

STREAM_TOP_ITEMS_SQL = f"""
SELECT window_start, goods_no, n_sold, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_sold DESC, goods_no) AS position FROM (
    SELECT window_start, goods_no, count(*) AS n_sold FROM ({_TIMED}) WHERE contains(action, 'buy')
    GROUP BY window_start, goods_no))
WHERE position <= 10
"""

STREAM_SLIDING_RATINGS_SQL = f"""
SELECT window_start - to_minutes(k) AS window_start, u AS "user", i AS item, count(*) AS rating FROM (
  SELECT window_start, unnest(range(0, 5)) AS k,
         CASE WHEN regexp_full_match(tel, '[+-]?[0-9]+') THEN TRY_CAST(tel AS INTEGER) END AS u,
         CASE WHEN regexp_full_match(goods_no, '[+-]?[0-9]+') THEN TRY_CAST(goods_no AS INTEGER) END AS i
  FROM ({_TIMED}))
WHERE u IS NOT NULL AND i IS NOT NULL GROUP BY 1, 2, 3
"""

SHOP_DASHBOARD_STREAM_JOB_SQL = f"""
SELECT window_start, buy_date AS datetime,
       coalesce(sum(CASE WHEN contains(action, 'buy') THEN price END), 0.0) AS sale_volume,
       CAST(count(*) AS DOUBLE) AS visit_count
FROM ({_TIMED}) GROUP BY window_start, buy_date
"""

SHOP_STREAM_INGEST_SQL = "SELECT seq, arrived, line FROM shop_log"

SHOP_CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT goods_no, tel, action, event_time AS t FROM ({SHOP_PARSE_EVENTS_SQL}) WHERE event_time IS NOT NULL),
v AS (SELECT goods_no, tel, min(t) AS v FROM e WHERE contains(action, 'pv') GROUP BY ALL),
c AS (SELECT goods_no, tel, min(t) AS c FROM e JOIN v USING (goods_no, tel) WHERE contains(action, 'cart') AND t >= v
      GROUP BY ALL),
b AS (SELECT DISTINCT goods_no, tel, true AS b FROM e JOIN c USING (goods_no, tel) WHERE contains(action, 'buy') AND t >= c),
n AS (SELECT goods_no, count(v) AS n_viewed, count(c) AS n_carted, count(b) AS n_bought
      FROM (SELECT DISTINCT goods_no, tel FROM e) LEFT JOIN v USING (goods_no, tel) LEFT JOIN c USING (goods_no, tel)
      LEFT JOIN b USING (goods_no, tel) GROUP BY goods_no)
SELECT *, CASE WHEN n_viewed > 0 THEN n_carted / n_viewed END AS cart_rate,
       CASE WHEN n_carted > 0 THEN n_bought / n_carted END AS buy_rate
FROM n
"""
