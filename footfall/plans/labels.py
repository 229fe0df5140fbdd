"""Subscriber labels and the retention training table.

Each label job returns ``phone_no, label, class`` rows; the profile job
stacks all eight kinds into one label table partitioned by class. The
retention jobs mark subscribers worth keeping (active paid TV, normal status,
at least two viewing hours a day) and join spend, tenure and viewing into a
training table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import utc_months_between
from footfall.functions.subscriber import (
    BROADBAND_BRAND, BROADBAND_SPEND_BANDS, CLASS_BROADBAND_PRODUCT, CLASS_BROADBAND_SPEND,
    CLASS_BROADBAND_TENURE, CLASS_CONSUME_CONTENT, CLASS_OFFER_NAME, CLASS_SERVICE_BRAND, CLASS_TV_SPEND,
    CLASS_TV_TENURE, EMPTY_PACKAGE, NORMAL_STATUS, TV_BRAND_FRAGMENTS, TV_SPEND_BANDS, band, fee_code_label,
    is_broadband, tenure_bands)
from footfall.operators.relational import first_per_key
from footfall.plans import subscribers as subs
from footfall.session import job_dir
from footfall.sources.catalog import replace_partition, write_table
from footfall.sources.files import save_dataset

AS_OF = dt.datetime(2018, 8, 1, tzinfo=dt.timezone.utc)
LABEL_COLUMNS = ("phone_no", "label", "class")


def _labelled(df: DataFrame, label, klass: str) -> DataFrame:
    return df.select("phone_no", label.cast("string").alias("label"), F.lit(klass).alias("class"))


def consume_content(bills: DataFrame) -> DataFrame:
    """What each subscriber pays for, one row per distinct (subscriber, fee code)."""
    pairs = bills.select("phone_no", "fee_code").distinct()
    return _labelled(pairs, fee_code_label(), CLASS_CONSUME_CONTENT)


def tv_spend(bills: DataFrame) -> DataFrame:
    avg = subs.average_monthly_bill(bills, "tv")
    return _labelled(avg, band(F.col("avg_bill"), TV_SPEND_BANDS), CLASS_TV_SPEND)


def broadband_spend(bills: DataFrame) -> DataFrame:
    avg = subs.average_monthly_bill(bills, "broadband")
    return _labelled(avg, band(F.col("avg_bill"), BROADBAND_SPEND_BANDS), CLASS_BROADBAND_SPEND)


def _latest(df: DataFrame, tie_col: str) -> DataFrame:
    return first_per_key(df, ["phone_no"], [("optdate", False, False), (tie_col, True, False)])


def offer_names(orders: DataFrame) -> DataFrame:
    """Sales offers each subscriber currently holds (input: cleaned orders).

    Latest TV order of offer type 0, every TV order of offer type 1 (both
    effective monthly orders), and the latest broadband order. Brand is tested
    by equality here.
    """
    base = orders.filter((F.col("cost") >= 0) & ~F.col("offername").contains(EMPTY_PACKAGE))
    tv = base.filter(F.col("sm_name") != BROADBAND_BRAND)
    effective = (F.col("mode_time") == "Y") & (F.col("prodstatus") == "YY")
    latest_main = _latest(tv.filter(effective & (F.col("offertype") == 0)), "offername")
    extras = tv.filter(effective & (F.col("offertype") == 1))
    latest_broadband = _latest(base.filter(F.col("sm_name") == BROADBAND_BRAND), "offername")
    names = reduce(DataFrame.unionByName, [
        f.select("phone_no", "offername") for f in (latest_main, extras, latest_broadband)]).distinct()
    return _labelled(names, F.col("offername"), CLASS_OFFER_NAME)


def broadband_product(orders: DataFrame) -> DataFrame:
    """Bandwidth product of each broadband subscriber's latest order (input: cleaned orders)."""
    latest = _latest(orders.filter(is_broadband()), "prodname")
    return _labelled(latest, F.col("prodname"), CLASS_BROADBAND_PRODUCT)


def service_brand(messages: DataFrame) -> DataFrame:
    """Service brand of each cleaned subscriber record; records are not de-duplicated."""
    kept = messages.filter(F.col("sm_name").isNotNull() & ~F.col("sm_name").isin("a0", "b1"))
    return _labelled(kept, F.col("sm_name"), CLASS_SERVICE_BRAND)


def _earliest_open_time(df: DataFrame) -> DataFrame:
    """Earliest ``open_time`` per subscriber, where a NULL counts as earliest."""
    return df.groupBy("phone_no").agg(
        F.when(F.count_if(F.col("open_time").isNull()) > 0, F.lit(None).cast("timestamp"))
        .otherwise(F.min("open_time")).alias("open_time"))


def tenure(df: DataFrame, new_up_to: float, middle_up_to: float, klass: str, as_of: dt.datetime = AS_OF):
    first = _earliest_open_time(df)
    years = utc_months_between(F.lit(as_of).cast("timestamp"), F.col("open_time")) / 12
    return _labelled(first, band(years, tenure_bands(new_up_to, middle_up_to), None), klass)


def tv_tenure(messages: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    tv = messages.filter(reduce(lambda a, b: a | b, [F.col("sm_name").contains(x) for x in TV_BRAND_FRAGMENTS]))
    return tenure(tv, 3, 6, CLASS_TV_TENURE, as_of)


def broadband_tenure(messages: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    active = messages.filter(is_broadband() & (F.col("sm_code") == "b0") & F.col("force").contains("宽带生效"))
    return tenure(active, 2, 4, CLASS_BROADBAND_TENURE, as_of)


def label_consume_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each subscriber pays for, one label per distinct fee code."""
    return consume_content(subs.cleaned(spark, source_dir, "bill_events"))


def label_tv_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """TV spending level from the average monthly bill."""
    return tv_spend(subs.cleaned(spark, source_dir, "bill_events"))


def label_broadband_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broadband spending level from the average monthly bill."""
    return broadband_spend(subs.cleaned(spark, source_dir, "bill_events"))


def label_offer_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales offers each subscriber currently holds."""
    return offer_names(subs.cleaned(spark, source_dir, "order_index"))


def label_broadband_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bandwidth product of each broadband subscriber's latest order."""
    return broadband_product(subs.cleaned(spark, source_dir, "order_index"))


def label_service_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service brand of each cleaned subscriber record."""
    return service_brand(subs.cleaned(spark, source_dir, "user_messages"))


def label_tv_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each TV subscriber has been connected: new, middle or old."""
    return tv_tenure(subs.cleaned(spark, source_dir, "user_messages"))


def label_broadband_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each active broadband subscriber has been connected."""
    return broadband_tenure(subs.cleaned(spark, source_dir, "user_messages"))


def all_labels(bills: DataFrame, orders: DataFrame, messages: DataFrame) -> dict[str, DataFrame]:
    """The eight label kinds by class, from cleaned bills, orders and subscriber records."""
    return {CLASS_CONSUME_CONTENT: consume_content(bills), CLASS_TV_SPEND: tv_spend(bills),
            CLASS_BROADBAND_SPEND: broadband_spend(bills), CLASS_OFFER_NAME: offer_names(orders),
            CLASS_BROADBAND_PRODUCT: broadband_product(orders), CLASS_SERVICE_BRAND: service_brand(messages),
            CLASS_TV_TENURE: tv_tenure(messages), CLASS_BROADBAND_TENURE: broadband_tenure(messages)}


def store_labels(kinds: dict[str, DataFrame], table: str) -> None:
    """Replace the rows of each class in the label table by its new ones, one class after the other.

    A job that stops on the way leaves the classes that it has not reached as they were.
    """
    for klass, labels in kinds.items():
        replace_partition(labels, table, "class", klass)


def subscriber_profile(spark: SparkSession, source_dir: str, table: str = "subscriber_labels") -> DataFrame:
    """Write every label kind into one table partitioned by class, each replacing only its own class.

    Each cleaned input is stored once first, so the whole-row de-duplication runs once per table, not once per kind.
    """
    out = job_dir(spark, "subscriber_profile", source_dir)
    cleaned = {t: save_dataset(subs.cleaned(spark, source_dir, t), f"{out}/{t}")
               for t in ("bill_events", "order_index", "user_messages")}
    store_labels(all_labels(cleaned["bill_events"], cleaned["order_index"], cleaned["user_messages"]), table)
    return spark.read.table(table).select(*LABEL_COLUMNS)


# ---------------------------------------------------------------- retention

def retained_subscribers(orders: DataFrame, messages: DataFrame, viewing: DataFrame,
                         min_hours: float = 2.0) -> DataFrame:
    """Active paid TV subscribers in normal status who watch at least ``min_hours`` a day (cleaned inputs)."""
    active = subs.active_tv_subscribers(orders)
    normal = messages.filter(F.col("run_name") == NORMAL_STATUS).select("phone_no")
    watching = subs.daily_viewing_hours(viewing).filter(F.col("avg_duration") >= min_hours).select("phone_no")
    return active.intersect(normal).intersect(watching)


def retained_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers worth retaining: active paid TV, normal status, two or more hours a day."""
    return retained_subscribers(subs.cleaned(spark, source_dir, "order_index"),
                                subs.cleaned(spark, source_dir, "user_messages"),
                                subs.cleaned(spark, source_dir, "media_index"))


def retention_target(messages: DataFrame, retained: DataFrame) -> DataFrame:
    """1 for each distinct cleaned subscriber worth retaining, else 0 (a NULL id gets 0)."""
    keep = retained.filter(F.col("phone_no").isNotNull()).withColumn("_keep", F.lit(1))
    return (messages.select("phone_no").distinct()
            .join(keep, "phone_no", "left")
            .select("phone_no", F.coalesce("_keep", F.lit(0)).cast("int").alias("final_tag")))


def retention_target_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training target per cleaned subscriber: 1 when worth retaining, else 0."""
    messages = subs.cleaned(spark, source_dir, "user_messages")
    return retention_target(messages, retained_subscribers_job(spark, source_dir))


def retention_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend level, TV tenure, daily hours and target per subscriber present in all four.

    Each cleaned table is one DataFrame used by every branch, so the plan
    shares its de-duplication instead of repeating it.
    """
    bills = subs.cleaned(spark, source_dir, "bill_events")
    messages = subs.cleaned(spark, source_dir, "user_messages")
    viewing = subs.cleaned(spark, source_dir, "media_index")
    orders = subs.cleaned(spark, source_dir, "order_index")
    spend = tv_spend(bills).select("phone_no", F.col("label").alias("tv_consume_level"))
    tenure_ = tv_tenure(messages).select("phone_no", F.col("label").alias("tv_access_duration"))
    hours = subs.daily_viewing_hours(viewing)
    target = retention_target(messages, retained_subscribers(orders, messages, viewing))
    return (spend.join(tenure_, "phone_no").join(hours, "phone_no").join(target, "phone_no")
            .select("phone_no", "tv_consume_level", "tv_access_duration", "avg_duration", "final_tag"))


def retention_dataset(spark: SparkSession, source_dir: str, table: str = "retention_dataset") -> DataFrame:
    """Build the retention training table and replace the stored one."""
    write_table(retention_frame(spark, source_dir), table)
    return spark.read.table(table)


# ---------------------------------------------------------------- reference SQL

_S = subs

LABEL_CONSUME_CONTENT_SQL = f"""
SELECT phone_no,
       CASE WHEN fee_code IN ('0J', '0B', '0Y') THEN '直播' WHEN fee_code = '0X' THEN '应用'
            WHEN fee_code = '0T' THEN '付费频道' WHEN fee_code IN ('0W', '0L', '0Z', '0K') THEN '宽带'
            WHEN fee_code = '0D' THEN '点播' WHEN fee_code = '0H' THEN '回看' WHEN fee_code = '0U' THEN '有线电视收费'
            ELSE 'NULL' END AS label,
       '消费内容' AS class
FROM (SELECT DISTINCT phone_no, fee_code FROM ({_S.CLEAN_BILLS_SQL}))
"""

LABEL_TV_SPEND_SQL = f"""
SELECT phone_no,
       CASE WHEN avg_bill IS NULL THEN NULL
            WHEN avg_bill > -26.5 AND avg_bill < 26.5 THEN '电视超低消费'
            WHEN avg_bill > 26.5 AND avg_bill < 46.5 THEN '电视低消费'
            WHEN avg_bill >= 46.5 AND avg_bill < 66.5 THEN '电视中等消费'
            WHEN avg_bill >= 66.5 THEN '电视高消费' ELSE 'NULL' END AS label,
       '电视消费水平' AS class
FROM ({_S.AVERAGE_BILL_TV_SQL})
"""

LABEL_BROADBAND_SPEND_SQL = f"""
SELECT phone_no,
       CASE WHEN avg_bill IS NULL THEN NULL WHEN avg_bill <= 20 THEN '宽带低消费'
            WHEN avg_bill <= 50 THEN '宽带低消费' WHEN avg_bill > 50 THEN '宽带高消费' ELSE 'NULL' END AS label,
       '宽带消费水平' AS class
FROM ({_S.AVERAGE_BILL_BROADBAND_SQL})
"""

_LATEST = "row_number() OVER (PARTITION BY phone_no ORDER BY optdate DESC NULLS LAST, {tie} ASC NULLS LAST)"

LABEL_OFFER_NAME_SQL = f"""
WITH base AS (SELECT * FROM ({_S.CLEAN_ORDERS_SQL}) WHERE cost >= 0 AND NOT contains(offername, '空包')),
b1 AS (SELECT phone_no, offername FROM (
         SELECT *, {_LATEST.format(tie='offername')} AS rn FROM base
         WHERE sm_name <> '珠江宽频' AND mode_time = 'Y' AND offertype = 0 AND prodstatus = 'YY') WHERE rn = 1),
b2 AS (SELECT phone_no, offername FROM base
       WHERE sm_name <> '珠江宽频' AND mode_time = 'Y' AND offertype = 1 AND prodstatus = 'YY'),
b3 AS (SELECT phone_no, offername FROM (
         SELECT *, {_LATEST.format(tie='offername')} AS rn FROM base WHERE sm_name = '珠江宽频') WHERE rn = 1)
SELECT DISTINCT phone_no, offername AS label, '销售品名称' AS class
FROM (SELECT * FROM b1 UNION ALL SELECT * FROM b2 UNION ALL SELECT * FROM b3)
"""

LABEL_BROADBAND_PRODUCT_SQL = f"""
SELECT phone_no, prodname AS label, '宽带产品带宽' AS class FROM (
  SELECT *, {_LATEST.format(tie='prodname')} AS rn
  FROM ({_S.CLEAN_ORDERS_SQL}) WHERE contains(sm_name, '珠江宽频')) WHERE rn = 1
"""

LABEL_SERVICE_BRAND_SQL = f"""
SELECT phone_no, sm_name AS label, '业务品牌' AS class
FROM ({_S.CLEAN_SUBSCRIBERS_SQL}) WHERE sm_name IS NOT NULL AND sm_name NOT IN ('a0', 'b1')
"""


def _tenure_sql(predicate: str, new_up_to: int, middle_up_to: int, klass: str) -> str:
    months = ("(2018 - year(o)) * 12 + (8 - month(o)) + CASE WHEN day(o) = 1 "
              "OR (last_day(DATE '2018-08-01') = DATE '2018-08-01' AND last_day(CAST(o AS DATE)) = CAST(o AS DATE)) "
              "THEN 0 ELSE ((1 - day(o)) * 86400.0 "
              "- (epoch_us(o) - epoch_us(date_trunc('day', o))) / 1e6) / (31.0 * 86400) END")
    return f"""
WITH f AS (SELECT phone_no, CASE WHEN count(*) > count(open_time) THEN NULL ELSE min(open_time) END AS o
           FROM ({_S.CLEAN_SUBSCRIBERS_SQL}) WHERE {predicate} GROUP BY phone_no),
y AS (SELECT phone_no, round({months}, 8) / 12 AS years FROM f)
SELECT phone_no,
       CASE WHEN years IS NULL THEN NULL WHEN years <= {new_up_to} THEN '新用户'
            WHEN years <= {middle_up_to} THEN '中等用户' ELSE '老用户' END AS label,
       '{klass}' AS class
FROM y"""


LABEL_TV_TENURE_SQL = _tenure_sql(
    "(contains(sm_name, '互动') OR contains(sm_name, '甜果') OR contains(sm_name, '数字'))", 3, 6, "电视入网程度")
LABEL_BROADBAND_TENURE_SQL = _tenure_sql(
    "contains(sm_name, '珠江宽频') AND sm_code = 'b0' AND contains(force, '宽带生效')", 2, 4, "宽带入网程度")

SUBSCRIBER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT phone_no, label, class FROM ({q})" for q in (
        LABEL_CONSUME_CONTENT_SQL, LABEL_TV_SPEND_SQL, LABEL_BROADBAND_SPEND_SQL, LABEL_OFFER_NAME_SQL,
        LABEL_BROADBAND_PRODUCT_SQL, LABEL_SERVICE_BRAND_SQL, LABEL_TV_TENURE_SQL, LABEL_BROADBAND_TENURE_SQL))

RETAINED_SUBSCRIBERS_SQL = f"""
SELECT phone_no FROM ({_S.ACTIVE_TV_SUBSCRIBERS_SQL})
INTERSECT SELECT phone_no FROM ({_S.CLEAN_SUBSCRIBERS_SQL}) WHERE run_name = '正常'
INTERSECT SELECT phone_no FROM ({_S.DAILY_VIEWING_HOURS_SQL}) WHERE avg_duration >= 2
"""

RETENTION_TARGET_SQL = f"""
SELECT phone_no,
       CAST(CASE WHEN phone_no IN (SELECT phone_no FROM ({RETAINED_SUBSCRIBERS_SQL}) WHERE phone_no IS NOT NULL)
            THEN 1 ELSE 0 END AS INTEGER) AS final_tag
FROM (SELECT DISTINCT phone_no FROM ({_S.CLEAN_SUBSCRIBERS_SQL}))
"""

RETENTION_DATASET_SQL = f"""
SELECT s.phone_no, s.label AS tv_consume_level, t.label AS tv_access_duration, h.avg_duration, g.final_tag
FROM ({LABEL_TV_SPEND_SQL}) s
JOIN ({LABEL_TV_TENURE_SQL}) t ON s.phone_no = t.phone_no
JOIN ({_S.DAILY_VIEWING_HOURS_SQL}) h ON s.phone_no = h.phone_no
JOIN ({RETENTION_TARGET_SQL}) g ON s.phone_no = g.phone_no
"""
