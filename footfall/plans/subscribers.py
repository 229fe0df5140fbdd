"""Subscriber tables of a cable-TV and broadband operator: audit, cleaning and usage features.

Five raw tables, all keyed by ``phone_no``: subscriber records
(``user_messages``), status changes (``user_events``), monthly bill lines
(``bill_events``), product orders (``order_index``) and viewing sessions
(``media_index``). The audit jobs count dirt; the cleaning jobs drop repeated
rows, internal accounts and unusable rows; the feature jobs derive monthly
spend and daily viewing hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import months_back_midnight
from footfall.functions.subscriber import (
    NON_PAID_OFFER_FRAGMENTS, NORMAL_STATUS, brand_ok, is_broadband, is_idle_session, is_tv, owner_ok, status_ok)
from footfall.operators.relational import duplicate_counts, scalar, value_profile
from footfall.sources.catalog import write_table
from footfall.sources.tables import SUBSCRIBER_TABLES, read_table

PROFILED_COLUMNS = {
    "user_messages": ("owner_name", "owner_code", "sm_name", "run_name"),
    "user_events": ("owner_name", "owner_code", "sm_name", "run_name"),
    "bill_events": ("owner_name", "owner_code", "sm_name"),
    "order_index": ("owner_name", "owner_code", "sm_name", "run_name"),
    "media_index": ("owner_name", "owner_code", "sm_name"),
}
BLANK_KEYS = ("", "null", "NULL")
MIN_SESSION_MS = 4000
MAX_SESSION_MS = 6 * 3600 * 1000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- audit

def column_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value frequencies (NULL included) of grade, code, brand and status columns in every table."""
    return _union([
        value_profile(read_table(spark, source_dir, t), cols).select(
            F.lit(t).alias("table_name"), "column_name", "value", "n_rows")
        for t, cols in PROFILED_COLUMNS.items()])


COLUMN_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM {t} GROUP BY {c}"
    for t, cols in PROFILED_COLUMNS.items() for c in cols)


def subscriber_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct whole rows and exact repeats of each raw table."""
    return _union([
        duplicate_counts(read_table(spark, source_dir, t)).select(
            F.lit(t).alias("table_name"), "n_rows", "n_distinct", "n_duplicates")
        for t in SUBSCRIBER_TABLES])


SUBSCRIBER_DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t in SUBSCRIBER_TABLES)


def blank_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose ``phone_no`` is a blank or a written-out null, per table (real NULLs not counted)."""
    return _union([
        read_table(spark, source_dir, t).agg(
            F.count_if(F.col("phone_no").isin(*BLANK_KEYS)).cast("long").alias("n_rows")
        ).select(F.lit(t).alias("table_name"), "n_rows")
        for t in SUBSCRIBER_TABLES])


BLANK_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count_if(phone_no IN ('', 'null', 'NULL')) AS n_rows FROM {t}"
    for t in SUBSCRIBER_TABLES)


def multi_record_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers (NULL as one) with more than one raw record."""
    per_phone = read_table(spark, source_dir, "user_messages").groupBy("phone_no").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_phone.agg(F.count_if(F.col("_n") > 1).cast("long").alias("n_subscribers"))


MULTI_RECORD_SUBSCRIBERS_SQL = """
SELECT count(*) AS n_subscribers FROM (SELECT phone_no FROM user_messages GROUP BY phone_no HAVING count(*) > 1)
"""


def viewing_duration_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest session in hours and shortest in seconds."""
    media = read_table(spark, source_dir, "media_index")
    return media.agg((F.max("duration") / 3600000.0).alias("max_hours"),
                     (F.min("duration") / 1000.0).alias("min_seconds"))


VIEWING_DURATION_RANGE_SQL = """
SELECT max(duration) / 3600000.0 AS max_hours, min(duration) / 1000.0 AS min_seconds FROM media_index
"""


def idle_viewing_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing rows that look like a set-top box left on."""
    media = read_table(spark, source_dir, "media_index")
    return media.agg(F.count_if(is_idle_session()).cast("long").alias("n_rows"))


IDLE_SQL_PREDICATE = "res_type = 0 AND suffix(origin_time, '00') AND suffix(end_time, '00')"
IDLE_VIEWING_COUNT_SQL = f"SELECT count_if(coalesce({IDLE_SQL_PREDICATE}, false)) AS n_rows FROM media_index"


def inverted_interval_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing rows that end no later than they start (fixed-width text times compare as times)."""
    media = read_table(spark, source_dir, "media_index")
    return media.agg(F.count_if(F.col("end_time") <= F.col("origin_time")).cast("long").alias("n_rows"))


INVERTED_INTERVAL_COUNT_SQL = "SELECT count_if(end_time <= origin_time) AS n_rows FROM media_index"


# ---------------------------------------------------------------- cleaning

def clean_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(owner_ok()).distinct()


def clean_bills(bills: DataFrame) -> DataFrame:
    return bills.filter(owner_ok()).distinct()


def clean_subscribers(messages: DataFrame) -> DataFrame:
    return messages.filter(owner_ok() & status_ok()).distinct()


def clean_status_events(events: DataFrame) -> DataFrame:
    return events.filter(owner_ok() & brand_ok() & status_ok()).distinct()


def clean_viewing(media: DataFrame) -> DataFrame:
    duration = F.col("duration")
    return (media.filter(owner_ok() & (duration > MIN_SESSION_MS) & (duration < MAX_SESSION_MS)
                         & ~is_idle_session())
            .distinct())


CLEANERS = {
    "order_index": clean_orders,
    "bill_events": clean_bills,
    "user_messages": clean_subscribers,
    "user_events": clean_status_events,
    "media_index": clean_viewing,
}


def cleaned(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw subscriber table through its cleaning rule."""
    return CLEANERS[table](read_table(spark, source_dir, table))


def clean_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without repeated rows and internal or test customers."""
    return cleaned(spark, source_dir, "order_index")


def clean_bills_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill lines without repeated rows and internal or test customers."""
    return cleaned(spark, source_dir, "bill_events")


def clean_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber records without repeats, internal customers and unusable statuses."""
    return cleaned(spark, source_dir, "user_messages")


def clean_status_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes without repeats, internal customers, unknown brands and statuses."""
    return cleaned(spark, source_dir, "user_events")


def clean_viewing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing sessions without repeats, internal customers, implausible durations and idle boxes."""
    return cleaned(spark, source_dir, "media_index")


OWNER_SQL_PREDICATE = ("owner_name NOT IN ('EA级', 'EB级', 'EC级', 'ED级', 'EE级') "
                       "AND owner_code NOT IN ('02', '09', '10')")
STATUS_SQL_PREDICATE = "run_name IN ('正常', '主动暂停', '主动销号', '欠费暂停')"
BRAND_SQL_PREDICATE = "sm_name IN ('珠江宽频', '互动电视', '甜果电视', '数字电视')"

CLEAN_ORDERS_SQL = f"SELECT DISTINCT * FROM order_index WHERE {OWNER_SQL_PREDICATE}"
CLEAN_BILLS_SQL = f"SELECT DISTINCT * FROM bill_events WHERE {OWNER_SQL_PREDICATE}"
CLEAN_SUBSCRIBERS_SQL = (f"SELECT DISTINCT * FROM user_messages WHERE {OWNER_SQL_PREDICATE} "
                         f"AND {STATUS_SQL_PREDICATE}")
CLEAN_STATUS_EVENTS_SQL = (f"SELECT DISTINCT * FROM user_events WHERE {OWNER_SQL_PREDICATE} "
                           f"AND {BRAND_SQL_PREDICATE} AND {STATUS_SQL_PREDICATE}")
CLEAN_VIEWING_SQL = (f"SELECT DISTINCT * FROM media_index WHERE {OWNER_SQL_PREDICATE} "
                     f"AND duration > 4000 AND duration < 21600000 "
                     f"AND NOT coalesce({IDLE_SQL_PREDICATE}, false)")


def subscriber_clean_job(spark: SparkSession, source_dir: str, prefix: str = "clean_") -> DataFrame:
    """Clean all five tables, replace the cleaned catalog tables and report their row counts."""
    frames = []
    for table in ("order_index", "bill_events", "user_messages", "user_events", "media_index"):
        write_table(cleaned(spark, source_dir, table), prefix + table)
        frames.append(spark.read.table(prefix + table).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
                      .select(F.lit(table).alias("table_name"), "n_rows"))
    return _union(frames)


SUBSCRIBER_CLEAN_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM ({sql})"
    for t, sql in (("order_index", CLEAN_ORDERS_SQL), ("bill_events", CLEAN_BILLS_SQL),
                   ("user_messages", CLEAN_SUBSCRIBERS_SQL), ("user_events", CLEAN_STATUS_EVENTS_SQL),
                   ("media_index", CLEAN_VIEWING_SQL)))


# ---------------------------------------------------------------- usage features

def active_tv_subscribers(orders: DataFrame) -> DataFrame:
    """Subscribers with a normal TV order that is a real paid offer (input: cleaned orders)."""
    offer = F.col("offername")
    not_paid = reduce(lambda a, b: a | b, [offer.contains(x) for x in NON_PAID_OFFER_FRAGMENTS])
    return (orders.filter(is_tv() & (F.col("run_name") == NORMAL_STATUS) & ~not_paid)
            .select("phone_no").distinct())


def active_tv_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers with a normal TV order that is a real paid offer."""
    return active_tv_subscribers(cleaned(spark, source_dir, "order_index"))


ACTIVE_TV_SUBSCRIBERS_SQL = f"""
SELECT DISTINCT phone_no FROM ({CLEAN_ORDERS_SQL})
WHERE NOT contains(sm_name, '珠江宽频') AND run_name = '正常'
  AND NOT ({' OR '.join(f"contains(offername, '{x}')" for x in NON_PAID_OFFER_FRAGMENTS)})
"""


def trailing_rows(df: DataFrame, time_col: str, months: int, anchor_filter=None) -> DataFrame:
    """Rows after UTC midnight of the latest anchor time's date moved back ``months`` months.

    The anchor is the latest ``time_col`` among rows passing ``anchor_filter``
    (all rows when None); it is computed once as a scalar subquery.
    """
    anchor_rows = df if anchor_filter is None else df.filter(anchor_filter)
    anchor = scalar(anchor_rows.agg(F.max(time_col)))
    return df.filter(F.col(time_col) > months_back_midnight(anchor, months))


ANCHORS = {"tv": is_tv, "broadband": is_broadband}


def average_monthly_bill(bills: DataFrame, anchor: str, months: int = 3) -> DataFrame:
    """Net bill per subscriber over the last ``months`` billed months of an anchor brand, divided by ``months``.

    The anchor brand only fixes the date window; bills of every brand in the
    window are summed, and the divisor is fixed however many months were billed.
    """
    window = trailing_rows(bills, "year_month", months, ANCHORS[anchor]())
    return window.groupBy("phone_no").agg(
        (F.sum(F.col("should_pay") - F.col("favour_fee")) / months).alias("avg_bill")
    ).select(F.lit(anchor).alias("anchor"), "phone_no", "avg_bill")


def average_monthly_bill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average monthly net bill over the last three months, per TV and broadband anchor."""
    bills = cleaned(spark, source_dir, "bill_events")
    return average_monthly_bill(bills, "tv").unionByName(average_monthly_bill(bills, "broadband"))


def _average_bill_sql(anchor: str, predicate: str) -> str:
    return f"""
SELECT '{anchor}' AS anchor, phone_no, sum(should_pay - favour_fee) / 3 AS avg_bill
FROM ({CLEAN_BILLS_SQL})
WHERE year_month > CAST(CAST((SELECT max(year_month) FROM ({CLEAN_BILLS_SQL}) WHERE {predicate})
                        AS DATE) - INTERVAL 3 MONTH AS DATE)
GROUP BY phone_no"""


AVERAGE_BILL_TV_SQL = _average_bill_sql("tv", "NOT contains(sm_name, '珠江宽频')")
AVERAGE_BILL_BROADBAND_SQL = _average_bill_sql("broadband", "contains(sm_name, '珠江宽频')")
AVERAGE_MONTHLY_BILL_SQL = AVERAGE_BILL_TV_SQL + "\nUNION ALL\n" + AVERAGE_BILL_BROADBAND_SQL


def daily_viewing_hours(viewing: DataFrame, months: int = 3, days: int = 90) -> DataFrame:
    """Average daily TV hours per subscriber over the last ``months`` months (input: cleaned viewing).

    ``end_time`` is wall-clock text read in the session time zone; the window
    starts at midnight of the latest end date moved back ``months`` months.
    """
    tv = (viewing.filter(is_tv())
          .withColumn("_end", F.try_to_timestamp(F.col("end_time"), F.lit("yyyy-MM-dd HH:mm:ss")))
          .filter(F.col("_end").isNotNull()))
    latest = scalar(tv.agg(F.max("_end")))
    begin = F.to_timestamp(F.add_months(F.to_date(latest), -months))
    return (tv.filter(F.col("_end") > begin)
            .groupBy("phone_no")
            .agg((F.sum("duration") / 3600000.0 / days).alias("avg_duration")))


def daily_viewing_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily TV viewing hours per subscriber over the last three months."""
    return daily_viewing_hours(cleaned(spark, source_dir, "media_index"))


DAILY_VIEWING_HOURS_SQL = f"""
WITH tv AS (SELECT phone_no, duration, try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS e
            FROM ({CLEAN_VIEWING_SQL}) WHERE NOT contains(sm_name, '珠江宽频'))
SELECT phone_no, sum(duration) / 3600000.0 / 90 AS avg_duration
FROM tv WHERE e IS NOT NULL
  AND e > CAST(CAST((SELECT max(e) FROM tv) AS DATE) - INTERVAL 3 MONTH AS DATE)
GROUP BY phone_no
"""
