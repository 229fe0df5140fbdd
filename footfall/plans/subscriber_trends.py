"""Developments over time at the cable operator: the subscriber base by month, and the TV audience by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import utc_date
from footfall.operators.relational import scalar
from footfall.plans.subscribers import CLEAN_STATUS_EVENTS_SQL, CLEAN_VIEWING_SQL, cleaned
from footfall.sources.catalog import write_table

ACTIVE = ("正常",)
SUSPENDED = ("主动暂停", "欠费暂停")
CLOSED = ("主动销号",)
BLANK_KEYS = ("", "null", "NULL")
HOUR_MS = 3_600_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
#: Values kept at the top level of a summary of session lengths; a quantile's rank is then within half a percent.
SUMMARY_SIZE = 800


def monthly_base(events: DataFrame) -> DataFrame:
    """Active, suspended and closed lines per brand at each month's end, lines lost in the month, and churn rate.

    A line is a subscriber's service of one brand. Only months in which a line changes are kept for it; the counts
    of all months are running totals of these changes.
    """
    known = (events.filter(F.col("run_time").isNotNull() & F.col("phone_no").isNotNull() & ~F.col("phone_no").isin(*BLANK_KEYS))
             .select("phone_no", "sm_name", "run_name", "run_time",
                     F.trunc(utc_date(F.col("run_time")), "month").alias("month")))
    latest = F.min(F.struct(-F.unix_micros("run_time"), "run_name"))["run_name"]
    changes = known.groupBy("phone_no", "sm_name", "month").agg(latest.alias("now"))
    line = Window.partitionBy("phone_no", "sm_name").orderBy("month")
    changes = changes.withColumn("before", F.lag("now").over(line))

    def gained(statuses: tuple[str, ...]) -> Column:
        was = F.coalesce(F.col("before").isin(*statuses), F.lit(False))
        return F.sum(F.col("now").isin(*statuses).cast("long") - was.cast("long"))

    lost = F.count_if(F.col("before").isin(*ACTIVE, *SUSPENDED) & F.col("now").isin(*CLOSED))
    moves = changes.groupBy("sm_name", "month").agg(
        gained(ACTIVE).alias("active"), gained(SUSPENDED).alias("suspended"), gained(CLOSED).alias("closed"), lost.alias("lost"))
    span = scalar(known.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))))
    months = F.sequence(span.getField("first"), span.getField("last"), F.expr("INTERVAL 1 MONTH"))
    brand = Window.partitionBy("sm_name").orderBy("month")

    def total(moved: str) -> Column:
        return F.sum(F.coalesce(moved, F.lit(0))).over(brand)

    counts = (known.select("sm_name").distinct().withColumn("month", F.explode(months))
              .join(moves, ["sm_name", "month"], "left")
              .select("month", "sm_name", total("active").alias("n_active"), total("suspended").alias("n_suspended"),
                      total("closed").alias("n_closed"), F.coalesce("lost", F.lit(0)).cast("long").alias("n_lost")))
    base = F.lag(F.col("n_active") + F.col("n_suspended")).over(brand)
    return counts.withColumn("churn_rate", F.try_divide(F.col("n_lost").cast("double"), base))


def subscriber_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per brand and month by status, with the lines lost and the churn rate."""
    return monthly_base(cleaned(spark, source_dir, "user_events"))


SUBSCRIBER_CHURN_SQL = f"""
WITH e AS (SELECT phone_no, sm_name, run_name, CAST(run_time AS TIMESTAMP) AS t FROM ({CLEAN_STATUS_EVENTS_SQL})
           WHERE run_time IS NOT NULL AND phone_no NOT IN ('', 'null', 'NULL')),
m AS (SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS month
      FROM e),
s AS (SELECT month, phone_no, sm_name, first(run_name ORDER BY t DESC, run_name) AS status
      FROM m JOIN e ON t < month + INTERVAL 1 MONTH GROUP BY ALL),
p AS (SELECT s.*, b.status AS before FROM s
      LEFT JOIN s b ON b.phone_no = s.phone_no AND b.sm_name = s.sm_name AND b.month = s.month - INTERVAL 1 MONTH),
c AS (SELECT m.month, x.sm_name, count(*) FILTER (WHERE status = '正常') AS n_active,
             count(*) FILTER (WHERE status IN ('主动暂停', '欠费暂停')) AS n_suspended, count(*) FILTER (WHERE status = '主动销号') AS n_closed,
             count(*) FILTER (WHERE status = '主动销号' AND before IN ('正常', '主动暂停', '欠费暂停')) AS n_lost
      FROM m CROSS JOIN (SELECT DISTINCT sm_name FROM e) x LEFT JOIN p ON p.month = m.month AND p.sm_name = x.sm_name
      GROUP BY ALL),
r AS (SELECT *, lag(n_active + n_suspended) OVER (PARTITION BY sm_name ORDER BY month) AS base FROM c)
SELECT CAST(month AS DATE) AS month, sm_name, n_active, n_suspended, n_closed, n_lost,
       CASE WHEN base > 0 THEN n_lost / base END AS churn_rate
FROM r
"""


def wall_clock_ms(column: str) -> Column:
    """Milliseconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text taken as UTC; NULL for anything else."""
    text = F.when(F.col(column).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.col(column))
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), text.try_cast("timestamp_ntz")) * 1000


def channel_hours(viewing: DataFrame) -> DataFrame:
    """Viewers, hours watched and audience share per channel and clock hour; sessions are divided at full hours."""
    timed = (viewing.select("station_name", "phone_no", "duration", wall_clock_ms("origin_time").alias("start"))
             .filter("start IS NOT NULL").withColumn("end", F.col("start") + F.col("duration")))
    hours = F.sequence(F.floor(F.col("start") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS))
    within = F.least("end", (F.col("hour") + 1) * HOUR_MS) - F.greatest("start", F.col("hour") * HOUR_MS)
    watched = (timed.withColumn("hour", F.explode(hours)).groupBy("station_name", "hour")
               .agg(F.count_distinct("phone_no").alias("viewers"), F.sum(within).alias("ms")))
    return watched.select(
        "station_name", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "viewers",
        (F.col("ms") / HOUR_MS).alias("viewing_hours"),
        (F.col("ms") / F.sum("ms").over(Window.partitionBy("hour"))).alias("share"))


def channel_audience_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """TV ratings: viewers, hours watched and share of the audience per channel and clock hour."""
    return channel_hours(cleaned(spark, source_dir, "media_index"))


CHANNEL_AUDIENCE_SQL = f"""
WITH s AS (SELECT station_name, phone_no, duration, epoch_ms(try_strptime(origin_time, '%Y-%m-%d %H:%M:%S')) AS a
           FROM ({CLEAN_VIEWING_SQL})),
h AS (SELECT *, unnest(range(a // 3600000, (a + duration - 1) // 3600000 + 1)) AS h FROM s WHERE a IS NOT NULL),
g AS (SELECT station_name, h, count(DISTINCT phone_no) AS viewers,
             sum(least(a + duration, (h + 1) * 3600000) - greatest(a, h * 3600000)) / 3600000 AS viewing_hours
      FROM h GROUP BY ALL)
SELECT station_name, to_timestamp(h * 3600) AS hour_start, viewers, viewing_hours,
       viewing_hours / sum(viewing_hours) OVER (PARTITION BY h) AS share
FROM g
"""


def store_duration_summaries(viewing: DataFrame, table: str) -> None:
    """Store the number of sessions and a mergeable summary of their lengths per channel and day of the start."""
    day = F.date_from_unix_date(F.floor(wall_clock_ms("origin_time") / (24 * HOUR_MS)).cast("int"))
    write_table(viewing.groupBy("station_name", day.alias("day")).agg(
        F.count("*").alias("n_sessions"), F.kll_sketch_agg_bigint("duration", SUMMARY_SIZE).alias("lengths")), table)


def duration_quantiles(summaries: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of session length per channel, over whatever days the summaries are of."""
    merged = summaries.groupBy("station_name").agg(
        F.sum("n_sessions").alias("n_sessions"), F.kll_merge_agg_bigint("lengths", SUMMARY_SIZE).alias("lengths"))
    return merged.select("station_name", "n_sessions", *(
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(share)).alias(name) for name, share in QUANTILES.items()))


def channel_duration_quantiles(spark: SparkSession, source_dir: str, table: str = "channel_days") -> DataFrame:
    """How long viewers stay on each channel, from summaries per channel and day that answer any period."""
    store_duration_summaries(cleaned(spark, source_dir, "media_index"), table)
    return duration_quantiles(spark.read.table(table))
