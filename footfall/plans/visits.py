"""Visits of the web site: a visitor's page views grouped into sessions.

A crawler can hold a tenth of the log, so its views aren't ordered in one task: views are first grouped within each
hour, which leaves at most two groups an hour and visitor, and only these groups are then put in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.plans import weblog
from footfall.session import job_dir
from footfall.sources.files import save_dataset
from footfall.sources.tables import read_table

SESSION_GAP_MINUTES = 30
HOUR_MICROS = 3_600_000_000


def page_groups(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Views per visitor, hour, group of views without a longer pause, and page: ``n_views``, ``first``, ``last``."""
    timed = views.select("realip", "fullurl", F.unix_micros("timestamps").alias("at"))
    timed = timed.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    order = Window.partitionBy("realip", "hour").orderBy("at")
    return (timed.withColumn("starts", _starts(F.col("at") - F.lag("at").over(order), gap_minutes))
            .withColumn("part", F.sum("starts").over(order))
            .groupBy("realip", "hour", "part", "fullurl")
            .agg(F.count(F.lit(1)).alias("n_views"), F.min("at").alias("first"), F.max("at").alias("last")))


def _starts(pause: F.Column, gap_minutes: int) -> F.Column:
    return F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int")


def sessions(groups: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per visit from ``page_groups``: times, views, distinct pages, first and last page."""
    parts = groups.groupBy("realip", "hour", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("realip").orderBy("first")
    parts = (parts.withColumn("starts", _starts(F.col("first") - F.lag("last").over(order), gap_minutes))
             .select(F.col("realip").alias("ip"), F.col("hour").alias("h"), F.col("part").alias("p"),
                     F.sum("starts").over(order).alias("session")))
    same = F.col("realip").eqNullSafe(F.col("ip")) & (F.col("hour") == F.col("h")) & (F.col("part") == F.col("p"))
    per_page = groups.join(parts, same).groupBy("realip", "session", "fullurl").agg(
        F.sum("n_views").alias("n_views"), F.min("first").alias("first"), F.max("last").alias("last"))
    return (per_page.groupBy("realip", "session")
            .agg(F.timestamp_micros(F.min("first")).alias("session_start"),
                 F.timestamp_micros(F.max("last")).alias("session_end"),
                 F.sum("n_views").alias("n_views"), F.count("fullurl").alias("n_pages"),
                 F.min(F.struct("first", "fullurl"))["fullurl"].alias("entry_url"),
                 F.min(F.struct(-F.col("last"), "fullurl"))["fullurl"].alias("exit_url"))
            .drop("session"))


def weblog_session_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits in the cleaned log: views of a visitor with no pause of more than half an hour between them."""
    clean = weblog.clean_log(read_table(spark, source_dir, "visit_log"))
    return sessions(save_dataset(page_groups(clean), f"{job_dir(spark, 'weblog_sessions', source_dir)}/page_groups"))


SESSIONS_SQL = f"""
WITH c AS ({weblog.CLEAN_LOG_SQL}),
f AS (SELECT *, timestamps - lag(timestamps) OVER (PARTITION BY realip ORDER BY timestamps) > INTERVAL 30 MINUTE AS s
      FROM c),
g AS (SELECT *, count(*) FILTER (WHERE s) OVER (PARTITION BY realip ORDER BY timestamps) AS k FROM f)
SELECT realip, min(timestamps) AS session_start, max(timestamps) AS session_end, count(*) AS n_views,
       count(DISTINCT fullurl) AS n_pages, first(fullurl ORDER BY timestamps, fullurl) AS entry_url,
       first(fullurl ORDER BY timestamps DESC, fullurl) AS exit_url
FROM g GROUP BY realip, k
"""
