"""The site as a whole: related pages, their rank, common paths, and how many visitors any range of days reached."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import utc_date
from footfall.functions.url import collapse_page_numbers
from footfall.operators.dense_ids import dense_ids
from footfall.operators.related import related_items
from footfall.plans.weblog import clean_log
from footfall.session import ensure_checkpoint_dir
from footfall.sources.catalog import write_table
from footfall.sources.tables import read_table

PATH_SUPPORT = 0.02
#: Steps along the links between two writes of the scores.
STEPS = 5
REACH_DAYS = (1, 7, 30)
#: Logarithm of the registers of a day's visitor summary: a standard error of 0.8 %.
SKETCH_SIZE = 14


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "visit_log")


# ---------------------------------------------------------------- related pages

def related_pages_job(spark: SparkSession, source_dir: str, table: str = "related_pages") -> DataFrame:
    """For every page, the ten pages most similar by shared visitors, stored as a table.

    A crawler that has seen the whole site relates all pages to each other; the lists are exact without storing
    all those pairs.
    """
    pairs = clean_log(_log(spark, source_dir)).select("realip", "fullurl").distinct()
    lists = related_items(pairs, "realip", "fullurl").select(
        F.col("item").alias("fullurl"), F.col("related").alias("related_url"), "similarity")
    write_table(lists, table)
    return spark.read.table(table)


# ---------------------------------------------------------------- page rank

def followed_links(views: DataFrame) -> DataFrame:
    """``source, target, n``: how often visitors came from one page of the cleaned log to another one."""
    came_from = collapse_page_numbers(F.substring_index("fullreferrer", "?", 1))
    moves = views.select(came_from.alias("source"), F.col("fullurl").alias("target")).filter("source <> target")
    pages = views.select(F.col("fullurl").alias("source")).distinct()
    return moves.groupBy("source", "target").agg(F.count("*").alias("n")).join(pages, "source", "left_semi")


def page_scores(pages: DataFrame, links: DataFrame, follow: float = 0.85, error: float = 1e-5) -> DataFrame:
    """``page, links_in, score``: the share of time that an endless visitor spends on each page.

    The visitor follows a link with probability ``follow``, by the links' counts ``n``, and otherwise, or where a page
    has no links, goes on at any page. What comes from anywhere is the same for all pages, so a page's score is in
    proportion to 1 plus what links bring it. That is summed up step by step along the links; the sum of all that is
    still to come is at most ``follow / (1 - follow)`` times the last step, and ends it below ``error`` of the least
    score. ``pages`` has each page once; links join different ones of them.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    names = dense_ids(pages.toDF("page"), "page", "id").checkpoint()
    ends = [names.toDF(end, f"{end}_id") for end in ("source", "target")]
    out = links.groupBy("source").agg(F.sum("n").alias("out"))
    shares = (links.join(out, "source").join(ends[0], "source").join(ends[1], "target")
              .select(F.col("source_id").alias("id"), "target_id", "n", (follow * F.col("n") / F.col("out")).alias("share")).checkpoint())
    zero = F.lit(0.0)
    state = names.select("id", F.lit(1.0).alias("step"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(STEPS):
            brought = shares.join(state, "id").select(F.col("target_id").alias("id"), (F.col("share") * F.col("step")).alias("step"))
            state = (brought.withColumn("total", F.col("step")).unionByName(state.withColumn("step", zero))
                     .groupBy("id").agg(F.sum("step").alias("step"), F.sum("total").alias("total")))
        state = state.checkpoint()
        left, whole = state.agg(F.sum("step"), F.sum("total")).first()
        if (left or 0) * follow / (1 - follow) <= error:
            break
    came = shares.groupBy(F.col("target_id").alias("id")).agg(F.sum("n").alias("links_in"))
    return names.join(state, "id").join(came, "id", "left").select(
        "page", F.coalesce("links_in", F.lit(0)).alias("links_in"), (F.col("total") / whole).alias("score"))


def page_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pages of the site ranked by the links that visitors followed to them."""
    ensure_checkpoint_dir(spark)
    views = clean_log(_log(spark, source_dir)).select("fullurl", "fullreferrer").checkpoint()
    return page_scores(views.select("fullurl").distinct(), followed_links(views)).withColumnRenamed("page", "fullurl")


# ---------------------------------------------------------------- paths

def frequent_paths(views: DataFrame, min_support: float) -> DataFrame:
    """``path, n_visitors, support``: URLs that a share of all visitors viewed in this order.

    Only pages that enough visitors saw can be on such a path, so all others are left out before each visitor's views
    are put in order. Views at the same time have no order.
    """
    spark = views.sparkSession
    ensure_checkpoint_dir(spark)
    seen = views.select("realip", "fullurl", "timestamps").distinct().checkpoint()
    n = seen.select("realip").distinct().count()
    need = min_support * n
    pages = seen.groupBy("fullurl").agg(F.count_distinct("realip").alias("visitors")).filter(F.col("visitors") >= need)
    moments = seen.join(pages, "fullurl").groupBy("realip", "timestamps").agg(F.array_sort(F.collect_set("fullurl")).alias("pages"))
    ordered = F.array_sort(F.collect_list(F.struct("timestamps", "pages")))
    sequences = moments.groupBy("realip").agg(F.transform(ordered, lambda x: x["pages"]).alias("sequence")).checkpoint()
    longest = sequences.agg(F.max(F.size("sequence"))).first()[0]
    if not longest:
        return spark.createDataFrame([], "path array<string>, n_visitors long, support double")
    # visitors without any frequent page still count in the support
    share = min(1.0, (math.ceil(need) - 0.5) / sequences.count())
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    return (found.filter((F.size("sequence") >= 2) & F.forall("sequence", lambda pages: F.size(pages) == 1) & (F.col("freq") >= need))
            .select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_visitors"), (F.col("freq") / n).alias("support")))


def frequent_page_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of pages that at least 2% of the visitors viewed in the same order."""
    return frequent_paths(clean_log(_log(spark, source_dir)), PATH_SUPPORT)


# ---------------------------------------------------------------- reach

def store_day_summaries(log: DataFrame, table: str, keep_other_days: bool = False) -> None:
    """Store the views and a mergeable summary of the visitors of each day in ``log``."""
    days = log.groupBy(utc_date(F.col("timestamps")).alias("day")).agg(
        F.count("*").alias("views"), F.hll_sketch_agg("realip", SKETCH_SIZE).alias("visitors"))
    write_table(days, table, partition_by=["day"], keep_partitions=keep_other_days)


def reached_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first, last, views, visitors`` for ranges of days from the summaries alone; days without views add nothing."""
    days = ranges.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(summaries, "day").groupBy("first", "last").agg(
        F.sum("views").alias("views"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))


def visitor_reach_job(spark: SparkSession, source_dir: str, table: str = "visitor_days", since: dt.date | None = None) -> DataFrame:
    """Views and distinct visitors of the last 1, 7 and 30 days for every day of the log.

    With ``since``, only the log from that UTC day on is read, and the summaries of earlier days are kept.
    """
    log = _log(spark, source_dir)
    if since is not None:
        log = log.filter(F.col("timestamps") >= dt.datetime(since.year, since.month, since.day, tzinfo=dt.timezone.utc))
    store_day_summaries(log, table, keep_other_days=since is not None)
    summaries = spark.read.table(table)
    ranges = summaries.select(F.col("day").alias("last"), F.explode(F.array(*map(F.lit, REACH_DAYS))).alias("days")).select(
        F.date_sub("last", F.col("days") - 1).alias("first"), "last")
    return reached_between(summaries, ranges).select(
        F.col("last").alias("day"), (F.date_diff("last", "first") + 1).alias("days"), "views", "visitors")
