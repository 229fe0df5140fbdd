"""Visit-log profiling, cleaning and URL canonicalisation.

The log is one row per page view of a legal-advice site. Profiling jobs count
what is in the raw log; the cleaning job keeps real article and question views
with normalised URLs; the canonicalising job flags later pages of an article
and derives the URL of its first page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import utc_date
from footfall.functions.url import collapse_page_numbers, first_page_url, is_paginated, strip_query
from footfall.operators.relational import (
    duplicate_counts, scalar, semi_join_null_safe, share_histogram, top_k, top_k_per_group)
from footfall.session import job_dir
from footfall.sources.catalog import register_view, write_table
from footfall.sources.csv import visit_log_from_exports
from footfall.sources.files import save_dataset
from footfall.sources.tables import read_table

LOG = "visit_log"
POST_SUCCESS_TITLE = "咨询发布成功"
LAWYER_ASSISTANT_TITLE = "法律快车-律师助手"
SITE_TOKEN = "lawtime"
MIDDLE_QUESTION_TOKEN = "midques_"
TOPIC_TOKEN = "hunyin"
# Pagination look-alikes counted by the profiling job; dots are unescaped on purpose.
PAGINATION_PATTERNS = (r"_[0-9]{0,2}.html", r"&page=[0-9]+.html", r"_[0-9]_*\.html")


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LOG)


# ---------------------------------------------------------------- profiling

def overview(log: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct pages; a NULL counts as one more distinct value."""
    def distinct_with_null(c: str):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int")).cast("long")
    return log.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.coalesce(distinct_with_null("userid"), F.lit(0)).cast("long").alias("n_users"),
        F.coalesce(distinct_with_null("fullurl"), F.lit(0)).cast("long").alias("n_pages"))


def weblog_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct users and distinct pages of the raw log (NULL counts as a value)."""
    return overview(_log(spark, source_dir))


WEBLOG_OVERVIEW_SQL = """
SELECT count(*) AS n_rows,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(DISTINCT fullurl) + max(CASE WHEN fullurl IS NULL THEN 1 ELSE 0 END) AS n_pages
FROM visit_log
"""


def weblog_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct whole rows and exact repeats of the raw log."""
    return duplicate_counts(_log(spark, source_dir))


WEBLOG_DUPLICATE_COUNTS_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_log)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_log)) AS n_duplicates
FROM visit_log
"""


def page_type_counts(log: DataFrame) -> DataFrame:
    """Views per non-NULL page type."""
    return (log.filter(F.col("fullurlid").isNotNull())
            .groupBy("fullurlid").agg(F.count(F.lit(1)).cast("long").alias("counts")))


def weblog_page_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views per page type, NULL types left out."""
    return page_type_counts(_log(spark, source_dir))


PAGE_TYPE_COUNTS_SQL = """
SELECT fullurlid, count(*) AS counts FROM visit_log WHERE fullurlid IS NOT NULL GROUP BY fullurlid
"""


def page_type_pattern_counts(log: DataFrame, patterns: Sequence[str] = ("101", "1999")) -> DataFrame:
    """Views whose page type contains a match of each regular expression; one row per pattern."""
    counts = log.agg(*[F.count_if(F.col("fullurlid").rlike(p)).cast("long").alias(f"_p{i}")
                       for i, p in enumerate(patterns)])
    stacked = F.expr("stack({n}, {args})".format(
        n=len(patterns), args=", ".join(f"{_sql_text(p)}, _p{i}" for i, p in enumerate(patterns))))
    return counts.select(stacked.alias("type_id", "counts"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def weblog_page_type_pattern_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views whose page type matches '101' and '1999' (unanchored), one row each."""
    return page_type_pattern_counts(_log(spark, source_dir))


PAGE_TYPE_PATTERN_COUNTS_SQL = """
SELECT '101' AS type_id, count_if(regexp_matches(fullurlid, '101')) AS counts FROM visit_log
UNION ALL
SELECT '1999', count_if(regexp_matches(fullurlid, '1999')) FROM visit_log
"""


def url_click_counts(log: DataFrame) -> DataFrame:
    """Views per non-NULL URL."""
    return (log.filter(F.col("fullurl").isNotNull())
            .groupBy("fullurl").agg(F.count(F.lit(1)).cast("long").alias("counts")))


def weblog_url_click_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views per URL, NULL URLs left out."""
    return url_click_counts(_log(spark, source_dir))


URL_CLICK_COUNTS_SQL = """
SELECT fullurl, count(*) AS counts FROM visit_log WHERE fullurl IS NOT NULL GROUP BY fullurl
"""


def top_clicked_urls(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed URLs, ties to the smaller URL, with their position."""
    counts = url_click_counts(log)
    return top_k(counts, [F.col("counts").desc(), F.col("fullurl").asc()], k).select("fullurl", "counts", "position")


def weblog_top_clicked_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most viewed URLs with their position."""
    return top_clicked_urls(_log(spark, source_dir))


TOP_CLICKED_URLS_SQL = """
SELECT fullurl, counts, CAST(position AS INTEGER) AS position FROM (
  SELECT fullurl, counts, row_number() OVER (ORDER BY counts DESC, fullurl ASC) AS position
  FROM (SELECT fullurl, count(*) AS counts FROM visit_log WHERE fullurl IS NOT NULL GROUP BY fullurl))
WHERE position <= 10
"""


def user_visit_histogram(log: DataFrame) -> DataFrame:
    """How many visitors (distinct ``realip``) made exactly n views."""
    return share_histogram(log, ["realip"], "visits", "n_users")


def weblog_user_visit_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many visitors (IPs) made exactly n views, with their share."""
    return user_visit_histogram(_log(spark, source_dir))


USER_VISIT_HISTOGRAM_SQL = """
WITH g AS (SELECT realip, count(*) AS visits FROM visit_log GROUP BY realip),
     h AS (SELECT visits, count(*) AS n_users FROM g GROUP BY visits)
SELECT visits, n_users, 100.0 * n_users / (SELECT count(*) FROM g) AS percent,
       n_users / (SELECT count(*) FROM h) AS weight
FROM h
"""


def url_visit_histogram(log: DataFrame) -> DataFrame:
    """How many URLs (NULL as one URL) were viewed exactly n times."""
    return share_histogram(log, ["fullurl"], "visits", "n_urls")


def weblog_url_visit_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many URLs were viewed exactly n times, with their share."""
    return url_visit_histogram(_log(spark, source_dir))


URL_VISIT_HISTOGRAM_SQL = """
WITH g AS (SELECT fullurl, count(*) AS visits FROM visit_log GROUP BY fullurl),
     h AS (SELECT visits, count(*) AS n_urls FROM g GROUP BY visits)
SELECT visits, n_urls, 100.0 * n_urls / (SELECT count(*) FROM g) AS percent,
       n_urls / (SELECT count(*) FROM h) AS weight
FROM h
"""


def dynamic_url_share(log: DataFrame) -> DataFrame:
    """Views of URLs with a query string per page type, with their percentage to 4 places."""
    dynamic = log.filter(F.col("fullurl").contains("?"))
    total = scalar(dynamic.agg(F.count(F.lit(1)).cast("decimal(20,0)")))
    counts = dynamic.groupBy(F.col("fullurlid").alias("page_type")).agg(
        F.count(F.lit(1)).cast("long").alias("count_num"))
    share = F.col("count_num").cast("decimal(20,0)") * 100 / total
    return counts.withColumn("weights", F.round(share, 4).cast("double"))


def weblog_dynamic_url_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views of query-string URLs per page type with their percentage."""
    return dynamic_url_share(_log(spark, source_dir))


DYNAMIC_URL_SHARE_SQL = """
WITH d AS (SELECT * FROM visit_log WHERE contains(fullurl, '?'))
SELECT fullurlid AS page_type, count(*) AS count_num,
       CAST(round(CAST(count(*) AS DECIMAL(38, 0)) * 100 / (SELECT count(*) FROM d), 4) AS DOUBLE) AS weights
FROM d GROUP BY fullurlid
"""


def dynamic_url_samples(log: DataFrame, types: Sequence[str] = ("301001", "107001"), n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct query-string URLs of each listed page type."""
    candidates = (log.filter(F.col("fullurl").contains("?") & F.col("fullurlid").isin(*types))
                  .select("fullurl", "fullurlid").distinct())
    return top_k_per_group(candidates, ["fullurlid"], [F.col("fullurl").asc()], n).select("fullurl", "fullurlid")


def weblog_dynamic_url_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five smallest query-string URLs of the lawyer and article page types."""
    return dynamic_url_samples(_log(spark, source_dir))


DYNAMIC_URL_SAMPLES_SQL = """
SELECT fullurl, fullurlid FROM (
  SELECT fullurl, fullurlid, row_number() OVER (PARTITION BY fullurlid ORDER BY fullurl) AS rn
  FROM (SELECT DISTINCT fullurl, fullurlid FROM visit_log
        WHERE contains(fullurl, '?') AND fullurlid IN ('301001', '107001')))
WHERE rn <= 5
"""


def repeat_page_users(log: DataFrame) -> DataFrame:
    """Users (NULL as one user) who viewed some page more than once."""
    per_user = log.groupBy("userid").agg(
        F.count("fullurl").alias("_views"), F.count_distinct("fullurl").alias("_pages"))
    return per_user.agg(F.count_if(F.col("_views") > F.col("_pages")).cast("long").alias("n_users"))


def weblog_repeat_page_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who viewed some page more than once."""
    return repeat_page_users(_log(spark, source_dir))


REPEAT_PAGE_USERS_SQL = """
SELECT count(*) AS n_users FROM (
  SELECT userid FROM visit_log GROUP BY userid HAVING count(fullurl) > count(DISTINCT fullurl))
"""


DIRTY_RULES = ("url_without_html", "title_post_success", "url_midques", "url_with_query",
               "title_lawyer_assistant", "url_without_lawtime")


def dirty_profile(log: DataFrame) -> DataFrame:
    """Rows caught by each cleaning rule, in one scan; a NULL value matches no rule."""
    url, title = F.col("fullurl"), F.col("pagetitle")
    rules = [
        ~url.contains(".html"),
        title.contains(POST_SUCCESS_TITLE),
        url.contains(MIDDLE_QUESTION_TOKEN),
        url.contains("?"),
        title.contains(LAWYER_ASSISTANT_TITLE),
        ~url.contains(SITE_TOKEN),
    ]
    counts = log.agg(*[F.count_if(r).cast("long").alias(name) for name, r in zip(DIRTY_RULES, rules)])
    return counts.unpivot([], list(DIRTY_RULES), "rule", "n_rows")


def weblog_dirty_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows caught by each cleaning rule, before cleaning."""
    return dirty_profile(_log(spark, source_dir))


WEBLOG_DIRTY_PROFILE_SQL = """
SELECT 'url_without_html' AS rule, count_if(NOT contains(fullurl, '.html')) AS n_rows FROM visit_log
UNION ALL SELECT 'title_post_success', count_if(contains(pagetitle, '咨询发布成功')) FROM visit_log
UNION ALL SELECT 'url_midques', count_if(contains(fullurl, 'midques_')) FROM visit_log
UNION ALL SELECT 'url_with_query', count_if(contains(fullurl, '?')) FROM visit_log
UNION ALL SELECT 'title_lawyer_assistant', count_if(contains(pagetitle, '法律快车-律师助手')) FROM visit_log
UNION ALL SELECT 'url_without_lawtime', count_if(NOT contains(fullurl, 'lawtime')) FROM visit_log
"""


def paginated_url_counts(log: DataFrame, patterns: Sequence[str] = PAGINATION_PATTERNS) -> DataFrame:
    """Per URL, one count per (row, matching pattern), with weight = counts / result rows."""
    hits = sum((F.col("fullurl").rlike(p).cast("long") for p in patterns), F.lit(0).cast("long"))
    counts = (log.filter(F.col("fullurl").isNotNull())
              .groupBy("fullurl").agg(F.sum(hits).cast("long").alias("counts"))
              .filter(F.col("counts") > 0))
    n = scalar(counts.agg(F.count(F.lit(1))))
    return counts.withColumn("weight", (F.col("counts") / n).cast("double"))


def weblog_paginated_url_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """URLs that look paginated, counted once per matching pattern, with a weight."""
    return paginated_url_counts(_log(spark, source_dir))


PAGINATED_URL_COUNTS_SQL = """
WITH c AS (
  SELECT fullurl, sum(CAST(regexp_matches(fullurl, '_[0-9]{0,2}.html') AS BIGINT)
                    + CAST(regexp_matches(fullurl, '&page=[0-9]+.html') AS BIGINT)
                    + CAST(regexp_matches(fullurl, '_[0-9]_*\\.html') AS BIGINT)) AS counts
  FROM visit_log WHERE fullurl IS NOT NULL GROUP BY fullurl)
SELECT fullurl, counts, counts / (SELECT count(*) FROM c WHERE counts > 0) AS weight FROM c WHERE counts > 0
"""


def paginated_visit_count(log: DataFrame) -> DataFrame:
    """Distinct whole rows that are second or later pages of an article."""
    return (log.filter(is_paginated()).distinct()
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def weblog_paginated_visit_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows that are second or later pages of an article."""
    return paginated_visit_count(_log(spark, source_dir))


PAGINATION_SQL_PREDICATE = (
    "coalesce(fullurlid = '107001' AND contains(fullurl, '.html') "
    "AND regexp_matches(fullurl, '_[0-9]{1,2}\\.[^_.]*$'), false)")

PAGINATED_VISIT_COUNT_SQL = f"""
SELECT count(*) AS n_rows FROM (SELECT DISTINCT * FROM visit_log) WHERE {PAGINATION_SQL_PREDICATE}
"""


def traffic_by_period(log: DataFrame) -> DataFrame:
    """Views, distinct visitors and distinct pages per UTC calendar day and per month.

    ``period`` is ``day`` or ``month`` and ``period_start`` the first day of it.
    Both levels come from one aggregation at (day, visitor) and (day, page)
    grain, so a busy day costs one partial row per task before the shuffle.
    """
    dated = log.select(utc_date(F.col("timestamps")).alias("day"), "realip", "fullurl")
    levels = []
    for period, start in (("day", F.col("day")), ("month", F.trunc("day", "month"))):
        levels.append(dated.groupBy(start.alias("period_start")).agg(
            F.count(F.lit(1)).cast("long").alias("n_views"),
            F.count_distinct("realip").cast("long").alias("n_visitors"),
            F.count_distinct("fullurl").cast("long").alias("n_pages")
        ).select(F.lit(period).alias("period"), "period_start", "n_views", "n_visitors", "n_pages"))
    return levels[0].unionByName(levels[1])


def weblog_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, distinct visitors and distinct pages of the raw log per day and per month."""
    return traffic_by_period(_log(spark, source_dir))


WEBLOG_DAILY_TRAFFIC_SQL = """
SELECT 'day' AS period, CAST(timestamps AS DATE) AS period_start, count(*) AS n_views,
       count(DISTINCT realip) AS n_visitors, count(DISTINCT fullurl) AS n_pages
FROM visit_log GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', CAST(timestamps AS DATE)) AS DATE), count(*), count(DISTINCT realip),
       count(DISTINCT fullurl)
FROM visit_log GROUP BY 2
"""


# ---------------------------------------------------------------- cleaning

def clean_log(log: DataFrame) -> DataFrame:
    """Keep real content views with normalised URLs, one copy of each distinct row.

    The steps run in a fixed order because later tests see rewritten URLs:
    the '.html' test runs before the query string is cut and the site test
    after it. A NULL URL or title drops the row.
    """
    url, title = F.col("fullurl"), F.col("pagetitle")
    return (log
            .filter(url.contains(".html"))
            .filter(~title.contains(POST_SUCCESS_TITLE))
            .filter(~url.contains(MIDDLE_QUESTION_TOKEN))
            .withColumn("fullurl", F.substring_index(url, "?", 1))
            .filter(~title.contains(LAWYER_ASSISTANT_TITLE))
            .filter(F.col("fullurl").contains(SITE_TOKEN))
            .withColumn("fullurl", collapse_page_numbers("fullurl"))
            .distinct())


CLEAN_LOG_SQL = """
SELECT DISTINCT realip, realareacode, useragent, userid, timestamps,
       regexp_replace(regexp_replace(u, '_[0-9]{1,2}.html', '.html', 'g'), '_[0-9]+_p[0-9]+.html', '.html', 'g')
         AS fullurl,
       fullurlid, hostname, pagetitle, fullreferrer
FROM (SELECT *, split_part(fullurl, '?', 1) AS u FROM visit_log
      WHERE contains(fullurl, '.html') AND NOT contains(pagetitle, '咨询发布成功')
        AND NOT contains(fullurl, 'midques_') AND NOT contains(pagetitle, '法律快车-律师助手'))
WHERE contains(u, 'lawtime')
"""


def weblog_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw log with its fixed schema, store the dirt profile, clean and persist the log."""
    log = _log(spark, source_dir)
    out = job_dir(spark, "weblog_clean", source_dir)
    save_dataset(dirty_profile(log), f"{out}/dirty_profile")
    return save_dataset(clean_log(log), f"{out}/clean_log")


def topic_slice(clean: DataFrame, token: str = TOPIC_TOKEN) -> DataFrame:
    """Distinct visitor and URL pairs whose URL contains the topic token."""
    return clean.filter(F.col("fullurl").contains(token)).select("realip", "fullurl").distinct()


def weblog_topic_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct visitor and URL pairs of the marriage-law topic in the cleaned log."""
    return topic_slice(clean_log(_log(spark, source_dir)))


TOPIC_SLICE_SQL = f"""
SELECT DISTINCT realip, fullurl FROM ({CLEAN_LOG_SQL}) WHERE contains(fullurl, 'hunyin')
"""


def min_activity(pairs: DataFrame, user: str = "realip", n: int = 2) -> DataFrame:
    """All rows of users with strictly more than ``n`` rows."""
    active = pairs.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > n).select(user)
    return semi_join_null_safe(pairs, active, [user])


def topic_pairs(log: DataFrame, token: str = TOPIC_TOKEN, n: int = 2) -> DataFrame:
    """Topic pairs of visitors with more than ``n`` distinct topic pages, from the raw log."""
    return min_activity(topic_slice(clean_log(log), token), "realip", n)


def weblog_min_activity_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic pairs of visitors with more than two distinct topic pages."""
    return topic_pairs(_log(spark, source_dir))


MIN_ACTIVITY_USERS_SQL = f"""
WITH p AS ({TOPIC_SLICE_SQL})
SELECT realip, fullurl FROM p WHERE realip IN (SELECT realip FROM p GROUP BY realip HAVING count(*) > 2)
"""


def user_histories(pairs: DataFrame) -> DataFrame:
    """Each visitor's distinct URLs as a sorted array."""
    return pairs.groupBy("realip").agg(F.array_sort(F.collect_set("fullurl")).alias("urls"))


def weblog_user_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active topic visitor's sorted URLs."""
    return user_histories(topic_pairs(_log(spark, source_dir)))


USER_HISTORIES_SQL = f"""
SELECT realip, list_sort(list(DISTINCT fullurl)) AS urls FROM ({MIN_ACTIVITY_USERS_SQL}) GROUP BY realip
"""


# ---------------------------------------------------------------- canonical URLs

def canonicalize(log: DataFrame) -> DataFrame:
    """Distinct rows with ``next_page`` (false for later pages of an article) and canonical ``url``."""
    rows = log.distinct().withColumn("_paginated", is_paginated())
    return (rows
            .withColumn("next_page", ~F.col("_paginated"))
            .withColumn("url", strip_query(first_page_url("fullurl", "_paginated")))
            .drop("_paginated"))


CANONICAL_LOG_SQL = f"""
SELECT *, NOT p AS next_page,
       CASE WHEN fullurlid IS NOT DISTINCT FROM '1999001' THEN u ELSE split_part(u, '?', 1) END AS url
FROM (SELECT *, CASE WHEN p THEN regexp_replace(fullurl, '_[^_]*$', '.html') ELSE fullurl END AS u
      FROM (SELECT *, {PAGINATION_SQL_PREDICATE} AS p FROM (SELECT DISTINCT * FROM visit_log)))
"""

CANONICALIZE_SQL = f"""
SELECT realip, realareacode, useragent, userid, timestamps, fullurl, fullurlid, hostname, pagetitle,
       fullreferrer, next_page, url
FROM ({CANONICAL_LOG_SQL})
"""


def weblog_canonicalize_job(spark: SparkSession, source_dir: str, source_table: str = "visit_log",
                            target_table: str = "weblog_canonical") -> DataFrame:
    """Read the log as a named table, canonicalise it and replace the target table."""
    log = register_view(_log(spark, source_dir), source_table)
    write_table(canonicalize(log), target_table)
    return spark.read.table(target_table)


def consultation_rows(log: DataFrame, page_type: str = "101003") -> DataFrame:
    """Canonical log rows of one page category (consultation questions by default)."""
    return canonicalize(log).filter(F.col("fullurlid") == page_type)


def weblog_category_slice(spark: SparkSession, source_dir: str, page_type: str = "101003",
                          table: str = "weblog_category") -> DataFrame:
    """Store the canonical log rows of one page category, replacing the table's earlier contents."""
    write_table(consultation_rows(_log(spark, source_dir), page_type), table)
    return spark.read.table(table)


CATEGORY_SLICE_SQL = f"SELECT * FROM ({CANONICALIZE_SQL}) WHERE fullurlid = '101003'"


def exported_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views from the raw CSV exports of an older log, in the form of the visit log."""
    return visit_log_from_exports(read_table(spark, source_dir, "visit_export"))


