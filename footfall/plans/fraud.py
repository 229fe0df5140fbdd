"""Ad-traffic fraud features.

Requests are cut into five-hour slices from the earliest request. Within a
slice, four counts describe how crowded a request's origin is: requests with
the same cookie and IP (N1), distinct cookies on the IP (N2), and requests
from the same /16 (N3) and /24 (N4) subnet. Bots show up as a few hot IPs and
farms of subnets, so every count is an aggregation joined back to the rows:
the aggregation is reduced map-side, and the join spreads the rows of hot
groups over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.parse import parse_double, parse_long
from footfall.functions.url import ip_prefix
from footfall.operators.relational import scalar
from footfall.operators.skew import ROWS, salted_join
from footfall.session import ensure_checkpoint_dir, job_dir
from footfall.sources.catalog import append_table, write_table
from footfall.sources.tables import read_table

UNUSED_DEVICE_COLUMNS = ("mac", "creativeid", "mobile_os", "mobile_type", "app_key_md5", "app_name_md5", "os_type")
SLICE_SECONDS = 5 * 3600
FEATURES = ("N1", "N2", "N3", "N4")


def drop_unused_columns(ads: DataFrame) -> DataFrame:
    return ads.drop(*UNUSED_DEVICE_COLUMNS)


def ad_drop_columns(spark: SparkSession, source_dir: str, table: str = "ad_traffic_slim") -> DataFrame:
    """Store the ad table without the seven unused device columns, replacing earlier contents."""
    write_table(drop_unused_columns(read_table(spark, source_dir, "ad_traffic")), table)
    return spark.read.table(table)


def with_time_slice(ads: DataFrame, width: int = SLICE_SECONDS) -> DataFrame:
    """Add ``slice``: whole ``width``-second steps from the earliest request; the last slice is open-ended."""
    t = parse_long("timestamps")
    bounds = scalar(ads.agg(F.struct(F.min(t).alias("lo"), F.max(t).alias("hi"))))
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    last = F.greatest(F.ceil((hi - lo) / width) - 1, F.lit(0))
    return ads.withColumn("slice", F.least(F.floor((t - lo) / width), last).cast("long"))


def ad_time_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-hour time slice of every ad request, counted from the earliest request."""
    return with_time_slice(read_table(spark, source_dir, "ad_traffic")).select("rank", "slice")


def _sliced(spark: SparkSession, source_dir: str) -> DataFrame:
    ads = read_table(spark, source_dir, "ad_traffic").select("rank", "timestamps", "cookie", "ip", "label")
    return (with_time_slice(ads)
            .withColumn("ip_dual", ip_prefix("ip", 2))
            .withColumn("ip_triple", ip_prefix("ip", 3)))


def traffic_features(sliced: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with non-NULL IP and slice, plus those of N1 (NULL without a cookie), N2, N3 and N4 that are asked for.

    Each count is joined back with the rows of hot groups (more rows than an
    average shuffle partition) spread over several tasks. A group's row count
    tells whether it is hot, so the count tables double as the salt plans.
    """
    # Eight branches read these narrow rows; checkpointing them once replaces eight scans and slice computations.
    ensure_checkpoint_dir(sliced.sparkSession)
    located = sliced.filter(F.col("ip").isNotNull() & F.col("slice").isNotNull()).checkpoint()
    with_cookie = located.filter(F.col("cookie").isNotNull())
    n1 = with_cookie.groupBy("slice", "cookie", "ip").agg(F.count(F.lit(1)).alias("N1"))
    per_ip = located.groupBy("slice", "ip").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("cookie").alias("N2"))
    n3 = located.groupBy("slice", "ip_dual").agg(F.count(F.lit(1)).alias("N3"))
    n4 = located.groupBy("slice", "ip_triple").agg(F.count(F.lit(1)).alias("N4"))

    def attach(rows: DataFrame, counts: DataFrame, keys: list[str], size: str, value: str) -> DataFrame:
        return salted_join(rows, counts.select(*keys, value), keys, "left",
                           counts=counts.select(*keys, F.col(size).alias(ROWS)))

    counts = {"N1": (n1, ["slice", "cookie", "ip"], "N1"), "N2": (per_ip, ["slice", "ip"], "_n"),
              "N3": (n3, ["slice", "ip_dual"], "N3"), "N4": (n4, ["slice", "ip_triple"], "N4")}
    out = located
    for name in names:
        out = attach(out, *counts[name], name)
    return out.select("rank", "slice", "cookie", "label", *[F.col(c).cast("long").alias(c) for c in names])


def ad_cookie_ip_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """N1: requests in the same slice with the same cookie and IP."""
    return traffic_features(_sliced(spark, source_dir), ["N1"]).filter(F.col("cookie").isNotNull()).select("rank", "N1")


def ad_cookies_per_ip(spark: SparkSession, source_dir: str) -> DataFrame:
    """N2: distinct cookies on the same IP in the same slice."""
    return traffic_features(_sliced(spark, source_dir), ["N2"]).select("rank", "N2")


def ad_subnet16_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """N3: requests in the same slice from the same first two IP octets."""
    return traffic_features(_sliced(spark, source_dir), ["N3"]).select("rank", "N3")


def ad_subnet24_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """N4: requests in the same slice from the same first three IP octets."""
    return traffic_features(_sliced(spark, source_dir), ["N4"]).select("rank", "N4")


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request with cookie, IP and slice: N1..N4 and the label as a number."""
    return (traffic_features(_sliced(spark, source_dir))
            .filter(F.col("cookie").isNotNull())
            .select("rank", "N1", "N2", "N3", "N4", parse_double("label").alias("label")))


def ad_feature_table(spark: SparkSession, source_dir: str, table: str = "ad_features") -> DataFrame:
    """Build the training feature table and replace the stored one, so a re-run adds no rows."""
    write_table(feature_table(spark, source_dir), table)
    return spark.read.table(table)


def load_by_slice(features: DataFrame, table: str, files: int = 3) -> list[tuple[int, int, int]]:
    """Fill ``table`` anew, one append per time slice in ascending order, each of at most ``files`` files.

    Returns slice, rows added and rows in the table after each load. There is one load per five hours of traffic.
    """
    spark = features.sparkSession
    write_table(features.drop("slice").limit(0), table)
    loads, before = [], 0
    for (part,) in sorted(features.select("slice").distinct().collect()):
        append_table(features.filter(F.col("slice") == part).drop("slice"), table, files)
        after = spark.read.table(table).count()
        loads.append((part, after - before, after))
        before = after
    return loads


def ad_feature_append_job(spark: SparkSession, source_dir: str, table: str = "ad_features_by_load") -> DataFrame:
    """Load the traffic features into their table slice by slice and account for every load."""
    path = f"{job_dir(spark, 'ad_feature_append', source_dir)}/features"
    features = traffic_features(_sliced(spark, source_dir)).filter(F.col("cookie").isNotNull())
    (features.select("slice", "rank", *FEATURES).repartitionByRange("slice", "rank")
     .write.mode("overwrite").partitionBy("slice").parquet(path))
    stored = spark.read.schema("rank long, N1 long, N2 long, N3 long, N4 long, slice long").parquet(path)
    return spark.createDataFrame(load_by_slice(stored, table), "slice long, n_rows long, total_rows long")


# ---------------------------------------------------------------- reference SQL

AD_TIME_SLICES_SQL = """
WITH t AS (SELECT rank, CASE WHEN regexp_full_match(timestamps, '[+-]?[0-9]+')
                             THEN TRY_CAST(timestamps AS BIGINT) END AS t FROM ad_traffic),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM t)
SELECT rank, CAST(least(floor((t - lo) / 18000.0), greatest(ceil((hi - lo) / 18000.0) - 1, 0)) AS BIGINT) AS slice
FROM t, b
"""

SLICED_SQL = f"""
SELECT a.rank, a.cookie, a.ip, a.label, s.slice,
       array_to_string(string_split(a.ip, '.')[1:2], '.') AS ip_dual,
       array_to_string(string_split(a.ip, '.')[1:3], '.') AS ip_triple
FROM ad_traffic a JOIN ({AD_TIME_SLICES_SQL}) s USING (rank)
WHERE a.ip IS NOT NULL AND s.slice IS NOT NULL
"""

AD_FEATURE_APPEND_SQL = f"""
SELECT slice, count(*) AS n_rows, sum(count(*)) OVER (ORDER BY slice) AS total_rows
FROM ({SLICED_SQL}) WHERE cookie IS NOT NULL GROUP BY slice
"""

FEATURES_SQL = f"""
WITH s AS ({SLICED_SQL})
SELECT rank, cookie, label,
  CASE WHEN cookie IS NOT NULL THEN count(*) OVER (PARTITION BY slice, cookie, ip) END AS N1,
  (SELECT count(DISTINCT cookie) FROM s s2 WHERE s2.slice = s.slice AND s2.ip = s.ip) AS N2,
  count(*) OVER (PARTITION BY slice, ip_dual) AS N3,
  count(*) OVER (PARTITION BY slice, ip_triple) AS N4
FROM s
"""

AD_COOKIE_IP_HITS_SQL = f"SELECT rank, N1 FROM ({FEATURES_SQL}) WHERE cookie IS NOT NULL"
AD_COOKIES_PER_IP_SQL = f"SELECT rank, N2 FROM ({FEATURES_SQL})"
AD_SUBNET16_HITS_SQL = f"SELECT rank, N3 FROM ({FEATURES_SQL})"
AD_SUBNET24_HITS_SQL = f"SELECT rank, N4 FROM ({FEATURES_SQL})"
AD_FEATURE_TABLE_SQL = f"""
SELECT rank, N1, N2, N3, N4,
       CASE WHEN regexp_full_match(label, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(label AS DOUBLE) END
         AS label
FROM ({FEATURES_SQL}) WHERE cookie IS NOT NULL
"""
AD_DROP_COLUMNS_SQL = ("SELECT rank, dt, cookie, ip, idfa, imei, android, openudid, timestamps, camp, placementid, "
                       "useragent, mediaid, born_time, label FROM ad_traffic")
