"""What became of subscriber lines: their status while viewing, how long they last, and where revenue comes from.

A line is a subscriber's service of one brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import utc_date
from footfall.operators.asof import last_event_before
from footfall.operators.relational import scalar
from footfall.plans.subscriber_trends import wall_clock_ms
from footfall.plans.subscribers import BLANK_KEYS, CLEAN_BILLS_SQL, CLEAN_STATUS_EVENTS_SQL, CLEAN_VIEWING_SQL, cleaned

CLOSED = "主动销号"
DAY_SECONDS = 86_400


def _subscriber() -> Column:
    """The subscriber id, NULL where it is blank."""
    return F.when(~F.col("phone_no").isin(*BLANK_KEYS), F.col("phone_no"))


# ---------------------------------------------------------------- status at each viewing

def viewing_status(viewing: DataFrame, events: DataFrame) -> DataFrame:
    """Each viewing session with the status that its line had when it began, and since when."""
    sessions = viewing.select("terminal_no", "phone_no", "sm_name", "station_name", "origin_time", "duration",
                              _subscriber().alias("subscriber"), F.timestamp_millis(wall_clock_ms("origin_time")).alias("began"))
    changes = events.select(_subscriber().alias("subscriber"), "sm_name", "run_name", F.col("run_time").alias("status_time"))
    return last_event_before(sessions, changes, ["subscriber", "sm_name"], "began", "status_time", "run_name").select(
        "terminal_no", "phone_no", "sm_name", "station_name", "origin_time", "duration", "run_name", "status_time")


def viewing_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """TV viewing sessions with the status of the subscriber line at that moment, to find use of closed lines."""
    return viewing_status(cleaned(spark, source_dir, "media_index"), cleaned(spark, source_dir, "user_events"))


VIEWING_STATUS_SQL = f"""
WITH e AS (SELECT phone_no, sm_name, run_time, min(run_name) AS run_name FROM ({CLEAN_STATUS_EVENTS_SQL})
           WHERE run_time IS NOT NULL AND phone_no NOT IN ('', 'null', 'NULL') GROUP BY ALL),
s AS (SELECT *, epoch_ms(epoch_ms(try_strptime(origin_time, '%Y-%m-%d %H:%M:%S')))::TIMESTAMPTZ AS began
      FROM ({CLEAN_VIEWING_SQL}))
SELECT s.terminal_no, s.phone_no, s.sm_name, s.station_name, s.origin_time, s.duration, e.run_name, e.run_time AS status_time
FROM s ASOF LEFT JOIN e ON s.phone_no = e.phone_no AND s.sm_name = e.sm_name AND s.began >= e.run_time
"""


# ---------------------------------------------------------------- survival of lines

def line_survival(events: DataFrame) -> DataFrame:
    """Per brand, the share of lines still open after each length of tenure at which one closed.

    A line that is open at the end of the records counts as being at risk up to then, and as closed never. Lines are
    counted by tenure first; the running figures are over one row per brand and day of tenure.
    """
    known = events.filter(F.col("run_time").isNotNull() & _subscriber().isNotNull())
    line = ["phone_no", "sm_name"]
    starts = known.groupBy(*line).agg(F.min("open_time").alias("start"),
                                      F.collect_set(F.when(F.col("run_name") == CLOSED, F.col("run_time"))).alias("ends"))
    end = scalar(known.agg(F.max("run_time")))
    closed_at = F.array_min(F.filter("ends", lambda t: t >= F.col("start")))
    tenures = (starts.withColumn("closed_at", closed_at).withColumn("end", end).filter("start <= end")
               .select("sm_name", F.col("closed_at").isNotNull().alias("closed"),
                       F.floor((F.unix_micros(F.coalesce("closed_at", "end")) - F.unix_micros("start"))
                               / (DAY_SECONDS * 1_000_000)).alias("tenure_days")))
    counts = tenures.groupBy("sm_name", "tenure_days").agg(F.count("*").alias("n"), F.count_if("closed").alias("closed"))
    brand = Window.partitionBy("sm_name").orderBy("tenure_days")
    rows = counts.withColumn("at_risk", F.sum("n").over(brand.rowsBetween(0, Window.unboundedFollowing))).filter("closed > 0")
    share = 1 - F.col("closed") / F.col("at_risk")
    # a product as a sum of logarithms; from the first factor of 0 on it is 0
    product = F.when(F.min(share).over(brand) > 0, F.exp(F.sum(F.ln(F.when(share > 0, share))).over(brand))).otherwise(0.0)
    return rows.select("sm_name", "tenure_days", "at_risk", "closed", product.alias("survival"))


def subscriber_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per brand and length of tenure: lines at risk, lines closed, and the share that lasts longer."""
    return line_survival(cleaned(spark, source_dir, "user_events"))


SUBSCRIBER_SURVIVAL_SQL = f"""
WITH e AS (SELECT * FROM ({CLEAN_STATUS_EVENTS_SQL}) WHERE run_time IS NOT NULL AND phone_no NOT IN ('', 'null', 'NULL')),
s AS (SELECT phone_no, sm_name, min(open_time) AS start FROM e GROUP BY ALL),
c AS (SELECT s.phone_no, s.sm_name, s.start, min(e.run_time) FILTER (WHERE e.run_name = '主动销号' AND e.run_time >= s.start) AS gone
      FROM s JOIN e ON e.phone_no = s.phone_no AND e.sm_name = s.sm_name GROUP BY ALL),
t AS (SELECT sm_name, gone IS NOT NULL AS closed,
             (epoch_us(coalesce(gone, m)) - epoch_us(start)) // 86400000000 AS tenure_days
      FROM c, (SELECT max(run_time) AS m FROM e) WHERE start <= m),
r AS (SELECT d.sm_name, d.tenure_days, count(*) AS at_risk, count(*) FILTER (WHERE t.closed AND t.tenure_days = d.tenure_days) AS closed
      FROM (SELECT DISTINCT sm_name, tenure_days FROM t WHERE closed) d
      JOIN t ON t.sm_name = d.sm_name AND t.tenure_days >= d.tenure_days GROUP BY ALL)
SELECT sm_name, tenure_days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY sm_name ORDER BY tenure_days) AS survival
FROM r
"""


# ---------------------------------------------------------------- revenue bridge

def revenue_bridge(bills: DataFrame) -> DataFrame:
    """Per brand and month: net revenue, and its change by new, lost, growing and shrinking lines.

    Each line's month is compared with the month before and after it, so a lost amount belongs to the month in which
    the bill is missing. Months without bills are filled in from the first month to the last.
    """
    amount = F.coalesce(F.sum(F.col("should_pay") - F.col("favour_fee")), F.lit(0.0))
    months = (bills.filter(_subscriber().isNotNull())
              .groupBy("phone_no", "sm_name", F.trunc(utc_date(F.col("year_month")), "month").alias("month"))
              .agg(amount.alias("amount")))
    line = Window.partitionBy("phone_no", "sm_name").orderBy("month")
    before, after = F.lag(F.struct("month", "amount")).over(line), F.lead("month").over(line)
    months = months.withColumn("before", before).withColumn("after", after)
    onward = F.add_months("month", 1)
    kept = F.coalesce(F.add_months("before.month", 1) == F.col("month"), F.lit(False))
    change = F.when(kept, F.col("amount") - F.col("before.amount"))
    none = F.lit(0.0)
    billed = months.select("sm_name", "month", F.lit(1).alias("n"), "amount", F.when(kept, none).otherwise(F.col("amount")).alias("new"),
                           none.alias("lost"), F.greatest(change, none).alias("up"), F.greatest(-change, none).alias("down"))
    gone = months.filter(F.col("after").isNull() | (F.col("after") > onward)).select(
        "sm_name", onward.alias("month"), F.lit(0).alias("n"), none.alias("amount"), none.alias("new"),
        F.col("amount").alias("lost"), none.alias("up"), none.alias("down"))
    span = scalar(months.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))))
    every = F.sequence(span.getField("first"), span.getField("last"), F.expr("INTERVAL 1 MONTH"))
    filled = months.select("sm_name").distinct().select("sm_name", F.explode(every).alias("month"), F.lit(0).alias("n"), *(
        none.alias(c) for c in ("amount", "new", "lost", "up", "down")))
    total = lambda c, name: F.coalesce(F.sum(c), none).alias(name)
    return (billed.unionByName(gone).unionByName(filled).filter(F.col("month") <= span.getField("last"))
            .groupBy("month", "sm_name").agg(F.sum("n").alias("n_billed"), total("amount", "revenue"), total("new", "new_revenue"),
                                             total("lost", "lost_revenue"), total("up", "increase"), total("down", "decrease")))


def revenue_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue per brand, and what new, lost, growing and shrinking lines changed of it."""
    return revenue_bridge(cleaned(spark, source_dir, "bill_events"))


REVENUE_BRIDGE_SQL = f"""
WITH b AS (SELECT phone_no, sm_name, CAST(date_trunc('month', year_month) AS DATE) AS month,
                  coalesce(sum(should_pay - favour_fee), 0) AS amount
           FROM ({CLEAN_BILLS_SQL}) WHERE phone_no NOT IN ('', 'null', 'NULL') GROUP BY ALL),
m AS (SELECT s.sm_name, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT DISTINCT sm_name FROM b) s, (SELECT min(month) AS first, max(month) AS last FROM b)),
c AS (SELECT coalesce(a.sm_name, p.sm_name) AS sm_name, coalesce(a.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month,
             a.amount AS now, p.amount AS before
      FROM b a FULL JOIN b p ON a.phone_no = p.phone_no AND a.sm_name IS NOT DISTINCT FROM p.sm_name
                            AND a.month = CAST(p.month + INTERVAL 1 MONTH AS DATE))
SELECT m.month, m.sm_name, count(now) AS n_billed, coalesce(sum(now), 0) AS revenue,
       coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS new_revenue,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS lost_revenue,
       coalesce(sum(greatest(now - before, 0)) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL), 0) AS increase,
       coalesce(sum(greatest(before - now, 0)) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL), 0) AS decrease
FROM m LEFT JOIN c ON c.month = m.month AND c.sm_name IS NOT DISTINCT FROM m.sm_name
GROUP BY m.month, m.sm_name
"""
