"""As-of join: each row with the last event of its key that is no later than the row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import utc_date


def last_event_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], row_time: str, event_time: str,
                      value: str) -> DataFrame:
    """``rows`` with ``value`` and ``event_time`` of the latest event of the same ``keys`` up to ``row_time``.

    Of events at the same time the smallest value counts. Every row stays exactly once: where no event fits, or a key
    or the row's time is null, both columns are null. Events without a time or a key count for nothing. The keys have
    the same names in both tables; ``value`` and ``event_time`` must not be columns of ``rows``.

    The history of a key is cut into days, so a key with very many rows is spread over as many tasks as it has days.
    A day begins with the last event before it, which is found among one row per key and day.
    """
    keys = list(keys)
    event = F.struct(F.col("_at").alias("at"), F.col(value).alias("value"))
    once = (events.select(*keys, F.col(event_time).alias("_at"), value).dropna(subset=[*keys, "_at"])
            .groupBy(*keys, "_at").agg(F.min(value).alias(value))
            .select(*keys, utc_date(F.col("_at")).alias("_day"), F.col("_at"), event.alias("_event")))
    matched = F.col(row_time).isNotNull()
    for k in keys:
        matched = matched & F.col(k).isNotNull()
    timed = rows.filter(matched).select(*keys, utc_date(F.col(row_time)).alias("_day"), F.col(row_time).alias("_at"),
                                        F.struct(*rows.columns).alias("_row"))
    days = (once.groupBy(*keys, "_day").agg(F.max("_event").alias("_event"))
            .unionByName(timed.select(*keys, "_day").distinct(), allowMissingColumns=True)
            .groupBy(*keys, "_day").agg(F.max("_event").alias("_event"), F.count("*").alias("_n")))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("_event", F.last("_event", ignorenulls=True).over(earlier)).filter("_event IS NOT NULL")
               .select(*keys, "_day", F.lit(None).cast("timestamp").alias("_at"), "_event"))
    upto = Window.partitionBy(*keys, "_day").orderBy(F.asc_nulls_first("_at"), F.col("_row").isNotNull())
    found = (once.unionByName(carried).unionByName(timed, allowMissingColumns=True)
             .withColumn("_event", F.last("_event", ignorenulls=True).over(
                 upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .filter("_row IS NOT NULL")
             .select("_row.*", F.col("_event.value").alias(value), F.col("_event.at").alias(event_time)))
    return found.unionByName(rows.filter(~matched), allowMissingColumns=True)
