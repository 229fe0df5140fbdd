"""Message topics read as bounded tables or as streams.

Needs the Spark Kafka connector on the classpath (``spark-sql-kafka``). The
payload comes back as text in a ``line`` column with the message offset as
``seq`` and the broker timestamp as ``arrived``, the same shape as the landed
message table, so every shop job accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_messages(df: DataFrame) -> DataFrame:
    """``seq, arrived, line`` from the connector's ``offset, timestamp, value`` columns."""
    return df.select(F.col("offset").alias("seq"), F.col("timestamp").alias("arrived"),
                     F.col("value").cast("string").alias("line"))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Every message of ``topic`` from the earliest offset to the latest, as a bounded table."""
    df = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
          .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return topic_messages(df)


def stream_topic(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None):
    """``topic`` as a stream of messages, starting from the earliest offset on first run."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return topic_messages(reader.load())
