"""Dashboard results into a relational database through Spark's JDBC writer.

Rows are written in batches by the executors (one connection per partition,
not per row). A database append is at-least-once under ``foreachBatch``: a
replayed micro-batch appends its rows again, so readers that need exact
totals should use the batch-partitioned Parquet sinks of the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column types of the dashboard tables: text keys and double measures.
DASHBOARD_COLUMN_TYPES = {
    "sale_volume_daily": "datetime VARCHAR(20), sale_volume DOUBLE",
    "visit_count_daily": "datetime VARCHAR(20), visit_count DOUBLE",
    "store_sale_daily": "datetime VARCHAR(20), store_id VARCHAR(20), sale DOUBLE",
}


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                column_types: str | None = None, batch_size: int = 1000) -> None:
    """Append ``df`` to ``table``; credentials and driver come from the caller's ``properties``."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types or table in DASHBOARD_COLUMN_TYPES:
        writer = writer.option("createTableColumnTypes", column_types or DASHBOARD_COLUMN_TYPES[table])
    writer.jdbc(url, table, properties=properties)


def jdbc_batch_sink(url: str, table: str, properties: dict[str, str], columns: list[str]):
    """A ``foreachBatch`` function appending each micro-batch's ``columns`` to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch.select(*columns), url, table, properties)
    return write
