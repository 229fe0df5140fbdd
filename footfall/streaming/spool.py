"""A spool folder of text log files as a stream of lines.

Each new file is read once; files are never deleted or moved. Progress (which
files were seen) lives in the query checkpoint, so a restarted job skips the
files it already landed. Lines keep their file and the file's modification
time as the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.files import path_exists
from footfall.streaming.sinks import run_available


def spool_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source_file, arrived, line`` for every line of every file that appears in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("arrived"),
                        F.col("value").alias("line"))


def land_spool(spark: SparkSession, folder: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the lines of new spool files to the Parquet table at ``target`` exactly once; return the table."""
    run_available(spool_line_stream(spark, folder, max_files_per_trigger), checkpoint, sink_path=target)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "source_file string, arrived timestamp, line string")
    return spark.read.parquet(target)
