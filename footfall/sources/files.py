"""Datasets and models on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_dataset(df: DataFrame, path: str) -> DataFrame:
    """Persist an intermediate dataset as Parquet, replacing earlier contents, and read it back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor re-reads them instead of recomputing the whole chain.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def save_model(model, path: str) -> None:
    """Save a fitted Spark ML model or pipeline, overwriting."""
    model.write().overwrite().save(path)
