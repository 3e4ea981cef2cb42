"""Shared pieces of the streaming jobs: file-stream sources and idempotent batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the tables in ``folder`` whose names match ``pattern``, oldest files first.

    A table is one Parquet file or a folder of part files. Each file is read once; progress is tracked by the query's checkpoint.
    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def batch_log_writer(log_path: str):
    """A ``foreachBatch`` function appending each micro-batch under ``log_path/batch_id=<id>``.

    A replayed batch (after a failure between the write and the commit of
    the query's progress) overwrites its own folder with the same rows, so
    every batch lands exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """All logged micro-batches with their ``batch_id``; empty when nothing was logged."""
    with_id = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], with_id)
    return spark.read.schema(with_id).parquet(log_path).withColumn("batch_id", F.col("batch_id").cast("long"))
