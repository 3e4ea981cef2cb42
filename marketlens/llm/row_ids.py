"""Different whole numbers for the rows of a table whose own ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path


def with_row_ids(docs: DataFrame, key: str = "doc_id", name: str = "row_id") -> DataFrame:
    """``docs`` with a column of different whole numbers in the order of ``key``, nulls last.

    Keys that are different already serve as they are. Otherwise the rows are
    numbered and stored, since numbers given anew at each reading could differ.
    """
    unfit = docs.groupBy(key).agg(F.count("*").alias("n")).filter((F.col("n") > 1) | F.col(key).isNull())
    if unfit.isEmpty():
        return docs.withColumn(name, F.col(key).cast("long"))
    path = scratch_path(docs.sparkSession, "row-ids")
    ordered = docs.orderBy(F.col(key).asc_nulls_last(), F.xxhash64(*docs.columns))  # the hash spreads rows of one key
    ordered.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
