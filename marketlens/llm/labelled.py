"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(labels: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows (key, label) of each label, all where there are fewer.

    Rows are chosen by the hash of their key, so reruns choose the same ones.
    Null keys and labels, and repeated rows, are left out.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna().distinct()
    counts = known.groupBy("label").count().collect()
    share = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for row in counts:
        wanted = wanted | ((F.col("label") == row["label"]) & (share < per_class / row["count"]))
    return known.filter(wanted)
