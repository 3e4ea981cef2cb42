"""Operators that stay balanced when one key holds a large share of the rows.

A ``Window.partitionBy(key)`` puts every row of a key into one task, and a
join shuffled on a hot key does the same. These operators split hot keys
instead: into ordered segments with boundary fix-ups, or by salting. Both
split deterministically (sampled range bounds are checkpointed first), so a
retried task sees the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def previous_in_group(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = the ``value`` of the preceding row of the same ``key`` in ``order``.

    Equivalent to ``lag(value).over(Window.partitionBy(key).orderBy(*order))``
    without gathering a whole key into one task. Each key is split into
    consecutive segments; the lag is taken inside each segment, and a
    segment's first row takes the last value of the key's previous non-empty
    segment, from a fix-up table with one row per segment. ``order`` must
    identify rows within a key.

    Segments are either ``(key, bucket)`` for a deterministic, order-preserving
    ``bucket`` expression (for example the day of a timestamp), or, by
    default, the ranges of a range partitioning on ``(key, *order)`` into
    ``partitions`` parts, which splits any key, even one whose rows share a
    timestamp. Range bounds are sampled, so the segmented rows are written
    once to the session's checkpoint folder (a reliable checkpoint) and every
    later step reads the same split, also after a lost executor.
    """
    if bucket is not None:
        seg = df.withColumn("_bucket", bucket)
    else:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)
        shared_dir(df.sparkSession)
        ranged = df.repartitionByRange(n, key, *order).withColumn("_bucket", F.spark_partition_id())
        seg = ranged.checkpoint(eager=True)
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    lagged = seg.withColumn(out, F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    ordering = F.struct(*[F.col(c) for c in order])
    ends = seg.groupBy(key, "_bucket").agg(F.max_by(F.col(value), ordering).alias("_last"))
    carried = ends.select(
        key,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry"),
    )
    fixed = lagged.join(carried, [key, "_bucket"], "left")
    return fixed.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_bucket", "_first", "_carry"
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_from: str,
    buckets: int = 16,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``key`` where ``big`` may have hot keys.

    Each ``big`` row gets a salt from a hash of its ``salt_from`` column (so
    reruns and retried tasks salt identically), and ``small`` is replicated
    once per salt. A hot key's rows then spread over ``buckets`` shuffle
    partitions while ``small`` grows only ``buckets``-fold. The copies are
    shuffled: Spark judges ``small`` by its size before copying, and would
    collect them all on the driver to broadcast them. ``how`` is ``inner`` or
    ``left`` (``big`` on the left).
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_big.join(salted_small.hint("merge"), [key, "_salt"], how).drop("_salt")
