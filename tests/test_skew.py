"""Skew-safe operators against brute-force equivalents, with one key holding most rows."""

from __future__ import annotations

import contextlib
import io
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.skew import previous_in_group, salted_join


@pytest.mark.parametrize("segments", ["ranges", "buckets"])
def test_previous_in_group_equals_window_lag(spark, segments):
    rng = random.Random(3)
    # Key 1 is hot: two thirds of the rows. Values include nulls.
    rows = [(1 if rng.random() < 0.66 else rng.randint(2, 40), i, rng.randint(0, 10_000), rng.choice([None, 1.5, 2.0, 7.25]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, seq long, t long, v double")
    bucket = F.floor(F.col("t") / 500) if segments == "buckets" else None
    got = previous_in_group(df, "k", ["t", "seq"], "v", "prev", bucket, partitions=8)
    brute = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "seq")))
    a = sorted(tuple(r) for r in got.select("k", "seq", "prev").collect())
    b = sorted(tuple(r) for r in brute.select("k", "seq", "prev").collect())
    assert a == b


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 50, i * 0.5) for i in range(2000)], "id long, k long, x double")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 50, 2)], "k long, label string")
    for how in ["inner", "left"]:
        got = sorted(tuple(r) for r in salted_join(big, small, "k", "id", 8, how).select("id", "k", "label").collect())
        exp = sorted(tuple(r) for r in big.join(small, "k", how).select("id", "k", "label").collect())
        assert got == exp


def test_salted_join_collects_no_copies_on_the_driver(spark):
    big = spark.range(2000).select("id", (F.col("id") % 50).alias("k"))
    joined = salted_join(big, spark.range(50).withColumnRenamed("id", "k"), "k", "id", 8)
    assert joined.count() == 2000
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        joined.explain()
    assert "SortMergeJoin" in shown.getvalue() and "Broadcast" not in shown.getvalue()


def test_export_sort_spreads_a_popular_price(spark):
    from marketlens.plans.catalogue import by_price_descending

    # A third of the rows share price 0, the rest are spread out.
    rows = [(i, f"g{i}", 0.0 if i % 3 == 0 else float(i % 97)) for i in range(6000)]
    df = spark.createDataFrame(rows, "game_id long, name string, price double")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep every range so the split itself is measured
    try:
        sizes = by_price_descending(df).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < 2000


def test_range_segments_split_a_key_whose_rows_share_one_timestamp(spark):
    # Every row of key 1 has the same time: only the sequence number orders them.
    rows = [(1, i, 0, float(i)) for i in range(2000)] + [(2, i, 5, 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, seq long, t long, v double")
    got = previous_in_group(df, "k", ["t", "seq"], "v", "prev", partitions=8)
    by_seq = {(r.k, r.seq): r.prev for r in got.collect()}
    assert by_seq[(1, 0)] is None and by_seq[(2, 0)] is None
    assert all(by_seq[(1, i)] == float(i - 1) for i in range(1, 2000))


def test_export_sort_spreads_copies_of_one_row(spark):
    from marketlens.plans.catalogue import by_price_descending

    # A third of the rows are copies of one row.
    rows = [(7, "same", 4.99)] * 2000 + [(i, f"g{i}", float(i % 97)) for i in range(4000)]
    df = spark.createDataFrame(rows, "game_id long, name string, price double").repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = by_price_descending(df)
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
        prices = [r.price for r in out.collect()]
    finally:
        spark.conf.set(key, before)
    assert max(r["count"] for r in sizes) < 2000
    assert prices == sorted(prices, reverse=True) and len(prices) == 6000
