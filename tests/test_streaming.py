"""Streaming jobs: batches of any size, stop and restart, and agreement with the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from rowcompare import assert_same_rows

from marketlens.plans import jobs
from marketlens.schema import FEED_SCHEMA, REVIEW_SCHEMA
from marketlens.sources import tables
from marketlens.streaming import feed_stream, review_stream


def split_into_files(spark, df, folder, prefix, parts):
    """Write ``df`` in file order as ``parts`` Parquet files named ``<prefix>-<i>.parquet``."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    rows = indexed.orderBy("_i").drop("_i").collect()
    step = (len(rows) + parts - 1) // parts
    paths = []
    for p in range(parts):
        chunk = rows[p * step : (p + 1) * step]
        path = os.path.join(folder, f"{prefix}-{p:03d}.parquet")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path + ".dir")
        part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
        os.symlink(os.path.join(path + ".dir", part), path)
        paths.append(path)
    return paths


def test_feed_stream_restart_matches_batch_merge(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    feed = tables.catalogue_feed(spark, sf001)
    files = split_into_files(spark, feed, workdir, "catalogue_feed", 4)
    os.symlink(os.path.join(sf001, "games_raw.parquet"), os.path.join(src, "games_raw.parquet"))
    work = os.path.join(workdir, "state")
    # First run sees two files; the stream then stops.
    for f in files[:2]:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    feed_stream.catalogue_feed_stream_upsert(spark, src, work, files_per_batch=1).count()
    # Restart with the rest of the files, the first ones redelivered as a new file.
    for f in files[2:]:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    os.symlink(files[0], os.path.join(src, "catalogue_feed-redelivered.parquet"))
    got = feed_stream.catalogue_feed_stream_upsert(spark, src, work, files_per_batch=1)
    expected = jobs.merged_catalogue(spark, sf001)
    assert_same_rows(got, expected.columns, expected.collect())
    batches = [d for d in os.listdir(os.path.join(work, "winners")) if d.startswith("batch_id=")]
    assert len(batches) >= 4


def test_review_stream_restart_neither_loses_nor_duplicates(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    files = split_into_files(spark, tables.user_reviews(spark, sf001), workdir, "user_reviews", 5)
    work = os.path.join(workdir, "state")
    for f in files[:3]:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    review_stream.review_stream_dedup(spark, src, work, files_per_batch=2).count()
    for f in files[3:]:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    got = review_stream.review_stream_dedup(spark, src, work, files_per_batch=2)
    expected = jobs.review_dedup(spark, sf001)
    assert got.count() == expected.count() == got.select("review_id").distinct().count()
    assert_same_rows(got, expected.columns, expected.collect())


def test_daily_counts_stream_restart(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    files = split_into_files(spark, tables.user_reviews(spark, sf001), workdir, "user_reviews", 4)
    work = os.path.join(workdir, "state")
    os.symlink(files[0], os.path.join(src, os.path.basename(files[0])))
    review_stream.review_daily_counts_stream(spark, src, work).count()
    for f in files[1:]:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    got = review_stream.review_daily_counts_stream(spark, src, work, files_per_batch=1)
    from marketlens.functions import utc_date
    from marketlens.operators.reviews import dedup_reviews

    exp = (
        dedup_reviews(tables.user_reviews(spark, sf001))
        .groupBy("game_id", utc_date("posted_at").alias("review_date"))
        .agg(F.count("*").alias("reviews"), F.count_if("is_recommended").alias("recommended"))
    )
    assert_same_rows(got, exp.columns, exp.collect())


def test_bounded_state_variant_agrees_on_ordered_input(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    files = split_into_files(spark, tables.user_reviews(spark, sf001), workdir, "user_reviews", 3)
    for f in files:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    got = review_stream.review_daily_counts_stream(spark, src, os.path.join(workdir, "s"), 1, "35 days")
    exp = review_stream.review_daily_counts_stream(spark, src, os.path.join(workdir, "t"), 1, None)
    assert_same_rows(got, exp.columns, exp.collect())


def test_stream_schemas_match_tables(spark, sf001):
    assert tables.catalogue_feed(spark, sf001).schema.simpleString() == FEED_SCHEMA.simpleString()
    assert tables.user_reviews(spark, sf001).schema.simpleString() == REVIEW_SCHEMA.simpleString()


def test_feed_stream_rerun_without_new_files_changes_nothing(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    for name in ["games_raw.parquet", "catalogue_feed.parquet"]:
        os.symlink(os.path.join(sf001, name), os.path.join(src, name))
    work = os.path.join(workdir, "state")
    first = sorted(feed_stream.catalogue_feed_stream_upsert(spark, src, work).collect(), key=str)
    again = sorted(feed_stream.catalogue_feed_stream_upsert(spark, src, work).collect(), key=str)
    assert first == again
    assert len([d for d in os.listdir(os.path.join(work, "winners")) if d.startswith("batch_id=")]) == 1


def test_bounded_dedup_agrees_on_ordered_input(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    files = split_into_files(spark, tables.user_reviews(spark, sf001), workdir, "user_reviews", 3)
    for f in files:
        os.symlink(f, os.path.join(src, os.path.basename(f)))
    got = review_stream.review_stream_dedup(spark, src, os.path.join(workdir, "s"), 1, "35 days")
    expected = jobs.review_dedup(spark, sf001)
    assert_same_rows(got, expected.columns, expected.collect())


def test_continuous_trigger_processes_and_stops(spark, sf001, workdir):
    from marketlens.streaming.common import read_stream

    stream = read_stream(spark, sf001, "user_reviews*.parquet", REVIEW_SCHEMA)
    query = review_stream.start_review_ingest(
        stream, os.path.join(workdir, "t"), os.path.join(workdir, "c"), available_now=False, interval="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.schema(REVIEW_SCHEMA).parquet(os.path.join(workdir, "t"))
    assert got.count() == jobs.review_dedup(spark, sf001).count()


def test_streams_read_tables_stored_as_folders(spark, sf0001, workdir):
    src = os.path.join(workdir, "folders")
    for name in ("games_raw", "user_reviews", "catalogue_feed"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(src, f"{name}.parquet"))
    expected = jobs.merged_catalogue(spark, sf0001)
    assert_same_rows(feed_stream.catalogue_feed_stream_upsert(spark, src), expected.columns, expected.collect())
    reviews = jobs.review_dedup(spark, sf0001).count()
    assert review_stream.review_stream_dedup(spark, src).count() == reviews > 0
    counted = review_stream.review_daily_counts_stream(spark, src).agg(F.sum("reviews")).first()[0]
    assert counted == reviews
