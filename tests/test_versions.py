"""Versioned tables: readers keep what they read, failed runs change nothing, and versions are compared right."""

from __future__ import annotations

import os

import pytest

from marketlens.operators.compare import changed_keys
from marketlens.plans import jobs
from marketlens.sources import versions


def test_readers_keep_their_version(spark, workdir):
    table = os.path.join(workdir, "table")
    first = spark.read.parquet(versions.publish(spark, table, spark.range(3).write.parquet))
    second = spark.read.parquet(versions.publish(spark, table, spark.range(5).write.parquet))
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(versions.current(spark, table)).count() == 5
    assert len(versions.versions(spark, table)) == 2


def test_failed_run_leaves_the_table_as_it_was(spark, workdir):
    table = os.path.join(workdir, "table")
    with pytest.raises(FileNotFoundError):
        versions.current(spark, table)
    good = versions.publish(spark, table, spark.range(3).write.parquet)

    def half(path):
        spark.range(1).write.parquet(path)
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        versions.publish(spark, table, half)
    assert versions.current(spark, table) == good
    after = versions.publish(spark, table, spark.range(4).write.parquet)
    assert versions.versions(spark, table) == [good, after]


def test_earlier_result_stays_readable_after_later_jobs(spark, sf0001):
    merged = jobs.catalogue_feed_upsert(spark, sf0001)
    jobs.market_summary_current(spark, sf0001).collect()
    exported = jobs.catalogue_refresh_daily(spark, sf0001, "2025-01-01")
    jobs.catalogue_refresh_daily(spark, sf0001, "2025-01-01")
    assert len(merged.collect()) > 0 and len(exported.collect()) > 0


def test_changed_keys_compare_sets_of_values(spark):
    schema = "id long, name string, size int, day int"
    old = [(1, "same", 1, 1), (1, "same", 1, 1), (2, "Ant", 1, 1), (3, "gone", 1, 1), (4, None, 1, 1), (5, "", None, 1), (6, "a", 1, 1), (6, "b", 2, 1), (None, "x", 1, 1)]
    new = [(1, "same", 1, 2), (2, "Ant ", 2, 1), (7, "new", 1, 1), (4, "", 1, 1), (5, "", None, 1), (6, "a", 2, 1), (6, "b", 1, 1), (None, "y", 1, 1)]
    found = changed_keys(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id", ignore=["day"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(2, "changed", "name, size"), (3, "removed", None), (4, "changed", "name"), (7, "added", None), (None, "changed", "name")], key=str
    )


def test_export_publish_reports_what_the_feed_changed(spark, sf0001, workdir):
    path = os.path.join(workdir, "export")
    found = {r.game_id: r for r in jobs.catalogue_export_publish(spark, sf0001, "2025-01-01", path).collect()}
    before, after = (spark.read.options(header=True, multiLine=True, escape='"').csv(p) for p in versions.versions(spark, path))
    old, new = ({int(r.game_id) for r in t.select("game_id").collect()} for t in (before, after))
    assert {g for g, r in found.items() if r.change == "added"} == new - old
    assert {g for g, r in found.items() if r.change == "removed"} == old - new
    assert all(r.changed_columns for r in found.values() if r.change == "changed")
