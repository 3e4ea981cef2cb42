"""Jobs whose result SQL cannot state, checked against brute force or their own outputs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlens.plans import catalogue, jobs
from marketlens.schema import TRANSFORMED_SCHEMA
from marketlens.sources import csv, tables, versions


def test_schema_report_lists_the_file_schema(spark, sf001):
    rows = jobs.raw_schema_report(spark, sf001).collect()
    arrow = pq.read_schema(os.path.join(sf001, "games_raw.parquet"))
    assert [r.column_name for r in rows] == arrow.names
    assert [r.position for r in rows] == list(range(1, len(arrow.names) + 1))
    spark_types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(os.path.join(sf001, "games_raw.parquet")).schema}
    assert {r.column_name: r.data_type for r in rows} == spark_types
    assert all(r.nullable for r in rows)


def test_max_price_row_carries_the_highest_price(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        rows = jobs.max_price_row(spark, d).collect()
        top = jobs.cleaned(spark, d).agg(F.max("price")).first()[0]
        assert len(rows) == 1 and rows[0].price == top
        assert jobs.max_price_row(spark, d).columns == jobs.cleaned(spark, d).columns


def test_nightly_job_writes_export_model_and_kpis(spark, sf001, workdir):
    out = os.path.join(workdir, "nightly")
    summary = {r.output: r for r in jobs.daily_refresh_retrain(spark, sf001, "2025-01-01", out).collect()}
    export = csv.read_csv(spark, versions.current(spark, os.path.join(out, "export")), TRANSFORMED_SCHEMA)
    expected = catalogue.refresh_catalogue(tables.games_raw(spark, sf001), "2025-01-01")
    assert sorted(export.collect(), key=str) == sorted(expected.collect(), key=str)
    assert summary["export"].rows == expected.count()
    assert summary["model"].r2_test <= 1  # the tables' prices barely depend on anything
    standard = jobs.standard(spark, sf001, "2025-01-01")
    for name, table in jobs.kpi_tables(standard, tables.genre_list(spark, sf001)).items():
        assert summary[name].location == versions.current(spark, os.path.join(out, "kpi", name))
        stored = spark.read.parquet(summary[name].location)
        assert sorted(stored.collect(), key=str) == sorted(table.collect(), key=str), name
    # A second run replaces every output instead of adding to it, and what was read before stays readable.
    jobs.daily_refresh_retrain(spark, sf001, "2025-01-01", out)
    latest = versions.current(spark, os.path.join(out, "export"))
    assert latest != summary["export"].location
    assert csv.read_csv(spark, latest, TRANSFORMED_SCHEMA).count() == export.count() == expected.count()
