"""CSV sinks and sources: lossless round trips, save modes, raw exports and manifests.

Text values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketlens.plans import jobs
from marketlens.schema import TRANSFORMED_SCHEMA
from marketlens.sources import csv

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("t", T.StringType()),
        T.StructField("d", T.DateType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("b", T.BooleanType()),
    ]
)
ODD_TEXT = [
    (1, "  padded  ", dt.date(2020, 1, 2), 1.5, True),
    (2, 'say "hi", ok', None, None, None),
    (3, "line one\nline two\r\nthree", dt.date(1999, 12, 31), 0.1 + 0.2, False),
    (4, "", None, float("inf"), None),
    (5, None, None, -0.0, None),
    (6, "日本語 текст", None, 1e-300, True),
    (7, '"', None, 2.0, None),
    (8, "a,b", None, 3.0, None),
    (9, "\\", None, None, None),
    (10, "NA", None, None, None),
]


def test_part_files_round_trip_losslessly(spark, workdir):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA).repartition(3)
    path = os.path.join(workdir, "out")
    csv.write_csv(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 3
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as f:
            assert f.readline().rstrip("\n") == "id,t,d,x,b"
    back = csv.read_csv(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_default_write_refuses_existing_output_and_leaves_it(spark, workdir):
    path = os.path.join(workdir, "out")
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    csv.write_csv(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        csv.write_csv(df.limit(1), path)
    assert sorted(os.listdir(path)) == before
    assert csv.read_csv(spark, path, SCHEMA).count() == len(ODD_TEXT)


def test_overwrite_replaces_previous_export(spark, workdir):
    path = os.path.join(workdir, "out")
    csv.write_csv(spark.createDataFrame(ODD_TEXT, SCHEMA), path, mode="overwrite")
    csv.write_csv(spark.createDataFrame(ODD_TEXT[:2], SCHEMA), path, mode="overwrite")
    assert csv.read_csv(spark, path, SCHEMA).count() == 2


def test_raw_export_reader_handles_quotes_newlines_and_missing_words(spark, workdir):
    path = os.path.join(workdir, "raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('flag,n,d,id,txt\nTrue,5,2020-01-02,1,"say ""hi"", ok"\nFalse,6,2020-01-03,2,"l1\nl2"\n'
                'TRUE,7,,3,NA\nfalse,8,2020-01-04,4,""\ntrue,oops,2020-01-05,5," pad "\n')
    schema = T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("txt", T.StringType()),
            T.StructField("n", T.IntegerType()),
            T.StructField("flag", T.BooleanType()),
            T.StructField("d", T.DateType()),
        ]
    )
    got = sorted(tuple(r) for r in csv.read_raw_export(spark, path, schema).collect())
    assert got == [
        (1, 'say "hi", ok', 5, True, dt.date(2020, 1, 2)),
        (2, "l1\nl2", 6, False, dt.date(2020, 1, 3)),
        (3, None, 7, True, None),
        (4, "", 8, False, dt.date(2020, 1, 4)),
        (5, " pad ", None, True, dt.date(2020, 1, 5)),
    ]


def test_manifest_reads_only_listed_prefixes(spark, workdir):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    a, b, other = (os.path.join(workdir, n) for n in ["a", "b", "other"])
    csv.write_csv(df.where("id <= 5"), a)
    csv.write_csv(df.where("id > 5"), b)
    csv.write_csv(df, other)
    manifest = os.path.join(workdir, "manifest.json")
    with open(manifest, "w") as f:
        json.dump({"fileLocations": [{"URIPrefixes": [a + "/", b + "/"]}], "globalUploadSettings": {"textqualifier": '"'}}, f)
    back = csv.read_manifest_table(spark, manifest, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_transform_job_writes_part_files_and_refuses_a_rerun(spark, sf001, workdir):
    path = os.path.join(workdir, "games_transformed")
    first = jobs.catalogue_transform_standard(spark, sf001, "2025-01-01", path)
    rows = sorted(first.collect())
    assert rows == sorted(jobs.standard(spark, sf001, "2025-01-01").collect())
    assert first.schema == TRANSFORMED_SCHEMA
    with pytest.raises(AnalysisException):
        jobs.catalogue_transform_standard(spark, sf001, "2025-01-01", path)
    assert sorted(csv.read_csv(spark, path, TRANSFORMED_SCHEMA).collect()) == rows


def test_feed_merge_is_idempotent(spark, sf001, workdir):
    from marketlens.operators import changes
    from marketlens.sources import tables

    path = os.path.join(workdir, "current")
    once = jobs.catalogue_feed_upsert(spark, sf001, path)
    rows = sorted(once.collect(), key=str)
    again = changes.apply_changes(
        once.distinct(), changes.latest_changes(changes.valid_changes(tables.catalogue_feed(spark, sf001)))
    )
    assert sorted(again.collect(), key=str) == sorted(set(rows), key=str)
    assert sorted(jobs.catalogue_feed_upsert(spark, sf001, path).collect(), key=str) == rows


def test_inferred_reader_and_sql_view(spark, workdir):
    from marketlens.plans.market_report import run_sql

    path = os.path.join(workdir, "plain.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("name,price,windows\nA,1.5,true\nB,20,false\n")
    df = csv.read_csv_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["string", "double", "boolean"]
    out = run_sql(spark, df, "SELECT count(*) AS n, max(price) AS top FROM games").first()
    assert (out.n, out.top) == (2, 20.0)
