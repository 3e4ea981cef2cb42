"""Every job accepts tables without rows and returns its columns."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import jobs
from marketlens.sources import tables
from marketlens.streaming import feed_stream, review_stream

SKIP = {"price_model_train", "price_model_select", "price_predict", "daily_refresh_retrain"}
JOB_NAMES = sorted(
    n
    for n in dir(jobs)
    if callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    and not n.startswith("_")
    and n not in SKIP
    and n not in {"stored", "run_standard_transform", "refresh_export", "model_path_for", "home_of", "train_price_model", "kpi_tables"}
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in tables.SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.collect()
    assert df.columns
    if name in {"market_summary", "market_summary_current", "regression_r2", "duplicate_row_count", "duplicate_name_count"}:
        assert len(rows) == 1
    elif name in {"null_profile", "null_profile_after_cleaning", "raw_schema_report", "imputed_value_counts",
                  "price_summary", "free_vs_paid_uplift"}:
        assert rows
    else:
        # Includes the genre reports: the vocabulary table is empty too.
        assert rows == [], name


def test_streams_on_empty_tables(spark, empty_dir, tmp_path):
    assert feed_stream.catalogue_feed_stream_upsert(spark, empty_dir, str(tmp_path / "f")).collect() == []
    assert review_stream.review_stream_dedup(spark, empty_dir, str(tmp_path / "r")).collect() == []
    assert review_stream.review_daily_counts_stream(spark, empty_dir, str(tmp_path / "c")).collect() == []
