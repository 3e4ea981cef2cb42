"""The command line runs a job and stores its result."""

from __future__ import annotations

import os

from marketlens import cli
from marketlens.plans import jobs


def test_cli_lists_every_job():
    names = set(cli.available_jobs())
    assert {"avg_price_by_tier", "catalogue_refresh_daily", "review_stream_dedup", "price_model_train"} <= names
    assert not names & {"stored", "standard", "kpi_tables"}


def test_cli_writes_a_result(spark, sf001, workdir):
    out = os.path.join(workdir, "tiers")
    assert cli.main(["avg_price_by_tier", sf001, "--out", out]) == 0
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, jobs.avg_price_by_tier(spark, sf001).collect()))


def test_cli_passes_the_reference_date(spark, sf001, workdir):
    out = os.path.join(workdir, "ages")
    cli.main(["top_ages_by_achievements", sf001, "--as-of", "2025-01-01", "--out", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, jobs.top_ages_by_achievements(spark, sf001, "2025-01-01").collect()))


def test_cli_refuses_to_replace_without_asking(spark, sf001, workdir):
    import pytest
    from pyspark.sql.utils import AnalysisException

    out = os.path.join(workdir, "tiers")
    cli.main(["avg_price_by_tier", sf001, "--out", out])
    with pytest.raises(AnalysisException):
        cli.main(["avg_price_by_tier", sf001, "--out", out])
    assert cli.main(["avg_price_by_tier", sf001, "--out", out, "--replace"]) == 0
