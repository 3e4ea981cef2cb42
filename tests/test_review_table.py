"""Review reports give the same answers from a stored one-row-per-review table."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import jobs

REVIEW_JOBS = [
    "review_counts_reconcile", "review_engagement_by_price_model", "review_share_by_genre",
    "distinct_reviewers_approx", "review_monthly_sentiment", "top_reviewed_games_monthly", "review_orphans",
    "review_language_mix", "review_hours_quantiles_approx",
]


@pytest.fixture(scope="module")
def review_table(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reviews") / "unique")
    jobs.review_dedup(spark, sf001).write.parquet(path)
    return path


@pytest.mark.parametrize("name", REVIEW_JOBS)
def test_same_result_from_a_unique_review_table(spark, sf001, review_table, name):
    job = getattr(jobs, name)
    a = sorted(map(tuple, job(spark, sf001).collect()), key=str)
    b = sorted(map(tuple, job(spark, sf001, review_table=review_table).collect()), key=str)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(abs(u - v) < 1e-9 if isinstance(u, float) else u == v for u, v in zip(x, y)), (x, y)
