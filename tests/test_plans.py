"""Physical plans: no Python in the hot path, top-k without a full sort, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from marketlens.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


LAZY_JOBS = [
    "avg_price_by_tier", "top_recommended", "avg_price_by_genre", "monthly_price_change", "top_categories",
    "platform_counts", "review_share_by_genre", "review_hours_quantiles_approx", "feed_price_changes",
    "merged_catalogue", "null_profile", "duplicate_rows", "top_reviewed_games_monthly", "distinct_reviewers_approx",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]:
        assert node not in text, (name, node)


@pytest.mark.parametrize("name", ["top_recommended", "top_engagement", "top_priced_games", "top_categories"])
def test_top_k_takes_ordered_rows_per_task(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "TakeOrderedAndProject" in text, text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.avg_price_by_tier(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("about_the_game" not in s and "screenshots" not in s for s in schemas)


def test_outlier_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.standard(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(price\), Not\(EqualTo\(price,ScalarSubquery", text), text


def test_games_read_twice_for_the_cleaned_catalogue(spark, sf001):
    # Once for the highest price (a scalar subquery, reused), once for the rows.
    text = plan(jobs.avg_price_by_genre(spark, sf001))
    scans = set(re.findall(r"^\((\d+)\) Scan parquet\s*\nOutput.*\n.*\nLocation: .*games_raw", text, re.M))
    assert len(scans) == 2, text


def test_per_game_review_counts_are_partially_aggregated(spark, sf001):
    text = plan(jobs.review_engagement_by_price_model(spark, sf001))
    assert "partial_count" in text


def test_top_k_per_month_limits_before_the_shuffle(spark, sf001):
    text = plan(jobs.top_reviewed_games_monthly(spark, sf001))
    tree = text[: text.index("\n\n")]
    assert tree.count("WindowGroupLimit") == 2, tree


# Jobs that build a lazy plan without writing or training first.
PAIRLESS_JOBS = [
    "avg_price_by_tier", "games_by_tier", "releases_by_month", "top_ages_by_achievements", "free_vs_paid_ratings",
    "avg_price_by_genre", "top_genres_by_price", "top_recommended", "monthly_price_change", "top_categories",
    "top_categories_merged", "platform_counts", "top_engagement", "recommendations_by_dlc", "category_tokens",
    "games_with_genre", "unlisted_genre_tokens", "market_summary", "free_vs_paid_uplift", "platform_share",
    "games_by_price_category", "release_seasonality", "regression_r2", "null_profile", "null_profile_after_cleaning",
    "imputed_value_counts", "price_summary", "top_priced_games", "max_price_row", "duplicate_rows",
    "duplicate_row_count", "duplicate_name_count", "release_date_parse", "quarantined_rows", "profile_disagreements",
    "merged_catalogue", "catalogue_as_of", "feed_redelivery_dedup", "feed_late_changes", "feed_price_changes",
    "review_dedup", "review_counts_reconcile", "review_engagement_by_price_model", "review_share_by_genre",
    "distinct_reviewers_approx", "review_hours_quantiles_approx", "review_monthly_sentiment",
    "top_reviewed_games_monthly", "review_orphans", "review_language_mix", "developer_market_share",
    "genre_release_trend", "price_band_by_platform",
]


@pytest.mark.parametrize("name", PAIRLESS_JOBS)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "CartesianProductExec"]:
        assert node not in text, (name, node)
