"""Calendar keys are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from marketlens.plans import jobs

TIME_JOBS = [
    "feed_late_changes", "review_monthly_sentiment", "top_reviewed_games_monthly", "catalogue_as_of",
    "feed_price_changes",
]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
