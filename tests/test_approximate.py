"""Approximate reports against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlens.operators.reviews import dedup_reviews
from marketlens.plans import jobs
from marketlens.sources import tables


def test_distinct_reviewers_within_ten_percent(spark, sf001):
    est = {r.game_id: r.reviewers_estimate for r in jobs.distinct_reviewers_approx(spark, sf001).collect()}
    exact = {
        r.game_id: r.n
        for r in tables.user_reviews(spark, sf001).groupBy("game_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for g, n in exact.items():
        assert est[g] >= 1 and abs(est[g] - n) <= 0.1 * n, (g, est[g], n)


def test_hours_quantiles_within_rank_error(spark, sf001):
    games = tables.games_raw(spark, sf001).groupBy("game_id").agg(F.min("price").alias("price"))
    reviews = dedup_reviews(tables.user_reviews(spark, sf001)).where(F.col("hours") >= 0)
    joined = reviews.join(games, "game_id").select(
        F.when(F.col("price") == 0, "Free").otherwise("Paid").alias("is_free"), "hours"
    )
    values = {}
    for r in joined.collect():
        values.setdefault(r.is_free, []).append(r.hours)
    got = {r.is_free: r for r in jobs.review_hours_quantiles_approx(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[k].reviews == n
        for q, v in [(0.5, got[k].median_hours), (0.9, got[k].p90_hours)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (k, q, v)
