"""Properties: every value lands in exactly one band or tier, and results ignore partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens import functions as fn
from marketlens.operators import reports
from marketlens.plans import jobs
from marketlens.sources import tables

prices = st.one_of(st.none(), st.floats(min_value=-5, max_value=2000, allow_nan=False), st.sampled_from([0.0, 10.0, 50.0, 50.01, 9.99]))
ratios = st.one_of(st.none(), st.floats(min_value=0, max_value=50, allow_nan=False), st.sampled_from([1.0, 2.0, 5.0, 10.0]))
counts = st.one_of(st.none(), st.integers(min_value=0, max_value=500))


def standard_band(p):
    if p is not None and p < 10:
        return "Low"
    if p is not None and 10 <= p <= 50:
        return "Medium"
    return "High"


def refresh_band(p):
    if p is None:
        return None
    return "Low" if p <= 10 else "Medium" if p <= 50 else "High"


def standard_tier(r, a):
    def ok(x, y):
        return r is not None and a is not None and r >= x and a > y

    if ok(10, 100):
        return "Elite"
    if ok(5, 50):
        return "Popular"
    if ok(2, 20):
        return "Rising"
    if r is not None and r >= 1:
        return "Average"
    return "Niche"


def refresh_tier(r):
    if r is None:
        return None
    for edge, name in [(1, "Niche"), (2, "Average"), (5, "Rising"), (10, "Popular")]:
        if r < edge:
            return name
    return "Elite"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(prices, ratios, counts), min_size=1, max_size=40))
def test_bands_and_tiers_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "p double, r double, a int")
    out = df.select(
        "p", "r", "a",
        fn.price_band_standard("p").alias("sb"), fn.price_band_refresh("p").alias("rb"),
        fn.popularity_tier_standard("r", "a").alias("st"), fn.popularity_tier_refresh("r").alias("rt"),
    ).collect()
    for row in out:
        assert row.sb == standard_band(row.p)
        assert row.rb == refresh_band(row.p)
        assert row.st == standard_tier(row.r, row.a)
        assert row.rt == refresh_tier(row.r)


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    base = jobs.standard(spark, sf001, "2025-01-01")
    vocab = tables.genre_list(spark, sf001)
    for parts in (1, 7):
        shuffled = base.repartition(parts, F.rand(seed=parts))
        for make in (reports.avg_price_by_tier, reports.platform_counts, reports.top_recommended, reports.top_categories):
            a = sorted(map(tuple, make(base).collect()), key=str)
            b = sorted(map(tuple, make(shuffled).collect()), key=str)
            assert len(a) == len(b)
            for x, y in zip(a, b):
                assert all(abs(u - v) < 1e-9 if isinstance(u, float) else u == v for u, v in zip(x, y))
        a = sorted(map(tuple, reports.avg_price_by_genre(base, vocab).collect()), key=str)
        b = sorted(map(tuple, reports.avg_price_by_genre(shuffled, vocab).collect()), key=str)
        assert [x[0] for x in a] == [y[0] for y in b]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.text(max_size=20), min_size=1, max_size=30),
    st.lists(st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=30),
)
def test_date_parsers_never_fail_and_read_their_formats(spark, texts, dates):
    rows = [(t,) for t in texts]
    rows += [(f"{MONTHS[d.month - 1]} {d.day}, {d.year}",) for d in dates]
    rows += [(f"{d.year}-{d.month}-{d.day}",) for d in dates]
    rows += [(f"{MONTHS[d.month - 1]} {d.year}",) for d in dates]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(
        "t", fn.parse_release_date_standard("t").alias("s"), fn.parse_release_date_refresh("t").alias("r")
    ).collect()
    got = {row.t: (row.s, row.r) for row in out}
    for d in dates:
        assert got[f"{MONTHS[d.month - 1]} {d.day}, {d.year}"] == (d, d)
        assert got[f"{d.year}-{d.month}-{d.day}"][1] == d
        assert got[f"{MONTHS[d.month - 1]} {d.year}"][1] == d.replace(day=1)
