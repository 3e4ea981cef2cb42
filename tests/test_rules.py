"""Boundary rows of both cleaning rule sets, and single-operator cases, on rows built here.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import kpis, profiling, reports
from marketlens.plans import catalogue
from marketlens.schema import RAW_SCHEMA

AS_OF = "2025-01-01"


def raw_rows(spark, rows):
    """Raw catalogue rows from dicts; required columns default to a value, the rest to null."""
    defaults = {
        "full_audio_languages": "['English']",
        "header_image": "img",
        "metacritic_score": 0,
        "recommendations": 1,
        "negative": 0,
    }
    full = []
    for i, r in enumerate(rows):
        d = {"game_id": i + 1, **defaults, **r}
        full.append(tuple(d.get(f.name) for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


BOUNDARY = [
    # name, release text, price, positive, negative, achievements
    ("Alpha", "Jan 2, 2024", 0.0, 1000, 100, 101),
    ("Beta", "Jan 15, 2024", 9.99, 1000, 100, 100),
    ("Gamma", "Mar 1, 2024", 10.0, 50, 10, 51),
    ("Delta", "2024-03-20", 50.0, 50, 10, 50),
    ("Echo", "May 2020", 50.01, 4, 2, 21),
    ("Foxtrot", "soon", 20.0, 7, 0, 20),
    ("Golf", "Jan 1, 2026", 5.0, 0, 0, 0),
    ("Hotel", "Mar 1, 2024", 30.0, None, 3, 500),
    ("India", None, None, 5, 5, 0),
    ("Juliet", "Jun 1, 2022", 999.0, 1, 1, 0),
    ("Kilo", "Jun 1, 2022", 999.0, 1, 1, 0),
    (None, "Jun 1, 2022", 1500.0, 1, 1, 0),
]

STANDARD = {
    "Alpha": (dt.date(2024, 1, 2), 1.0, "Low", 10.0, "Elite"),
    "Beta": (dt.date(2024, 1, 15), 352 / 365, "Low", 10.0, "Popular"),
    "Gamma": (dt.date(2024, 3, 1), 306 / 365, "Medium", 5.0, "Popular"),
    "Delta": (None, None, "Medium", 5.0, "Rising"),
    "Echo": (None, None, "High", 2.0, "Rising"),
    "Foxtrot": (None, None, "Medium", 7.0, "Average"),
    "Golf": (dt.date(2026, 1, 1), -1.0, "Low", 0.0, "Niche"),
    "Hotel": (dt.date(2024, 3, 1), 306 / 365, "Medium", None, "Niche"),
}

REFRESH = {
    "Alpha": (dt.date(2024, 1, 2), 1.0, "Low", 10.0, "Elite"),
    "Beta": (dt.date(2024, 1, 15), 0.96, "Low", 10.0, "Elite"),
    "Gamma": (dt.date(2024, 3, 1), 0.84, "Low", 5.0, "Popular"),
    "Delta": (dt.date(2024, 3, 20), 0.79, "Medium", 5.0, "Popular"),
    "Echo": (dt.date(2020, 5, 1), 4.67, "High", 2.0, "Rising"),
    "Foxtrot": (None, None, "Medium", 7.0, "Popular"),
    "Golf": (dt.date(2026, 1, 1), -1.0, "Low", 0.0, "Niche"),
    "Hotel": (dt.date(2024, 3, 1), 0.84, "Medium", None, None),
    "India": (None, None, None, 1.0, "Average"),
}


@pytest.fixture()
def boundary(spark):
    keys = ["name", "release_date", "price", "positive", "negative", "achievements"]
    return raw_rows(spark, [dict(zip(keys, r)) for r in BOUNDARY])


def _derived(df):
    cols = ["name", "release_date", "game_age", "price_category", "pn_ratio", "popularity_tier"]
    return {r["name"]: tuple(r[c] for c in cols[1:]) for r in df.select(*cols).collect()}


def _assert_rows(got, expected):
    assert set(got) == set(expected)
    for name, exp in expected.items():
        g = got[name]
        assert g[0] == exp[0] and g[2:] == exp[2:], (name, g, exp)
        assert (g[1] is None and exp[1] is None) or abs(g[1] - exp[1]) < 1e-12, (name, g, exp)


def test_standard_rules(boundary):
    _assert_rows(_derived(catalogue.standard_catalogue(boundary, AS_OF)), STANDARD)


def test_refresh_rules(boundary):
    _assert_rows(_derived(catalogue.refresh_catalogue(boundary, AS_OF)), REFRESH)


def test_monthly_price_change_keeps_undated_group_first(boundary):
    out = reports.monthly_price_change(catalogue.standard_catalogue(boundary, AS_OF)).collect()
    got = [(r.ReleaseMonth, round(r.AvgPrice, 6), None if r.MonthOverMonthGrowth is None else round(r.MonthOverMonthGrowth, 6)) for r in out]
    assert got == [
        (None, 40.003333, None),
        ("2024-01", 9.99, -30.013333),
        ("2024-03", 20.0, 10.01),
        ("2026-01", 5.0, -15.0),
    ]


def test_categories_group_before_trimming(spark):
    games = raw_rows(spark, [{"name": n, "categories": c} for n, c in [("a", "A,B"), ("b", "A, B"), ("c", "A,A")]])
    games = catalogue.cleaned(games)
    raw = sorted((r.Category, r.GameCount) for r in reports.top_categories(games).collect())
    merged = sorted((r.Category, r.GameCount) for r in reports.top_categories(games, merge_trimmed=True).collect())
    assert raw == [("A", 4), ("B", 1), ("B", 1)]
    assert merged == [("A", 4), ("B", 2)]


def test_genre_means_use_exact_membership(spark):
    vocab = spark.createDataFrame([(g,) for g in ["Indie", "RPG", "Action"]], "genre string")
    games = raw_rows(
        spark,
        [{"name": "x", "genres": "Indie,Indie", "price": 10.0}, {"name": "y", "genres": "Indie, RPG", "price": 20.0},
         {"name": "z", "genres": "Puzzle", "price": 99.0}],
    )
    got = {r.genre: r.avg_price for r in reports.avg_price_by_genre(games, vocab).collect()}
    assert got == {"Indie": 15.0, "RPG": None, "Action": None}


def test_platform_labels(spark):
    rows = [(True, True, True), (True, None, True), (False, True, False), (None, False, False)]
    games = raw_rows(spark, [{"name": str(i), "windows": w, "mac": m, "linux": lx} for i, (w, m, lx) in enumerate(rows)])
    got = sorted(r.Platforms for r in reports.platform_counts(games).collect())
    assert got == sorted(["Windows, Mac, Linux", "Windows, Linux", "Mac", "Other"])
    kinds = {r.Platforms: r.kind for r in kpis.platform_share(games).collect()}
    assert kinds == {"Windows, Mac, Linux": "cross-platform", "Windows, Linux": "cross-platform", "Mac": "exclusive", "Other": "none"}


def test_duplicate_names_count_groups_not_surplus_rows(spark):
    games = raw_rows(spark, [{"name": n} for n in ["a", "a", "a", "b", "b", "c"]])
    assert profiling.duplicate_key_count(games, ["name"]).first()["duplicate_names"] == 2


def test_engagement_does_not_overflow(spark):
    games = raw_rows(spark, [{"name": "big", "positive": 2147483647, "negative": 1}])
    rate = reports.top_engagement(games).first()["EngagementRate"]
    assert 99.99 < rate < 100.0


@pytest.mark.parametrize("prices", [[], [7.0], [3.0, 3.0, 3.0]])
def test_outlier_step_on_degenerate_tables(spark, prices):
    games = raw_rows(spark, [{"name": f"g{i}", "price": p} for i, p in enumerate(prices)])
    assert catalogue.standard_catalogue(games, AS_OF).count() == 0


def test_outlier_step_drops_every_tie_and_keeps_nulls_only_in_refresh(spark):
    games = raw_rows(spark, [{"name": "a", "price": 5.0}, {"name": "b", "price": 9.0}, {"name": "c", "price": 9.0},
                             {"name": "d", "price": None}])
    assert sorted(r.name for r in catalogue.standard_catalogue(games, AS_OF).collect()) == ["a"]
    assert sorted(r.name for r in catalogue.refresh_catalogue(games, AS_OF).collect()) == ["a", "d"]


def test_refresh_export_orders_by_price_descending_nulls_last(boundary):
    prices = [r.price for r in catalogue.by_price_descending(catalogue.refresh_catalogue(boundary, AS_OF)).collect()]
    assert prices[-1] is None
    assert prices[:-1] == sorted(prices[:-1], reverse=True)


def test_date_parsers_reject_padding_and_other_text(spark):
    from marketlens import functions as fn

    texts = ["Mar 7, 2019", " Mar 7, 2019", "Mar  7, 2019", "Mar 7, 2019 ", "2019-03-07", "Mar 2019", "Coming soon", "",
             None, "Feb 30, 2019", "2019-3-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(fn.parse_release_date_standard("t").alias("s"), fn.parse_release_date_refresh("t").alias("r")).collect()
    d = dt.date
    assert [(g.s, g.r) for g in got] == [
        (d(2019, 3, 7), d(2019, 3, 7)), (None, None), (None, None), (None, None), (None, d(2019, 3, 7)),
        (None, d(2019, 3, 1)), (None, None), (None, None), (None, None), (None, None), (None, d(2019, 3, 7)),
    ]


def test_counts_add_up(spark, sf001):
    from marketlens.plans import jobs

    s = jobs.standard(spark, sf001)
    n = s.count()
    assert sum(r.num_games for r in reports.games_by_tier(s).collect()) == n
    assert sum(r.GameCount for r in reports.platform_counts(s).collect()) == n
    assert abs(sum(r.share for r in kpis.games_by_price_category(s).collect()) - 1) < 1e-12
    assert s.where(F.col("release_date").isNull()).count() + sum(
        r.releases for r in kpis.release_seasonality(s).collect()
    ) == n


def test_disagreements_pair_every_distinct_row(spark, workdir):
    import os

    from marketlens.plans import jobs
    from marketlens.sources import tables

    # One game, two distinct rows (names differ), dated only under the refresh rules.
    games = raw_rows(
        spark,
        [
            {"game_id": 7, "name": "x", "release_date": "2024-03-20", "price": 5.0, "positive": 1},
            {"game_id": 7, "name": "y", "release_date": "2024-03-20", "price": 5.0, "positive": 1},
            {"game_id": 8, "name": "z", "release_date": "Mar 1, 2024", "price": 99.0, "positive": 1},
        ],
    )
    games.write.parquet(os.path.join(workdir, "games_raw.parquet"))
    for name, schema in tables.SCHEMAS.items():
        if name != "games_raw":
            spark.createDataFrame([], schema).write.parquet(os.path.join(workdir, name + ".parquet"))
    rows = jobs.profile_disagreements(spark, workdir).collect()
    assert len(rows) == 4
    assert {(r.game_id, r.standard_release_date, r.refresh_release_date) for r in rows} == {
        (7, None, dt.date(2024, 3, 20))
    }


def test_rounded_age_options(spark):
    from marketlens import functions as fn

    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,)], "d date")
    ref = fn.as_of_column("2025-01-01")
    got = df.select(
        fn.age_years_rounded("d", ref).alias("a"),
        fn.age_years_rounded("d", ref, year_days=365.25, fill=0).alias("b"),
    ).collect()
    assert [(r.a, r.b) for r in got] == [(1.0, 1.0), (None, 0.0)]


def test_duplicate_summary_matches_separate_counts(spark, sf001, odd_dir):
    from marketlens.plans import jobs

    for d in (sf001, odd_dir):
        kept = jobs.without_outliers(spark, d)
        both = profiling.duplicate_summary(kept).first()
        assert both.duplicate_groups == profiling.duplicate_row_count(kept).first()[0]
        assert both.duplicate_names == profiling.duplicate_key_count(kept, ["name"]).first()[0]
