"""The two catalogue cleaning rule sets as lazy plans.

``standard`` is the transform job's rule set and the default: it feeds the
market reports, the SQL reports and the dashboard. ``refresh`` is the daily
export's rule set. They differ in five places:

- outliers: both drop every row at the highest price; standard also drops
  null prices, refresh keeps them;
- price bands: standard puts exactly 10 in Medium, refresh in Low;
- tiers: standard combines ratio and achievements, refresh uses the ratio alone;
- dates: standard reads only 'Mon d, yyyy', refresh also ISO and 'Mon yyyy';
- age: standard is unrounded days/365, refresh rounds to 2 decimals.

Each rule set is one lazy plan over the raw table: the highest price is a
scalar subquery, so a run reads the source twice (once for the maximum)
and shuffles nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import functions as fn
from marketlens.operators.cleaning import clean_catalogue, drop_max_rows
from marketlens.schema import (
    CLEAN_COLUMNS,
    DERIVED_COLUMNS,
    DROPPED_COLUMNS,
    FILL_VALUES,
    REQUIRED_COLUMNS,
)

AsOf = str | dt.date | None

OUTPUT_COLUMNS = CLEAN_COLUMNS + [n for n, _ in DERIVED_COLUMNS]


def cleaned(raw: DataFrame) -> DataFrame:
    """Rows with every required column, without the unused columns, with fills applied."""
    return clean_catalogue(raw, REQUIRED_COLUMNS, DROPPED_COLUMNS, FILL_VALUES)


def without_price_outliers(clean: DataFrame) -> DataFrame:
    """The standard outlier step: rows at the highest price and rows without a price go."""
    return drop_max_rows(clean, "price", keep_nulls=False)


def _with_derived(df: DataFrame, derived: dict[str, F.Column]) -> DataFrame:
    """One projection: known columns in output order (release_date replaced), derived ones appended.

    A single ``select`` keeps plan analysis to one pass; expressions shared by
    several outputs (the parsed date, the ratio) are evaluated once per row by
    Catalyst's common-subexpression elimination.
    """
    cols = []
    for c in _ordered(df):
        if c in derived and c != "release_date":
            continue
        cols.append(derived["release_date"].alias(c) if c == "release_date" else F.col(c))
    extra = [v.alias(k) for k, v in derived.items() if k != "release_date"]
    if "release_date" not in df.columns:
        extra.insert(0, derived["release_date"].alias("release_date"))
    return df.select(*cols, *extra)


def standard_features(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Parse dates and derive age, price band, rating ratio and tier under the standard rules."""
    date = fn.parse_release_date_standard("release_date")
    ratio = fn.rating_ratio("positive", "negative")
    return _with_derived(
        df,
        {
            "release_date": date,
            "game_age": fn.age_years(date, fn.as_of_column(as_of)),
            "price_category": fn.price_band_standard("price"),
            "pn_ratio": ratio,
            "popularity_tier": fn.popularity_tier_standard(ratio, "achievements"),
        },
    )


def refresh_features(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Parse dates and derive age, price band, rating ratio and tier under the refresh rules."""
    date = fn.parse_release_date_refresh("release_date")
    ratio = fn.rating_ratio("positive", "negative")
    return _with_derived(
        df,
        {
            "release_date": date,
            "game_age": fn.age_years_rounded(date, fn.as_of_column(as_of)),
            "price_category": fn.price_band_refresh("price"),
            "pn_ratio": ratio,
            "popularity_tier": fn.popularity_tier_refresh(ratio),
        },
    )


def _ordered(df: DataFrame) -> list[str]:
    """Known columns in output order; unknown extra columns pass through after them."""
    known = [c for c in OUTPUT_COLUMNS if c in df.columns]
    return known + [c for c in df.columns if c not in known]


def standard_catalogue(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The transformed catalogue under the standard rules. Repeated rows stay."""
    return standard_features(without_price_outliers(cleaned(raw)), as_of)


def refresh_catalogue(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The refresh export's rows: null prices survive the outlier step. Repeated rows stay."""
    return refresh_features(drop_max_rows(cleaned(raw), "price", keep_nulls=True), as_of)


def by_price_descending(df: DataFrame) -> DataFrame:
    """Export order: price descending, nulls last.

    Order among equal prices is free, so rows are further ordered by game,
    name and finally a row identity: the range-partitioned sort can then split
    a popular price (free games are a fifth of the catalogue), and even many
    copies of one row, across tasks instead of sending them all to one.
    """
    return df.orderBy(
        F.col("price").desc_nulls_last(),
        F.col("game_id").asc(),
        F.col("name").asc(),
        F.monotonically_increasing_id().asc(),
    )
