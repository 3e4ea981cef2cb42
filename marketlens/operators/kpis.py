"""Headline market figures for the dashboard.

Each is a single aggregation pass over the transformed catalogue. Shares
divide by a total taken with an unpartitioned window over the aggregated
rows (at most a dozen: months, bands, platform combinations), never over
the catalogue itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import functions as fn


def _share(count_col: str) -> F.Column:
    return F.try_divide(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def market_summary(games: DataFrame, under: float = 10.0) -> DataFrame:
    """Games, total recommendations, mean price and the share priced under ``under``."""
    n = F.count("*")
    return games.agg(
        n.alias("games"),
        F.sum(F.col("recommendations").cast("long")).alias("total_recommendations"),
        F.avg("price").alias("mean_price"),
        F.try_divide(F.count_if(F.col("price") < under), n).alias("share_under_10"),
    )


def free_vs_paid_uplift(games: DataFrame, measures: tuple[str, ...] = ("positive", "playtime")) -> DataFrame:
    """Free and paid means of each measure and the relative uplift ``free / paid - 1``.

    One pass computes every mean; the result is then unpivoted to a row per measure.
    """
    free = F.col("price") == 0
    paid = F.col("price") > 0
    aggs = []
    for m in measures:
        aggs.append(F.avg(F.when(free, F.col(m))).alias(f"{m}__free"))
        aggs.append(F.avg(F.when(paid, F.col(m))).alias(f"{m}__paid"))
    wide = games.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__free").cast("double").alias("free_mean"),
                F.col(f"{m}__paid").cast("double").alias("paid_mean"),
            )
            for m in measures
        ]
    )
    long = wide.select(F.inline(rows))
    uplift = F.when(
        F.col("paid_mean").isNotNull() & (F.col("paid_mean") != 0),
        F.try_divide(F.col("free_mean"), F.col("paid_mean")) - 1,
    )
    return long.withColumn("uplift", uplift)


def platform_share(games: DataFrame) -> DataFrame:
    """Share of games per platform combination, marked exclusive, cross-platform or none."""
    counts = games.groupBy(fn.platform_label().alias("Platforms")).agg(F.count("*").alias("GameCount"))
    return counts.select(
        "Platforms",
        "GameCount",
        _share("GameCount").alias("share"),
        fn.platform_kind("Platforms").alias("kind"),
    ).orderBy(F.col("GameCount").desc(), F.col("Platforms").asc())


def games_by_price_category(games: DataFrame) -> DataFrame:
    """Games and share of games in each price band."""
    counts = games.groupBy("price_category").agg(F.count("*").alias("games"))
    return counts.select("price_category", "games", _share("games").alias("share"))


def release_seasonality(games: DataFrame, measure: str = "price") -> DataFrame:
    """Releases per calendar month and each month's mean ``measure`` relative to all dated games."""
    dated = games.where(F.col("release_date").isNotNull())
    monthly = dated.groupBy(F.month("release_date").alias("release_month")).agg(
        F.count("*").alias("releases"),
        F.sum(measure).alias("_sum"),
        F.count(measure).alias("_n"),
    )
    whole = Window.partitionBy()
    overall = F.try_divide(F.sum("_sum").over(whole), F.sum("_n").over(whole))
    avg = F.try_divide(F.col("_sum"), F.col("_n"))
    return monthly.select(
        "release_month",
        "releases",
        avg.alias("avg_price"),
        (F.try_divide(avg, overall) - 1).alias("relative_price"),
    ).orderBy("release_month")
