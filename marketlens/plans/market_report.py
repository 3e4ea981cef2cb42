"""The market report: twelve reports over the transformed catalogue, stacked as rows.

Six come from the DataFrame API over the cleaned catalogue, six from SQL over
the reloaded transformed table registered as the view ``games``. Both stack
their reports as ``(report, rank, label, value)`` rows so one table feeds
the dashboard. Each report is small (a row per tier, month, genre, ...), so
numbering rows and the union cost nothing next to the one shared input,
which is read from a stored copy rather than recomputed per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import reports

STACKED_COLUMNS = ["report", "rank", "label", "value"]


def _label(c: Column) -> Column:
    return c.cast("string")


def stack(name: str, df: DataFrame, label: str, value: str, order: list[Column] | None = None) -> DataFrame:
    """One report as (report, rank, label, value) rows; rank follows ``order``, or is null without one."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("int") if order else F.lit(None).cast("int")
    return df.select(
        F.lit(name).alias("report"),
        rank.alias("rank"),
        _label(F.col(label)).alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def stack_ranked(name: str, df: DataFrame, label: str, value: str) -> DataFrame:
    """A report that already carries its ``rank``."""
    return df.select(
        F.lit(name).alias("report"),
        F.col("rank").cast("int").alias("rank"),
        _label(F.col(label)).alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataframe_reports(games: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The six DataFrame reports, stacked."""
    return union_all(
        [
            stack("avg_price_by_tier", reports.avg_price_by_tier(games), "popularity_tier", "avg_price"),
            stack("games_by_tier", reports.games_by_tier(games), "popularity_tier", "num_games"),
            stack(
                "releases_by_month",
                reports.releases_by_month(games),
                "release_month",
                "games_per_month",
                [F.col("release_month").asc_nulls_first()],
            ),
            stack_ranked("top_ages_by_achievements", reports.top_ages_by_achievements(games), "game_age", "avg_achievements"),
            stack("free_vs_paid_ratings", reports.free_vs_paid_ratings(games), "is_free", "avg_positive_ratings"),
            stack_ranked("top_genres_by_price", reports.top_genres_by_price(games, vocabulary), "genre", "avg_price"),
        ]
    )


# The six SQL reports over the view ``games`` (the reloaded transformed table).
# Each numbers its rows in its own order; top-k queries keep ORDER BY next to
# LIMIT so Spark takes a per-task top-k before numbering at most k rows.
TOP_RECOMMENDED_SQL = """
SELECT row_number() OVER (ORDER BY Recommendations DESC NULLS LAST, Name ASC) AS rank, Name, Recommendations
FROM (SELECT name AS Name, recommendations AS Recommendations
      FROM games
      ORDER BY Recommendations DESC NULLS LAST, Name ASC
      LIMIT 10)
"""

MONTHLY_PRICE_CHANGE_SQL = """
SELECT row_number() OVER (ORDER BY ReleaseMonth ASC NULLS FIRST) AS rank,
       ReleaseMonth, AvgPrice,
       AvgPrice - lag(AvgPrice) OVER (ORDER BY ReleaseMonth ASC NULLS FIRST) AS MonthOverMonthGrowth
FROM (SELECT date_format(release_date, 'yyyy-MM') AS ReleaseMonth, avg(price) AS AvgPrice
      FROM games
      WHERE price > 0
      GROUP BY date_format(release_date, 'yyyy-MM'))
"""

TOP_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY GameCount DESC, token ASC) AS rank, trim(token) AS Category, GameCount
FROM (SELECT token, count(*) AS GameCount
      FROM (SELECT explode(split(categories, ',', -1)) AS token FROM games)
      GROUP BY token
      ORDER BY GameCount DESC, token ASC
      LIMIT 10)
"""

PLATFORM_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY GameCount DESC, Platforms ASC) AS rank, Platforms, GameCount
FROM (SELECT Platforms, count(*) AS GameCount
      FROM (SELECT CASE WHEN combo = '' THEN 'Other' ELSE combo END AS Platforms
            FROM (SELECT concat_ws(', ',
                           IF(coalesce(CAST(windows AS BOOLEAN), false), 'Windows', NULL),
                           IF(coalesce(CAST(mac AS BOOLEAN), false), 'Mac', NULL),
                           IF(coalesce(CAST(linux AS BOOLEAN), false), 'Linux', NULL)) AS combo
                  FROM games))
      GROUP BY Platforms)
"""

TOP_ENGAGEMENT_SQL = """
SELECT row_number() OVER (ORDER BY EngagementRate DESC, Name ASC) AS rank, Name, EngagementRate
FROM (SELECT name AS Name,
             CAST(positive AS DOUBLE) / (CAST(positive AS BIGINT) + CAST(negative AS BIGINT)) * 100 AS EngagementRate
      FROM games
      WHERE CAST(positive AS BIGINT) + CAST(negative AS BIGINT) > 0
      ORDER BY EngagementRate DESC, Name ASC
      LIMIT 10)
"""

RECOMMENDATIONS_BY_DLC_SQL = """
SELECT row_number() OVER (ORDER BY dlc_count ASC NULLS FIRST) AS rank, dlc_count, AvgRecommendations
FROM (SELECT dlc_count, avg(recommendations) AS AvgRecommendations
      FROM games
      GROUP BY dlc_count
      ORDER BY dlc_count ASC NULLS FIRST
      LIMIT 10)
"""

# Report name, SQL, label column and value column, in dashboard order.
SQL_REPORTS = [
    ("top_recommended", TOP_RECOMMENDED_SQL, "Name", "Recommendations"),
    ("monthly_price_change", MONTHLY_PRICE_CHANGE_SQL, "ReleaseMonth", "MonthOverMonthGrowth"),
    ("top_categories", TOP_CATEGORIES_SQL, "Category", "GameCount"),
    ("platform_counts", PLATFORM_COUNTS_SQL, "Platforms", "GameCount"),
    ("top_engagement", TOP_ENGAGEMENT_SQL, "Name", "EngagementRate"),
    ("recommendations_by_dlc", RECOMMENDATIONS_BY_DLC_SQL, "dlc_count", "AvgRecommendations"),
]


def run_sql(spark: SparkSession, table: DataFrame, query: str, view: str = "games") -> DataFrame:
    """Register ``table`` as the session view ``view`` and run ``query`` against it."""
    table.createOrReplaceTempView(view)
    return spark.sql(query)


def sql_reports(spark: SparkSession, games: DataFrame, view: str = "games") -> DataFrame:
    """Register ``games`` as a view and run the six SQL reports, stacked."""
    games.createOrReplaceTempView(view)
    parts = [
        stack_ranked(name, spark.sql(text.replace("FROM games", f"FROM {view}")), label, value)
        for name, text, label, value in SQL_REPORTS
    ]
    return union_all(parts)
