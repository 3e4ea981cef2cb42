"""Market reports over the transformed catalogue.

Every grouped report aggregates with a map-side partial aggregate before its
shuffle, so a key holding a third of all rows still sends one partial row per
task. Top-k reports keep ``orderBy`` directly before ``limit`` so Spark plans
a per-task top-k (``TakeOrderedAndProject``) instead of a global sort; the
1-based rank is numbered afterwards over at most k rows. Windows without a
partition key only ever run over an aggregated, bounded input (months, bands,
platform combinations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import functions as fn


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position, first column ``rank_col``."""
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *[c for c in top.columns])


def avg_price_by_tier(games: DataFrame) -> DataFrame:
    """Mean price per popularity tier."""
    return games.groupBy("popularity_tier").agg(F.avg("price").alias("avg_price"))


def games_by_tier(games: DataFrame) -> DataFrame:
    """Games (non-null names) per popularity tier."""
    return games.groupBy("popularity_tier").agg(F.count("name").alias("num_games"))


def releases_by_month(games: DataFrame) -> DataFrame:
    """Games per calendar month of release, years pooled; undated games form a null month first."""
    return (
        games.groupBy(F.month("release_date").alias("release_month"))
        .agg(F.count("name").alias("games_per_month"))
        .orderBy(F.col("release_month").asc_nulls_first())
    )


def top_ages_by_achievements(games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact ages with the highest mean achievement count."""
    by_age = games.groupBy("game_age").agg(F.avg("achievements").alias("avg_achievements"))
    return ranked(
        by_age,
        [F.col("avg_achievements").desc_nulls_last(), F.col("game_age").asc_nulls_first()],
        k,
    )


def free_vs_paid_ratings(games: DataFrame) -> DataFrame:
    """Mean positive ratings of free against paid games."""
    return games.groupBy(fn.free_flag("price").alias("is_free")).agg(
        F.avg("positive").alias("avg_positive_ratings")
    )


def genre_price_sums(games: DataFrame, column: str = "genres") -> DataFrame:
    """Price sum and count per exact genre token; a game counts once per token.

    One pass over the catalogue: tokens are de-duplicated inside each row,
    exploded and pre-aggregated map-side, so the shuffle carries one partial
    row per token per task.
    """
    tokens = F.explode(F.array_distinct(fn.split_tokens(column))).alias("genre")
    return (
        games.select(tokens, "price")
        .groupBy("genre")
        .agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_count"))
    )


def avg_price_by_genre(games: DataFrame, vocabulary: DataFrame, column: str = "genres") -> DataFrame:
    """Mean price for each vocabulary genre; null for a genre no game has.

    Matching is exact and untrimmed; tokens outside the vocabulary are ignored.
    The join is between the vocabulary and one aggregated row per distinct
    token, both bounded by the number of distinct tokens, not by rows.
    """
    sums = genre_price_sums(games, column)
    return vocabulary.select("genre").join(sums, "genre", "left").select(
        "genre", F.try_divide(F.col("price_sum"), F.col("price_count")).alias("avg_price")
    )


def top_genres_by_price(games: DataFrame, vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vocabulary genres with the highest mean price, nulls last."""
    return ranked(
        avg_price_by_genre(games, vocabulary),
        [F.col("avg_price").desc_nulls_last(), F.col("genre").asc()],
        k,
    )


def top_recommended(games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recommended games as Name, Recommendations."""
    view = games.select(F.col("name").alias("Name"), F.col("recommendations").alias("Recommendations"))
    return ranked(view, [F.col("Recommendations").desc_nulls_last(), F.col("Name").asc()], k)


def monthly_price_change(games: DataFrame) -> DataFrame:
    """Mean price of paid games per release month and the difference from the previous month with data.

    Undated games form a null month that sorts first. The window runs over
    one row per month.
    """
    monthly = (
        games.where(F.col("price") > 0)
        .groupBy(F.date_format("release_date", "yyyy-MM").alias("ReleaseMonth"))
        .agg(F.avg("price").alias("AvgPrice"))
    )
    order = Window.orderBy(F.col("ReleaseMonth").asc_nulls_first())
    return monthly.withColumn(
        "MonthOverMonthGrowth", F.col("AvgPrice") - F.lag("AvgPrice", 1).over(order)
    ).orderBy(F.col("ReleaseMonth").asc_nulls_first())


def category_tokens(games: DataFrame, column: str = "categories") -> DataFrame:
    """One row per token of every game's list: position, raw token and trimmed category."""
    exploded = games.select("game_id", F.posexplode(fn.split_tokens(column)).alias("pos", "token"))
    return exploded.select(
        "game_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "token",
        F.trim("token").alias("category"),
    )


def top_categories(games: DataFrame, k: int = 10, merge_trimmed: bool = False, column: str = "categories") -> DataFrame:
    """The ``k`` most frequent category tokens; every occurrence counts.

    By default tokens are grouped before trimming, so ' B' and 'B' are two
    groups that both show as 'B'. ``merge_trimmed`` groups on the trimmed text.
    """
    tokens = games.select(F.explode(fn.split_tokens(column)).alias("token"))
    if merge_trimmed:
        counts = tokens.groupBy(F.trim("token").alias("Category")).agg(F.count("*").alias("GameCount"))
        return ranked(counts, [F.col("GameCount").desc(), F.col("Category").asc()], k)
    counts = tokens.groupBy("token").agg(F.count("*").alias("GameCount"))
    top = ranked(counts, [F.col("GameCount").desc(), F.col("token").asc()], k)
    return top.select("rank", F.trim("token").alias("Category"), "GameCount")


def platform_counts(games: DataFrame) -> DataFrame:
    """Games per platform combination, most common first."""
    return (
        games.groupBy(fn.platform_label().alias("Platforms"))
        .agg(F.count("*").alias("GameCount"))
        .orderBy(F.col("GameCount").desc(), F.col("Platforms").asc())
    )


def top_engagement(games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` games with the highest share of positive ratings among rated games."""
    rated = games.where(F.col("positive").cast("long") + F.col("negative").cast("long") > 0)
    view = rated.select(
        F.col("name").alias("Name"), fn.engagement_rate("positive", "negative").alias("EngagementRate")
    )
    return ranked(view, [F.col("EngagementRate").desc(), F.col("Name").asc()], k)


def recommendations_by_dlc(games: DataFrame, k: int = 10) -> DataFrame:
    """Mean recommendations for the ``k`` smallest add-on counts, a null count first."""
    grouped = games.groupBy("dlc_count").agg(F.avg("recommendations").alias("AvgRecommendations"))
    return grouped.orderBy(F.col("dlc_count").asc_nulls_first()).limit(k)


def games_with_genre(games: DataFrame, genre: str = "Indie") -> DataFrame:
    """Games whose genre list holds exactly ``genre``."""
    return games.where(fn.has_token("genres", genre)).select("game_id", "name", "price", "genres")


def unlisted_genre_tokens(games: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Trimmed genre tokens outside the vocabulary, with the games whose list holds each."""
    tokens = games.select(F.explode(F.array_distinct(fn.trimmed_tokens("genres"))).alias("genre_token"))
    counts = tokens.groupBy("genre_token").agg(F.count("*").alias("games"))
    return counts.join(vocabulary.select(F.col("genre").alias("genre_token")), "genre_token", "left_anti")


def developer_share(games: DataFrame, reviews_per_game: DataFrame, column: str = "developers") -> DataFrame:
    """Per studio token: games listing it, their mean price, share of all games, and reviews received.

    A game counts once per studio even if the name repeats in its list;
    tokens are trimmed. Reviews are per-game counts joined on ``game_id``
    (one row per game), so the heavy-tailed studio distribution is handled
    by map-side aggregation on the exploded tokens.
    """
    total = games.agg(F.count("*")).scalar()
    tokens = F.explode(F.array_distinct(fn.trimmed_tokens(column))).alias("developer")
    per_row = games.select("game_id", "price", tokens)
    by_dev = per_row.groupBy("developer").agg(F.count("*").alias("games"), F.avg("price").alias("avg_price"))
    game_devs = per_row.select("game_id", "developer").distinct()
    reviewed = (
        game_devs.join(reviews_per_game.select("game_id", "reviews"), "game_id")
        .groupBy("developer")
        .agg(F.sum("reviews").alias("reviews"))
    )
    out = by_dev.join(reviewed, "developer", "left")
    return out.select(
        "developer",
        "games",
        "avg_price",
        (F.col("games") / total).alias("share_of_games"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
    )


def genre_release_trend(games: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Releases and mean price per vocabulary genre and release year (dated games only).

    Exact, untrimmed genre membership, a game counted once per genre. The
    exploded rows are pre-aggregated per (genre, year) before the join with
    the vocabulary, which is bounded by genres times years.
    """
    dated = games.where(F.col("release_date").isNotNull())
    tokens = F.explode(F.array_distinct(fn.split_tokens("genres"))).alias("genre")
    per_year = (
        dated.select(tokens, F.year("release_date").alias("release_year"), "price")
        .groupBy("genre", "release_year")
        .agg(F.count("*").alias("releases"), F.avg("price").alias("avg_price"))
    )
    return per_year.join(vocabulary.select("genre"), "genre", "left_semi").orderBy("genre", "release_year")


PRICE_BANDS = ["Low", "Medium", "High"]


def price_band_by_platform(games: DataFrame) -> DataFrame:
    """Games per platform combination and price band, one column per band (a fixed-value pivot)."""
    grouped = games.groupBy(fn.platform_label().alias("Platforms")).pivot("price_category", PRICE_BANDS).count()
    return grouped.select(
        "Platforms",
        *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in PRICE_BANDS],
    ).withColumn("games", sum((F.col(b) for b in PRICE_BANDS), F.lit(0)).cast("long"))
