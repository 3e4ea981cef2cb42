"""Reports from user reviews, the largest table.

Reviews are de-duplicated by ``review_id`` (a repeated id is a redelivery),
which shuffles on a near-uniform key; every report takes ``unique=True`` to
skip that shuffle when its input is already one row per review (for example
the table the review stream maintains). One game can hold a tenth or more of
all reviews, so per-game work is pre-aggregated map-side to one row per
game before it meets the catalogue; the only row-level join to the
catalogue (for quantiles) is salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import functions as fn
from marketlens.operators.skew import salted_join


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``."""
    return reviews.dropDuplicates(["review_id"])


def _unique(reviews: DataFrame, unique: bool) -> DataFrame:
    """``reviews`` with one row per review; no shuffle when the caller says it already has that."""
    return reviews if unique else dedup_reviews(reviews)


def valid_hours(hours: Column | str = "hours") -> Column:
    """Hours played when they are known: non-null and not negative (-1 marks missing)."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return F.when(h >= 0, h)


def game_attributes(games: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per catalogue game with the smallest value of each needed column among its rows."""
    return games.groupBy("game_id").agg(*[F.min(c).alias(n) for n, c in columns.items()])


def reviews_per_game(reviews: DataFrame) -> DataFrame:
    """Per game: reviews, recommended, valid-hour sum and count, first and last posting time."""
    h = valid_hours()
    return reviews.groupBy("game_id").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("is_recommended")).alias("recommended"),
        F.sum(h).alias("hours_sum"),
        F.count(h).alias("hours_n"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )


def counts_reconcile(games: DataFrame, reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Each game's stored recommendation count against the recommending reviews received."""
    catalogue = games.groupBy("game_id").agg(
        F.max(F.col("recommendations").cast("long")).alias("catalogue_recommendations"),
        F.lit(True).alias("in_catalogue"),
    )
    received = _unique(reviews, unique).groupBy("game_id").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("is_recommended")).alias("recommended")
    )
    joined = catalogue.join(received, "game_id", "full")
    return joined.select(
        "game_id",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
        "catalogue_recommendations",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.col("recommended"), F.lit(0)).cast("long").alias("recommended"),
        (F.col("catalogue_recommendations") - F.coalesce(F.col("recommended"), F.lit(0))).alias("difference"),
    )


def engagement_by_price_model(games: DataFrame, reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Reviews, share recommended and mean valid hours for free against paid games."""
    per_game = reviews_per_game(_unique(reviews, unique))
    attrs = game_attributes(games, {"price": F.col("price")})
    joined = per_game.join(attrs, "game_id").withColumn("is_free", fn.free_flag("price"))
    return joined.groupBy("is_free").agg(
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("recommended"), F.sum("reviews")).alias("recommended_share"),
        F.try_divide(F.sum("hours_sum"), F.sum("hours_n")).alias("avg_hours"),
    )


def share_by_genre(games: DataFrame, reviews: DataFrame, vocabulary: DataFrame, unique: bool = False) -> DataFrame:
    """Reviews and share recommended per vocabulary genre; a review counts once per genre of its game."""
    per_game = _unique(reviews, unique).groupBy("game_id").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("is_recommended")).alias("recommended")
    )
    attrs = game_attributes(games, {"genres": F.col("genres")})
    tokens = F.explode(F.array_distinct(fn.split_tokens(F.coalesce(F.col("genres"), F.lit("Unknown")))))
    per_genre = (
        per_game.join(attrs, "game_id")
        .select(tokens.alias("genre"), "reviews", "recommended")
        .groupBy("genre")
        .agg(F.sum("reviews").alias("reviews"), F.sum("recommended").alias("recommended"))
    )
    joined = vocabulary.select("genre").join(per_genre, "genre", "left")
    n = F.coalesce(F.col("reviews"), F.lit(0)).cast("long")
    return joined.select(
        "genre",
        n.alias("reviews"),
        F.when(n > 0, F.col("recommended") / n).alias("recommended_share"),
    )


def distinct_reviewers(reviews: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate number of distinct reviewers per game: ``reviewers_estimate``.

    A HyperLogLog sketch with ``2 ** precision`` registers per game, which is
    exact for small games, merges map-side and ignores redeliveries.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision)))
    return reviews.groupBy("game_id").agg(F.greatest(sketch, F.lit(1)).cast("long").alias("reviewers_estimate"))


def hours_quantiles(
    games: DataFrame, reviews: DataFrame, accuracy: int = 10_000, buckets: int = 16, unique: bool = False
) -> DataFrame:
    """Approximate median and 90th percentile of valid hours, free against paid games.

    The per-review join to the catalogue is salted by ``review_id`` so a hot
    game's reviews spread over ``buckets`` tasks, for which the catalogue's
    flags are copied as often; quantile sketches merge map-side.
    """
    rows = _unique(reviews, unique).select("review_id", "game_id", valid_hours().alias("hours")).where(
        F.col("hours").isNotNull()
    )
    attrs = game_attributes(games, {"price": F.col("price")}).select("game_id", fn.free_flag("price").alias("is_free"))
    joined = salted_join(rows, attrs, "game_id", "review_id", buckets)
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return joined.groupBy("is_free").agg(F.count("*").alias("reviews"), q.alias("_q")).select(
        "is_free", "reviews", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours")
    )


def monthly_sentiment(reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Reviews and share recommended per UTC month, with the change from the previous month with reviews."""
    monthly = _unique(reviews, unique).groupBy(fn.utc_month("posted_at").alias("month")).agg(
        F.count("*").alias("reviews"), F.count_if(F.col("is_recommended")).alias("_rec")
    )
    share = (F.col("_rec") / F.col("reviews")).alias("recommended_share")
    order = Window.orderBy("month")
    return (
        monthly.select("month", "reviews", share)
        .withColumn("share_change", F.col("recommended_share") - F.lag("recommended_share").over(order))
        .orderBy("month")
    )


def top_games_per_month(reviews: DataFrame, k: int = 10, unique: bool = False) -> DataFrame:
    """The ``k`` most reviewed games of each UTC month, ties by game_id.

    Counts are pre-aggregated per (month, game); the rank filter lets Spark
    keep only the top rows of each month inside every task before the
    window shuffle.
    """
    counts = _unique(reviews, unique).groupBy(fn.utc_month("posted_at").alias("month"), "game_id").agg(
        F.count("*").alias("reviews")
    )
    w = Window.partitionBy("month").orderBy(F.col("reviews").desc(), F.col("game_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "game_id", "reviews")
    )


def orphans(games: DataFrame, reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Games with reviews but missing from the catalogue: reviews, first and last posting time."""
    per_game = _unique(reviews, unique).groupBy("game_id").agg(
        F.count("*").alias("reviews"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )
    return per_game.join(games.select("game_id"), "game_id", "left_anti")


def language_mix(reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Per UTC month and review language: reviews, share recommended, and share of the month's reviews.

    Counts aggregate map-side per (month, language); the month totals come
    from a window over those aggregated rows, partitioned by month.
    """
    counts = _unique(reviews, unique).groupBy(fn.utc_month("posted_at").alias("month"), "language").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("is_recommended")).alias("_rec")
    )
    month_total = F.sum("reviews").over(Window.partitionBy("month"))
    return counts.select(
        "month",
        "language",
        "reviews",
        (F.col("_rec") / F.col("reviews")).alias("recommended_share"),
        (F.col("reviews") / month_total).alias("share_of_month"),
    )
