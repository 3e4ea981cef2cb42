"""Reviews around a moment: before and after a price change, and after a release next to its rivals.

Intervals are counted from running totals, never by joining reviews to every
interval they lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import split_tokens, utc_date

DAY = 86_400_000_000  # microseconds


def reviews_around(changes: DataFrame, reviews: DataFrame, days: int = 30) -> DataFrame:
    """Each change with its game's reviews in the ``days`` before and after: their number and share recommended.

    ``changes`` has seq, game_id, changed_at and further columns, which stay;
    ``reviews`` one row per review. An interval's start counts, its end doesn't, to
    the microsecond. Every change asks for three running totals of its game: at
    its own time and at both ends. A total is that of the days before, from one
    row per game and day, and the count within the day, so that a busy game's
    reviews are spread over its days.
    """
    own = F.unix_micros("changed_at")
    asked = F.explode(F.array(*[(own + side * days * DAY) for side in (-1, 0, 1)]))
    questions = changes.select("game_id", "seq", own.alias("changed"), asked.alias("at")).select(
        "game_id", "at", "seq", F.signum(F.col("at") - F.col("changed")).cast("int").alias("side"), F.lit(0).alias("review"), F.lit(0).alias("liked")
    )
    counted = reviews.select(
        "game_id", F.unix_micros("posted_at").alias("at"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("int").alias("side"),
        F.lit(1).alias("review"), F.col("is_recommended").cast("int").alias("liked"),
    )
    events = questions.union(counted).withColumn("day", F.floor(F.col("at") / DAY))
    so_far = Window.partitionBy("game_id", "day").orderBy("at", "review").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumns({"reviews": F.sum("review").over(so_far), "recommended": F.sum("liked").over(so_far)}).filter("seq is not null")
    earlier = Window.partitionBy("game_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = events.groupBy("game_id", "day").agg(F.sum("review").alias("n"), F.sum("liked").alias("m"))
    before = by_day.select("game_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "m")])
    totals = within.join(before, ["game_id", "day"]).select("seq", "side", (F.col("reviews") + F.col("n")).alias("n"), (F.col("recommended") + F.col("m")).alias("m"))
    at = {(side, c): F.max(F.when(F.col("side") == side, F.col(c))) for side in (-1, 0, 1) for c in ("n", "m")}
    found = totals.groupBy("seq").agg(
        (at[0, "n"] - at[-1, "n"]).alias("reviews_before"),
        (at[1, "n"] - at[0, "n"]).alias("reviews_after"),
        (at[0, "m"] - at[-1, "m"]).alias("m_before"),
        (at[1, "m"] - at[0, "m"]).alias("m_after"),
    )
    shares = [F.try_divide(F.col(f"m_{s}"), F.col(f"reviews_{s}")).alias(f"recommended_share_{s}") for s in ("before", "after")]
    return changes.join(found, "seq").select(*changes.columns, "reviews_before", "reviews_after", *shares)


def release_competition(games: DataFrame, reviews: DataFrame, vocabulary: DataFrame, near: int = 14, days: int = 30) -> DataFrame:
    """How many other games of a genre came out near each release, and how the first ``days`` of reviews went.

    Returns game_id, release_date, genre, rivals (within ``near`` days), first_reviews
    and recommended_share. Rivals come from daily totals for each genre, less the
    game's own rows, so no two games are ever paired. ``reviews`` has one row per review.
    """
    dated = games.filter("release_date is not null")
    listed = dated.select("game_id", "release_date", F.explode(split_tokens("genres")).alias("genre")).join(vocabulary.select("genre"), "genre", "left_semi")
    releases = listed.distinct().withColumn("day", F.unix_date("release_date"))
    around = Window.orderBy("day").rangeBetween(-near, near)
    daily = releases.groupBy("genre", "day").agg(F.count("*").alias("n"))
    nearby = daily.select("genre", "day", F.sum("n").over(around.partitionBy("genre")).alias("nearby"))
    own = F.count("*").over(around.partitionBy("genre", "game_id"))
    counted = releases.withColumn("own", own).join(nearby, ["genre", "day"])

    # Days begin at midnight in UTC, as the intervals do, so daily totals are exact.
    posted = reviews.groupBy("game_id", F.unix_date(utc_date("posted_at")).alias("day")).agg(F.count("*").alias("n"), F.count_if("is_recommended").alias("m"))
    first_days = releases.select("game_id", F.col("day").alias("released")).distinct()
    first_days = first_days.withColumn("day", F.explode(F.sequence(F.col("released"), F.col("released") + days - 1)))
    started = first_days.join(posted, ["game_id", "day"]).groupBy("game_id", F.col("released").alias("day")).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    return counted.join(started, ["game_id", "day"], "left").select(
        "game_id",
        "release_date",
        "genre",
        (F.col("nearby") - F.col("own")).alias("rivals"),
        F.coalesce("n", F.lit(0)).alias("first_reviews"),
        F.try_divide("m", "n").alias("recommended_share"),
    )
