"""What players' reviews say about them: who stays, and which games share their fans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import utc_month

BLOCKS = 32  # the games are dealt into so many, each with all that its fans like
DEALT = 16_000_000  # fans of all games together, about, for each part that the games met are dealt into


def retention(reviews: DataFrame) -> DataFrame:
    """Players still active by months since their first review: cohort, months_later, players, active, retained_share.

    A player's different months, few whatever the number of reviews, are all that
    is kept of them; redelivered reviews change nothing.
    """
    month = utc_month("posted_at")
    months = reviews.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    number = F.col("month").substr(1, 4).cast("int") * 12 + F.col("month").substr(6, 2).cast("int")
    first = F.col("cohort").substr(1, 4).cast("int") * 12 + F.col("cohort").substr(6, 2).cast("int")
    active = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", (number - first).alias("months_later"))
        .agg(F.count("*").alias("active"))
    )
    players = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_later", players.alias("players"), "active").withColumn("retained_share", F.col("active") / F.col("players"))


def _closest(met: pa.Table, k: int) -> pa.Table:
    """For each game of ``own`` its ``k`` closest among ``others``. Each row holds one player's games of both kinds."""

    def values(name: str) -> np.ndarray:
        return pc.list_flatten(met.column(name)).to_numpy()

    def ends(name: str) -> np.ndarray:
        return np.cumsum(pc.list_value_length(met.column(name)).to_numpy())

    games, at, number = np.unique(values("own"), return_index=True, return_inverse=True)
    fans = values("own_fans")[at]
    players = np.searchsorted(ends("own"), np.argsort(number, kind="stable"), "right")
    players = np.split(players, np.cumsum(np.bincount(number))[:-1])
    others, at, number = np.unique(values("others"), return_index=True, return_inverse=True)
    other_fans = values("other_fans")[at]
    liked = np.split(number.astype(np.int32), ends("others")[:-1])
    closest = []
    for game, size, who in zip(games, fans, players):
        every = np.concatenate([liked[i] for i in who.tolist()])
        if len(every) > len(others) // 8:
            shared = np.bincount(every)
            found = np.flatnonzero(shared)
            shared = shared[found]
        else:
            found, shared = np.unique(every, return_counts=True)
        different = others[found] != game
        found, shared = found[different], shared[different]
        share = shared / (size + other_fans[found] - shared)
        if len(share) > k:  # sort only those that are not below the k-th
            top = np.flatnonzero(share >= np.partition(share, -k)[-k])
            found, shared, share = found[top], shared[top], share[top]
        best = np.argsort(-share, kind="stable")[:k]  # of equal ones, the smaller id stays first
        closest.append((np.full(len(best), game), others[found[best]], shared[best], share[best]))
    names = ["game_id", "other_game_id", "shared_fans", "overlap"]
    return pa.table([np.concatenate(column) for column in zip(*closest)], names=names)


def overlap(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Each game's ``k`` others with the largest overlap of fans: game_id, rank, other_game_id, shared_fans, overlap.

    A fan recommended the game at least once. Pairs of games are far more than
    fans, so none is shuffled: a task gets a block of games with everything that
    their fans like, counts all pairs game by game, and returns each game's closest.
    A player's games thus go to each block once at most, however many they are. The
    more fans there are, the more parts the games met are dealt into, to fit a task.
    """
    fans = reviews.filter("is_recommended").select("user_id", "game_id").distinct()
    sizes = fans.groupBy("game_id").agg(F.count("*").alias("fans"))
    parts = sizes.agg(F.ceil(F.sum("fans") / DEALT)).scalar()
    liked = fans.join(sizes, "game_id").repartition("user_id")
    hashed, listed = F.xxhash64("game_id"), F.collect_list(F.struct("game_id", "fans"))
    own = liked.groupBy("user_id", F.pmod(hashed, F.lit(BLOCKS)).alias("block")).agg(listed.alias("a"))
    others = liked.groupBy("user_id", F.pmod(F.shiftright(hashed, 16), parts).alias("part")).agg(listed.alias("b"))
    met = own.join(others, "user_id").filter("size(a) > 1 OR size(b) > 1 OR a[0].game_id <> b[0].game_id")
    columns = [F.col(c).alias(n) for c, n in (("a.game_id", "own"), ("a.fans", "own_fans"), ("b.game_id", "others"), ("b.fans", "other_fans"))]
    closest = (
        met.select("block", "part", *columns)
        .groupBy("block", "part")
        .applyInArrow(lambda rows: _closest(rows, k), "game_id long, other_game_id long, shared_fans long, overlap double")
    )
    by_overlap = Window.partitionBy("game_id").orderBy(F.desc("overlap"), "other_game_id")
    ranked = closest.withColumn("rank", F.row_number().over(by_overlap)).filter(F.col("rank") <= k)
    return ranked.select("game_id", "rank", "other_game_id", "shared_fans", "overlap")
