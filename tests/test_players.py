"""Player and timing analyses with busy players and a busy game, against plain Python. Reviews are made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import numpy as np

from marketlens.operators import players, timing


def test_overlap_with_players_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(players, "DEALT", 4)
    rng = np.random.default_rng(6)
    rows = [(int(u), int(g), bool(rng.random() < 0.9)) for u, g in zip(rng.geometric(0.15, 900), rng.geometric(0.08, 900))]
    rows += [(1, g, True) for g in range(1, 60)] + [(u, 1, True) for u in range(1, 60)]
    fans = {}
    for user, game, liked in rows:
        if liked:
            fans.setdefault(game, set()).add(user)
    expected = []
    for a in fans:
        others = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b])
        expected += [(a, rank, b, len(fans[a] & fans[b]), -share) for rank, (share, b) in enumerate(others[:10], 1)]
    found = players.overlap(spark.createDataFrame(rows, "user_id long, game_id long, is_recommended boolean"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_overlap_shuffles_fans_but_no_pairs_of_games(spark):
    reviews = spark.createDataFrame([(1, 1, True)], "user_id long, game_id long, is_recommended boolean")
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        players.overlap(reviews).explain()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", shown.getvalue())
    assert {re.sub(r"#\d+L?", "", k) for k in keys} == {"user_id, game_id", "user_id", "game_id", "block, part"}


def test_overlap_of_games_without_common_fans(spark):
    schema = "user_id long, game_id long, is_recommended boolean"
    assert players.overlap(spark.createDataFrame([], schema)).collect() == []
    assert players.overlap(spark.createDataFrame([(1, 1, True), (1, 1, True), (2, 2, True), (2, 1, False)], schema)).collect() == []


def test_intervals_are_exact_to_the_microsecond(spark):
    at, tick, span = dt.datetime(2024, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc), dt.timedelta(microseconds=1), dt.timedelta(days=30)
    posted = [at - span - tick, at - span, at - tick, at, at + tick, at + span - tick, at + span]
    reviews = spark.createDataFrame([(1, t, i % 2 == 0) for i, t in enumerate(posted)] + [(2, at, True)], "game_id long, posted_at timestamp, is_recommended boolean")
    changes = spark.createDataFrame([(10, 1, at, "kept"), (11, 1, at, "kept"), (12, 3, at, "kept")], "seq long, game_id long, changed_at timestamp, note string")
    found = {r.seq: r for r in timing.reviews_around(changes, reviews).collect()}
    for seq in (10, 11):
        assert (found[seq].reviews_before, found[seq].reviews_after, found[seq].note) == (2, 3, "kept")
        assert (found[seq].recommended_share_before, found[seq].recommended_share_after) == (0.5, 1 / 3)
    assert tuple(found[12])[4:] == (0, 0, None, None)
