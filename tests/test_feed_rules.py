"""Change-feed validation and merge rules on feed rows built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import changes
from marketlens.schema import FEED_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def feed_row(seq, game, kind, at, delivered=None, price=1.0, **counts):
    values = {"positive": 1, "negative": 1, "recommendations": 1, "achievements": 1, "dlc_count": 0, **counts}
    return (
        seq, game, kind, at, delivered or at + dt.timedelta(hours=1), f"name {seq}", "Jan 1, 2020", price,
        values["positive"], values["negative"], values["recommendations"], values["achievements"], values["dlc_count"],
    )


def test_each_rejection_reason_and_first_failing_rule(spark):
    rows = [
        feed_row(1, 10, "  UpSert ", T0),                                   # valid despite padding and case
        feed_row(2, 10, "update", T0),                                      # unknown type
        feed_row(3, 11, "upsert", T0, price=-1.0),                          # negative price
        feed_row(4, 11, "delete", T0, dlc_count=-2),                        # negative count
        feed_row(5, 12, "upsert", T0, delivered=T0 - dt.timedelta(1)),      # delivered before it happened
        feed_row(6, 12, "bogus", T0, price=-5.0, delivered=T0 - dt.timedelta(1)),  # several rules: first wins
        feed_row(6, 12, "bogus", T0, price=-5.0, delivered=T0 - dt.timedelta(1)),  # redelivered: counted once
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = sorted((r.seq, r.reason) for r in changes.rejected_changes(feed).collect())
    assert got == [
        (2, "bad_change_type"),
        (3, "negative_value"),
        (4, "negative_value"),
        (5, "delivered_before_change"),
        (6, "bad_change_type"),
    ]


def test_rejected_and_late_changes_do_not_win(spark):
    base = spark.createDataFrame(
        [tuple({"game_id": 10, "name": "old", "price": 9.0}.get(f.name) for f in RAW_SCHEMA.fields)], RAW_SCHEMA
    )
    rows = [
        feed_row(1, 10, "upsert", T0, price=5.0),
        feed_row(2, 10, "upsert", T0 + dt.timedelta(days=2), price=-3.0),          # newest but rejected
        feed_row(3, 10, "upsert", T0 - dt.timedelta(days=3), price=7.0,             # delivered last, happened first
                 delivered=T0 + dt.timedelta(days=5)),
        feed_row(4, 20, "delete", T0),                                              # delete of an unknown game
        feed_row(5, 30, "UPSERT", T0, price=2.5),                                   # new game
        feed_row(5, 30, "UPSERT", T0, price=2.5),                                   # redelivery
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    merged = {r.game_id: r for r in changes.apply_changes(
        base, changes.latest_changes(changes.valid_changes(feed)), base.select("game_id")).collect()}
    assert set(merged) == {10, 30}
    assert merged[10].price == 5.0 and merged[10].name == "name 1"
    assert merged[30].price == 2.5 and merged[30].about_the_game is None


def test_delete_wins_when_latest_and_ties_break_on_seq(spark):
    base = spark.createDataFrame(
        [tuple({"game_id": g, "name": "old"}.get(f.name) for f in RAW_SCHEMA.fields) for g in (10, 11)], RAW_SCHEMA
    )
    rows = [
        feed_row(1, 10, "upsert", T0, price=5.0),
        feed_row(2, 10, "delete", T0 + dt.timedelta(hours=1)),
        feed_row(3, 11, "delete", T0),
        feed_row(4, 11, "upsert", T0, price=4.0),   # same time as the delete, higher seq: wins
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    merged = {r.game_id: r for r in changes.apply_changes(
        base, changes.latest_changes(changes.valid_changes(feed)), base.select("game_id")).collect()}
    assert set(merged) == {11} and merged[11].price == 4.0
