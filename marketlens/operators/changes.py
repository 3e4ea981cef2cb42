"""The catalogue change feed: de-duplication, validation and merging.

A change names a game, a type (``upsert`` or ``delete``), when it happened
(``changed_at``) and when it arrived (``delivered_at``). Deliveries can be
repeated (same ``seq``) and late, so file order is not change order. The
winning change of a game is the one with the latest ``changed_at``, ties by
the highest ``seq``; picking it is a max over ``(changed_at, seq)``, which
is associative, commutative and idempotent. Redeliveries and late arrivals
therefore cannot change the outcome, and a game that changes often is
reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import hours_between, utc_date
from marketlens.operators.skew import previous_in_group
from marketlens.schema import CHANGE_COUNT_FIELDS, CHANGE_FIELDS

UPSERT = "upsert"
DELETE = "delete"


def change_kind(change_type: Column | str = "change_type") -> Column:
    """The change type with surrounding spaces trimmed and case folded."""
    c = F.col(change_type) if isinstance(change_type, str) else change_type
    return F.lower(F.trim(c))


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a ``seq`` are the same change delivered again."""
    return feed.dropDuplicates(["seq"])


def rejection_reason() -> Column:
    """The first rule a change fails, or null when it can be applied."""
    kind = change_kind()
    negative = F.col("price") < 0
    for c in CHANGE_COUNT_FIELDS:
        negative = negative | (F.col(c) < 0)
    return (
        F.when(~F.coalesce(kind.isin(UPSERT, DELETE), F.lit(False)), "bad_change_type")
        .when(negative, "negative_value")
        .when(F.col("delivered_at") < F.col("changed_at"), "delivered_before_change")
    )


def rejected_changes(feed: DataFrame) -> DataFrame:
    """Changes that cannot be applied, once per ``seq``: seq, game_id, reason."""
    checked = dedup_feed(feed).select("seq", "game_id", rejection_reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def valid_changes(feed: DataFrame) -> DataFrame:
    """Applicable changes with their normalised ``kind``. Redeliveries are left in:
    the winner selection is unaffected by them, so no de-duplication shuffle is needed.
    """
    return feed.where(rejection_reason().isNull()).withColumn("kind", change_kind())


def latest_changes(valid: DataFrame, until: dt.datetime | str | None = None) -> DataFrame:
    """The winning change per game: game_id, changed_at, seq, is_delete and the new values.

    ``until`` keeps only changes that happened at or before that time: a
    datetime, or text with an explicit offset such as ``2024-07-01T00:00:00Z``
    (text without one is read in the session time zone).
    """
    if until is not None:
        valid = valid.where(F.col("changed_at") <= F.lit(until).cast("timestamp"))
    payload = F.struct(
        F.col("changed_at"),
        F.col("seq"),
        (F.col("kind") == DELETE).alias("is_delete"),
        *[F.col(c) for c in CHANGE_FIELDS],
    )
    return valid.groupBy("game_id").agg(F.max(payload).alias("w")).select("game_id", "w.*")


def apply_changes(base: DataFrame, winners: DataFrame, base_ids: DataFrame | None = None) -> DataFrame:
    """Apply one winning change per game to the catalogue ``base``.

    A delete removes every row of the game. An upsert replaces the changed
    fields of every row of the game with the new values, nulls included, and
    keeps the other columns; a game new to the catalogue gets a row with the
    other columns null. Games without a change pass through. The winners side
    has one row per game, so the join has no hot key. ``base_ids`` (any
    frame with the catalogue's ``game_id`` values) lets the check for new
    games read one narrow column instead of ``base``.
    """
    new = winners.select(
        "game_id",
        F.col("is_delete").alias("_is_delete"),
        *[F.col(c).alias(f"_new_{c}") for c in CHANGE_FIELDS],
    )
    joined = base.join(new, "game_id", "left").where(F.col("_is_delete").isNull() | ~F.col("_is_delete"))
    changed = F.col("_is_delete").isNotNull()
    updated = joined.select(
        *[
            F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in CHANGE_FIELDS else F.col(c)
            for c in base.columns
        ]
    )
    upserts = new.where(~F.col("_is_delete"))
    ids = (base if base_ids is None else base_ids).select("game_id")
    # Changed games already in the catalogue: a semi join that keeps the large
    # side narrow and lets the planner broadcast the changed ids when small.
    known = ids.join(upserts.select("game_id"), "game_id", "left_semi")
    inserted = upserts.join(known, "game_id", "left_anti")
    types = dict(base.dtypes)
    inserted = inserted.select(
        *[
            F.col(f"_new_{c}").alias(c)
            if c in CHANGE_FIELDS
            else (F.col(c) if c == "game_id" else F.lit(None).cast(types[c]).alias(c))
            for c in base.columns
        ]
    )
    return updated.unionByName(inserted)


def merge_feed(raw: DataFrame, feed: DataFrame, until: dt.datetime | str | None = None) -> DataFrame:
    """The catalogue after applying the feed to the snapshot ``raw`` (repeated rows collapsed)."""
    return apply_changes(raw.distinct(), latest_changes(valid_changes(feed), until), raw.select("game_id"))


def late_changes_by_day(feed: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per UTC delivery date: deliveries, those more than ``late_hours`` after the change, and the largest lag."""
    lag = hours_between("changed_at", "delivered_at")
    return (
        dedup_feed(feed)
        .groupBy(utc_date("delivered_at").alias("delivery_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(lag > late_hours).alias("late"),
            F.max(lag).alias("max_lag_hours"),
        )
        .orderBy("delivery_date")
    )


def price_history(feed: DataFrame, bucket_hours: float | None = None, partitions: int | None = None) -> DataFrame:
    """Each upsert with a price, with the game's previous such price and the difference.

    Deletes and unpriced upserts are skipped and do not reset a history. A
    game's history is split into ordered segments (see ``previous_in_group``):
    by default ranges of a range partitioning, so a game that changes often
    spans many tasks however its changes cluster in time; with
    ``bucket_hours``, segments of that length of ``changed_at`` instead.
    """
    priced = dedup_feed(feed).where((change_kind() == UPSERT) & F.col("price").isNotNull())
    rows = priced.select("game_id", "seq", "changed_at", "price")
    bucket = None
    if bucket_hours:
        bucket = F.floor(F.unix_micros("changed_at") / F.lit(bucket_hours * 3_600_000_000))
    with_prev = previous_in_group(rows, "game_id", ["changed_at", "seq"], "price", "previous_price", bucket, partitions)
    return with_prev.select(
        "game_id",
        "seq",
        "changed_at",
        "price",
        "previous_price",
        (F.col("price") - F.col("previous_price")).alias("price_change"),
    )
