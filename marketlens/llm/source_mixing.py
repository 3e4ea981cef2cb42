"""Mix sources to target sizes with as little change to the corpus as possible.

Entropy balancing finds, among all document rates that give every source its
target number of tokens, the ones nearest (in relative entropy) to taking each
document once. They have the form ``min(most, exp(multiplier * tokens))``, with
one multiplier per source from the convex dual problem. Rates then become whole
numbers of copies.

A rate depends only on a document's source and size, so the solver works on the
number of documents of each size: its groups have as many rows as there are
different sizes, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Target of every source: source, source_size and target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all tokens by weight. No target exceeds ``most`` times its
    source; what is over goes to the others by weight until none is above.
    ``sizes`` has source and size; ``total`` may not exceed ``most``.
    """
    if total > most:
        raise ValueError("the sources can't give more than most times their size")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (in_turn % len(weights) + 1).cast("int"))
    sources = totals.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")).checkpoint()
    whole = total * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:  # the level rises with every source that reaches its cap, at most once for each
        full = F.col("cap") <= level * F.col("weight")
        used, open_weight = sources.agg(
            F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0))
        ).first()
        if not open_weight or (higher := (whole - used) / open_weight) <= level * (1 + 1e-12):
            break
        level = higher
    return sources.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def balanced_rates(sizes: np.ndarray, counts: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rate of the documents of each size, by a safeguarded Newton iteration on the dual."""
    tokens = sizes * counts
    if target >= most * tokens.sum() * (1 - 1e-12):
        return np.full(len(sizes), float(most))
    if target <= 0:
        return np.zeros(len(sizes))
    scaled = sizes / (tokens.sum() / counts.sum())  # about 1, so that the multiplier is too
    low, high, multiplier = -np.inf, np.inf, 0.0
    for _ in range(200):
        rates = np.minimum(np.exp(np.minimum(multiplier * scaled, 50)), most)
        excess = (tokens * rates).sum() - target
        if abs(excess) <= 1e-9 * target:
            break
        low, high = (multiplier, high) if excess < 0 else (low, multiplier)
        slope = (tokens * scaled * rates)[rates < most].sum()
        step = multiplier - excess / slope if slope > 0 else np.inf
        if not low < step < high:  # Newton left the bracket: halve it, or look further out
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * multiplier + (1 if excess < 0 else -1)
        multiplier = step
    return rates


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, target: float, offsets: int = 64) -> np.ndarray:
    """Copies that all documents of each size get together.

    Rates add up in order of size and the running sum is rounded, which keeps
    the tokens within one document of the target. Of several equally good
    places to begin rounding, the nearest to the target is taken.
    """
    running = np.cumsum(rates * counts)
    best: np.ndarray | None = None
    for start in (np.arange(offsets) + 0.5) / offsets:
        copies = np.diff(np.floor(running + start + 1e-9), prepend=0.0)
        if best is None or abs(sizes @ copies - target) < abs(sizes @ best - target):
            best = copies
    low, high = counts * np.floor(rates), counts * np.ceil(rates)
    return nearer_copies(sizes, np.clip(best, low, high), low, high, target)


def nearer_copies(sizes: np.ndarray, copies: np.ndarray, low: np.ndarray, high: np.ndarray, target: float) -> np.ndarray:
    """Add, take away or exchange single copies, between ``low`` and ``high`` of each size, while that comes nearer to the target.

    ``sizes`` ascend. Each step makes the best change there is.
    """
    copies = copies.copy()
    for _ in range(10_000):
        gap = target - sizes @ copies
        more, less = np.flatnonzero(copies < high), np.flatnonzero(copies > low)
        # What a change adds: the size at ``more``, less the size at ``less``; -1 stands for none.
        gained, lost = np.append(0.0, sizes[more]), np.append(0.0, sizes[less])
        after = np.clip(np.searchsorted(gained, lost + gap), 0, len(gained) - 1)
        near = np.stack([np.maximum(after - 1, 0), after])
        left = np.abs(gained[near] - lost - gap)
        side, k = np.unravel_index(np.argmin(left), left.shape)
        if left[side, k] >= abs(gap) - 1e-9:
            break
        chosen = near[side, k]
        if chosen:
            copies[more[chosen - 1]] += 1
        if k:
            copies[less[k - 1]] -= 1
    return copies


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    total: float = 1.5,
    most: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: key, source, size, source_size, target, rate and copies.

    Size is the number of words. Null and empty texts have size 0 and keep one
    copy; a null source is a source of its own. Which of several documents of
    one size get another copy is decided by the hash of the key, so that reruns
    agree. Other columns are not read.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size")).checkpoint()
    targets = source_targets(sized, weights, total, most)
    cells = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    same_source = F.col("c.source").eqNullSafe(F.col("t.source"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        sizes, counts = group["size"].to_numpy(float), group["n"].to_numpy(float)
        used, target = sizes > 0, float(group["target"].iloc[0])
        rates, copies = np.ones(len(group)), counts.copy()
        if used.any():
            rates[used] = balanced_rates(sizes[used], counts[used], target, most)
            copies[used] = whole_copies(sizes[used], counts[used], rates[used], target)
        return group.assign(rate=rates, cell_copies=copies.astype(np.int64))

    schema = "source string, size long, n long, source_size long, target double, rate double, cell_copies long"
    plan = (
        cells.alias("c")
        .join(targets.alias("t"), same_source)
        .select("c.source", "c.size", "c.n", "t.source_size", "t.target")
        .groupBy("source")
        .applyInPandas(solve, schema)
    )
    # Documents of one source and size share cell_copies. A large cell is dealt
    # into parts by hash, each with its own part of them, so that no task ranks it whole.
    part_size = 20_000
    joined = sized.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size"))
    )
    dealt = joined.select(
        "d.*", "source_size", "target", "rate", "n", "cell_copies", F.xxhash64("key").alias("h")
    ).withColumn("part", F.pmod(F.xxhash64(F.lit(1), "key"), F.greatest(F.floor(F.col("n") / part_size), F.lit(1))))
    part = Window.partitionBy("source", "size", "part")
    every = F.floor(F.col("cell_copies") / F.col("n"))
    more = F.col("cell_copies") - every * F.col("n")  # documents of the cell that get one copy more
    start = F.pmod(F.xxhash64("source", "size", "part"), F.lit(1000)) / 1000.0
    more_here = F.when(F.col("n") < 2 * part_size, more).otherwise(F.floor(more / F.col("n") * F.count("*").over(part) + start))
    rank = F.row_number().over(part.orderBy("h", "key"))
    return dealt.withColumn("copies", (every + (rank <= more_here).cast("int")).cast("int")).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", "rate", "copies"
    )
