"""Remove passages that occur earlier in the corpus, byte for byte.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller key, or before it in the same one) is covered, and covered bytes go.

Equal strings are brought together by their *anchor*: the smallest hash among
the shorter strings inside. Neighbouring strings mostly have one anchor, so a
document falls into few *runs*. Where an anchor occurs twice in the corpus, its
runs meet in one task. There, a run equal to an earlier one is covered at once.
Where different ones remain, their texts are fetched and sorted by suffix. From
their Burrows-Wheeler transform, breadth-first backward extension finds which
suffixes have common prefixes of 1, 2, 3 ... bytes, and stops at ``length``: what
is still together then is repeated.

Where many documents share a passage and go on differently, the anchors at its
edge have a different run in each. The runs of such *frequent* anchors are taken
apart, where they differ, into pieces and then into strings, which are dealt out by
their own hashes, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.row_ids import with_row_ids
from marketlens.llm.textarrays import joined_bytes, mixed, prefix_hashes, runs, slices, span_hashes

ANCHOR = 32  # bytes of the strings that serve as anchors
CHUNK_BYTES = 256 << 10  # of different runs that are sorted together: what fits a processor's cache
FREQUENT = 2000  # runs that one task compares for an anchor, which fill about one chunk
PIECE = 16  # strings of frequent anchors that are compared together first
SAMPLED = 16  # one of so many documents is looked at to find the anchors with more


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def anchored_runs(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text, anchor, content, start, count and twice.

    ``start`` is the place of a run's first string in its text, ``count`` the
    number of strings, ``content`` a hash of all its bytes, and ``twice`` tells that the anchor occurs again in the run.
    """
    data, bounds = joined_bytes(texts)
    if len(data) <= length:
        return {name: np.zeros(0, np.int64) for name in ("text", "anchor", "content", "start", "count", "twice")}
    every = np.arange(len(data) - ANCHOR + 1)
    prefix = prefix_hashes(data)
    hashes = span_hashes(prefix, every, every + ANCHOR)
    anchor = _window_minima(hashes, length - ANCHOR + 1)
    # Strings must end before the newline that follows their text.
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= bounds[1:][text_of] - 1
    changes = np.append(True, (anchor[1:] != anchor[:-1]) | (text_of[1:] != text_of[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(changes)
    ends = np.append(first[1:], len(anchor))
    # A string that begins with its anchor ends the run, unless the anchor comes again.
    repeated = np.flatnonzero((hashes[: len(anchor) - 1] == anchor[:-1]) & ~changes[1:])
    twice = np.zeros(len(first), dtype=bool)
    twice[np.searchsorted(first, repeated, "right") - 1] = True
    kept = whole[first]
    first, ends, twice = first[kept], ends[kept], twice[kept]
    text = text_of[first]
    return {
        "text": text,
        "anchor": anchor[first].view(np.int64),
        "content": span_hashes(prefix, first, ends + length - 1).view(np.int64),
        "start": first - bounds[text],
        "count": ends - first,
        "twice": twice,
    }


def _met_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of runs sorted by anchor, key and start: the covered ones, and those to be compared.

    A run equal to an earlier one is covered. The others are compared if their
    anchor has several, or comes twice in one. Only these others wait for the
    next batch, if they may go on there.
    """
    columns = ["key", "start", "count", "anchor", "twice", "covered"]
    held: pd.DataFrame | None = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if not len(rows):
            continue
        covered = rows.duplicated(["anchor", "content", "count"])
        yield rows[covered].assign(covered=True)[columns]
        rows = rows[~covered]
        last = rows["anchor"] == rows["anchor"].iloc[-1]
        held, rows = rows[last], rows[~last]
        yield rows[rows.duplicated("anchor", keep=False) | rows["twice"]].assign(covered=False)[columns]
    if held is not None:
        yield held[(len(held) > 1) | held["twice"]].assign(covered=False)[columns]


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order of all suffixes of the strings in ``data``, by doubling the compared length.

    ``ends`` is for each byte the place of the 0 that ends its string; the ends
    themselves count as different, in their order.
    """
    number = len(data)
    places = np.arange(number)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    left = ends - places  # bytes before the end
    key = np.zeros(number, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.where(left > k, padded[k : k + number], np.uint64(0))
    order = np.lexsort((np.where(left < 8, ends, 0), key))
    sorted_key, sorted_end = key[order], np.where(left < 8, ends, 0)[order]
    new = np.append(True, (sorted_key[1:] != sorted_key[:-1]) | (sorted_end[1:] != sorted_end[:-1]))
    rank = np.empty(number, dtype=np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    step = 8
    while not new.all():
        # Sort only suffixes that still share their rank; the others are in place.
        tied = ~new | np.append(~new[1:], False)
        at = np.flatnonzero(tied)
        own = order[at]
        pair = rank[own] * (number + 1) + rank[np.minimum(own + step, number - 1)]
        inner = np.argsort(pair, kind="stable")
        own, pair = own[inner], pair[inner]
        order[at] = own
        different = np.append(True, pair[1:] != pair[:-1])
        new[at] = different
        rank[own] = at[np.flatnonzero(different)[np.cumsum(different) - 1]]
        step *= 2
    return order


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Places in ``data`` of all strings of ``length`` bytes that also start earlier in ``data``.

    Intervals of the suffix order hold the suffixes with a common prefix. From
    those of one length, backward extension by every byte gives all of the next
    length: the transform maps each interval's suffixes that follow the same
    byte to neighbours.
    """
    order = suffix_order(data, ends)
    before = data[order - 1].astype(np.int16)  # the transform; the byte before the first is the last end
    # The k-th suffix preceded by a byte goes to the k-th suffix that begins with it. Each end
    # begins a suffix of its own, in the order of the strings they end, not of those that follow.
    is_end = before == 0
    source = np.argsort(np.where(is_end, 0, before), kind="stable")
    ended = int(is_end.sum())
    source[:ended] = source[:ended][np.argsort((order[source[:ended]] - 1) % len(data))]
    byte = before[source]
    border = np.append(True, byte[1:] != byte[:-1])
    border[:ended] = True
    apart, interval = border.copy(), np.empty(len(data), dtype=np.int32)
    for level in range(length - 1):
        np.take(np.cumsum(apart, dtype=np.int32), source, out=interval, mode="clip")
        np.not_equal(interval[1:], interval[:-1], out=apart[1:])
        apart |= border
        if level % 8 == 0 and apart.all():
            return np.zeros(0, dtype=np.int64)
    begins = np.flatnonzero(apart)
    earliest = np.minimum.reduceat(order, begins)
    sizes = np.diff(np.append(begins, len(order)))
    return np.sort(order[order != np.repeat(earliest, sizes)])


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Covered spans (key, low, high) from different runs (anchor, key, start, bytes) in that order.

    A chunk ends between anchors. If one anchor's runs fill a chunk, those with
    a string not seen before go on to the next chunk, ahead of it.
    """

    def settle(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        key, start = (rows.column(c).to_numpy().astype(np.int64) for c in ("key", "start"))
        strings = rows.column("bytes").combine_chunks().cast(pa.large_binary())
        ended = pc.binary_join_element_wise(strings, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\0", pa.large_binary()))
        _, offsets, raw = ended.buffers()
        first = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
        # 0 ends the strings, so their own bytes move up by one; 0xFF never occurs in UTF-8.
        data = np.frombuffer(raw, np.uint8)[first[0] : first[-1]] + np.uint8(1)
        first = first - first[0]
        data[first[1:] - 1] = 0
        found = repeated_starts(data, np.repeat(first[1:] - 1, np.diff(first)), length)
        opened = np.flatnonzero(np.append(True, np.diff(found) != 1))[: len(found)]
        low, high = found[opened], found[np.append(opened[1:], len(found))[: len(opened)] - 1] + length
        owner = np.searchsorted(first, low, "right") - 1
        shift = start[owner] - first[owner]
        repeated = np.bincount(np.searchsorted(first, found, "right") - 1, minlength=len(rows))
        spans = pa.RecordBatch.from_arrays([pa.array(c) for c in (key[owner], low + shift, high + shift)], names=["key", "low", "high"])
        return spans, rows.filter(pa.array(repeated < np.diff(first) - length))  # a run of n bytes has n + 1 - length strings

    waiting: list[pa.Table] = []
    held = 0
    for batch in batches:
        for piece in slices(iter([batch]), "bytes", CHUNK_BYTES // 2):
            waiting.append(pa.Table.from_batches([piece]))
            held += piece.column("bytes").nbytes
            if held < CHUNK_BYTES:
                continue
            rows = pa.concat_tables(waiting)
            anchor = rows.column("anchor").to_numpy()
            cut = int(np.flatnonzero(anchor == anchor[-1])[0])
            if cut:
                yield settle(rows.slice(0, cut))[0]
                rows = rows.slice(cut)
            else:
                spans, rows = settle(rows)
                yield spans
            waiting, held = [rows], rows.column("bytes").nbytes if cut else 0
    if waiting:
        yield settle(pa.concat_tables(waiting))[0]


def _frequent_anchors(source: DataFrame, length: int) -> np.ndarray:
    """Anchors with about ``FREQUENT`` runs and more, by a sample of the documents."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(anchored_runs(batch.column("text"), length)["anchor"])], names=["anchor"])

    sample = source.filter(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n"))
    return np.array([row["anchor"] for row in counts.filter(F.col("n") * SAMPLED >= FREQUENT).collect()], dtype=np.int64)


def pieces_of_runs(data: np.ndarray, start: np.ndarray, anchor: np.ndarray, run: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Neighbouring strings that lie alike around their anchor, as pieces: first, content, core, strings.

    The strings begin at ``start`` in ``data`` and have an anchor and the number of
    a run each. A piece has up to PIECE of them. ``first`` numbers the piece's
    first string, ``strings`` has the hashes of all. Equal strings are in pieces with
    an equal ``core``, the bytes that all strings of such a piece have in common.
    """
    prefix = prefix_hashes(data)
    every = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix, every, every + ANCHOR).view(np.int64)
    offset = np.zeros(len(start), dtype=np.int64)  # from a string's start to its anchor
    for k in range(length - ANCHOR, -1, -1):
        offset[hashes[start + k] == anchor] = k
    place, part = start + offset, offset // PIECE
    first = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(place) != 0) | (np.diff(part) != 0)))[: len(start)]
    last = np.append(first[1:], len(start))[: len(first)] - 1
    core = place[first] - PIECE * part[first]
    content = span_hashes(prefix, start[first], start[last] + length) + (last - first).astype(np.uint64)
    return {
        "first": first,
        "content": mixed(content).view(np.int64),
        "core": mixed(span_hashes(prefix, core, core + length - PIECE + 1) + part[first].astype(np.uint64)).view(np.int64),
        "strings": span_hashes(prefix, start, start + length).view(np.int64),
    }


def _repeated(rows: DataFrame, same: str) -> DataFrame:
    """The ``rows`` (key, low, anchor, ...) that others equal in ``same``, with ``first``, the first place of these.

    The first places of very common ones go to all tasks, so that their rows needn't
    meet. ``rows`` are read several times.
    """
    found = rows.groupBy("anchor", same).agg(F.min(F.struct("key", "low")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    common = F.broadcast(found.filter(F.col("n") >= FREQUENT).drop("n"))
    others = found.filter(F.col("n") < FREQUENT).drop("n")
    on = ["anchor", same]
    return rows.join(common, on).unionByName(rows.join(common, on, "left_anti").join(others, on))


def _covered_by_parts(source: DataFrame, placed: DataFrame, frequent: Broadcast, length: int) -> DataFrame:
    """Covered spans (key, low, high) of the runs with frequent anchors. ``placed``: the texts, shuffled by key.

    A run equal to an earlier one is covered whole. Only the different runs, each
    at its first place, are taken apart into pieces, and a piece equal to an
    earlier one is covered whole too. Of the different pieces, only those whose
    core occurs again can have a repeated string, and are taken apart into strings.
    """

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = anchored_runs(batch.column("text"), length)
            picked = np.isin(found["anchor"], frequent.value)
            keys = batch.column("key").take(pa.array(found["text"][picked]))
            names = ["anchor", "content", "start", "count"]
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(found[c][picked].astype(np.int64)) for c in names)], names=["key", *names])

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = joined_bytes(batch.column("text"))
            lists = batch.column("runs")
            found = lists.flatten()
            start, count, anchor = (np.asarray(found.field(c)) for c in ("start", "count", "anchor"))
            run = np.repeat(np.arange(len(count)), count)
            text_of = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(lists)))[run]
            own = np.arange(len(run)) - (np.cumsum(count) - count)[run] + start[run]
            made = pieces_of_runs(data, bounds[text_of] + own, anchor[run], run, length)
            first = made["first"]
            strings = pa.ListArray.from_arrays(pa.array(np.append(first, len(run)), pa.int32()), pa.array(made["strings"]))
            columns = [own[first], anchor[run][first], made["content"], made["core"]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(text_of[first])), *map(pa.array, columns), strings],
                names=["key", "low", "anchor", "content", "core", "strings"],
            )

    found = source.select("key", "text").mapInArrow(runs_of, "key long, anchor long, content long, start long, count long").checkpoint()
    first_run = found.groupBy("anchor", "content", "count").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n"))
    again = found.join(first_run.filter("n > 1").drop("n"), ["anchor", "content", "count"]).filter(F.struct("key", "start") != F.col("first"))
    whole = again.select("key", F.col("start").alias("low"), (F.col("start") + F.col("count") + (length - 1)).alias("high"))
    different = first_run.select("first.key", F.struct("first.start", "count", "anchor").alias("run")).groupBy("key").agg(F.collect_list("run").alias("runs"))
    pieces = (
        placed.join(different, "key")
        .select("id", "key", "text", "runs")
        .mapInArrow(pieces_of, "key long, low long, anchor long, content long, core long, strings array<long>")
        .checkpoint()
    )

    place = F.struct("key", "low")
    equal = _repeated(pieces, "content").filter(place != F.col("first"))
    equal = equal.select("key", "low", (F.col("low") + F.size("strings") + (length - 1)).alias("high"))
    columns = F.struct("key", "low", "core", "strings")
    unlike = pieces.groupBy("anchor", "content").agg(F.min(columns).alias("piece")).select("anchor", "piece.*").checkpoint()
    strings = (
        _repeated(unlike, "core")
        .select("key", "low", "anchor", F.posexplode("strings").alias("place", "string"))
        .select("key", (F.col("low") + F.col("place")).alias("low"), "anchor", "string")
        .checkpoint()
    )
    single = _repeated(strings, "string").filter(place != F.col("first"))
    return whole.union(equal).union(single.select("key", "low", (F.col("low") + length).alias("high")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Every document without what occurs earlier: key, n_bytes, n_removed, n_spans and kept (binary).

    Texts count as UTF-8 bytes, a null one as empty. Strings never reach across
    documents and are judged on the texts as given, not on what is left of
    them. ``n_spans`` counts the maximal removed pieces. What is kept can begin
    or end inside a character. Keys are whole numbers. Rows with one key are
    documents of their own, and so are those with a null key, which come last.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    # No row id is null; the filter that inner joins add would give each join a shuffle of its own.
    source = with_row_ids(given, "id", "key").filter("key is not null")

    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_anchors(source, length))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = anchored_runs(batch.column("text"), length)
            if len(frequent.value):
                rare = ~np.isin(found["anchor"], frequent.value)
                found = {name: values[rare] for name, values in found.items()}
            keys = batch.column("key").take(pa.array(found.pop("text")))
            types = {"anchor": pa.int64(), "content": pa.int64(), "start": pa.int32(), "count": pa.int32(), "twice": pa.bool_()}
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(found[c].astype(t.to_pandas_dtype())) for c, t in types.items())], names=["key", *types])

    # Both joins below read the texts from this one shuffle, which takes the same columns in both.
    placed = source.repartition("key")
    shared = (
        source.mapInArrow(find, "key long, anchor long, content long, start int, count int, twice boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key", "start")
        .mapInPandas(_met_again, "key long, start int, count int, anchor long, twice boolean, covered boolean")
    )
    by_text = shared.groupBy("key").agg(F.collect_list(F.struct("start", "count", "anchor", "covered")).alias("runs"))
    compared = by_text.withColumn("runs", F.filter("runs", lambda r: ~r["covered"])).filter(F.size("runs") > 0)
    equal = F.transform(
        F.filter("runs", lambda r: r["covered"]),
        lambda r: F.struct(r["start"].cast("long").alias("low"), (r["start"] + r["count"] + (length - 1)).cast("long").alias("high")),
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = joined_bytes(batch.column("text"))
            lists = batch.column("runs")
            found = lists.flatten()
            text_of = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(lists)))
            start, count = (np.asarray(found.field(c)).astype(np.int64) for c in ("start", "count"))
            low = bounds[text_of] + start
            ends = low + count + length - 1
            limits = np.stack([low, ends], axis=1).ravel()
            picked, begins = runs(limits, np.arange(len(low)) * 2)
            offsets, content = pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data[picked])
            strings = pa.BinaryArray.from_buffers(pa.binary(), len(low), [None, offsets, content])
            yield pa.RecordBatch.from_arrays(
                [found.field("anchor"), batch.column("key").take(pa.array(text_of)), found.field("start"), strings],
                names=["anchor", "key", "start", "bytes"],
            )

    spans = (
        placed.join(compared, "key")
        .select("id", "key", "text", "runs")
        .mapInArrow(cut_out, "anchor long, key long, start int, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key", "start")
        .mapInArrow(lambda batches: _covered(batches, length), "key long, low long, high long")
    )
    if len(frequent.value):
        spans = spans.unionByName(_covered_by_parts(source, placed, frequent, length))
    found = spans.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("found"))
    no_spans = F.array().cast("array<struct<low:long,high:long>>")
    covered = F.sort_array(F.concat(F.coalesce("equal", no_spans), F.coalesce("found", no_spans)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for content, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                whole = (content.as_py() or "").encode()
                kept, at, removed, number = [], 0, 0, 0
                for span in found or ():
                    low, high = span["low"], span["high"]
                    if low > at or not number:
                        kept.append(whole[at:low])
                        number += 1
                        at = low
                    removed += max(high - at, 0)
                    at = max(at, high)
                rows.append((len(whole), removed, number, b"".join([*kept, whole[at:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        placed.join(by_text.select("key", equal.alias("equal")), "key", "left")
        .join(found, "key", "left")
        .select("id", "text", covered.alias("spans"))
        .mapInArrow(keep, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", key)
    )
