"""Join texts whose sets of word n-grams overlap, and group them.

Texts are compared as sets of shingles (n-grams of lower-cased words). Two texts
link when ``100 * shared >= percent * all`` of their shingles. Candidates come
from prefix filtering: with its rarest shingles first, a text need only be
looked at where it shares one of its first few with another. Filters on length,
position and suffix then leave few pairs, whose sets are compared once each.

Texts with equal word sequences stand in the join as one *node*, identified by a
64-bit hash of the sequence, and so do all steps up to the last one.

Pairs that pass the filters join texts into clusters, and a cluster's sets are
compared. Both for the filters of very common shingles (a text copied thousands
of times, each copy edited a little) and in large clusters, that happens in
blocks of bounded size, which report only what connects them. So no task and no
step holds or emits all pairs of a large group. A large cluster is compared
within its blocks first; between blocks, only texts outside its largest
component so far are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, local_roots
from marketlens.llm.textarrays import mixed, slices, words_of

BUCKETS = 1 << 16  # of the frequency table
CLASS_SHINGLES = 12  # most shingles of a text for each class of the suffix filter, on average
PAIRED = 64  # texts that share a shingle are paired at once up to this number, in blocks above
FILTERED = 2000  # texts of such a block
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 400_000
HUBS = 16  # texts of a cluster, about, that are compared in each of its blocks
SENT_KEYS = 4_000_000  # most keys, of 8 bytes each, that go to every executor
PLACES = "array<struct<low:int,high:int>>"


@dataclass
class ShingleSets:
    """The distinct shingles of several texts, text by text and rarest first."""

    shingles: np.ndarray
    first: np.ndarray  # where each text's begin
    nodes: np.ndarray  # hash of each text's word sequence; 0 without words


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles with the number of their text, and the hash of each text's word sequence."""
    found = words_of(texts, lower=True)
    hashed, counts, text_of = found.hashes(), found.counts, found.text_of
    starts = np.flatnonzero(text_of[words - 1 :] == text_of[: len(text_of) - words + 1]) if len(hashed) >= words else np.zeros(0, np.int64)
    shingles = hashed[starts]
    for k in range(1, words):
        shingles = mixed(shingles * np.uint64(3) + hashed[starts + k])
    place = np.arange(len(hashed)) - found.first[text_of]
    placed = mixed(hashed + mixed(place.astype(np.uint64) + np.uint64(1)))
    sums = np.append(np.uint64(0), np.cumsum(placed, dtype=np.uint64))
    nodes = mixed(sums[found.first[1:]] - sums[found.first[:-1]] + counts.astype(np.uint64))
    nodes[counts == 0] = 0
    short = np.flatnonzero((counts > 0) & (counts < words))  # the whole sequence is the only shingle
    return np.append(shingles, nodes[short]), np.append(text_of[starts], short), nodes


def shingle_sets(texts: pa.Array, words: int, frequency: np.ndarray) -> ShingleSets:
    shingles, text_of, nodes = _shingles(texts, words)
    common = frequency[(shingles & np.uint64(BUCKETS - 1)).astype(np.int64)]
    order = np.lexsort((shingles, (text_of << 40) + np.minimum(common, (1 << 40) - 1)))
    shingles, text_of = shingles[order], text_of[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1]))[: len(shingles)]
    shingles, text_of = shingles[new], text_of[new]
    return ShingleSets(shingles, np.searchsorted(text_of, np.arange(len(texts) + 1)), nodes)


def shingle_frequencies(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur in all texts.

    The table has a fixed size, so that it can go to every executor. Rare
    shingles share buckets as the corpus grows, but those that matter, in a
    noticeable part of all texts, still stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches, "text"):
            shingles = _shingles(batch.column("text"), words)[0]
            total += np.bincount((shingles & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most BUCKETS rows
    frequency = np.zeros(BUCKETS, dtype=np.int64)
    frequency[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return frequency


def _least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size must share with any set it links to."""
    return -(-size * percent // 100)


def _prefixes(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """key, node, size, classes (of all shingles, for the suffix filter) and prefix of every text."""
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, text, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words, frequency.value)
            sizes = np.diff(sets.first)
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(text_of)) - sets.first[text_of]
            wanted = np.where(sizes > 0, sizes - _least_shared(sizes, percent) + 1, 0)
            prefix = sets.shingles[place < wanted[text_of]].view(np.int64)
            # Classes are the leading bits of a shingle's hash, the more of them the more shingles a text has.
            bits = np.ceil(np.log2(np.maximum(sizes / CLASS_SHINGLES, 1))).astype(np.int64)
            begins = np.append(0, np.cumsum(1 << bits))
            kind = begins[text_of] + (sets.shingles >> np.uint64(32) >> (32 - bits[text_of]).astype(np.uint64)).astype(np.int64)
            classes = np.bincount(kind, minlength=begins[-1]).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sets.nodes.view(np.int64), mask=sizes == 0),
                    pa.array(sizes, pa.int64()),
                    pa.array([classes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(wanted)), pa.int32()), pa.array(prefix)),
                ],
                names=[key, "node", "size", "classes", "prefix"],
            )

    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, node long, size long, classes binary, prefix array<long>")


def _may_link(size_a: np.ndarray, size_b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray, percent: int) -> np.ndarray:
    """Length and positional filter. The rests count a text's shingles from a shared one on.

    At most as many of them are shared as the shorter rest has.
    """
    needed = -(-(size_a + size_b) * percent // (100 + percent))
    return (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)) & (np.minimum(rest_a, rest_b) >= needed)


def _pairs_of_shared(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """From rows (shingle, node, size, place) sorted by shingle: pairs of nodes that share one and may link.

    Pairs have a null shingle. The rows of shingles that more than PAIRED texts
    share are passed on: a is then the node, and b null.
    """
    columns = ["shingle", "a", "b", "size", "place"]

    def passed_on(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.rename(columns={"node": "a"}).assign(b=None)[columns]

    def paired(rows: pd.DataFrame, starts: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        node, size, place = (rows[c].to_numpy() for c in ("node", "size", "place"))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for count in np.unique(counts[(counts > 1) & (counts <= PAIRED)]).tolist():
            a, b = np.triu_indices(count, 1)
            at = starts[counts == count][:, None]
            left.append((at + a).ravel())
            right.append((at + b).ravel())
        x, y = np.concatenate(left), np.concatenate(right)
        good = _may_link(size[x], size[y], size[x] - place[x], size[y] - place[y], percent) & (node[x] != node[y])
        a, b = node[x[good]], node[y[good]]
        pairs = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()
        return pairs.assign(shingle=None, size=None, place=None)[columns]

    held: pd.DataFrame | None = None  # the last shingle's rows so far, PAIRED at most
    common: int | None = None  # the last shingle, if it has more
    for rows in batches:
        if common is not None:
            more = rows["shingle"] == common
            yield passed_on(rows[more])
            rows = rows[~more]
        if held is not None:
            rows = pd.concat([held, rows], ignore_index=True)
        if not len(rows):
            continue
        shingle = rows["shingle"].to_numpy()
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        counts = np.diff(np.append(starts, len(shingle)))
        many = counts > PAIRED
        yield passed_on(rows[np.repeat(many, counts)])
        held, common = (None, int(shingle[-1])) if many[-1] else (rows.iloc[starts[-1] :], None)
        yield paired(rows, starts[:-1], counts[:-1])
    if held is not None:
        yield paired(held, np.zeros(1, np.int64), np.array([len(held)]))


def _counts_by_class(packed: pd.Series, classes: int) -> np.ndarray:
    """Shingles of each text in each of ``classes`` classes; finer ones are put together."""
    return np.stack([np.frombuffer(v, np.uint16).reshape(classes, -1).sum(axis=1, dtype=np.int32) for v in packed])


def _passes_suffix_filter(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Drop pairs whose shingles differ too much in number in some classes to share enough of them."""
    for rows in batches:
        classes = np.minimum(rows["classes_a"].str.len(), rows["classes_b"].str.len()) // 2
        for count, alike in rows.groupby(classes):
            for start in range(0, len(alike), 1000):  # long texts have many classes
                part = alike.iloc[start : start + 1000]
                a, b = (_counts_by_class(part[c], int(count)) for c in ("classes_a", "classes_b"))
                shared = np.minimum(a, b).sum(axis=1)
                yield part[100 * shared >= percent * (a.sum(axis=1) + b.sum(axis=1) - shared)][["a", "b"]]


def _connected_by_filters(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect all texts of a block pair between which all filters leave a way."""
    group = group.sort_values("size", ignore_index=True)
    node, size, block = (group[c].to_numpy() for c in ("node", "size", "block"))
    rest, classes = size - group["place"].to_numpy(), group["classes"].str.len().to_numpy() // 2
    across = block.min() != block.max()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    longest = np.searchsorted(size, size * 100 // percent, "right")
    begin, counts = 0, np.zeros((0, 0), np.int32)
    for i in range(len(node)):
        if i == 0 or classes[i] != classes[i - 1]:  # for texts with this many classes, and longer ones that they may link to
            last = int(np.searchsorted(classes, classes[i], "right")) - 1
            begin, counts = i, _counts_by_class(group["classes"].iloc[i : longest[last]], int(classes[i]))
        j = np.arange(i + 1, longest[i])
        j = j[_may_link(size[i], size[j], rest[i], rest[j], percent) & ((block[j] != block[i]) | (not across))]
        shared = np.minimum(counts[i - begin], counts[j - begin]).sum(axis=1)
        j = j[100 * shared >= percent * (size[i] + size[j] - shared)]
        left.append(np.full(len(j), i))
        right.append(j)
    roots = local_roots(len(node), np.concatenate(left), np.concatenate(right))
    joined = np.flatnonzero(roots != np.arange(len(node)))
    return pd.DataFrame({"a": node[joined], "b": node[roots[joined]]})


def _in_blocks(members: DataFrame, blocks: DataFrame, group: str) -> DataFrame:
    """Give each member of a group a block, and repeat it for each pair (low, high) of its group's blocks."""
    return (
        members.join(blocks, group)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def linked_in_block(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of sets that link, by exact comparison.

    ``sides`` is 0 or 1 for each set. If both occur, only pairs across count.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    owner, column = owner[several], renumbered[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        shared += present @ present.T
    union = sizes[:, None] + sizes[None, :] - shared
    links = np.triu(100 * shared.astype(np.float64) >= percent * union.astype(np.float64), 1)
    if sides.min() != sides.max():
        links &= sides[:, None] != sides[None, :]
    return np.nonzero(links)


def _clusters(prefixes: DataFrame, percent: int) -> DataFrame:
    """node and cluster of all nodes that may link; links never leave a cluster."""
    nodes = prefixes.filter("node is not null").select("node", "size", "classes").dropDuplicates(["node"])
    rows = prefixes.select("node", "size", F.posexplode("prefix").alias("place", "shingle")).select("shingle", "node", "size", "place")
    found = (
        rows.repartition("shingle")
        .sortWithinPartitions("shingle")
        .mapInPandas(lambda batches: _pairs_of_shared(batches, percent), "shingle long, a long, b long, size long, place int")
        .distinct()
        .checkpoint()
    )
    paired = (
        found.filter("shingle is null")
        .join(nodes.select(F.col("node").alias("a"), F.col("classes").alias("classes_a")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("classes").alias("classes_b")), "b")
        .mapInPandas(lambda batches: _passes_suffix_filter(batches, percent), "a long, b long")
    )
    common = found.filter("shingle is not null").select("shingle", F.col("a").alias("node"), "place")
    blocks = common.groupBy("shingle").agg(F.ceil(F.count("*") / FILTERED).cast("int").alias("blocks"))
    connected = (
        _in_blocks(common, blocks, "shingle")
        .join(nodes, "node")
        .groupBy("shingle", "low", "high")
        .applyInPandas(lambda group: _connected_by_filters(group, percent), "a long, b long")
    )
    return connected_components(paired.union(connected)).withColumnRenamed("component", "cluster")


def _blocks_for(size: str) -> Column:
    """Blocks that a group of texts needs."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(size) / BLOCK_SHINGLES)).cast("int")


def _within_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Place each text in one block of its cluster, and a few hubs in all of them.

    The hubs tie the blocks' components together, so that a large group of near
    copies mostly becomes one component here, at a cost in proportion to its size.
    """
    hubs = F.greatest(F.lit(1), F.least(F.lit(HUBS), F.floor(F.col("texts") / (4 * F.col("blocks")))))
    is_hub = F.pmod(F.xxhash64("node", F.lit("hub")), F.col("texts")) < hubs
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("places", F.transform(F.when(is_hub, every).otherwise(F.array("block")), lambda b: F.struct(b.alias("low"), b.alias("high"))))
        .drop("size", "texts", "blocks")
    )


def _between_blocks(members: DataFrame, blocks: DataFrame, linked: DataFrame) -> DataFrame:
    """Place the texts of clusters with several blocks so that every pair meets that may still join components.

    These are the pairs with a text outside the cluster's largest component.
    Such texts have the first blocks; the largest component's go only to those.
    """
    known = (
        members.join(blocks.filter("blocks > 1"), "cluster")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    largest = (
        known.groupBy("cluster", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("cluster")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    known = known.join(largest, "cluster").withColumn("outside", F.col("component") != F.col("largest"))
    outside = known.filter("outside").groupBy("cluster").agg(_blocks_for("size").alias("first"))
    hashed = F.xxhash64("node")
    block = F.when(F.col("outside"), F.pmod(hashed, F.col("first"))).otherwise(F.col("first") + F.pmod(hashed, F.col("blocks")))
    others = F.sequence(F.lit(0), F.col("first") - 1 + F.when(F.col("outside"), F.col("blocks")).otherwise(0))
    return (
        known.join(outside, "cluster")
        .withColumn("block", block.cast("int"))
        .withColumn("places", F.transform(others, lambda o: F.struct(F.least("block", o).alias("low"), F.greatest("block", o).alias("high"))))
        .select(*members.drop("size").columns, "block", "places")
    )


def components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group all texts that are linked, directly or through others: key, n_shingles and component_id.

    Shingles are sequences of ``words`` words; a shorter text is one shingle. A
    component is named after the smallest key in it. Null texts and texts
    without words have no shingles and form components of their own. Keys are
    whole numbers; rows with equal text are always in one component.
    """
    prefixes = _prefixes(docs, key, text, words, percent).checkpoint()
    clusters = _clusters(prefixes, percent)
    members = (
        prefixes.filter("node is not null")
        .groupBy("node")
        .agg(F.min(key).alias(key), F.first("size").alias("size"))
        .join(clusters, "node")
        .checkpoint()
    )
    blocks = members.groupBy("cluster").agg(F.count("*").alias("texts"), _blocks_for("size").alias("blocks"))
    flat = np.zeros(BUCKETS, dtype=np.int64)  # any order will do here

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words, flat)
            packed = [sets.shingles[a:b].tobytes() for a, b in zip(sets.first[:-1], sets.first[1:])]
            names = ["node", "cluster", "block", "places"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(packed, pa.binary())], names=[*names, "shingles"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        across = (group["low"] != group["high"]) & (group["block"] == group["high"])
        a, b = linked_in_block(sets, across.to_numpy().astype(np.int8), percent)
        nodes = group["node"].to_numpy()
        roots = local_roots(len(nodes), a, b)
        joined = np.flatnonzero(roots != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[joined], "b": nodes[roots[joined]]})

    def links(placed: DataFrame) -> DataFrame:
        """Links between the texts that meet in a place (low, high)."""
        texts = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
        if placed.count() <= SENT_KEYS:  # spares the shuffle of all other texts
            texts = texts.join(F.broadcast(placed.select(key)), key, "left_semi")
        return (
            texts.join(placed, key)
            .select("text", "node", "cluster", "block", "places")
            .mapInArrow(sets_of, f"node long, cluster long, block int, places {PLACES}, shingles binary")
            .select("node", "cluster", "block", "shingles", F.inline("places"))
            .groupBy("cluster", "low", "high")
            .applyInPandas(compare, "a long, b long")
        )

    linked = connected_components(links(_within_blocks(members, blocks)))
    rest = _between_blocks(members, blocks, linked).checkpoint()
    if not rest.isEmpty():
        linked = connected_components(linked.toDF("a", "b").union(links(rest)))
    named = prefixes.select(F.col(key), "size", "node").join(linked, "node", "left")
    labelled = named.select(key, "size", F.coalesce("component", "node").alias("label"))
    smallest = labelled.filter("label is not null").groupBy("label").agg(F.min(key).alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        key, F.col("size").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id")
    )
