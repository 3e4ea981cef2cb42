"""Conversations that begin alike, as a trie: what each shared beginning has in common and would save.

Conversations are sorted by their turns, which puts all that begin alike next to
each other, and cut into shards of bounded size. In a shard, turns become dense
ids and the conversations a double-array trie, which is traversed for the figures
of every node. Only nodes on the way to a shard's first or last conversation can
reach into other shards: these upper nodes' figures are merged globally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path

WIDTH = 16  # bytes of a turn's digest
SHARD_TURNS = 1 << 19
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Trie:
    """A double-array trie of sequences of dense ids.

    From node s, id t leads to ``base[s] + t`` if ``check`` there is s. Node 0 is the root.
    """

    def __init__(self, ids: np.ndarray, first: np.ndarray) -> None:
        """Pack the sequences ``ids[first[i]:first[i + 1]]``, level by level."""
        self.width = int(ids.max(initial=0)) + 1
        self.base, self.check, self.taken = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        self._grow(len(ids) + self.width + 1)
        self.taken[0] = True
        self._free = self._crowded = 1
        self.levels = []  # nodes by depth, from 1
        lengths = np.diff(first)
        rows = np.flatnonzero(lengths > 0)
        nodes, visits = np.zeros(len(rows), np.int64), [(np.arange(len(lengths)), np.zeros(len(lengths), np.int64))]
        while len(rows):
            depth = len(self.levels)
            here = ids[first[rows] + depth]
            self.levels.append(self._pack(np.unique(nodes * self.width + here)))
            nodes = self.step(nodes, here)
            visits.append((rows, nodes))
            deeper = lengths[rows] > depth + 1
            rows, nodes = rows[deeper], nodes[deeper]
        self.rows, self.nodes = (np.concatenate(x) for x in zip(*visits))  # every sequence at each of its nodes, by depth

    def _grow(self, size: int) -> None:
        more = max(size - len(self.taken), len(self.taken))
        self.base = np.append(self.base, np.zeros(more, np.int64))
        self.check = np.append(self.check, np.full(more, -1))
        self.taken = np.append(self.taken, np.zeros(more, bool))

    def _gaps(self, count: int) -> np.ndarray:
        """The first free places."""
        reach = 2 * count + 64
        while True:
            gaps = np.flatnonzero(~self.taken[self._free : self._free + reach])[:count] + self._free
            if len(gaps) == count:
                self._free = int(gaps[-1]) + 1 if count else self._free
                return gaps
            if self._free + reach >= len(self.taken):
                self._grow(self._free + 2 * reach)
            reach *= 2

    def _fit(self, children: np.ndarray) -> int:
        """A base at which all children meet free places, searched in ever longer steps."""
        start = at = max(self._crowded, self._free) - int(children[0])
        step = 1
        while True:
            if at + self.width > len(self.taken):
                self._grow(at + 2 * self.width)
            if not self.taken[at + children].any():
                break
            at, step = at + step, step + step // 16 + (step < 16)
        if at - start > 1 << 12:
            self._crowded += (at - start) // 2
        return at

    def _pack(self, edges: np.ndarray) -> np.ndarray:
        """Place the children of one level's nodes. ``edges``: ``node * width + id``, in order. Returns the children."""
        parents, ids = edges // self.width, edges % self.width
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        ends = np.append(begins[1:], len(edges))
        several = ends - begins > 1
        for a, b in zip(begins[several].tolist(), ends[several].tolist()):
            at = self._fit(ids[a:b])
            self.base[parents[a]] = at
            self.taken[at + ids[a:b]] = True
        alone = begins[~several]
        gaps = self._gaps(len(alone))  # an only child fits anywhere
        self.taken[gaps] = True
        self.base[parents[alone]] = gaps - ids[alone]
        children = self.base[parents] + ids
        self.check[children] = parents
        return children

    def step(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Where the ids lead from the nodes; -1: nowhere."""
        to = self.base[nodes] + ids
        inside = np.where((to > 0) & (to < len(self.check)), to, 0)
        return np.where((inside > 0) & (self.check[inside] == nodes), to, -1)


def _dense_ids(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the different 16-byte digests: the number of each, and one place of each number."""
    halves = digests.view(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.ones(len(order), bool)
    new[1:] = (halves[order[1:]] != halves[order[:-1]]).any(axis=1)
    ids = np.empty(len(order), np.int64)
    ids[order] = np.cumsum(new) - 1
    return ids, order[new]


def shard_figures(conversations: np.ndarray, digests: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """Figures of the trie nodes of consecutive conversations, which are sorted by their turns, then by id.

    Nodes that may reach into other shards have a ``key`` and partial figures,
    which leave out children that have keys themselves. Their children have that
    key as ``parent_key``.
    """
    ids, at = _dense_ids(digests)
    trie = Trie(ids, first)
    count = len(trie.check)
    members = np.bincount(trie.nodes, minlength=count)
    smallest = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(smallest, trie.nodes, conversations[trie.rows])
    nodes = np.concatenate([np.zeros(1, np.int64), *trie.levels])
    depth = np.repeat(np.arange(len(trie.levels) + 1), [1, *map(len, trie.levels)])
    parent = trie.check[nodes]  # of the root: -1
    size = np.zeros(count, np.int64)
    size[nodes[1:]] = sizes[at][nodes[1:] - trie.base[parent[1:]]]

    # Upper nodes, in order of depth: those of the first and of the last conversation.
    keys: dict[int, bytes] = {}
    for row in (0, len(conversations) - 1):
        digest = hashlib.blake2b(digest_size=WIDTH)
        turns = digests[first[row] : first[row + 1]]
        for k, node in enumerate(trie.nodes[trie.rows == row].tolist()):
            if k:
                digest.update(turns[k - 1].tobytes())
            keys[node] = digest.digest()
    upper = np.zeros(count, bool)
    upper[list(keys)] = True

    children = np.zeros(count, np.int64)
    np.add.at(children, parent[1:][~upper[nodes[1:]]], 1)
    leaves = np.where(upper, 0, children == 0).astype(np.int64)
    saved = np.where(upper, 0, (members - 1) * size)
    for level in reversed(trie.levels):
        level = level[~upper[level]]
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    # Conversations that end in a node have equal turns, so they follow each other, in order of their ids.
    end = np.zeros(len(conversations), np.int64)
    end[trie.rows] = trie.nodes  # the deepest comes last
    begins = np.flatnonzero(np.diff(end, prepend=-1))
    ends: dict[int, str] = {}
    for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(end)]):
        listed = ",".join(map(str, conversations[a:b].tolist()))
        ends[int(end[a])] = listed if upper[end[a]] else hashlib.sha256(listed.encode()).hexdigest()
    first_end = {int(end[a]): int(conversations[a]) for a in begins.tolist() if upper[end[a]]}

    listed = nodes.tolist()
    above = [int(p) if p >= 0 and upper[p] else None for p in parent.tolist()]
    return pa.table(
        {
            "key": pa.array([keys.get(n) for n in listed], pa.binary()),
            "parent_key": pa.array([None if p is None else keys[p] for p in above], pa.binary()),
            "conversation": smallest[nodes],
            "depth": depth,
            "parent": pa.array(smallest[np.maximum(parent, 0)], mask=(parent < 0) | upper[np.maximum(parent, 0)]),
            "n_convs": members[nodes],
            "n_children": children[nodes],
            "n_leaves": leaves[nodes],
            "saved": saved[nodes],
            "size": size[nodes],
            "first_end": pa.array([first_end.get(n) for n in listed], pa.int64()),
            "ends": pa.array([ends.get(n, None if upper[n] else NO_ENDS) for n in listed], pa.string()),
        }
    )


FIGURES = (
    "key binary, parent_key binary, conversation long, depth long, parent long, n_convs long, "
    "n_children long, n_leaves long, saved long, size long, first_end long, ends string"
)


def _shards(most_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def figures() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            paths = pc.fill_null(table.column("path").combine_chunks().cast(pa.large_binary()), b"")
            lengths = pc.binary_length(paths).to_numpy(zero_copy_only=False) // WIDTH
            digests = np.frombuffer(b"".join(paths.to_pylist()), np.uint8).reshape(-1, WIDTH)
            sizes = table.column("sizes").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            ids = table.column("conversation").to_numpy()
            yield from shard_figures(ids, digests, np.append(0, np.cumsum(lengths)), sizes).to_batches(10_000)

        waiting, turns = [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                waiting.append(batch.slice(start, 1000))
                turns += len(waiting[-1].column("sizes").flatten())
                if turns >= most_turns:
                    yield from figures()
                    waiting, turns = [], 0
        if waiting and sum(map(len, waiting)):
            yield from figures()

    return run


def _merged_upwards(upper: pd.DataFrame) -> pd.DataFrame:
    """Complete the figures of the upper nodes, each with those of the upper nodes below it."""
    upper = upper.sort_values("depth", ignore_index=True)
    place = {bytes(k): i for i, k in enumerate(upper["key"])}
    parent = [-1 if p is None else place[bytes(p)] for p in upper["parent_key"]]
    children, leaves = upper["n_children"].tolist(), upper["n_leaves"].tolist()
    saved = (upper["saved"] + (upper["n_convs"] - 1) * upper["size"]).tolist()
    for i in reversed(range(len(upper))):
        leaves[i] = leaves[i] or 1  # without leaves below, it is one
        if parent[i] >= 0:
            children[parent[i]] += 1
            leaves[parent[i]] += leaves[i]
            saved[parent[i]] += saved[i]
    ids = upper["conversation"].tolist()
    above = pd.array([pd.NA if p < 0 else ids[p] for p in parent], dtype="Int64")
    return upper.assign(parent=above, n_children=children, n_leaves=leaves, saved=saved)[
        ["key", "conversation", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved"]
    ]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which follow each other in order; one piece is in memory at a time."""
    current, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, piece in zip(batch.column("key").to_pylist(), batch.column("ends")):
            if key != current:
                if digest is not None:
                    keys.append(current)
                    found.append(digest.hexdigest())
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], names=["key", "ends"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends"])


def conversation_paths(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: conversation, path (16 bytes for each turn) and sizes (characters of each text).

    Turns are in the order of ``turn``, null first; those of equal number in the
    order of a digest of their content, so that reruns agree. A null role or text
    is an empty one. Rows without a conversation are left out.
    """
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    content = F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said).cast("binary"))
    known = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"),
        F.struct(F.col(turn).alias("turn"), content.alias("digest"), F.length(said).alias("size")).alias("said"),
    )
    listed = known.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return listed.select("conversation", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie of all conversations, given as ``conversation_paths`` returns them.

    A node of depth d stands for a different sequence of d first turns; the root,
    of depth 0, for none. Returns for each: conv_id (the smallest of the
    conversations that begin so), depth, parent_conv_id (the parent's conv_id),
    n_convs, n_children, n_leaves (nodes without children at and below it),
    saved_tokens (characters that needn't be processed again if each node's last
    text at and below it is processed once) and ends_sha256 (of the ids of the
    conversations that end there, in order, joined by commas).

    Conversations without turns count for the root. Without conversations there
    are no nodes. Memory is bounded by ``shard_turns``, which doesn't change the
    result, and by the longest single conversation.
    """
    path = scratch_path(paths.sparkSession, "prefix-nodes")
    ordered = paths.select("conversation", "path", "sizes").repartitionByRange("path", "conversation")
    ordered = ordered.sortWithinPartitions("path", "conversation")
    ordered.mapInArrow(_shards(shard_turns), FIGURES).write.parquet(path)  # read several times: the cuts must stay
    nodes = paths.sparkSession.read.parquet(path)

    upper = nodes.filter("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    least = [F.min(c).alias(c) for c in ("parent_key", "depth", "size", "conversation")]
    # Two conversations' nodes for each shard: few enough for one task.
    merged = upper.groupBy("key").agg(*least, *sums).groupBy().applyInPandas(
        _merged_upwards,
        "key binary, conversation long, depth long, parent long, n_convs long, n_children long, n_leaves long, saved long",
    )
    pieces = upper.filter("ends is not null").select("key", "first_end", "ends")
    ends = pieces.repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends").mapInArrow(_hashed, "key binary, ends string")
    merged = merged.join(ends, "key", "left").withColumn("ends", F.coalesce("ends", F.lit(NO_ENDS)))

    inner = nodes.filter("key is null")
    columns = ["conversation", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    above = merged.select(F.col("key").alias("parent_key"), F.col("conversation").alias("above"))
    below = inner.filter("parent_key is not null").join(above, "parent_key").withColumn("parent", F.col("above"))
    every = merged.select(columns).union(below.select(columns)).union(inner.filter("parent_key is null").select(columns))
    return every.toDF("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
