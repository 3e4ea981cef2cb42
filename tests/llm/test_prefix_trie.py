"""The trie of conversations against a brute-force version, on turns made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)

    def below(node):
        return [n for n in members if n[: len(node)] == node]

    rows = set()
    for node, ids in members.items():
        leaves = [n for n in below(node) if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(len(m) == len(node) + 1 for m in below(node)),
                len(leaves),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def branching(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations with common beginnings, copies, and turns that differ in their role alone."""
    rng = np.random.default_rng(seed)
    made = {}
    for c in rng.permutation(4 * n)[:n].tolist():
        if made and rng.random() < 0.2:
            made[c] = made[list(made)[rng.integers(len(made))]]
        else:
            made[c] = [(str(rng.choice(["user", "", "assistant"])), "é" * int(min(rng.geometric(0.4), 9) - 1)) for _ in range(rng.integers(0, 9))]
    return made


@pytest.mark.parametrize("shard_turns", [1 << 19, 40, 1])
def test_nodes_equal_brute_force(spark, shard_turns):
    conversations = {c: said for c, said in branching(3, 300).items() if said}
    conversations |= {5000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(200)}  # one large group of copies
    conversations[9000] = [("user", "on and on")] * 300
    rows = [(c, d, r or None, t or None, "other") for c, said in conversations.items() for d, (r, t) in enumerate(said)]
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, TURNS).repartition(5))
    found = [tuple(r) for r in prefix_trie.prefix_nodes(paths, shard_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(conversations)


def test_conversations_without_turns_belong_to_the_root(spark):
    rows = [(7, None, []), (12, b"", []), (3, b"x" * 16, [5])]
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(rows, "conversation long, path binary, sizes array<int>"))
    ended = hashlib.sha256(b"7,12").hexdigest()
    assert {tuple(r)[:4] + (r.ends_sha256,) for r in nodes.collect()} == {(3, 0, None, 3, ended), (3, 1, 3, 1, hashlib.sha256(b"3").hexdigest())}


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", ""), (1, 2, "user", "b", ""), (1, 2, "user", "b", ""), (1, 1, None, None, ""), (None, 0, "user", "lost", "")]
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, TURNS)).collect()
    assert [(p.conversation, p.sizes, len(p.path)) for p in paths] == [(1, [5, 0, 1, 1], 64)]
    none = prefix_trie.conversation_paths(spark.createDataFrame([], TURNS))
    assert prefix_trie.prefix_nodes(none).collect() == []


def test_trie_finds_its_sequences_only():
    rng = np.random.default_rng(4)
    sequences = sorted({tuple(rng.integers(0, 50, rng.integers(1, 6)).tolist()) for _ in range(2000)})
    ids = np.array([t for s in sequences for t in s])
    trie = prefix_trie.Trie(ids, np.append(0, np.cumsum([len(s) for s in sequences])))
    prefixes = {s[:d] for s in sequences for d in range(1, len(s) + 1)}
    assert sum(map(len, trie.levels)) == len(prefixes)
    for s in [*sequences[:300], *(tuple(rng.integers(0, 50, 3).tolist()) for _ in range(300))]:
        node = np.zeros(1, np.int64)
        for d, t in enumerate(s, 1):
            node = trie.step(node, np.array([t]))
            assert (node[0] >= 0) == (s[:d] in prefixes)
            if node[0] < 0:
                break
