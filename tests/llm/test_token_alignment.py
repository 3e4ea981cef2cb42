"""Alignment of two tokenisers against a plain version with the libraries' own encoders, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import token_alignment
from marketlens.llm.perfect_hash import PerfectHash, bucket_of, build_bucket

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")


def plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {letter: x for x, letter in token_alignment._byte_letters().items()}

    def cut(tokens: list[tuple[int, bytes]]) -> dict[int, int]:
        ends, at = {}, 0
        for k, (_, spelled) in enumerate(tokens):
            at += len(spelled)
            ends[at] = k + 1
        return ends

    groups_of = []
    for text in texts:
        groups_of.append([])
        if not text:
            continue
        ours = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        theirs = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in (ours, theirs)):
            continue
        ends, others = cut(ours), cut(theirs)
        m = n = 0
        for end in sorted(ends.keys() & others.keys()):
            groups_of[-1].append(([i for i, _ in ours[m : ends[end]]], [i for i, _ in theirs[n : others[end]]]))
            m, n = ends[end], others[end]
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in groups_of]
    counts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for groups, found in zip(groups_of, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append(
            (
                sum(len(g[0]) for g in groups),
                sum(len(g[1]) for g in groups),
                len(groups),
                sum(found.values()),
                sum(n for pair, n in found.items() if counts[pair] == best[pair[0]]),
                sum(n * counts[pair] for pair, n in found.items()),
                hashlib.sha256(written.encode()).hexdigest() if groups else "",
            )
        )
    return rows


@needs_vocabulary
@pytest.mark.parametrize("pairs_at_once", [1 << 24, 150])
def test_figures_equal_plain_alignment(spark, pairs_at_once):
    rng = np.random.default_rng(8)
    letters = ["a", "b", " ", "  ", "\n", "\t", "'", "9", "!", "é", "½", "　", "漢", "😀", "the", " the", "ing", " unusual", "\0", "ﬁ"]
    texts = ["".join(rng.choice(letters, rng.integers(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "  ", "a ▁ marker", "<|endoftext|> and <s>", "x\n" + " " * 5000 + "y", "é" * 3000, "\n" + "ab" * 4000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, "twice the same", 1), (5, "twice the same", 1), (None, "no key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    found = [tuple(r) for r in token_alignment.align_tokens(docs, pairs_at_once=pairs_at_once).collect()]
    expected = [(i, *figures) for (i, _, _), figures in zip(rows, plain([t for _, t, _ in rows]))]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.fixture
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


@needs_vocabulary
def test_words_that_come_again_are_aligned_once(aligner):
    text = "one of these, and one of those"
    once, often = (aligner.align(pa.array([text] * n)) for n in (1, 50))
    assert [len(i) for i in often.different.ids] == [len(i) for i in once.different.ids]
    assert often.digests() == [plain([text])[0][-1]] * 50


@needs_vocabulary
@pytest.mark.parametrize("known", [1 << 20, 30])
def test_white_space_of_all_kinds_between_words(aligner, monkeypatch, known):
    monkeypatch.setattr(token_alignment, "KNOWN_STRETCHES", known)
    rng = np.random.default_rng(3)
    parts = [*" \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000", " ", " ", "  ", "a", "é", "'s", "漢", "9", "!", "word", "▁"]
    texts = ["".join(rng.choice(parts[:-1] if k % 9 else parts, rng.integers(1, 12))) for k in range(3000)]
    expected = plain(texts)
    for k in range(0, len(texts), 500):
        found = aligner.align(pa.array(texts[k : k + 500]))
        assert found.digests() == [row[-1] for row in expected[k : k + 500]]


@needs_vocabulary
def test_no_documents_and_no_tokens(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    found = token_alignment.align_tokens(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


@pytest.mark.parametrize("n, buckets", [(0, 1), (1, 3), (5000, 1), (5000, 7)])
def test_perfect_hash_numbers_each_key_once(n, buckets):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n))
    dealt = bucket_of(keys, buckets)
    numbers = PerfectHash.joined([build_bucket(keys[dealt == k]) for k in range(buckets)])
    assert sorted(numbers.find(keys).tolist()) == list(range(len(keys)))
    assert (numbers.keys[numbers.find(keys)] == keys).all()
    assert (numbers.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
