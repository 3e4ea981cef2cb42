"""Corpus operators that compare texts or vectors, against brute force. All rows are invented for the tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import embedding_dedup, jaccard_join, repeated_passages, source_mixing
from marketlens.llm.components import connected_components

RNG = np.random.default_rng(5)


def words(n, vocabulary=400):
    return [f"w{i}" for i in RNG.integers(0, vocabulary, n)]


def edited_texts():
    """Texts with exact copies, edited copies, a shared passage, and odd rows."""
    passage = words(30)
    base = [words(120) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:4]:
        for edits in (1, 2, 4, 9):
            copy = list(b)
            for at in RNG.integers(0, len(copy), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), " ".join(words(40) + passage), " ".join(passage + words(50))]
    many = words(60)
    for _ in range(90):  # a group large enough for the way common shingles go
        copy = list(many)
        copy[RNG.integers(0, 60)] = "other"
        texts.append(" ".join(copy))
    return [*texts, None, "", " \n", "two words", "Two  Words", "one"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node long")


def roots(n, edges):
    parent = list(range(n))
    for a, b in edges:
        a, b = find(parent, a), find(parent, b)
        parent[max(a, b)] = min(a, b)
    return [find(parent, i) for i in range(n)]


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


@pytest.mark.parametrize("size, percent, block_texts", [(4, 85, 1000), (5, 80, 1000), (4, 85, 7), (5, 70, 20)])
def test_jaccard_components(spark, monkeypatch, size, percent, block_texts):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    texts = edited_texts()
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + size]) for i in range(max(len(own) - size + 1, 1))} if own else set())
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    found = jaccard_join.components(frame(spark, texts), words=size, percent=percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == list(zip(map(len, sets), roots(len(sets), links)))


def test_repeated_strings_of_random_text():
    for _ in range(100):
        raw = b"".join(bytes(RNG.integers(97, 99, RNG.integers(3, 30)).astype(np.uint8)) + b"\0" for _ in range(6))
        ends = np.array([raw.index(b"\0", i) for i in range(len(raw))])
        seen, expected = set(), []
        for i in range(len(raw)):
            string = raw[i : i + 5]
            if i + 5 <= ends[i]:
                expected += [i] if string in seen else []
                seen.add(string)
        assert repeated_passages.repeated_starts(np.frombuffer(raw, np.uint8), ends, 5).tolist() == expected


@pytest.mark.parametrize("frequent", [2000, 20, 2])
def test_repeats_are_removed(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    texts = [*edited_texts(), "ab" * 200, "é" * 90, "x" * 99, "x" * 100, "x" * 101]
    seen, expected = set(), []
    for text in texts:
        raw = (text or "").encode()
        covered = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                covered[i : i + 100] = True
            seen.add(raw[i : i + 100])
        pieces = int(np.count_nonzero(np.diff(np.append(0, covered.astype(int))) == 1))
        kept = hashlib.sha256(np.frombuffer(raw, np.uint8)[~covered].tobytes()).hexdigest()
        expected.append((len(raw), int(covered.sum()), pieces, kept))
    found = repeated_passages.remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found] == expected


def test_repeated_and_null_ids_are_documents_of_their_own(spark):
    once, other = " ".join(words(60)), " ".join(words(60))
    rows = [(3, once), (3, once), (None, other), (None, once), (None, None), (1, "short")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.kept.decode()) for r in found)
    assert kept == sorted([(3, once), (3, ""), (0, other), (0, ""), (0, ""), (1, "short")])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_id(spark, workdir):
    texts = [" ".join(words(80)) for _ in range(12)]
    rows = [(i if i else None, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, " ".join(words(80)), "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    docs = corpus_pipeline.table(spark, workdir, "documents")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{number}")
        docs = spark.read.parquet(f"{workdir}/{number}")
    assert sorted(r.text for r in docs.collect()) == sorted({r[1] for r in rows})
    found = corpus_pipeline.run(spark, workdir)
    assert "row_id" not in found.columns and {r.text for r in found.collect()} <= {r[1] for r in rows}


def test_no_task_compares_all_texts_around_a_shared_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 50)
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    crowded, compare = spark.sparkContext.accumulator(0), repeated_passages._covered

    def counted(batches, length):
        def seen():
            for batch in batches:
                runs = np.unique(batch.column("anchor").to_numpy(), return_counts=True)[1]
                crowded.add(int((runs >= 50).sum()))
                yield batch

        return compare(seen(), length)

    monkeypatch.setattr(repeated_passages, "_covered", counted)
    passage = " ".join(words(60))
    texts = [" ".join([*words(30), passage, *words(30)]) for _ in range(400)]  # each goes on differently
    found = repeated_passages.remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert found[0].n_removed == 0 and all(r.n_removed >= len(passage) for r in found[1:])
    assert crowded.value == 0  # anchors with that many runs in one task


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * int(n)), "abc"[i % 3] if i % 7 else None) for i, n in enumerate(RNG.lognormal(3, 1, 600))]
    rows += [(1000, None, "a"), (1001, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mixing.mix(docs, weights=(5, 2, 1), total=1.5, most=2).collect()
    assert len(found) == len(rows) and max(r.copies for r in found) <= 2
    total = sum(r.size for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert sum(r.copies * r.size for r in found if r.source == source) == pytest.approx(target, rel=0.01)
    again = source_mixing.mix(docs.repartition(7), weights=(5, 2, 1), total=1.5, most=2).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)


def test_embedding_links(spark):
    centres = RNG.standard_normal((40, 32))
    near = np.repeat(centres[:10], 8, axis=0) + 0.05 * RNG.standard_normal((80, 32))
    vectors = [*np.concatenate([centres, near]).astype(np.float32).tolist()]
    vectors += [vectors[0], vectors[0], None, [0.0] * 32, [None] * 32, [float("nan")] * 32, [1.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    frame_ = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")
    found = embedding_dedup.link_near_copies(frame_).orderBy("vec_id").collect()
    usable = np.array(vectors[:122])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    close = np.triu(usable @ usable.T >= 0.9, 1)
    expected = roots(len(vectors), np.argwhere(close).tolist())
    assert [r.component_id for r in found] == expected
    assert [r.n_links for r in found] == [*(close + close.T).sum(axis=1).tolist(), 0, 0, 0, 0, 0]


def test_embedding_recall_at_the_threshold():
    vectors = RNG.standard_normal((3000, 48))
    turned = RNG.standard_normal((3000, 48))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned -= (turned * unit).sum(axis=1, keepdims=True) * unit
    partners = 0.9 * unit + np.sqrt(1 - 0.81) * turned / np.linalg.norm(turned, axis=1, keepdims=True)
    codes = embedding_dedup.learn_codes(vectors, 8, embedding_dedup.tables_needed(8, 0.9, 0.97))
    assert (codes.keys(unit) == codes.keys(partners)).any(axis=1).mean() >= 0.9


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 500: 500, 501: 500}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert jaccard_join.components(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert source_mixing.mix(docs, weights=(1,)).count() == 0
    assert embedding_dedup.link_near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
