"""Align the tokens of two tokenisers, and find which token of one stands for which of the other.

Both tokenisers cut the same bytes. Where both have a token's end, the text is cut
into groups, and all tokens of a group are linked with each other. Neither
tokeniser merges across the beginning of a stretch, roughly a word with the space
before it, so every different stretch is aligned once and its figures are used
wherever it comes again. How many documents link a pair of ids is counted over the
corpus: the different pairs get numbers by minimal perfect hashing, and the counts
are summed as dense vectors. The documents are then read again, and each link's
count is looked up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.perfect_hash import PerfectHash, bucket_of, build_bucket
from marketlens.llm.pretokens import Pretokens, Splitter, text_bytes
from marketlens.llm.row_ids import with_row_ids
from marketlens.llm.textarrays import prefix_hashes, runs, slices, span_hashes, sums_by_text
from marketlens.session import scratch_path

SLICE = 2 << 20
KNOWN_STRETCHES = 1 << 20  # stretches whose alignment a process keeps
KNOWN_TOKENS = 1 << 23  # tokens of each tokeniser that it keeps for them
PAIRS_AT_ONCE = 1 << 24  # pairs of ids whose counts every task gets a copy of
BUCKET_PAIRS = 1 << 17
CHUNK = 1 << 16  # counts that are summed together
CROWDED = 256  # links of a group from which equal tokens in it are counted together
GATHERED = 1 << 21  # pairs that a task gathers before it hands them on

_MAYBE_WHITE = np.zeros(256, bool)  # bytes that white space can begin with
_MAYBE_WHITE[[c.encode()[0] for c in map(chr, range(0x3001)) if c.isspace()]] = True
_VISIBLE = ~_MAYBE_WHITE & (np.arange(256) < 0x80)


class Encoder:
    """Tokens of words; each different word is encoded once."""

    def __init__(self, encode: Callable[[pa.Array], list[list[int]]], spelled: Sequence[bytes]) -> None:
        self.encode, self.spelled, self.lengths = encode, spelled, np.array([len(s) for s in spelled])

    def tokens(self, words: Pretokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words' tokens, the byte each ends before, the first token of each word, and which words they spell exactly."""
        at, which = words.distinct()
        texts = words.spelled(at)
        found = self.encode(texts)
        begins = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))
        each = np.fromiter(chain.from_iterable(found), np.int32, begins[-1])
        data, bounds = text_bytes(texts)
        exact = sums_by_text(self.lengths[each], begins) == np.diff(bounds)
        if not exact.all() or b"".join(map(self.spelled.__getitem__, chain.from_iterable(found))) != data.tobytes():
            exact = np.array([b"".join(map(self.spelled.__getitem__, ids)) == t.encode() for ids, t in zip(found, texts.to_pylist())], bool)
        tokens, first = runs(begins, which)
        ids = each[tokens]
        covered = np.append(0, np.cumsum(self.lengths[ids]))
        shift = words.starts - covered[first[:-1]]
        return ids, covered[1:] + np.repeat(shift, np.diff(first)), first, exact[which]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenisers write for each byte: itself if it can be printed, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def byte_level_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    letters = _byte_letters()
    byte_of = {letter: b for b, letter in letters.items()}
    entries = tokenizer.get_vocab(with_added_tokens=False)
    spelled = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        spelled[i] = bytes(byte_of.get(c, 0) for c in entry)
    tokenize, id_of = tokenizer.model.tokenize, attrgetter("id")

    def encode(words: pa.Array) -> list[list[int]]:
        data, bounds = text_bytes(words)
        written = data.tobytes().decode("latin-1").translate(letters)  # a letter for each byte
        return [list(map(id_of, tokenize(written[a:b]))) for a, b in pairwise(bounds.tolist())]

    return Encoder(encode, spelled)


def piece_encoder(model: bytes) -> Encoder:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    space = "▁"
    ids = range(pieces.vocab_size())
    spelled = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(space, " ").encode() for i in ids]
    lone = [pieces.piece_to_id(space)]
    # The model puts a space before what it encodes; it never merges across the beginning of a run of spaces.
    return Encoder(lambda words: [ids or lone for ids in pieces.encode([w[1:] for w in words.to_pylist()], num_threads=1)], spelled)


def spaced_words(found: Pretokens, bounds: np.ndarray) -> Pretokens:
    """The same texts cut where runs of spaces begin. ``bounds``: where each text begins; then the total length."""
    begin = found.data == 0x20
    begin[1:] &= found.data[:-1] != 0x20
    begin[bounds[:-1]] = True
    starts = np.flatnonzero(begin)
    return Pretokens(found.data, starts, np.append(starts[1:], len(found.data)), np.searchsorted(starts, bounds))


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts, each with a space before it, where no tokeniser merges; and the first stretch of each text, then their number.

    A stretch begins with a run of spaces. Between white space of other kinds, a
    space may belong to what is before it, so there the text stays whole.
    """
    data, bounds = text_bytes(texts)
    begin = data == 0x20
    leads = np.append(~_MAYBE_WHITE[data[1:]], False)  # whether what follows each byte is surely no white space
    begin[1:] &= (data[:-1] != 0x20) & (_VISIBLE[data[:-1]] | leads[1:])
    begin[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begin)
    offsets = pa.py_buffer(np.append(starts, len(data)))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, offsets, pa.py_buffer(data)]), np.searchsorted(starts, bounds)


@dataclass
class Alignment:
    """Tokens of several texts from two tokenisers, and the groups that they share."""

    ids: tuple[np.ndarray, np.ndarray]
    first: tuple[np.ndarray, np.ndarray]  # by tokeniser: first token of each group; then the number of tokens
    groups: np.ndarray  # first group of each text; then their number

    def followed_by(self, other: Alignment) -> Alignment:
        """These texts and then the others."""
        ids = tuple(np.append(i, j) for i, j in zip(self.ids, other.ids))
        first = tuple(np.append(f, f[-1] + g[1:]) for f, g in zip(self.first, other.first))
        return Alignment(ids, first, np.append(self.groups, self.groups[-1] + other.groups[1:]))

    def picked(self, texts: np.ndarray) -> Alignment:
        """The texts with the given numbers."""
        chosen, groups = runs(self.groups, texts)
        tokens, first = zip(*(runs(f, chosen) for f in self.first))
        return Alignment(tuple(i[t] for i, t in zip(self.ids, tokens)), first, groups)

    def links(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links, with those of equal ids in a crowded group put together: pair (``a * width + b``), text and how many."""
        sizes = [np.diff(f) for f in self.first]
        crowded = sizes[0] * sizes[1] > CROWDED
        text = np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))
        group = np.repeat(np.arange(len(sizes[0])), np.where(crowded, 0, sizes[0]))
        own = np.flatnonzero(~np.repeat(crowded, sizes[0]))
        other, begins = runs(self.first[1], group)
        pairs = [np.repeat(self.ids[0][own].astype(np.int64), np.diff(begins)) * width + self.ids[1][other]]
        texts, times = [np.repeat(text[group], np.diff(begins))], [np.ones(len(other), np.int64)]
        for g in np.flatnonzero(crowded).tolist():
            (a, m), (b, n) = (np.unique(i[f[g] : f[g + 1]], return_counts=True) for i, f in zip(self.ids, self.first))
            pairs.append((a.astype(np.int64)[:, None] * width + b).ravel())
            texts.append(np.full(len(a) * len(b), text[g]))
            times.append((m[:, None] * n).ravel())
        return np.concatenate(pairs), np.concatenate(texts), np.concatenate(times)

    def written(self) -> pa.Array:
        """The groups of each text, written ``a1,a2|b1;a3|b2,b3;``; empty without tokens."""
        counts = [np.diff(f) for f in self.first]
        places = [np.arange(len(i)) + np.repeat(shift, n) for i, n, shift in zip(self.ids, counts, (self.first[1][:-1], self.first[0][1:]))]
        every = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        marks = np.zeros(len(every), np.int64)
        for ids, place, first, mark in zip(self.ids, places, self.first, (1, 2)):
            every[place] = ids
            marks[place[first[1:] - 1]] = mark
        joined = pc.binary_join_element_wise(pa.array(every).cast(pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(marks)), pa.scalar("", pa.large_string()))
        _, offsets, content = joined.buffers()
        ends = np.frombuffer(offsets, np.int64)[(self.first[0] + self.first[1])[self.groups]]
        return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), content])


@dataclass
class AlignedTexts:
    """Texts as stretches, of which each different one is aligned once."""

    different: Alignment  # its texts are the different stretches
    which: np.ndarray  # for each stretch of the texts, which of the different ones it is
    first: np.ndarray  # first stretch of each text; then their number

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum for each text of what its stretches have in ``values``."""
        return sums_by_text(values[self.which], self.first)

    def documents(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Different pairs of linked ids, and how many of the texts link each."""
        pairs, stretch, _ = self.different.links(width)
        pairs, number = np.unique(pairs, return_inverse=True)
        order = np.argsort(stretch, kind="stable")
        count, texts = len(self.different.groups) - 1, len(self.first) - 1
        held = _different(np.repeat(np.arange(texts), np.diff(self.first)) * count + self.which)
        links, begins = runs(np.searchsorted(stretch[order], np.arange(count + 1)), held % max(count, 1))
        met = _different(number[order][links] * texts + np.repeat(held // max(count, 1), np.diff(begins)))
        return pairs, np.bincount(met // max(texts, 1), minlength=len(pairs))

    def digests(self) -> list[str]:
        """For each text SHA-256 of its groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        whole = self.different.written().take(pa.array(self.which))
        content, offsets = text_bytes(whole)
        ends, content = offsets[self.first].tolist(), memoryview(content)
        return [hashlib.sha256(content[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:])]


def _different(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


class Aligner:
    """Aligns a byte-level tokeniser (its JSON file) with a sentencepiece model that keeps all bytes."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.splitter = Splitter(definition)
        self.encoders = byte_level_encoder(definition), piece_encoder(model)
        self.width = len(self.encoders[1].spelled)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        none = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.known = Alignment((none[0], none[0]), (none[1], none[1]), none[1])

    def align(self, texts: pa.Array) -> AlignedTexts:
        known = pc.fill_null(texts.cast(pa.large_string()), "")
        led = pc.if_else(pc.equal(known, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), known, pa.scalar(" ", pa.large_string())))
        found, first = stretches(led)
        found = found.dictionary_encode()
        different, which = self._aligned(found.dictionary), found.indices.to_numpy().astype(np.int64)
        # Texts that a tokeniser doesn't give back exactly have no tokens.
        lost = sums_by_text((np.diff(different.groups) == 0)[which], first) > 0
        if lost.any():
            sizes = np.where(lost, 0, np.diff(first))
            which, first = which[np.repeat(~lost, np.diff(first))], np.append(0, np.cumsum(sizes))
        return AlignedTexts(different, which, first)

    def _aligned(self, different: pa.Array) -> Alignment:
        """Alignment of different stretches, remembered for those that come again."""
        if len(self.hashes) > KNOWN_STRETCHES or max(map(len, self.known.ids)) > KNOWN_TOKENS:
            self._forget()
        data, bounds = text_bytes(different)
        hashes = span_hashes(prefix_hashes(data), bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        ranked = hashes[order]
        near = np.minimum(np.searchsorted(self.hashes, ranked), max(len(self.hashes) - 1, 0))
        new = self.hashes[near] != ranked if len(self.hashes) else np.ones(len(ranked), bool)
        if new.any():
            self.known = self.known.followed_by(self._align_new(different.take(pa.array(order[new]))))
            every = np.append(self.hashes, ranked[new])
            merged = np.argsort(every, kind="stable")
            self.place = np.append(self.place, np.arange(len(self.place), len(every)))[merged]
            self.hashes = every[merged]
        place = np.empty(len(order), np.int64)
        place[order] = self.place[np.searchsorted(self.hashes, ranked)]
        return self.known.picked(place)

    def _align_new(self, led: pa.Array) -> Alignment:
        """Alignment of texts that begin with a space; one that a tokeniser doesn't give back exactly has no tokens."""
        words = self.splitter.split(led)
        bounds = text_bytes(led)[1]
        spaced = spaced_words(words, bounds)
        found = [encoder.tokens(w) for encoder, w in zip(self.encoders, (words, spaced))]
        lost = np.zeros(len(led), bool)
        for (_, _, _, exact), w in zip(found, (words, spaced)):
            lost |= sums_by_text(~exact, w.first) > 0
        ids, ends = [], []
        for (own, until, first, _), w in zip(found, (words, spaced)):
            stays = np.repeat(~lost, np.diff(first[w.first])) if lost.any() else slice(None)
            ids.append(own[stays])
            ends.append(until[stays])
        shared = np.zeros(len(words.data) + 1, np.int8)
        shared[ends[0]] = 1
        shared[ends[1]] += 1
        cuts = np.flatnonzero(shared == 2)
        first = tuple(np.append(0, np.searchsorted(e, cuts, "right")) for e in ends)
        return Alignment(tuple(ids), first, np.append(0, np.searchsorted(cuts, bounds[1:], "right")))


@lru_cache(maxsize=2)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """The aligner, kept with its known stretches for the next task of this process."""
    return Aligner(definition, model)


def linked_pairs(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Pairs of ids with the number of documents that link them: pair and docs, several rows for one pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(definition, model)

        def summed() -> pa.RecordBatch:
            pairs = np.concatenate([p for p, _ in waiting])
            order = np.argsort(pairs, kind="stable")
            begins = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            docs = np.add.reduceat(np.concatenate([n for _, n in waiting])[order], begins) if len(begins) else begins
            return pa.RecordBatch.from_arrays([pa.array(pairs[order][begins]), pa.array(docs)], names=["pair", "docs"])

        waiting, gathered = [], 0
        for batch in slices(batches, "text", SLICE):
            waiting.append(aligner.align(batch.column("text")).documents(aligner.width))
            gathered += len(waiting[-1][0])
            if gathered > GATHERED:
                yield summed()
                waiting, gathered = [], 0
        if waiting:
            yield summed()

    return docs.select("text").mapInArrow(run, "pair long, docs long")


def number_pairs(pairs: DataFrame, buckets: int) -> PerfectHash:
    """Minimal perfect hash of the different pairs, built bucket by bucket on the cluster."""

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, keys = build_bucket(frame["pair"].to_numpy())
        return pd.DataFrame({"bucket": frame["bucket"][:1], "sizes": [sizes.tobytes()], "bits": [np.packbits(bits).tobytes()], "keys": [keys.tobytes()]})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("pair"), pa.array(bucket_of(batch.column("pair").to_numpy(), buckets))], names=["pair", "bucket"])

    dealt = pairs.mapInArrow(deal, "pair long, bucket long")
    made = {r.bucket: r for r in dealt.groupBy("bucket").applyInPandas(build, "bucket long, sizes binary, bits binary, keys binary").collect()}
    parts = []
    for k in range(buckets):
        row = made.get(k)
        sizes = np.frombuffer(row.sizes if row else b"", np.int64)
        bits = np.unpackbits(np.frombuffer(row.bits if row else b"", np.uint8))[: sizes.sum()].astype(bool)
        parts.append((sizes, bits, np.frombuffer(row.keys if row else b"", np.int64)))
    return PerfectHash.joined(parts)


def count_documents(linked: DataFrame, rows: int, numbers: PerfectHash) -> np.ndarray:
    """Documents of each pair, by its number: every task sums a dense vector, and the vectors are summed piece by piece."""
    shared = linked.sparkSession.sparkContext.broadcast(numbers)
    size = len(numbers.keys)
    tasks = min(max(1, rows // max(size, 1)), 256)  # as many that the vectors hold no more than the rows they come from

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            at = shared.value.find(batch.column("pair").to_numpy())
            np.add.at(total, at[at >= 0], batch.column("docs").to_numpy()[at >= 0])
        for k in range(0, size, CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total[k : k + CHUNK].tobytes()], pa.binary())], names=["start", "counts"])

    def summed(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in frame["counts"])
        return pd.DataFrame({"start": frame["start"][:1], "counts": [total.tobytes()]})

    vectors = linked.coalesce(tasks).mapInArrow(vector, "start long, counts binary")
    chunks = vectors.groupBy("start").applyInPandas(summed, "start long, counts binary").collect()
    counts = np.zeros(size, np.int64)
    for chunk in chunks:
        counts[chunk.start : chunk.start + CHUNK] = np.frombuffer(chunk.counts, np.int64)
    return counts


def align_tokens(
    docs: DataFrame,
    definition_path: str | None = None,
    model_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Align the tokens of every whole text between a byte-level tokeniser (A) and a sentencepiece model (B).

    A encodes the text with a space before it, as B does by itself; the strings of
    special tokens are plain text. Returns key, n_a, n_b (tokens), n_groups, n_links
    (pairs of tokens that share a group), n_best (links whose pair of ids is, of all
    with the same id of A, linked in the most documents; ties included), count_sum
    (documents of each link's pair, summed over the links) and groups_sha256 (of the
    ids, written ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts have no tokens: zeros and an empty digest. So do texts
    that a tokeniser doesn't give back exactly, such as those that hold U+2581.
    Repeated rows count as documents of their own, and null keys keep their row.
    Paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    TOKENIZER_DIR. Tasks get the counts of at most about ``pairs_at_once`` pairs;
    where the corpus has more, the documents are read once for each such part.
    A task's memory is bounded by its longest text.
    """
    with open(definition_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    spark = docs.sparkSession
    rows = with_row_ids(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), "key", "row")
    stored = scratch_path(spark, "linked-pairs")
    linked_pairs(rows, definition, model).write.parquet(stored)
    linked = spark.read.parquet(stored)
    found, different = linked.agg(F.count("*"), F.approx_count_distinct("pair", 0.01)).first()
    parts = 1 + int(different * 1.05) // pairs_at_once
    dealt, best, tables = F.pmod(F.xxhash64("pair"), F.lit(parts)), np.zeros(0, np.int64), []
    width = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    for part in range(parts):
        own = linked.filter(dealt == part)
        numbers = number_pairs(own.select("pair").distinct(), 1 + different // parts // BUCKET_PAIRS)
        counts = count_documents(own, found // parts, numbers)
        ids = numbers.keys // width
        best = np.append(best, np.zeros(max(0, int(ids.max(initial=-1)) + 1 - len(best)), np.int64))
        np.maximum.at(best, ids, counts)
        tables.append(spark.sparkContext.broadcast((numbers, counts)))
    highest = spark.sparkContext.broadcast(best)

    def looked_up(part: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = aligner_of(definition, model)
            (numbers, counts), most = tables[part].value, highest.value
            for batch in slices(batches, "text", SLICE):
                found = aligner.align(batch.column("text"))
                own = found.different
                pairs, stretch, times = own.links(aligner.width)
                different, which = np.unique(pairs, return_inverse=True)
                at = numbers.find(different)
                count = np.where(at >= 0, np.append(counts, 0)[at], 0)
                top = (at >= 0) & (count == np.append(most, 0)[np.minimum(different // aligner.width, len(most))])

                def total(values: np.ndarray) -> np.ndarray:
                    return found.totals(np.rint(np.bincount(stretch, values, len(own.groups) - 1)).astype(np.int64))

                sizes = [*(np.diff(f[own.groups]) for f in own.first), np.diff(own.groups)]
                columns = [*(found.totals(n) * (part == 0) for n in sizes), total(times) * (part == 0), total(times * top[which]), total(times * count[which])]
                digests = pa.array(found.digests() if part == 0 else [None] * len(batch), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("row"), *map(pa.array, columns), digests], names=["key", "row", *FIGURES, "groups_sha256"])

        return run

    kind = rows.schema["key"].dataType.simpleString()
    layout = f"key {kind}, row long, {', '.join(f'{c} long' for c in FIGURES)}, groups_sha256 string"
    results = [rows.select("key", "row", "text").mapInArrow(looked_up(part), layout) for part in range(parts)]
    whole = results[0]
    if parts > 1:
        for more in results[1:]:
            whole = whole.union(more)
        whole = whole.groupBy("key", "row").agg(*[F.sum(c).alias(c) for c in FIGURES], F.max("groups_sha256").alias("groups_sha256"))
    return whole.select(F.col("key").alias(key), *FIGURES, "groups_sha256")


FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
