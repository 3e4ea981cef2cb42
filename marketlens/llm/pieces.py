"""Encode text into vocabulary pieces by the most probable segmentation, and decode it again.

Pieces and their log scores form a double-array trie. For a batch of texts, all
pieces at all positions are looked up together, and the Viterbi search advances
through all words of the batch side by side. Pieces never reach across the
beginning of a word, so every different word is searched once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.textarrays import prefix_hashes, runs, slices, span_hashes

MARKER = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A double-array trie: from node s, byte b leads to ``base[s] + b + 1`` if ``check`` there is s."""

    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray  # id of the piece that ends in a node; -1: none
    scores: np.ndarray  # log score by id
    byte_ids: np.ndarray  # id of the piece of each single byte
    data: np.ndarray  # bytes of all pieces, one after the other
    first: np.ndarray  # where each id's bytes begin


def build_model(pieces: Sequence[bytes], scores: Sequence[float], byte_ids: Sequence[int]) -> PieceModel:
    """Make the trie. ``pieces`` are by id, with spaces for markers; empty: never matched.

    ``byte_ids`` gives the id that stands for each of the 256 bytes.
    """
    single = set(byte_ids)
    entries = sorted((piece, i) for i, piece in enumerate(pieces) if piece and i not in single)
    for piece, _ in entries:
        if b" " in piece.lstrip(b" "):
            raise ValueError("a piece reaches across the beginning of a word")
    size = 300 * (len(entries) + 2) + sum(len(p) for p, _ in entries)
    # All begin with zeros, which take no memory until written: few of the places are used. The last two are one too high so far.
    base, check, piece_at = np.zeros(size, np.int32), np.zeros(size, np.int32), np.zeros(size, np.int32)
    taken = bytearray(size)
    taken[0], lowest_free, crowded = 1, 257, 257  # from here on, any byte can lead to a gap
    waiting = [(0, 0, len(entries), 0)]  # node, its entries from and to, depth
    while waiting:
        node, low, high, depth = waiting.pop()
        if low < high and len(entries[low][0]) == depth:
            piece_at[node] = entries[low][1] + 1
            low += 1
        children: list[tuple[int, int, int]] = []
        for k in range(low, high):
            byte = entries[k][0][depth]
            if not children or children[-1][0] != byte:
                children.append((byte, k, k + 1))
            else:
                children[-1] = (byte, children[-1][1], k + 1)
        if not children:
            continue
        while taken[lowest_free]:
            lowest_free += 1
        # One child fits any gap; several begin where the last such search ended, since the space before is crowded.
        at = (lowest_free if len(children) == 1 else crowded) - children[0][0] - 1
        while any(taken[at + byte + 1] for byte, _, _ in children):
            at += 1
            crowded = max(crowded, at) if len(children) > 1 else crowded
        base[node] = at
        for byte, start, stop in children:
            taken[at + byte + 1] = 1
            check[at + byte + 1] = node + 1
            waiting.append((at + byte + 1, start, stop, depth + 1))
    used = len(taken.rstrip(b"\0")) + 257
    spelled = [bytes([byte_ids.index(i)]) if i in single else p for i, p in enumerate(pieces)]
    return PieceModel(
        base[:used].copy(),
        check[:used] - 1,
        piece_at[:used] - 1,
        np.asarray(scores, float),
        np.asarray(byte_ids, np.int32),
        np.frombuffer(b"".join(spelled), np.uint8),
        np.append(0, np.cumsum([len(p) for p in spelled])).astype(np.int64),
    )


def load_model(path: str | None = None) -> PieceModel:
    """Pieces of a sentencepiece model file, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    The public models with byte fallback are built by merging and store ranks,
    not probabilities. Word pieces follow Zipf's law closely, so a piece of
    rank r gets the log score ``-log(r + 2) - log(sum of all)``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(source.vocab_size())
    byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    special = {i for i in ids if source.is_control(i) or source.is_unknown(i) or source.is_byte(i)}
    pieces = [b"" if i in special else source.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    order = np.argsort([-source.get_score(i) if i not in special else np.inf for i in ids], kind="stable")
    chance = 1.0 / (np.arange(len(pieces)) + 2)
    scores = np.empty(len(pieces))
    scores[order] = np.log(chance / chance.sum())
    return build_model(pieces, scores.tolist(), byte_ids)


def _edges(model: PieceModel, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces found in ``data``: from, to and id. ``ends`` is for each byte the end of its word.

    A character that is no piece of its own gets id -1, to be spelled in bytes.
    Longer pieces come first.
    """
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lengths = np.diff(np.append(starts, len(data)))
    alone = np.zeros(len(starts), dtype=bool)
    number, at, node = np.arange(len(starts)), starts, np.zeros(len(starts), dtype=np.int64)
    found, step = [], 0
    while len(at):
        following = model.base[node] + data[at + step].astype(np.int64) + 1
        alive = model.check[following] == node
        number, at, node = number[alive], at[alive], following[alive]
        step += 1
        piece = model.piece_at[node]
        hit = piece >= 0
        found.append((at[hit], at[hit] + step, piece[hit]))
        alone[number[hit & (lengths[number] == step)]] = True
        inside = at + step < ends[at]
        number, at, node = number[inside], at[inside], node[inside]
    found.append((starts[~alone], (starts + lengths)[~alone], np.full((~alone).sum(), -1, np.int32)))
    return tuple(np.concatenate(x) for x in zip(*reversed(found)))


def best_pieces(model: PieceModel, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best segmentation of each word ``data[first[i]:first[i + 1]]``, and where each word's begin.

    Of equally good ways, the one with the longer last piece wins.
    """
    sizes = np.diff(first)
    word_of = np.repeat(np.arange(len(sizes)), sizes)
    start, stop, piece = _edges(model, data, first[1:][word_of])
    word = word_of[start]
    unknown = model.scores.min() - UNKNOWN_PENALTY
    gain = np.where(piece >= 0, model.scores[piece], unknown)
    # Node p + w is the place before byte p of word w, so that a word's end is not the next one's beginning.
    depth = stop - first[word]
    order = np.argsort(depth * (len(data) + 1) + stop, kind="stable")
    start, stop, piece, gain, word, depth = (x[order] for x in (start, stop, piece, gain, word, depth))
    source, target = start + word, stop + word
    best = np.full(len(data) + len(sizes) + 1, -np.inf)
    best[first[:-1] + np.arange(len(sizes))] = 0.0
    via = np.zeros(len(best), dtype=np.int64)
    groups = np.flatnonzero(np.append(True, target[1:] != target[:-1])) if len(target) else np.zeros(0, np.int64)
    limits = np.append(groups, len(target))
    levels = np.append(np.flatnonzero(np.diff(depth[groups], prepend=-1)), len(groups))
    for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
        low, high = limits[a], limits[b]
        reached = best[source[low:high]] + gain[low:high]
        begins = groups[a:b] - low
        top = np.maximum.reduceat(reached, begins)
        ties = np.where(reached == np.repeat(top, np.diff(limits[a : b + 1])), np.arange(low, high), len(target))
        best[target[groups[a:b]]] = top
        via[target[groups[a:b]]] = np.minimum.reduceat(ties, begins)
    used = []
    at, begin = first[1:] + np.arange(len(sizes)), first[:-1] + np.arange(len(sizes))
    while (open_ := at > begin).any():
        at, begin = at[open_], begin[open_]
        used.append(via[at])
        at = source[via[at]]
    chosen = np.concatenate(used) if used else np.zeros(0, np.int64)
    chosen = chosen[np.argsort(start[chosen], kind="stable")]
    # Spell characters without a piece: one id for each byte.
    spelled = piece[chosen] < 0
    width = np.where(spelled, stop[chosen] - start[chosen], 1)
    begins = np.append(0, np.cumsum(width))
    ids = np.repeat(piece[chosen], width)
    places = np.repeat(start[chosen] - begins[:-1], width) + np.arange(begins[-1])
    from_bytes = ids < 0
    ids[from_bytes] = model.byte_ids[data[places[from_bytes]]]
    per_word = np.bincount(word[chosen], weights=width, minlength=len(sizes)).astype(np.int64)
    return ids, np.append(0, np.cumsum(per_word))


def encode_texts(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's begin. A text begins with the marker of its first word."""
    known = pc.fill_null(texts.cast(pa.large_binary()), b"")
    led = pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), known, pa.scalar(b" ", pa.large_binary()))
    empty = pc.binary_length(known).to_numpy(zero_copy_only=False) == 0
    _, offsets, content = led.buffers()
    bounds = np.frombuffer(offsets, np.int64)[led.offset : led.offset + len(led) + 1]
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    space = data == 0x20
    begin = space & ~np.append(False, space[:-1])[: len(space)]
    begin[bounds[:-1]] = True
    starts = np.flatnonzero(begin)
    ends = np.append(starts[1:], len(data))
    _, at, which = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    picked, first = runs(np.append(starts, len(data)), at)
    ids, begins = best_pieces(model, data[picked], first)
    taken, word_begins = runs(begins, which)
    text_words = np.searchsorted(starts, bounds)
    ids, text_begins = ids[taken], word_begins[text_words]
    if empty.any():  # only the marker: nothing to encode
        keep = np.repeat(~empty, np.diff(text_begins))
        sizes = np.where(empty, 0, np.diff(text_begins))
        ids, text_begins = ids[keep], np.append(0, np.cumsum(sizes))
    return ids, text_begins


def decode_ids(model: PieceModel, ids: np.ndarray, begins: np.ndarray) -> list[str]:
    """Texts of the ids between ``begins``; byte pieces that are no UTF-8 together become replacement characters."""
    places, first = runs(model.first, ids)
    raw, bounds = model.data[places].tobytes(), first[begins].tolist()
    return [raw[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(bounds[:-1], bounds[1:])]


def encode(docs: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of every whole text: key, pieces and n_pieces.

    A null text has null pieces, an empty one none. Every other text can be
    decoded exactly, whatever its white space; a marker character that the text
    itself holds is spelled in bytes. Repeated rows are encoded each; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):  # the more text, the more words are repeated
            ids, begins = encode_texts(shared.value, batch.column("text"))
            missing = batch.column("text").is_null()
            pieces = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()), mask=missing)
            counts = pa.array(np.diff(begins), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pieces, counts], names=[key, "pieces", "n_pieces"])

    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, pieces array<int>, n_pieces long")


def decode(encoded: DataFrame, model: PieceModel, key: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The text of every list of ids: key, pieces and text. Null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                lists = batch.column(1)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                texts = decode_ids(shared.value, ids, np.append(0, np.cumsum(sizes)))
                missing = lists.is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string(), mask=missing)], names=[key, "pieces", "text"])

    source = encoded.select(F.col(key), F.col(pieces).alias("pieces"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, pieces array<int>, text string")


def with_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with the ids of every text, and with the text as these ids decode, in one step.

    Adds pieces and n_pieces, or replaces columns of these names; the others stay. A
    null text stays null, with null pieces and 0 of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary
    kept = docs.drop("pieces", "n_pieces")
    names, at = [*kept.columns, "pieces", "n_pieces"], kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 20):
            ids, begins = encode_texts(shared.value, batch.column(at))
            missing = batch.column(at).is_null()
            columns = list(batch.columns)
            columns[at] = pa.array(decode_ids(shared.value, ids, begins), pa.string(), mask=missing.to_numpy(zero_copy_only=False))
            pieces = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()), mask=missing)
            yield pa.RecordBatch.from_arrays([*columns, pieces, pa.array(np.diff(begins), pa.int64())], names=names)

    schema = T.StructType([*kept.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType())])
    return kept.mapInArrow(run, schema)
