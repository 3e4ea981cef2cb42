"""Count the tokens of texts without encoding the texts.

A byte-level tokeniser never merges across pre-tokens, so a text has as many
tokens as its pre-tokens have together. Every different pre-token of the corpus is
encoded once, and only its number of tokens is kept. The most frequent ones, a
bounded table, are then counted where the texts are read; the rest, a small part
of all, are joined to each document's pre-token frequencies.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.pretokens import Splitter
from marketlens.llm.row_ids import with_row_ids
from marketlens.llm.textarrays import slices, sums_by_text
from marketlens.session import scratch_path

COMMON = 1 << 18  # most pre-tokens that every task gets a copy of
SLICE = 4 << 20


@lru_cache(maxsize=4)
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokeniser, kept for the next task of this process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Reader:
    """Pre-tokens of texts, with special tokens taken out as the tokeniser does by default."""

    def __init__(self, definition: str) -> None:
        added = tokenizer_of(definition).get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("special tokens that take white space or whole words with them are not supported")
        named = sorted((t.content for t in added), key=len, reverse=True)
        self.special = "|".join(map(re.escape, named))
        self.splitter = Splitter(definition)

    def read(self, texts: pa.Array):
        """Pre-tokens of all parts of the texts, the first part of each text, and how many special tokens each has."""
        whole = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.special:
            return self.splitter.split(whole), np.arange(len(whole) + 1), np.zeros(len(whole), np.int64)
        parts = pc.split_pattern_regex(whole, self.special)
        sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        return self.splitter.split(parts.flatten()), np.append(0, np.cumsum(sizes)), np.maximum(sizes - 1, 0)


@lru_cache(maxsize=4)
def reader_of(definition: str) -> Reader:
    """The reader, kept for the next task of this process."""
    return Reader(definition)


def pretoken_counts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Every different pre-token of the corpus: word, times and tokens (how many it is encoded into)."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_of(definition)
        for batch in slices(batches, "text", SLICE):
            found, _, _ = reader.read(batch.column("text"))
            at, which = found.distinct()
            yield pa.RecordBatch.from_arrays([found.spelled(at).cast(pa.string()), pa.array(np.bincount(which, minlength=len(at)))], names=["word", "times"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e) for e in found], pa.int64())], names=["word", "times", "tokens"])

    seen = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(words, "word string, times long")
    return seen.groupBy("word").agg(F.sum("times").alias("times")).mapInArrow(encoded, "word string, times long, tokens long")


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The words from some frequency on, chosen so that they are ``most`` at the most."""
    level = F.floor(F.log2("times") * 16)
    common, least = 0, None
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        common += row["count"]
        if common > most:
            break
        least = row["level"]
    return counted.filter(level >= least) if least is not None else counted.limit(0)


def count_tokens(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """Tokens of every whole text: key, n_bytes (UTF-8) and n_tokens.

    ``path`` is a byte-level tokeniser's JSON file, by default
    ``byte_bpe_50k.json`` in TOKENIZER_DIR. Its special tokens count as one where
    a text spells them; none are added. Null and empty texts have no tokens.
    Repeated rows, also of different texts under one key, and null keys each give
    their own row; further columns are not read. ``common`` bounds the table that
    every task gets, and doesn't change the result.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    rows = with_row_ids(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), "key", "row")
    table, partial = scratch_path(spark, "pretokens"), scratch_path(spark, "token-counts")
    pretoken_counts(rows, definition).write.parquet(table)
    counted = spark.read.parquet(table)
    known = most_frequent(counted, common).select("word", "tokens").toArrow().combine_chunks()
    shared = spark.sparkContext.broadcast((known.column("word"), known.column("tokens").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_of(definition)
        words, tokens = shared.value
        for batch in slices(batches, "text", SLICE):
            found, parts, special = reader.read(batch.column("text"))
            first = found.first[parts]  # the first pre-token of each text
            at, which = found.distinct()
            spelled = found.spelled(at).cast(pa.string())
            place = pc.fill_null(pc.index_in(spelled, words), -1).to_numpy(zero_copy_only=False)
            each = np.where(place >= 0, np.append(tokens, 0)[place], 0)
            rare = np.flatnonzero(place[which] < 0)
            pairs, times = np.unique((np.searchsorted(first, rare, "right") - 1) * len(at) + which[rare], return_counts=True)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(at)), pa.int32()),
                pa.StructArray.from_arrays([spelled.take(pa.array(pairs % max(len(at), 1))), pa.array(times, pa.int64())], names=["word", "times"]),
            )
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("row"), size, pa.array(sums_by_text(each[which], first) + special), lists],
                names=["key", "row", "n_bytes", "known", "rare"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    layout = f"key {kind}, row long, n_bytes long, known long, rare array<struct<word string, times long>>"
    rows.select("key", "row", "text").mapInArrow(run, layout).write.parquet(partial)
    found = spark.read.parquet(partial)
    rest = found.select("row", F.inline("rare")).join(counted.select("word", "tokens"), "word")
    rest = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0))
    return found.join(rest, "row", "left").select(F.col("key").alias(key), "n_bytes", total.alias("n_tokens"))
