"""Quality rules: text statistics, and how well a public tokeniser's vocabulary fits a text.

Ordinary text needs few tokens for its characters, few of them single bytes,
and uses many different ones. What is ordinary differs between languages, so the
accepted bands come from the corpus itself, for each language or script.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.textarrays import joined_bytes, mixed, prefix_hashes, runs, slices, span_hashes, sums_by_text, words_of

MEASURES = ("chars_per_token", "byte_share", "token_entropy")

# Scripts by the first byte of a character's UTF-8 form.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew": [0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "kana_and_han": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
    "other": [0xD5, *range(0xDC, 0xE0), 0xE1],
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each item, whether an earlier item of the same text has the same hash."""
    own = mixed(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = np.ones(len(own), dtype=bool)
    again[np.unique(own, return_index=True)[1]] = False
    return again


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Rule statistics of every text: see ``measure``."""
    words = words_of(texts)
    data, bounds = words.data, joined_bytes(texts)[1]
    character = (data & 0xC0) != 0x80
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(character, out=before[1:])
    text_of = words.text_of

    prefix = prefix_hashes(data)
    newline = np.flatnonzero(data == 0x0A)
    line_starts = np.append(0, newline[:-1] + 1)[: len(newline)]
    with_word = np.searchsorted(words.starts, newline) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], newline[with_word]
    line_text = np.searchsorted(bounds, line_starts, "right") - 1
    duplicates = _repeats(span_hashes(prefix, line_starts, line_ends), line_text)

    hashed = span_hashes(prefix, words.starts, words.ends)
    windows = np.flatnonzero(text_of[2:] == text_of[:-2])
    three = mixed(mixed(hashed[windows] * np.uint64(3) + hashed[windows + 1]) * np.uint64(3) + hashed[windows + 2])
    own = mixed(three + text_of[windows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, times = np.unique(own, return_inverse=True, return_counts=True)
    found = windows[times[which] > 1]
    repeated = np.zeros(len(hashed), dtype=np.int64)
    for offset in range(3):
        repeated[found + offset] = 1

    number = len(texts)
    return {
        "n_words": words.counts,
        "word_chars": sums_by_text(before[words.ends] - before[words.starts], words.first),
        "n_symbols": sums_by_text(_SYMBOL[data].astype(np.int64), bounds),
        "n_dup_lines": np.bincount(line_text[duplicates], minlength=number),
        "n_repeat_words": sums_by_text(repeated, words.first),
    }


def script_of(texts: pa.Array) -> list[str]:
    """Script of most letters of every text; ``none`` without letters."""
    data, bounds = joined_bytes(texts)
    counts = np.stack([sums_by_text(np.isin(np.arange(256), lead)[data].astype(np.int64), bounds) for lead in SCRIPTS.values()])
    names = list(SCRIPTS)
    found = [names[k] if n else "none" for k, n in zip(counts.argmax(axis=0), counts.max(axis=0))]
    for at in np.flatnonzero(counts.max(axis=0) == 0):  # rare scripts share their first bytes with symbols
        if any(map(str.isalpha, texts[at].as_py() or "")):
            found[at] = "other"
    return found


def fertility(texts: pa.Array, tokenizer: sentencepiece.SentencePieceProcessor) -> dict[str, np.ndarray]:
    """Characters per token, share of byte tokens and entropy (bits) of the tokens of every text.

    Every different word of the batch is encoded once.
    """
    words = words_of(texts)
    _, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    different = [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
    encoded = tokenizer.encode(different, num_threads=1) if different else []
    first = np.append(0, np.cumsum([len(ids) for ids in encoded])).astype(np.int64)
    ids = np.fromiter((i for own in encoded for i in own), dtype=np.int64, count=first[-1])
    is_byte = np.array([tokenizer.is_byte(i) for i in range(tokenizer.vocab_size())])
    picked, begins = runs(first, which)
    bounds = begins[words.first]
    tokens, total = ids[picked], np.diff(bounds)
    text_of = np.repeat(np.arange(len(texts)), total)
    pairs, times = np.unique(text_of * tokenizer.vocab_size() + tokens, return_counts=True)
    surprise = np.bincount(pairs // tokenizer.vocab_size(), weights=times * np.log2(times), minlength=len(texts))
    some = np.maximum(total, 1)
    character = ((words.data & 0xC0) != 0x80).astype(np.int64)
    before = np.append(0, np.cumsum(character))
    return {
        "chars_per_token": sums_by_text(before[words.ends] - before[words.starts], words.first) / some,
        "byte_share": sums_by_text(is_byte[tokens].astype(np.int64), bounds) / some,
        "token_entropy": np.log2(some) - surprise / some,
    }


def measure(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", language: str | None = None) -> DataFrame:
    """Statistics of every whole text.

    ``vocabulary`` is a sentencepiece model file that every executor has, such
    as one of the public models. Returns the key, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in
    three-word windows that occur again in the text), ``script``, the
    tokeniser's three measures, and ``language`` (null unless that column is
    named). Null and empty texts have zeros and script ``none``. Repeated rows
    are measured each; other columns are not read.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for batch in slices(batches, "text", 4 << 20):  # the more text, the more words are repeated
            texts = batch.column("text")
            found = statistics(texts) | fertility(texts, tokenizer)
            columns = [batch.column(0), *(pa.array(found[c].astype(np.int64)) for c in counts), pa.array(script_of(texts), pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(found[m].astype(float)) for m in MEASURES), batch.column("language")],
                names=[key, *counts, "script", *MEASURES, "language"],
            )

    spoken = F.col(language) if language else F.lit(None)
    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"), spoken.cast("string").alias("language"))
    kind = source.schema[0].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *(f"{c} long" for c in counts), "script string", *(f"{m} double" for m in MEASURES), "language string"])
    return source.mapInArrow(run, schema)


def accepted_bands(measured: DataFrame, width: float = 3.0, least: tuple[float, ...] = (0.05, 0.08, 0.15)) -> DataFrame:
    """Accepted ranges for scripts and for languages with 100 texts: group, slope, low and high of each measure.

    The range reaches ``width`` quartile distances (``least`` at least) to
    either side of the median of all texts that pass the basic rules.
    Short texts have less entropy: ``slope`` times ``shortness`` is taken off first.
    """
    passed = measured.filter(~F.col("base_failed") & (F.col("script") != "none"))
    grouped = passed.withColumn("group", F.explode(F.array_distinct(F.array(_own_group(), "script"))))
    slope = F.coalesce(F.regr_slope("token_entropy", "shortness"), F.lit(0.0))
    slopes = grouped.groupBy("group").agg(F.count("*").alias("n"), slope.alias("slope"))
    slopes = slopes.filter((F.col("n") >= 100) | F.col("group").isin(*SCRIPTS)).drop("n")
    levelled = grouped.join(F.broadcast(slopes), "group").withColumn("token_entropy", _levelled("token_entropy"))
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(m) for m in MEASURES]
    ranges = []
    for name, smallest in zip(MEASURES, least):
        reach = F.greatest(width * (F.col(name)[2] - F.col(name)[0]), F.lit(smallest))
        ranges += [(F.col(name)[1] - reach).alias(f"{name}_low"), (F.col(name)[1] + reach).alias(f"{name}_high")]
    return levelled.groupBy("group", "slope").agg(*quartiles).select("group", "slope", *ranges)


def _own_group() -> Column:
    return F.concat_ws(" ", "script", "language")


def _levelled(name: str) -> Column:
    return F.col(name) - F.col("slope") * F.col("shortness") if name == "token_entropy" else F.col(name)


def judge(
    docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text", language: str | None = None
) -> DataFrame:
    """``measure`` (but for the language) with ``base_failed`` and ``kept``.

    A text fails the basic rules with under 50 words, or with over half of
    them in repeated windows. The others are kept if all three measures lie in
    the band of their language, if ``language`` names a column and the language
    has enough texts, else of their script. Texts without letters have no band
    and are not kept. ``vocabulary`` defaults to the file
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The entropy that a text lacks for being short goes with the root of 1 / tokens.
    shortness = F.when(F.col("word_chars") > 0, F.sqrt(F.col("chars_per_token") / F.col("word_chars"))).otherwise(0.0)
    measured = measure(docs, vocabulary, key, text, language).withColumns({"base_failed": failed, "shortness": shortness}).checkpoint()
    bands = accepted_bands(measured).checkpoint()  # a few rows, used twice
    own, script = (
        F.broadcast(bands.select(F.col("group").alias(name), F.struct(*bands.columns[1:]).alias(f"{name}_band")))
        for name in ("own", "script")
    )
    placed = measured.withColumn("own", _own_group()).join(own, "own", "left").join(script, "script", "left")
    judged = placed.withColumn("band", F.coalesce("own_band", "script_band")).select(*measured.columns, "band.*")
    inside = F.lit(True)
    for name in MEASURES:
        inside = inside & _levelled(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    kept = F.coalesce(~F.col("base_failed") & inside, F.lit(False)).alias("kept")
    return judged.select(*(c for c in measured.columns if c not in ("language", "shortness")), kept)
