"""Language identification by compression.

Every language gets a raw-content zstandard dictionary: pieces of texts known
to be in it. A text compresses best with the dictionary of its own language,
because that one already holds its words and endings. Long texts are
compressed in pieces, so that the dictionary, not the text's own beginning,
keeps deciding; the sizes of all pieces count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One dictionary per language, most frequent language first."""

    dictionaries: dict[str, bytes]
    piece_chars: int = 2000
    min_margin: float = 0.01
    sharpness: float = 60.0
    level: int = 3


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 160,
    piece_chars: int = 1200,
    **settings: float,
) -> LanguageModel:
    """Build the dictionaries from ``labelled``.

    Of each language, the ``texts_per_language`` different texts with the
    smallest hashes give one piece of ``piece_chars`` characters each, from a
    place that the hash chooses. That bounds what reaches the driver to their
    product per language. Rows without text or language teach nothing; copies
    of a text count once.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    by_hash = Window.partitionBy("lang").orderBy("h")
    chosen = (
        known.groupBy("lang", "h")
        .agg(F.count("*").alias("copies"))
        .withColumn("rank", F.row_number().over(by_hash))
        .filter(F.col("rank") <= texts_per_language)
        .select("lang", "h")
    )
    start = F.pmod("h", F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1) + 1
    pieces = (
        known.join(F.broadcast(chosen), ["lang", "h"])  # at most texts_per_language rows a language
        .groupBy("lang", "h")
        .agg(F.min(F.substring("text", start, F.lit(piece_chars))).alias("piece"))
        .collect()
    )
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    by_language: dict[str, list[tuple[int, str]]] = {}
    for row in pieces:
        by_language.setdefault(row["lang"], []).append((row["h"], row["piece"]))
    order = sorted(by_language, key=lambda name: (-sizes[name], name))
    return LanguageModel({name: "\n".join(p for _, p in sorted(by_language[name])).encode() for name in order}, **settings)


def _compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in model.dictionaries.values():
        # zstandard takes no raw dictionary under 8 bytes
        raw = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=model.level)
        made.append(zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_dict_id=False))
    return made


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every text: key, lang_pred, score, margin and accepted.

    ``margin`` is how much larger, relatively, the text gets with the
    runner-up's dictionary; ``accepted`` is false where it is under
    ``min_margin``, so that a caller can turn narrow decisions down. ``score``
    (0 to 1) weighs all languages' sizes. A null text, one without letters, or
    a model without languages gives ``und``, score 0 and accepted false. Equal
    sizes go to the language with more training texts. Rows repeated in the
    input are repeated in the result; other columns are not read.
    """
    names = list(model.dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model)
        for batch in batches:
            texts = batch.column(1)
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score, margin = np.full(len(batch), -1), np.zeros(len(batch)), np.zeros(len(batch))
            for i in np.flatnonzero(readable) if names else ():
                whole, step = texts[int(i)].as_py(), model.piece_chars
                pieces = [whole[k : k + step].encode() for k in range(0, len(whole), step)]
                sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], dtype=float)
                winner = int(sizes.argmin())
                others = np.delete(sizes, winner)
                best[i] = winner
                margin[i] = 1 - sizes[winner] / others.min() if len(others) else 1.0
                score[i] = 1 / np.exp(-model.sharpness * (sizes / sizes[winner] - 1)).sum()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([names[b] if b >= 0 else UNKNOWN for b in best], pa.string()),
                    pa.array(score),
                    pa.array(margin),
                    pa.array((best >= 0) & (margin >= model.min_margin)),
                ],
                names=[key, "lang_pred", "score", "margin", "accepted"],
            )

    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, margin double, accepted boolean")
