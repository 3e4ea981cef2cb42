"""Text quality from hashed word n-grams: logistic regression trained online.

Words and pairs of neighbouring words are hashed into a fixed number of
weights. The follow-the-regularised-leader rule updates them one text at a
time and keeps weights at zero that never earn their keep. A text's score is a
sparse dot product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import balanced_sample
from marketlens.llm.textarrays import mixed, slices, sums_by_text, words_of


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams (a power of two of them) and the intercept."""

    weights: np.ndarray
    intercept: float


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, text by text, and where each text's begin.

    Each word is followed by the pair it starts; a text's last word pairs with a text end.
    """
    words = words_of(texts)
    single = words.hashes()
    following = np.append(single[1:], np.uint64(0))[: len(single)]
    following[(words.first[1:] - 1)[words.counts > 0]] = 1
    pairs = mixed(single * np.uint64(3) + following)
    both = np.stack([single, pairs], axis=1).ravel()
    return (both & np.uint64(buckets - 1)).astype(np.int64), words.first * 2


def follow_the_leader(
    examples: Callable[[], Iterator[tuple[np.ndarray, np.ndarray, float, float]]],
    buckets: int,
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.5,
) -> QualityModel:
    """FTRL-proximal over (buckets, values, label, weight); the intercept is one more, unpenalised weight.

    ``examples`` gives them anew for each epoch, so that they needn't all be in memory.
    """
    z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        penalised = at < buckets
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * penalised, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2 * penalised)

    for _ in range(epochs):
        for features, values, label, importance in examples():
            at, x = np.append(features, buckets), np.append(values, 1.0)
            w = weight(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label
            gradient = importance * error * x
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    weights = np.empty(buckets, np.float32)
    for start in range(0, buckets, 1 << 16):
        part = weights[start : start + (1 << 16)]
        part[:] = weight(np.arange(start, start + len(part)))
    return QualityModel(weights, float(weight(np.array([buckets]))[0]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_class: int = 6000,
    buckets: int = 1 << 20,
) -> QualityModel:
    """Fit on about ``per_class`` labelled texts of each label (0 and 1), whole texts each.

    Their hashed n-grams are computed on the executors; the bounded sample
    then trains on the driver, in an order that reruns repeat. Labels
    count as often in total as they occur in ``labels``. Without labelled texts
    the model scores everything 0.5.
    """
    shares = {r["label"]: r["count"] for r in labels.groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    chosen = balanced_sample(labels, key, label, per_class)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashed, first = hashed_ngrams(batch.column("text"), buckets)
            rows = [np.unique(hashed[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label"),
                    pa.array([r[0].astype(np.int32).tobytes() for r in rows], pa.binary()),
                    pa.array([r[1].astype(np.int32).tobytes() for r in rows], pa.binary()),
                ],
                names=["label", "features", "counts"],
            )

    schema = "label int, features binary, counts binary"
    rows = texts.select("label", "text").mapInArrow(features, schema).toArrow()
    order = pc.sort_indices(rows, [("features", "ascending"), ("label", "ascending")]).to_pandas().sample(frac=1, random_state=0)
    found = rows.column("label").to_pylist()
    seen = Counter(found)
    total, used = sum(shares.get(k, 0) for k in seen), max(len(found), 1)

    def examples() -> Iterator[tuple[np.ndarray, np.ndarray, float, float]]:
        for i in order.tolist():  # unpacked one by one: the driver holds the sample only once
            at, counts = (np.frombuffer(rows.column(c)[i].as_buffer(), np.int32) for c in ("features", "counts"))
            importance = shares[found[i]] / total * used / seen[found[i]]
            yield at, counts / np.sqrt(max(counts.sum(), 1)), float(found[i] > 0), importance

    return follow_the_leader(examples, buckets)


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    hashed, first = hashed_ngrams(texts, len(model.weights))
    dots = sums_by_text(model.weights[hashed].astype(np.float64), first)
    logits = model.intercept + dots / np.sqrt(np.maximum(np.diff(first), 1))
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of the good label for every whole text: key and score.

    A null or empty text scores what the intercept gives. Repeated rows are
    scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(_scores(shared.value, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[key, "score"])

    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more.

    A model that had no labelled texts knows of no poor ones, and all rows stay.
    """
    if not model.intercept and not model.weights.any():
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(_scores(shared.value, batch.column(text)) >= least))

    return docs.mapInArrow(run, docs.schema)
