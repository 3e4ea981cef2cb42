"""Toxicity categories by a chain of classifiers.

Categories are predicted one after the other. Each linear model sees the text
and the probabilities of all earlier categories. In training, those come from
models that haven't seen the text, so that later links learn how far they can
trust earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import balanced_sample
from marketlens.llm.quality_classifier import QualityModel, follow_the_leader
from marketlens.llm.textarrays import mixed, prefix_hashes, slices, span_hashes, sums_by_text, words_of

STEMS = (4, 5)  # bytes of a word's beginning that are features besides the word


@dataclass(frozen=True)
class ToxicityChain:
    """For each category, in order, the weights of text features and of the earlier categories."""

    categories: tuple[str, ...]
    links: tuple[QualityModel, ...]
    buckets: int


def word_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The different hashed words and word beginnings of every text, and where each text's begin."""
    words = words_of(texts, lower=True)
    prefix, sizes = prefix_hashes(words.data), words.ends - words.starts
    made, owners = [span_hashes(prefix, words.starts, words.ends)], [words.text_of]
    for size in STEMS:
        longer = sizes >= size
        starts = words.starts[longer]
        made.append(mixed(span_hashes(prefix, starts, starts + size) + np.uint64(size)))
        owners.append(words.text_of[longer])
    hashed = (np.concatenate(made) & np.uint64(buckets - 1)).astype(np.int64)
    both = np.unique(np.concatenate(owners) * buckets + hashed)
    return both % buckets, np.searchsorted(both // buckets, np.arange(len(texts) + 1))


def _probability(model: QualityModel, features: np.ndarray, earlier: Sequence[float], buckets: int) -> float:
    logit = model.intercept + float(model.weights[features].sum()) + float(model.weights[buckets : buckets + len(earlier)] @ np.asarray(earlier))
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = 4000,
    buckets: int = 1 << 20,
    folds: int = 3,
) -> ToxicityChain:
    """Fit the chain on about ``per_class`` texts of each label.

    ``categories`` gives, in order, a condition on the columns ``label`` and
    ``text`` that says whether a labelled text belongs to the category. The
    bounded sample trains on the driver; its features come from the executors.
    """
    chosen = balanced_sample(labels, key, label, per_class)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    marked = texts.select("text", F.array(*(F.coalesce(c, F.lit(False)).cast("int") for c in categories.values())).alias("marks"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = word_features(batch.column("text"), buckets)
            packed = [found[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("marks"), pa.array(packed, pa.binary())], names=["marks", "features"])

    rows = marked.mapInArrow(features, "marks array<int>, features binary").toPandas()
    rows = rows.sort_values("features").sample(frac=1, random_state=0)
    found = [np.frombuffer(f, np.int32).astype(np.int64) for f in rows["features"]]
    truth = np.array(rows["marks"].to_list(), dtype=float).reshape(len(rows), len(categories))
    outside = np.zeros_like(truth)  # probabilities from models that haven't seen the text
    links = []
    width = buckets + len(categories)

    def fitted(numbers: np.ndarray, k: int) -> QualityModel:
        slots = np.arange(buckets, buckets + k)

        def examples() -> Iterator[tuple[np.ndarray, np.ndarray, float, float]]:
            for i in numbers.tolist():
                yield np.append(found[i], slots), np.append(np.ones(len(found[i])), outside[i, :k]), truth[i, k], 1.0

        return follow_the_leader(examples, width, epochs=2, alpha=0.3, l1=0.6, l2=1.0)

    everything = np.arange(len(rows))
    for k in range(len(categories)):
        for part in range(folds) if k + 1 < len(categories) else ():
            model = fitted(everything[everything % folds != part], k)
            for i in everything[everything % folds == part].tolist():
                outside[i, k] = _probability(model, found[i], outside[i, :k], buckets)
        links.append(fitted(everything, k))
    return ToxicityChain(tuple(categories), tuple(links), buckets)


def classify(docs: DataFrame, chain: ToxicityChain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of each category for every whole text: the key, and a column named after each category.

    A null or empty text gets what the intercepts give. Repeated rows are
    classified each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            found, first = word_features(batch.column("text"), model.buckets)
            earlier: list[np.ndarray] = []
            for link in model.links:
                logits = link.intercept + sums_by_text(link.weights[found].astype(np.float64), first)
                for k, probability in enumerate(earlier):
                    logits = logits + link.weights[model.buckets + k] * probability
                earlier.append(1 / (1 + np.exp(-np.clip(logits, -35, 35))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, earlier)], names=[key, *model.categories])

    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, ", ".join([f"`{key}` {kind}", *(f"`{c}` double" for c in chain.categories)]))
