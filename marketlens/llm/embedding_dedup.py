"""Find near copies among embeddings by short binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
components are a balanced code that keeps neighbours near each other. The code
is cut into keys, one for each hash table. Vectors that agree in at least one
key are compared with their original values.

Equal vectors are compared as one. A large bucket is compared in blocks, so no
task holds it whole, and pairs are counted where they are found, not emitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, local_roots

BLOCK = 2000  # vectors that are compared with as many others at once


@dataclass(frozen=True)
class BinaryCodes:
    """Centre and projections (one column a bit); each table's key takes the next ``key_bits`` bits."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Key of every vector in every table."""
        bits = (vectors - self.centre) @ self.projection > 0
        bits = bits[:, : self.tables * self.key_bits].reshape(len(vectors), self.tables, self.key_bits)
        return bits @ (1 << np.arange(self.key_bits, dtype=np.int64))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, key_bits: int, tables: int, rounds: int = 40, seed: int = 0) -> BinaryCodes:
    """Iterative quantisation: turn the principal directions until signs lose as little as possible.

    More bits than dimensions come from further rotations with other beginnings.
    """
    vectors = _unit(sample.astype(np.float64))
    centre = vectors.mean(axis=0)
    centred = vectors - centre
    _, directions = np.linalg.eigh(centred.T @ centred)
    random = np.random.default_rng(seed)
    made, wanted = [], key_bits * tables
    while sum(p.shape[1] for p in made) < wanted:
        reduced = centred @ directions
        rotation, _ = np.linalg.qr(random.standard_normal((reduced.shape[1],) * 2))
        for _ in range(rounds):
            signs = np.where(reduced @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(signs.T @ reduced)
            rotation = (left @ right).T
        made.append(directions @ rotation)
    return BinaryCodes(centre, np.concatenate(made, axis=1)[:, :wanted], key_bits)


def tables_needed(key_bits: int, similarity: float, recall: float) -> int:
    """Tables in which a pair of this cosine shares a key at least once with this probability."""
    same_bit = 1 - math.acos(similarity) / math.pi
    return math.ceil(math.log(1 - recall) / math.log(1 - same_bit**key_bits))


def _compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For the members of a block pair that link: how many vectors they link to here, and one link to their component."""
    vectors = _unit(np.stack([np.frombuffer(v, np.float32) for v in group["vector"]]).astype(np.float64))
    keys = np.stack([np.frombuffer(k, np.int64) for k in group["keys"]])
    copies, ids, block = (group[c].to_numpy() for c in ("copies", "id", "block"))
    table = int(group["table"].iloc[0])
    a = np.flatnonzero(block == block.min())
    b = np.flatnonzero(block == block.max())
    x, y = np.nonzero(vectors[a] @ vectors[b].T >= similarity)
    x, y = a[x], b[y]
    once = (x < y) if block.min() == block.max() else np.ones(len(x), dtype=bool)
    for earlier in range(table):  # a pair counts in the first table that it shares a key in
        once &= keys[x, earlier] != keys[y, earlier]
    x, y = x[once], y[once]
    links = np.bincount(x, weights=copies[y], minlength=len(ids)) + np.bincount(y, weights=copies[x], minlength=len(ids))
    roots = local_roots(len(ids), x, y)
    found = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64), "root": ids[roots[found]]})


def link_near_copies(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    similarity: float = 0.9,
    recall: float = 0.97,
    sample_size: int = 20_000,
    bucket_size: int = 200,
) -> DataFrame:
    """Link vectors with a cosine of ``similarity`` or more: key, n_links and component_id.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest key reachable by links. No pair below ``similarity`` is linked;
    pairs at it are found with a probability of about ``recall``, nearer ones
    more often. The codes are fitted on about ``sample_size`` vectors, all are
    indexed. Keys grow with the number of vectors, so that buckets keep their
    size. Vectors that are null or zero, hold null or non-finite components, or
    have another length than most link with nothing.
    """
    values = F.col(vector).cast("array<float>")
    usable = F.coalesce(
        F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0), F.lit(False)
    )
    # Two hashes stand for a vector, so that copies meet without sending it along.
    hashes = [F.xxhash64(values).alias("h1"), F.xxhash64(F.lit(1), values).alias("h2")]
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.when(usable, values).alias("v"), *hashes)
    lengths = rows.filter("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return embeddings.select(F.col(key), F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"))
    dimensions, number = lengths
    comparable = rows.filter(F.size("v") == dimensions)
    share = F.pmod("h1", F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_size / number))
    sample = np.stack(comparable.filter(share).select("v").dropDuplicates().toPandas()["v"].to_numpy())
    key_bits = max(4, round(math.log2(max(number / bucket_size, 1))))
    codes = learn_codes(sample, key_bits, tables_needed(key_bits, similarity, recall))

    classes = comparable.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")).checkpoint()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["v"].to_numpy()).astype(np.float32)
            keys = codes.keys(_unit(vectors.astype(np.float64)))
            one = pd.DataFrame(
                {"id": batch["id"], "copies": batch["copies"], "vector": [v.tobytes() for v in vectors], "keys": [k.tobytes() for k in keys]}
            )
            for table in range(codes.tables):
                yield one.assign(table=table, bucket=keys[:, table])[["table", "bucket", "id", "copies", "vector", "keys"]]

    entries = classes.select("id", "copies", "v").mapInPandas(
        index, "table int, bucket long, id long, copies long, vector binary, keys binary"
    )
    blocks = entries.groupBy("table", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
    placed = (
        entries.join(blocks, ["table", "bucket"])
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    found = (
        placed.select("table", "bucket", "low", "high", "block", "id", "copies", "vector", "keys")
        .groupBy("table", "bucket", "low", "high")
        .applyInPandas(lambda group: _compare(group, similarity), "id long, links long, root long")
        .groupBy("id", "root")
        .agg(F.sum("links").alias("links"))
        .checkpoint()
    )
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    whole = (
        classes.select("h1", "h2", "id", "copies")
        .join(linked, "id", "left")
        .join(grouped, "id", "left")
        .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("c"))
    )
    # Nulls and odd vectors have no class; their hashes are theirs alone to keep them out of the join.
    known = rows.withColumn("h1", F.when(F.size("v") == dimensions, F.col("h1")))
    return known.join(whole, ["h1", "h2"], "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "id").alias("component_id")
    )
