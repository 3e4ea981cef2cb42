"""Prepare a text corpus for language-model training, stage by stage.

Every stage takes (spark, docs, source_dir) and returns a DataFrame. ``run``
writes each stage's result as Parquet and reads it again as the next one's
input, so that a lost executor never costs more than one stage. Ids may repeat
or be null: the first stage gives every row a ``row_id``, by which the others
group and join, and which the last one takes off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jaccard_join, pieces, quality_classifier, repeated_passages, source_mixing
from marketlens.llm.jobs import GOOD_FROM, table
from marketlens.llm.row_ids import with_row_ids
from marketlens.session import scratch_path


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, trained on ``labels``, finds good."""
    model = quality_classifier.train(docs, table(spark, source_dir, "labels"))
    return quality_classifier.keep_good(with_row_ids(docs), model, least=GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word sequences."""
    groups = jaccard_join.components(docs, key="row_id", words=5, percent=80)
    copies = groups.filter("row_id <> component_id").select("row_id")
    return docs.join(copies, "row_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier out of the texts; characters cut in two go too."""
    left = repeated_passages.remove_repeats(docs, key="row_id", length=100)
    # Only a cut can leave part of a character, which decoding turns into this mark.
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    )
    changed = docs.drop("text", "n_chars").join(left.select("row_id", text.alias("text")), "row_id")
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources (5 : 2 : 1 in turn, one and a half times the corpus) needs them."""
    mixed = source_mixing.mix(docs, weights=(5, 2, 1), total=1.5, most=2, key="row_id").filter("copies > 0")
    taken = mixed.select(F.col("row_id").alias("id"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.alias("d").join(taken.alias("t"), F.col("d.row_id") == F.col("t.id")).select("d.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces, with the text that the pieces decode to; the other columns stay."""
    return pieces.with_pieces(docs.drop("row_id"), pieces.load_model())


STAGES = [
    ("quality_classifier", drop_poor),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last one's result."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
