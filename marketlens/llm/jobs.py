"""The text operators applied to the corpus tables: ``job(spark, source_dir) -> DataFrame``.

Tables are Parquet files or folders named ``<table>.parquet`` in ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    embedding_dedup,
    jaccard_join,
    language_id,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_mixing,
    token_alignment,
    token_counts,
    toxicity,
    url_filter,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Number of the fold that a row's key puts it into."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones.

    Returns doc_id, held_out (true for the third fold), lang_pred, score,
    margin and accepted (false for narrow decisions).
    """
    documents = table(spark, source_dir, "documents")
    model = language_id.train(documents.filter(fold("doc_id", 3) != 1))
    found = language_id.identify(documents, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "margin", "accepted")


GOOD_FROM = 0.7  # quality score of a good text: loses no good document held out from training


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three of four folds.

    Returns doc_id, held_out (true for the fourth fold), score and predicted (1 from ``GOOD_FROM`` on).
    """
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = quality_classifier.train(documents, labels.filter(fold("doc_id", 4) != 2))
    return quality_classifier.score(documents, model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


URL_RULES = (
    (url_filter.ALLOW, "com/"),
    (url_filter.BLOCK, "example.com/en/"),
    (url_filter.ALLOW, "www.example.com/en/"),
    (url_filter.BLOCK, "net/es/"),
    (url_filter.BLOCK, "net/fr/"),
)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages' URLs to allow: page_id, host, path, rule, verdict and block_score."""
    model = url_filter.train(url_filter.seed_table(spark))
    return url_filter.judge(table(spark, source_dir, "pages"), URL_RULES, model)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1 in turn to one and a half times the corpus, no document more than twice.

    Returns doc_id, size (words), source_size, target (both of its source) and
    taken (words that the mix takes of the document, repeats counted).
    """
    mixed = source_mixing.mix(table(spark, source_dir, "documents"), weights=(5, 2, 1), total=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded into vocabulary pieces, and decoded again.

    Returns doc_id, pieces (ids), n_pieces and text (as decoded from the pieces).
    """
    model = pieces.load_model()
    return pieces.with_pieces(table(spark, source_dir, "documents").select("doc_id", "text"), model).select("doc_id", "pieces", "n_pieces", "text")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules on every document: the statistics, base_failed and kept."""
    return quality_rules.judge(table(spark, source_dir, "documents"), language="lang")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped with their near copies: doc_id, n_shingles and component_id.

    Documents link when they share 85% of their different four-word sequences.
    """
    return jaccard_join.components(table(spark, source_dir, "documents"), words=4, percent=85)


def document_repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that occur earlier.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of what is left).
    """
    left = repeated_passages.remove_repeats(table(spark, source_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# Terms that tell kinds of toxic text apart, where a text has them.
INSULTS = r"(?i)\b(idiot|moron|stupid|loser|clown)\b"
CONTEMPT = r"(?i)\b(scum|trash|worthless|pathetic|disgusting)\b"


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, toxic (from a probability of 0.5 on) and three probabilities.

    The chain predicts first whether a text insults and whether it shows
    contempt, then, knowing both, whether it is toxic at all, as labelled.
    """
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    marked = F.col("label") == 1
    categories = {
        "insult_probability": marked & F.col("text").rlike(INSULTS),
        "contempt_probability": marked & F.col("text").rlike(CONTEMPT),
        "toxic_probability": marked,
    }
    chain = toxicity.train(documents, labels, categories)
    found = toxicity.classify(documents, chain)
    return found.select("doc_id", (F.col("toxic_probability") >= 0.5).alias("toxic"), *categories)


def embedding_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings linked with their near copies (cosine of 0.9 and more).

    Returns vec_id, n_links, component_id and kept (true for one vector of each component).
    """
    linked = embedding_dedup.link_near_copies(table(spark, source_dir, "embeddings"), similarity=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


MOST_TOKENS = 1024  # of a training sequence


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens and over_limit (more than ``MOST_TOKENS``)."""
    counted = token_counts.count_tokens(table(spark, source_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document aligned between two tokenisers, with how usual their links are in the corpus."""
    return token_alignment.align_tokens(table(spark, source_dir, "documents"))
