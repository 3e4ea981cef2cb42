"""URL filter: explicit rules first, then a classifier of host and path.

Everything here is a Spark SQL expression or a stage of Spark's machine
learning pipelines, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.seed_urls import ALLOWED, BLOCKED

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host_: Column, path_: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct (size, rule, verdict); null if none does.

    A rule is (verdict, host and path as in ``example.com/en/``). It fits its
    host and all subdomains when the path begins with the rule's. The list
    becomes part of the query plan: it is for hundreds of rules, not millions.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        same_host = (host_ == name) | host_.endswith("." + name)
        made = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same_host & path_.startswith(slash + rest), made))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _ngrams(host_: Column, path_: Column, sizes: Sequence[int]) -> Column:
    """Character n-grams of host and path, marked by where they come from."""
    parts = F.array(F.concat(F.lit("h^"), host_, F.lit("$")), F.concat(F.lit("p"), path_, F.lit("$")))

    def of(part: Column, n: int) -> Column:
        starts = F.when(F.length(part) > n, F.sequence(F.lit(2), F.length(part) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(part.substr(F.lit(1), F.lit(1)), part.substr(i, F.lit(n))))

    # The parts are elements of an array, so that each is computed once and not for every n-gram.
    grams = F.flatten(F.transform(parts, lambda part: F.concat(*(of(part, n) for n in sizes))))
    return F.array_distinct(grams)


def seed_table(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs: url and label (1: block)."""
    rows = [F.struct(F.lit(u).alias("url"), F.lit(float(y)).alias("label")) for y, urls in ((0, ALLOWED), (1, BLOCKED)) for u in urls]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def with_features(urls: DataFrame, url: str = "url", sizes: Sequence[int] = (4, 5)) -> DataFrame:
    return urls.withColumn("grams", _ngrams(host(F.col(url)), path(F.col(url)), sizes))


def train(labelled: DataFrame, buckets: int = 1 << 16, penalty: float = 0.01) -> PipelineModel:
    """Logistic regression on the hashed n-grams of a small table (url, label; 1 means block)."""
    stages = [
        HashingTF(inputCol="grams", outputCol="hashed", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="hashed", labelCol="label", regParam=penalty, maxIter=60, standardization=False),
    ]
    return Pipeline(stages=stages).fit(with_features(labelled).select("grams", "label"))


def judge(
    pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """key, host, path, rule, verdict and block_score of every row.

    The longest fitting rule decides; without one, the classifier blocks from
    a score of 0.5 on. A null URL, or one without ``://``, has an empty host
    and path, fits no rule and is judged by the classifier's intercept.
    Repeated rows are judged each; other columns are not read.
    """
    parts = pages.select(F.col(key), F.col(url).alias("url"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    ruled = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(with_features(ruled)).withColumn("block_score", vector_to_array("probability")[1])
    by_model = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        key, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "block_score"
    )
