"""Price model: boosted regression trees on catalogue features, with MLlib.

Features come from the transformed catalogue and never from the price or
anything derived from it (price band, free flag). Rows are split into
training and test sides by a hash of ``game_id``, so repeated rows of a game
land on one side and the split does not depend on partitioning or order.
Training runs distributed in MLlib; the feature table is cached for the
iterations and released afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import functions as fn

LABEL = "price"

# Numeric catalogue columns used as features; nulls become -1, a value no
# count takes, so trees can separate "unknown" from small counts.
NUMERIC_FEATURES = [
    "positive",
    "negative",
    "recommendations",
    "achievements",
    "dlc_count",
    "metacritic_score",
    "playtime",
    "game_age",
    "pn_ratio",
]
FLAG_FEATURES = ["windows", "mac", "linux"]
TOKEN_FEATURES = ["genres", "categories"]

# The default model's inputs: whichever of them a catalogue's prices depend on.
PRICE_FEATURES = NUMERIC_FEATURES + FLAG_FEATURES

# Columns derived from the target; they must never be features.
TARGET_DERIVED = {"price", "price_category", "is_free"}


def split_side(key: str = "game_id", test_percent: int = 20, salt: str = "test") -> Column:
    """True for rows on the held-out side: a fixed hash of ``key`` and ``salt``."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(100)) < test_percent


def feature_frame(games: DataFrame, labelled_only: bool = True) -> DataFrame:
    """Model input: label, numeric and flag features, and token arrays."""
    cols = [F.col("game_id"), F.col(LABEL).cast("double").alias("label")]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}") for c in NUMERIC_FEATURES]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}") for c in FLAG_FEATURES]
    cols += [
        F.coalesce(fn.trimmed_tokens(c), F.array().cast("array<string>")).alias(f"t_{c}") for c in TOKEN_FEATURES
    ]
    rows = games.where(F.col(LABEL).isNotNull()) if labelled_only else games
    return rows.select(*cols)


def build_estimator(
    regressor, features: list[str] | None = None, tokens: list[str] | tuple[str, ...] = ()
) -> Pipeline:
    """Optional token vectorizers, the feature assembler and the given regressor."""
    features = PRICE_FEATURES if features is None else features
    vectorizers = [
        CountVectorizer(inputCol=f"t_{c}", outputCol=f"v_{c}", binary=True)
        for c in tokens
    ]
    inputs = [f"f_{c}" for c in features] + [f"v_{c}" for c in tokens]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*vectorizers, assembler, regressor])


def gbt(seed: int = 7, depth: int = 1, iterations: int = 30, step: float = 0.1, min_rows: int = 30) -> GBTRegressor:
    """Boosted stumps by default: an additive model of single-threshold steps, which holds up on
    weak, noisy signal where deeper trees fit outliers."""
    return GBTRegressor(
        labelCol="label",
        featuresCol="features",
        maxDepth=depth,
        maxIter=iterations,
        stepSize=step,
        minInstancesPerNode=min_rows,
        seed=seed,
    )


@dataclass(frozen=True)
class Candidate:
    name: str
    regressor: object
    features: tuple[str, ...] = tuple(PRICE_FEATURES)
    tokens: tuple[str, ...] = ()


def candidates(seed: int = 7) -> list[Candidate]:
    """The models compared by selection: settings and model kinds."""
    wide = tuple(PRICE_FEATURES)
    counts = ("dlc_count", "recommendations", "positive", "negative")
    return [
        Candidate("gbt_stumps_counts", gbt(seed), counts),
        Candidate("gbt_depth2_counts", gbt(seed, depth=2), counts),
        Candidate("gbt_stumps_all_numeric", gbt(seed), wide),
        Candidate(
            "random_forest_depth4_with_genres",
            RandomForestRegressor(
                labelCol="label", featuresCol="features", maxDepth=4, numTrees=40, minInstancesPerNode=30, seed=seed
            ),
            wide,
            ("genres",),
        ),
        Candidate(
            "ridge_linear_counts",
            LinearRegression(labelCol="label", featuresCol="features", regParam=10.0, elasticNetParam=0.0),
            counts,
        ),
    ]


def r2_score(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows and r2 = 1 - SSE / SST around the mean label; null when all labels are equal.

    One aggregation pass: SSE / SST = mean squared error / population
    variance of the label, and Spark's variance aggregate merges partial
    moments in a numerically stable way, so no second pass for the mean.
    """
    y, p = F.col(label), F.col(prediction)
    stats = df.agg(
        F.count("*").alias("rows"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.var_pop(y).alias("var"),
    )
    return stats.select(
        F.col("rows").cast("long").alias("rows"),
        F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"),
    )


def fit(games: DataFrame, regressor=None, test_percent: int = 20) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the training side; returns the model and the training and test feature frames."""
    feats = feature_frame(games)
    test_flag = split_side(test_percent=test_percent)
    train = feats.where(~test_flag).persist()
    test = feats.where(test_flag)
    try:
        model = build_estimator(regressor or gbt()).fit(train)
    finally:
        train.unpersist()
    return model, feats.where(~test_flag), test


def predict(model: PipelineModel, games: DataFrame) -> DataFrame:
    """game_id, actual price and the model's prediction for every row of ``games``."""
    scored = model.transform(feature_frame(games, labelled_only=False))
    return scored.select("game_id", F.col("label").alias("price"), F.col("prediction").cast("double"))
