"""Price model: it learns what prices depend on, the split is a fixed rule, predictions are complete."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import model
from marketlens.plans import jobs


@pytest.mark.parametrize(
    "price",
    [
        lambda: F.when(F.col("mac") & F.col("linux"), 40.0).when(F.col("mac"), 25.0).when(F.col("linux"), 15.0).otherwise(5.0),
        lambda: F.coalesce("dlc_count", F.lit(0)) * 3.0 + 5,
    ],
    ids=["platforms", "add-ons"],
)
def test_learns_prices_that_depend_on_the_catalogue(spark, sf001, price):
    """The prices are made up for the test, with noise."""
    games = jobs.standard(spark, os.path.join(os.path.dirname(sf001), "sf0.1"))
    noise = F.pmod(F.xxhash64("game_id", F.lit("noise")), F.lit(600)) / 100.0
    fitted, _, test = model.fit(games.withColumn("price", price() + noise))
    r2 = model.r2_score(fitted.transform(test), "label", "prediction").first().r2
    assert r2 > 0.2


def test_training_reports_its_held_out_rows(spark, sf001, workdir):
    row = jobs.price_model_train(spark, sf001, os.path.join(workdir, "m")).first()
    n = jobs.standard(spark, sf001).count()
    assert row.train_rows + row.test_rows == n
    assert 0.15 <= row.test_rows / n <= 0.25
    assert row.r2_test <= 1


def test_same_seed_same_model(spark, sf001, workdir):
    a = jobs.price_model_train(spark, sf001, os.path.join(workdir, "a")).first()
    b = jobs.price_model_train(spark, sf001, os.path.join(workdir, "b")).first()
    assert a == b


def test_split_keeps_a_game_on_one_side(spark, sf001):
    sides = jobs.standard(spark, sf001).select("game_id", model.split_side().alias("test"))
    assert sides.groupBy("game_id").agg(F.countDistinct("test").alias("n")).where("n > 1").count() == 0


def test_features_exclude_the_target(spark, sf001):
    feats = model.feature_frame(jobs.standard(spark, sf001))
    used = {c[2:] for c in feats.columns if c.startswith(("f_", "t_"))}
    assert not used & model.TARGET_DERIVED


def test_predictions_cover_every_row(spark, sf001, workdir):
    path = os.path.join(workdir, "m")
    jobs.price_model_train(spark, sf001, path)
    pred = jobs.price_predict(spark, sf001, path)
    rows = pred.collect()
    assert len(rows) == jobs.standard(spark, sf001).count()
    assert all(r.prediction is not None and math.isfinite(r.prediction) for r in rows)


def test_selection_picks_the_best_validation_fit(spark, sf001, workdir):
    rows = jobs.price_model_select(spark, sf001, os.path.join(workdir, "sel")).collect()
    assert len(rows) >= 2
    chosen = [r for r in rows if r.selected]
    assert len(chosen) == 1
    assert chosen[0].validation_r2 == max(r.validation_r2 for r in rows)


def test_r2_formula(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (3.0, 3.5)], "price double, prediction double")
    got = model.r2_score(df, "price", "prediction").first()
    assert got.rows == 3
    assert abs(got.r2 - (1 - 0.75 / 2.0)) < 1e-12
    same = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "price double, prediction double")
    assert model.r2_score(same, "price", "prediction").first().r2 is None


def test_repeated_rows_get_equal_predictions(spark, odd_dir, workdir):
    path = os.path.join(workdir, "m")
    jobs.price_model_train(spark, odd_dir, path)
    games = jobs.standard(spark, odd_dir).withColumn("_row", F.monotonically_increasing_id())
    from marketlens.operators import model as m
    from pyspark.ml import PipelineModel

    scored = m.predict(PipelineModel.load(path), games)
    assert scored.count() == games.count()
    key = [c for c in jobs.standard(spark, odd_dir).columns]
    repeated = jobs.standard(spark, odd_dir).groupBy(*key).count().where("count > 1")
    assert repeated.count() > 0
    per_game = m.predict(PipelineModel.load(path), jobs.standard(spark, odd_dir).join(repeated, key, "left_semi"))
    spread = per_game.groupBy("game_id", "price").agg(F.countDistinct("prediction").alias("n"))
    assert spread.where("n > 1").count() == 0
