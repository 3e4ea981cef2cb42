"""Runnable jobs: each reads the marketplace tables from ``source_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Every job takes the
folder holding ``games_raw.parquet``, ``user_reviews.parquet``,
``catalogue_feed.parquet`` and ``genre_list.parquet``; jobs that write take an
output path and, when none is given, write under the session's shared
checkpoint folder. Results are lazy unless a job must write first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import functions as fn
from marketlens.operators import changes, compare, kpis, model, players, profiling, reports, reviews, timing
from marketlens.operators.cleaning import drop_incomplete
from marketlens.plans import catalogue
from marketlens.plans.market_report import dataframe_reports, sql_reports
from marketlens.schema import FILL_VALUES, REQUIRED_COLUMNS, REVIEW_SCHEMA, TRANSFORMED_SCHEMA
from marketlens.session import scratch_path, shared_dir
from marketlens.sources import csv, tables, versions
from marketlens.streaming.common import path_exists

log = logging.getLogger("marketlens")

AsOf = str | dt.date | None

# Point in time used by the as-of reconstruction when none is given (UTC).
# Times are instants: a string without an offset would be read in the
# session time zone.
DEFAULT_AS_OF_TIME = "2024-07-01T00:00:00Z"


# ---------------------------------------------------------------- inputs


def standard(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The transformed catalogue under the standard rules (lazy)."""
    return catalogue.standard_catalogue(tables.games_raw(spark, source_dir), as_of)


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw catalogue after the required-column filter, drops and fills (lazy)."""
    return catalogue.cleaned(tables.games_raw(spark, source_dir))


def without_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalogue without the standard outlier rows, before derived columns (lazy)."""
    return catalogue.without_price_outliers(cleaned(spark, source_dir))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Several results then read one stored table (with column pruning) instead
    of recomputing its plan, and its lineage is cut.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def home_of(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the output ``name`` of ``source_dir`` is kept by default, the same place in every run."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    root, _, _ = shared_dir(spark).rpartition("/")  # without the folder of this application
    return f"{root}/marketlens/{name}-{tag}"


# ---------------------------------------------------------------- transform job


def run_standard_transform(
    spark: SparkSession, raw: DataFrame, output_path: str, as_of: AsOf = None
) -> dict[str, list]:
    """Profile, clean and transform the raw catalogue, then write it as CSV part files.

    Logs and returns the checks the transform makes on the way: null counts
    before and after cleaning, price statistics around the outlier step, the
    ten most expensive games before it, and the duplicate counts. The write
    fails if ``output_path`` exists, leaving it unchanged. The cleaned table
    is cached for the checks and released at the end.
    """
    checks: dict[str, list] = {}
    checks["nulls_before"] = profiling.null_profile(raw).collect()
    clean = catalogue.cleaned(raw).persist()
    try:
        checks["nulls_after"] = profiling.null_profile(clean).collect()
        checks["price_summary"] = profiling.price_summary(clean).collect()
        checks["top_priced"] = profiling.top_by(clean, "price", 10, ["name", "price"], "name").collect()
        kept = catalogue.without_price_outliers(clean)
        checks["duplicates"] = profiling.duplicate_summary(kept).collect()
        csv.write_csv(catalogue.standard_features(kept, as_of), output_path)
    finally:
        clean.unpersist()
    for name, rows in checks.items():
        log.info("transform check %s: %s", name, [r.asDict() for r in rows])
    return checks


def catalogue_transform_standard(
    spark: SparkSession, source_dir: str, as_of: AsOf = None, output_path: str | None = None
) -> DataFrame:
    """Run the standard transform job and return the table it wrote."""
    path = output_path or scratch_path(spark, "games_transformed")
    run_standard_transform(spark, tables.games_raw(spark, source_dir), path, as_of)
    return csv.read_csv(spark, path, TRANSFORMED_SCHEMA)


def transformed_csv_reload(
    spark: SparkSession, source_dir: str, as_of: AsOf = None, output_path: str | None = None, files: int = 8
) -> DataFrame:
    """Write the transformed catalogue as ``files`` CSV part files and read the folder back."""
    path = output_path or scratch_path(spark, "games_transformed")
    csv.write_csv(standard(spark, source_dir, as_of).repartition(files), path)
    return csv.read_csv(spark, path, TRANSFORMED_SCHEMA)


# ---------------------------------------------------------------- refresh job


def refresh_export(
    spark: SparkSession, raw: DataFrame, export_path: str, as_of: AsOf = None
) -> DataFrame:
    """Clean under the refresh rules and publish the export's next version, ordered by price descending.

    The sort is a range-partitioned shuffle, so part files hold consecutive
    price ranges and are written in parallel. Returns the written export in order;
    it stays readable when later runs publish newer versions.
    """
    export = catalogue.by_price_descending(catalogue.refresh_catalogue(raw, as_of))
    path = versions.publish(spark, export_path, lambda path: csv.write_csv(export, path))
    return catalogue.by_price_descending(csv.read_csv(spark, path, export.schema))


def catalogue_refresh_daily(
    spark: SparkSession, source_dir: str, as_of: AsOf = None, export_path: str | None = None
) -> DataFrame:
    """The daily refresh export of the raw catalogue."""
    path = export_path or home_of(spark, source_dir, "games_processed")
    return refresh_export(spark, tables.games_raw(spark, source_dir), path, as_of)


def daily_refresh_incremental(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = None,
    catalogue_path: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Merge the change feed into the catalogue, store it, then rebuild the refresh export from it."""
    current = write_current_catalogue(spark, source_dir, catalogue_path)
    path = export_path or home_of(spark, source_dir, "games_processed_current")
    return refresh_export(spark, current, path, as_of)


def catalogue_export_publish(
    spark: SparkSession, source_dir: str, as_of: AsOf = None, export_path: str | None = None
) -> DataFrame:
    """Publish the refresh export, then the one of the merged catalogue as its next version; what changed per game.

    The age changes with the day of the run and is not compared.
    """
    path = export_path or scratch_path(spark, "games_published")
    catalogue_refresh_daily(spark, source_dir, as_of, path)
    daily_refresh_incremental(spark, source_dir, as_of, export_path=path)
    before, after = (csv.read_csv(spark, p, TRANSFORMED_SCHEMA) for p in versions.versions(spark, path)[-2:])
    return compare.changed_keys(before, after, "game_id", ignore=["game_age"])


# ---------------------------------------------------------------- profiling


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw catalogue, all columns in file order."""
    return profiling.null_profile(tables.games_raw(spark, source_dir))


def null_profile_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column after the required-column filter, drops and fills; required and filled columns show 0."""
    return profiling.null_profile(cleaned(spark, source_dir))


def imputed_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing categorical values the fills replace, over rows passing the required-column filter."""
    kept = drop_incomplete(tables.games_raw(spark, source_dir), REQUIRED_COLUMNS)
    return profiling.fill_counts(kept, FILL_VALUES)


def price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price mean, sample standard deviation, minimum and maximum before and after the outlier step."""
    return profiling.price_summary(cleaned(spark, source_dir))


def top_priced_games(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The most expensive cleaned games before outlier removal, ties by name."""
    return profiling.top_by(cleaned(spark, source_dir), "price", k, ["name", "price"], "name")


def max_price_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole cleaned row at the highest price: the outlier candidate."""
    return profiling.max_row(cleaned(spark, source_dir), "price")


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole rows repeated after cleaning and outlier removal, with their count."""
    return profiling.duplicate_rows(without_outliers(spark, source_dir))


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct whole rows repeat after cleaning and outlier removal."""
    return profiling.duplicate_row_count(without_outliers(spark, source_dir))


def duplicate_name_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many names are used by more than one row after cleaning and outlier removal."""
    return profiling.duplicate_key_count(without_outliers(spark, source_dir), ["name"])


def raw_schema_report(spark: SparkSession, source_dir: str, preview_rows: int = 5) -> DataFrame:
    """Columns of the raw catalogue as loaded; logs a preview of a few rows."""
    raw = tables.stored_table(spark, source_dir, tables.GAMES_RAW)
    preview = raw.limit(preview_rows).collect()
    log.info("raw catalogue preview: %s", [r.asDict() for r in preview])
    return profiling.schema_report(spark, raw)


def release_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw release date under both rule sets."""
    raw = tables.games_raw(spark, source_dir)
    return raw.select(
        "game_id",
        F.col("release_date").alias("release_date_text"),
        fn.parse_release_date_standard("release_date").alias("standard_date"),
        fn.parse_release_date_refresh("release_date").alias("refresh_date"),
    )


def quarantined_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows the standard cleaning removes, with the reason (lazy)."""
    raw = tables.games_raw(spark, source_dir)
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    top = catalogue.cleaned(raw).agg(F.max("price")).scalar()
    reason = (
        F.when(~complete, "missing_required")
        .when(F.col("price").isNull(), "missing_price")
        .when(F.col("price") == top, "price_outlier")
    )
    out = raw.select("game_id", "name", "price", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def profile_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games both rule sets keep but label differently in date, price band or tier.

    Each rule set's rows are collapsed to distinct whole rows, then to
    distinct label triples per game with how many distinct rows carry them.
    Only triples are joined (a game has few, however many rows it has), and
    a differing pair of triples is emitted once per pair of rows behind it.
    """
    raw = tables.games_raw(spark, source_dir)
    keys = ["release_date", "price_category", "popularity_tier"]

    def triples(df: DataFrame, side: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy("game_id", *keys)
            .agg(F.count("*").alias(f"{side}_n"))
            .select("game_id", *[F.col(k).alias(f"{side}_{k}") for k in keys], f"{side}_n")
        )

    a = triples(catalogue.standard_catalogue(raw), "a")
    b = triples(catalogue.refresh_catalogue(raw), "b")
    differs = F.lit(False)
    for k in keys:
        differs = differs | ~F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
    pairs = a.join(b, "game_id").where(differs)
    for side in ("a", "b"):  # one after the other, so that no row holds an array of all pairings
        pairs = pairs.withColumn(f"{side}_copy", F.explode(F.sequence(F.lit(1), F.col(f"{side}_n"))))
    return pairs.select(
        "game_id",
        F.col("a_release_date").alias("standard_release_date"),
        F.col("b_release_date").alias("refresh_release_date"),
        F.col("a_price_category").alias("standard_price_category"),
        F.col("b_price_category").alias("refresh_price_category"),
        F.col("a_popularity_tier").alias("standard_tier"),
        F.col("b_popularity_tier").alias("refresh_tier"),
    )


# ---------------------------------------------------------------- market reports


def avg_price_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per popularity tier of the transformed catalogue."""
    return reports.avg_price_by_tier(standard(spark, source_dir))


def games_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games per popularity tier of the transformed catalogue."""
    return reports.games_by_tier(standard(spark, source_dir))


def releases_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games per calendar month of release, years pooled, undated games first."""
    return reports.releases_by_month(standard(spark, source_dir))


def top_ages_by_achievements(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The ten exact ages with the highest mean achievement count."""
    return reports.top_ages_by_achievements(standard(spark, source_dir, as_of))


def free_vs_paid_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean positive ratings of free against paid games."""
    return reports.free_vs_paid_ratings(standard(spark, source_dir))


def avg_price_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per vocabulary genre, exact token membership; null for unused genres."""
    return reports.avg_price_by_genre(standard(spark, source_dir), tables.genre_list(spark, source_dir))


def top_genres_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vocabulary genres with the highest mean price."""
    return reports.top_genres_by_price(standard(spark, source_dir), tables.genre_list(spark, source_dir))


def top_recommended(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most recommended games."""
    return reports.top_recommended(standard(spark, source_dir))


def monthly_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price of paid games per release month and the change from the previous month with data."""
    return reports.monthly_price_change(standard(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent category tokens, grouped before trimming."""
    return reports.top_categories(standard(spark, source_dir))


def top_categories_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent category tokens after trimming."""
    return reports.top_categories(standard(spark, source_dir), merge_trimmed=True)


def platform_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games per platform combination, most common first."""
    return reports.platform_counts(standard(spark, source_dir))


def top_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten rated games with the highest share of positive ratings."""
    return reports.top_engagement(standard(spark, source_dir))


def recommendations_by_dlc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recommendations for the ten smallest add-on counts, a null count first."""
    return reports.recommendations_by_dlc(standard(spark, source_dir))


def category_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per category token of every transformed game, raw and trimmed."""
    return reports.category_tokens(standard(spark, source_dir))


def games_with_genre(spark: SparkSession, source_dir: str, genre: str = "Indie") -> DataFrame:
    """Transformed games whose genre list holds ``genre`` exactly."""
    return reports.games_with_genre(standard(spark, source_dir), genre)


def unlisted_genre_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed genre tokens outside the vocabulary, with the games using each."""
    return reports.unlisted_genre_tokens(standard(spark, source_dir), tables.genre_list(spark, source_dir))


def market_report_dataframe(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The six DataFrame reports over one stored copy of the cleaned catalogue."""
    games = stored(standard(spark, source_dir, as_of), "games_standard")
    return dataframe_reports(games, tables.genre_list(spark, source_dir))


def market_report_sql(
    spark: SparkSession, source_dir: str, as_of: AsOf = None, transformed_path: str | None = None
) -> DataFrame:
    """The six SQL reports over the reloaded transformed CSV folder, registered as ``games``.

    Without ``transformed_path`` the transform job runs first and writes it.
    """
    path = transformed_path
    if path is None:
        path = scratch_path(spark, "games_transformed")
        csv.write_csv(standard(spark, source_dir, as_of), path)
    games = csv.read_csv(spark, path, TRANSFORMED_SCHEMA)
    log.info("reloaded transformed table: %d rows", games.count())
    return sql_reports(spark, games)


# ---------------------------------------------------------------- dashboard figures


def market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, total recommendations, mean price and share under ten dollars."""
    return kpis.market_summary(standard(spark, source_dir))


def free_vs_paid_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free and paid means of positive ratings and playtime, with the relative uplift."""
    return kpis.free_vs_paid_uplift(standard(spark, source_dir))


def platform_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of games per platform combination, marked exclusive, cross-platform or none."""
    return kpis.platform_share(standard(spark, source_dir))


def games_by_price_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and share of games per price band."""
    return kpis.games_by_price_category(standard(spark, source_dir))


def release_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Releases per calendar month and the month's mean price relative to all dated games."""
    return kpis.release_seasonality(standard(spark, source_dir))


def market_summary_current(spark: SparkSession, source_dir: str, catalogue_path: str | None = None) -> DataFrame:
    """Headline figures over the catalogue after the change feed is merged and cleaned.

    The merged catalogue is stored first: the cleaning reads it twice (for the
    highest price, then for the rows), and the merge's shuffles should run once.
    """
    current = write_current_catalogue(spark, source_dir, catalogue_path)
    return kpis.market_summary(catalogue.standard_catalogue(current))


def regression_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    """R² of a fixed stand-in price formula over the transformed catalogue."""
    games = standard(spark, source_dir)
    guess = (
        F.lit(2.0)
        + F.lit(0.01) * F.coalesce(F.col("achievements"), F.lit(0))
        + F.lit(0.5) * F.coalesce(F.col("dlc_count"), F.lit(0))
    )
    return model.r2_score(games.withColumn("prediction", guess), "price", "prediction")


# ---------------------------------------------------------------- price model


def model_path_for(spark: SparkSession, source_dir: str, name: str = "price_model") -> str:
    """Where the price model trained on ``source_dir`` is kept, under the shared folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/marketlens/models/{name}-{tag}"


def train_price_model(
    spark: SparkSession, source_dir: str, model_path: str | None = None, seed: int = 7
) -> tuple[PipelineModel, DataFrame]:
    """Fit the price model on the training side, save it, and score the test side.

    Returns the model and one row: train_rows, test_rows, r2_test.
    """
    games = standard(spark, source_dir)
    fitted, train, test = model.fit(games, model.gbt(seed))
    fitted.write().overwrite().save(model_path or model_path_for(spark, source_dir))
    scored = fitted.transform(test).select(F.col("label").alias("price"), "prediction")
    r2 = model.r2_score(scored, "price", "prediction")
    train_rows = train.agg(F.count("*")).scalar()
    summary = r2.select(
        train_rows.cast("long").alias("train_rows"), F.col("rows").alias("test_rows"), F.col("r2").alias("r2_test")
    )
    return fitted, summary


def price_model_train(spark: SparkSession, source_dir: str, model_path: str | None = None, seed: int = 7) -> DataFrame:
    """Train and save the price model; one row with the split sizes and the held-out R²."""
    return train_price_model(spark, source_dir, model_path, seed)[1]


def price_predict(spark: SparkSession, source_dir: str, model_path: str | None = None, seed: int = 7) -> DataFrame:
    """Predicted price for every transformed game, from the saved model (trained first if absent)."""
    path = model_path or model_path_for(spark, source_dir)
    if path_exists(spark, path):
        fitted = PipelineModel.load(path)
    else:
        fitted = train_price_model(spark, source_dir, path, seed)[0]
    return model.predict(fitted, standard(spark, source_dir))


def price_model_select(
    spark: SparkSession, source_dir: str, model_path: str | None = None, seed: int = 7
) -> DataFrame:
    """Fit each candidate on part of the training side, rank by validation R², save the best.

    The test side is never used: validation rows are a second hash split of
    the training side.
    """
    games = standard(spark, source_dir)
    feats = model.feature_frame(games)
    train = feats.where(~model.split_side())
    holdout = model.split_side(test_percent=25, salt="validation")
    fit_part = train.where(~holdout).persist()
    valid_part = train.where(holdout).persist()

    def score(cand: model.Candidate) -> tuple[str, float | None, PipelineModel]:
        fitted = model.build_estimator(cand.regressor, list(cand.features), cand.tokens).fit(fit_part)
        scored = fitted.transform(valid_part).select(F.col("label").alias("price"), "prediction")
        return cand.name, model.r2_score(scored, "price", "prediction").first()["r2"], fitted

    try:
        # Candidates are independent: fit them concurrently, as MLlib's own
        # tuning does with its ``parallelism`` option, so small fits share the cluster.
        cands = model.candidates(seed)
        with ThreadPoolExecutor(max_workers=len(cands)) as pool:
            results = list(pool.map(score, cands))
    finally:
        fit_part.unpersist()
        valid_part.unpersist()
    best = max(results, key=lambda r: float("-inf") if r[1] is None else r[1])
    best[2].write().overwrite().save(model_path or model_path_for(spark, source_dir, "price_model_selected"))
    rows = [(name, r2, name == best[0]) for name, r2, _ in results]
    return spark.createDataFrame(rows, "candidate string, validation_r2 double, selected boolean")


def kpi_tables(games: DataFrame, vocabulary: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's KPI tables over a transformed catalogue."""
    return {
        "market_summary": kpis.market_summary(games),
        "avg_price_by_genre": reports.avg_price_by_genre(games, vocabulary),
        "free_vs_paid_uplift": kpis.free_vs_paid_uplift(games),
        "platform_share": kpis.platform_share(games),
        "release_seasonality": kpis.release_seasonality(games),
        "games_by_price_category": kpis.games_by_price_category(games),
    }


def daily_refresh_retrain(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = None,
    output_dir: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """Nightly batch: replace the refresh export, retrain the price model, rewrite the KPI tables.

    Everything lands under ``output_dir`` (``export/``, ``model/``,
    ``kpi/<table>/``). Every run replaces the model and publishes a new version
    of each table. Returns one row per output with its location and row count, plus the model's held-out R².
    """
    out = output_dir or scratch_path(spark, "nightly")
    raw = tables.games_raw(spark, source_dir)
    games = stored(catalogue.standard_catalogue(raw, as_of), "games_standard")

    def export() -> tuple:
        rows = refresh_export(spark, raw, f"{out}/export", as_of).count()
        return ("export", versions.current(spark, f"{out}/export"), rows, None)

    def retrain() -> tuple:
        fitted, train, test = model.fit(games, model.gbt(seed))
        fitted.write().overwrite().save(f"{out}/model")
        scored = fitted.transform(test).select(F.col("label").alias("price"), "prediction")
        r2 = model.r2_score(scored, "price", "prediction").first()["r2"]
        return ("model", f"{out}/model", train.count(), r2)

    def kpi(name: str, table: DataFrame) -> tuple:
        path = versions.publish(spark, f"{out}/kpi/{name}", table.write.parquet)
        return (name, path, spark.read.parquet(path).count(), None)

    # The outputs are independent once the transformed catalogue is stored;
    # submitting them from several threads lets their small jobs run side by side.
    kpi_items = list(kpi_tables(games, tables.genre_list(spark, source_dir)).items())
    with ThreadPoolExecutor(max_workers=2 + len(kpi_items)) as pool:
        futures = [pool.submit(export), pool.submit(retrain)]
        futures += [pool.submit(kpi, name, table) for name, table in kpi_items]
        rows = [f.result() for f in futures]
    return spark.createDataFrame(rows, "output string, location string, rows bigint, r2_test double")


# ---------------------------------------------------------------- change feed


def merged_catalogue(spark: SparkSession, source_dir: str, until: dt.datetime | str | None = None) -> DataFrame:
    """The catalogue snapshot with the change feed applied (lazy)."""
    return changes.merge_feed(
        tables.games_raw(spark, source_dir), tables.catalogue_feed(spark, source_dir), until
    )


def write_current_catalogue(spark: SparkSession, source_dir: str, catalogue_path: str | None = None) -> DataFrame:
    """Publish the merged catalogue as the current catalogue table's next version and read it back.

    The merge starts from the snapshot every time, so a rerun with the same
    feed writes the same table.
    """
    path = catalogue_path or home_of(spark, source_dir, "current_catalogue")
    return spark.read.parquet(versions.publish(spark, path, merged_catalogue(spark, source_dir).write.parquet))


def catalogue_feed_upsert(spark: SparkSession, source_dir: str, catalogue_path: str | None = None) -> DataFrame:
    """Merge the change feed into the catalogue and store it as the current catalogue table."""
    return write_current_catalogue(spark, source_dir, catalogue_path)


def catalogue_as_of(
    spark: SparkSession, source_dir: str, at: dt.datetime | str = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """The catalogue as it stood at time ``at``: the snapshot with changes up to then applied."""
    return merged_catalogue(spark, source_dir, until=at)


def feed_redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed with one row per delivery sequence number."""
    return changes.dedup_feed(tables.catalogue_feed(spark, source_dir))


def feed_change_validation(
    spark: SparkSession, source_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Changes that cannot be applied, written to a quarantine table and returned."""
    path = quarantine_path or scratch_path(spark, "feed_quarantine")
    rejected = changes.rejected_changes(tables.catalogue_feed(spark, source_dir))
    return spark.read.parquet(versions.publish(spark, path, rejected.write.parquet))


def catalogue_quarantine(
    spark: SparkSession, source_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Removed raw rows with reasons, written to a quarantine table and returned."""
    path = quarantine_path or scratch_path(spark, "catalogue_quarantine")
    return spark.read.parquet(versions.publish(spark, path, quarantined_rows(spark, source_dir).write.parquet))


def feed_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC delivery day: deliveries, late deliveries (over a day) and the largest lag in hours."""
    return changes.late_changes_by_day(tables.catalogue_feed(spark, source_dir))


def feed_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price history per game from the feed, with each change's difference from the previous price."""
    return changes.price_history(tables.catalogue_feed(spark, source_dir))


# ---------------------------------------------------------------- reviews


def review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """User reviews with one row per review id."""
    return reviews.dedup_reviews(tables.user_reviews(spark, source_dir))


def _reviews(spark: SparkSession, source_dir: str, review_table: str | None) -> tuple[DataFrame, bool]:
    """The raw reviews, or a stored table with one row per review (and no de-duplication needed)."""
    if review_table:
        return spark.read.schema(REVIEW_SCHEMA).parquet(review_table), True
    return tables.user_reviews(spark, source_dir), False


def review_counts_reconcile(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Each game's stored recommendation count against the recommending reviews received."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.counts_reconcile(tables.games_raw(spark, source_dir), rv, unique)


def review_engagement_by_price_model(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Reviews, share recommended and mean hours for free against paid games."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.engagement_by_price_model(tables.games_raw(spark, source_dir), rv, unique)


def review_share_by_genre(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Reviews and share recommended per vocabulary genre of the reviewed game."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.share_by_genre(
        tables.games_raw(spark, source_dir), rv, tables.genre_list(spark, source_dir), unique
    )


def distinct_reviewers_approx(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Distinct reviewers per game (a sketch, exact for small games)."""
    return reviews.distinct_reviewers(_reviews(spark, source_dir, review_table)[0])


def review_hours_quantiles_approx(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of hours played, free against paid games."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.hours_quantiles(tables.games_raw(spark, source_dir), rv, unique=unique)


def review_monthly_sentiment(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Reviews and share recommended per UTC month, with the change from the previous month."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.monthly_sentiment(rv, unique)


def top_reviewed_games_monthly(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """The ten most reviewed games of each UTC month."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.top_games_per_month(rv, unique=unique)


def review_orphans(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Games with reviews that the catalogue does not list."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.orphans(tables.games_raw(spark, source_dir), rv, unique)

def developer_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, mean price, share of games and reviews received per studio of the transformed catalogue."""
    per_game = reviews.dedup_reviews(tables.user_reviews(spark, source_dir)).groupBy("game_id").agg(
        F.count("*").alias("reviews")
    )
    return reports.developer_share(standard(spark, source_dir), per_game)


def review_language_mix(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Reviews and share recommended per UTC month and review language."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return reviews.language_mix(rv, unique)


def genre_release_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Releases and mean price per vocabulary genre and release year."""
    return reports.genre_release_trend(standard(spark, source_dir), tables.genre_list(spark, source_dir))


def price_band_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games per platform combination and price band, one column per band."""
    return reports.price_band_by_platform(standard(spark, source_dir))


def player_retention(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Players still active in each month after the one of their first review."""
    return players.retention(_reviews(spark, source_dir, review_table)[0])


def audience_overlap(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Each game's closest competitors: the ten others whose fans overlap most with its own."""
    return players.overlap(_reviews(spark, source_dir, review_table)[0])


def price_change_response(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Reviews and share recommended in the 30 days before and after each price change."""
    rv, unique = _reviews(spark, source_dir, review_table)
    moved = changes.price_history(tables.catalogue_feed(spark, source_dir)).filter("price_change <> 0")
    moved = moved.select("seq", "game_id", "changed_at", "previous_price", "price")
    return timing.reviews_around(moved, rv if unique else reviews.dedup_reviews(rv))


def release_competition(spark: SparkSession, source_dir: str, review_table: str | None = None) -> DataFrame:
    """Rivals that came out within two weeks of each release in its genres, and its first 30 days of reviews."""
    rv, unique = _reviews(spark, source_dir, review_table)
    return timing.release_competition(
        standard(spark, source_dir), rv if unique else reviews.dedup_reviews(rv), tables.genre_list(spark, source_dir)
    )
