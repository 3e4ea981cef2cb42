"""Jobs that begin from exported files: the catalogue as CSV, or a dashboard's manifest.

Each takes the path of what it reads. Multi-line CSV is read one file per task, so
the jobs store its rows once and work on those.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import kpis
from marketlens.plans.jobs import AsOf, home_of, run_standard_transform, stored
from marketlens.schema import DROPPED_COLUMNS, RAW_SCHEMA, TRANSFORMED_SCHEMA
from marketlens.session import scratch_path
from marketlens.sources import csv, versions
from marketlens.streaming.common import path_exists

log = logging.getLogger("marketlens")


def transform_catalogue_csv(spark: SparkSession, export_path: str, as_of: AsOf = None, output_path: str | None = None) -> DataFrame:
    """The standard transform from the store's own CSV export to a folder of CSV part files.

    Columns are found by their headers, such as ``Release date``, in any order and
    case. Those that cleaning drops may be missing; any other missing one fails the
    job, by name, before anything is written. So does an existing ``output_path``.
    """
    raw = csv.read_export(spark, export_path, RAW_SCHEMA, optional=DROPPED_COLUMNS)
    path = output_path or scratch_path(spark, "games_transformed")
    if path_exists(spark, path):  # before work is spent on it
        raise FileExistsError(f"{path} exists already")
    run_standard_transform(spark, stored(raw, "catalogue_export"), path, as_of)
    return csv.read_csv(spark, path, TRANSFORMED_SCHEMA)


def guess_csv_types(spark: SparkSession, export_path: str, preview_rows: int = 5) -> DataFrame:
    """Load a CSV export without a declared schema: the type that all values of each column allow; logs a preview."""
    text = csv.read_csv_text(spark, export_path)
    log.info("catalogue export preview: %s", [r.asDict() for r in text.limit(preview_rows).collect()])
    return csv.guess_types(text)


# The dashboard's tables and the column that tells each one's rows apart.
FIGURES: dict[str, tuple[Callable[[DataFrame], DataFrame], str | None]] = {
    "market_summary": (kpis.market_summary, None),
    "free_vs_paid_uplift": (kpis.free_vs_paid_uplift, "measure"),
    "platform_share": (kpis.platform_share, "Platforms"),
    "release_seasonality": (kpis.release_seasonality, "release_month"),
}


def as_measures(table: DataFrame, report: str, key: str | None) -> DataFrame:
    """A report in long form: report, label (the row's key as text), measure (a numeric column's name) and value."""
    numeric = [c for c, kind in table.dtypes if c != key and kind in ("double", "bigint", "int")]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric])
    label = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return table.select(F.lit(report).alias("report"), label.alias("label"), F.inline(values))


def refresh_dashboard(
    spark: SparkSession, manifest_path: str, output_path: str | None = None, resolve: Callable[[str], str] | None = None
) -> DataFrame:
    """Rebuild the dashboard's key figures from the dataset that a manifest names.

    Each table is published under ``output_path`` and replaces its previous
    version. Returns all figures in long form. ``resolve`` maps a listed prefix,
    such as an HTTPS address, to a path that the session can read.
    """
    games = stored(csv.read_manifest_table(spark, manifest_path, TRANSFORMED_SCHEMA, resolve), "dashboard_dataset")
    out = output_path or home_of(spark, manifest_path, "dashboard")
    figures = []
    for report, (calculate, key) in FIGURES.items():
        path = versions.publish(spark, f"{out}/{report}", calculate(games).write.parquet)
        figures.append(as_measures(spark.read.parquet(path), report, key))
    whole = figures[0]
    for table in figures[1:]:
        whole = whole.unionByName(table)
    return whole
