"""Jobs that begin from exported files. The rows are made up for the tests, or come from the test tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import catalogue, exports, jobs
from marketlens.sources import csv, tables, versions


def header(column: str) -> str:
    return "DLC count" if column == "dlc_count" else column.replace("_", " ").capitalize()


def export(raw, path, leave_out=()):
    """The raw catalogue under the store's headers, in another order and case, null and empty text as empty fields."""
    columns = [c for c in reversed(raw.columns) if c not in leave_out]
    csv.write_csv(raw.select(*[F.col(c).alias(header(c).upper() if i % 3 == 0 else header(c)) for i, c in enumerate(columns)]), path, emptyValue="")
    return path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transform_from_csv_equals_the_one_from_tables(spark, sf001, workdir, folder):
    raw = tables.games_raw(spark, os.path.join(os.path.dirname(sf001), folder))
    path = export(raw, os.path.join(workdir, "export"), leave_out=["tags", "notes"])
    out = os.path.join(workdir, "out")
    found = exports.transform_catalogue_csv(spark, path, "2025-01-01", out)
    filled = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else c for c, kind in raw.dtypes])
    assert sorted(found.collect(), key=str) == sorted(catalogue.standard_catalogue(filled, "2025-01-01").collect(), key=str)
    with pytest.raises(FileExistsError):
        exports.transform_catalogue_csv(spark, path, "2025-01-01", out)


def test_missing_column_is_named_and_nothing_written(spark, sf0001, workdir):
    path = export(tables.games_raw(spark, sf0001), os.path.join(workdir, "export"), leave_out=["price", "dlc_count"])
    out = os.path.join(workdir, "out")
    with pytest.raises(ValueError, match="price, dlc_count"):
        exports.transform_catalogue_csv(spark, path, output_path=out)
    assert not os.path.exists(out)


def test_every_value_decides_the_guessed_type(spark, workdir):
    columns = {
        "Whole": (["1", "-2", "+7", "2147483647"], "int"),
        "Long": (["1", "2147483648", "", "3"], "bigint"),
        "Too long": (["1", "99999999999999999999", "", "3"], "double"),
        "Number": (["1", "2.5", "1e-3", ".5"], "double"),
        "Truth": (["true", "FALSE", "", "True"], "boolean"),
        "Mixed": (["true", "1", "", ""], "string"),
        "One text": (["1", "2", "3", "x\ny, \"z\""], "string"),
        "Empty": (["", "", None, ""], "string"),
        "Words": (["NA", "1", "2", "3"], "string"),
        "A.b`c": (["1", "2", "3", "4"], "int"),
    }
    rows = list(zip(*[values for values, _ in columns.values()]))
    path = os.path.join(workdir, "export")
    csv.write_csv(spark.createDataFrame(rows, [f"c{i}" for i in range(len(columns))]).toDF(*columns).repartition(2), path, emptyValue="")
    found = [tuple(r) for r in exports.guess_csv_types(spark, path).orderBy("position").collect()]
    assert found == [(i, name, kind, sum(bool(v) for v in values)) for i, (name, (values, kind)) in enumerate(columns.items(), 1)]


def test_dashboard_figures_equal_the_reports(spark, sf0001, workdir):
    games = jobs.standard(spark, sf0001)
    prefixes = [os.path.join(workdir, name) for name in ("a", "b")]
    for k, prefix in enumerate(prefixes):
        csv.write_csv(games.filter(F.pmod("game_id", F.lit(2)) == k), prefix)
    manifest = os.path.join(workdir, "manifest.json")
    with open(manifest, "w", encoding="utf-8") as file:
        json.dump({"fileLocations": [{"URIPrefixes": [p + "/" for p in prefixes]}], "globalUploadSettings": {"textqualifier": '"'}}, file)
    out = os.path.join(workdir, "figures")
    found = {(r.report, r.label, r.measure): r.value for r in exports.refresh_dashboard(spark, manifest, out).collect()}
    expected = {}
    for name, key in (("market_summary", None), ("free_vs_paid_uplift", "measure"), ("platform_share", "Platforms"), ("release_seasonality", "release_month")):
        for row in getattr(jobs, name)(spark, sf0001).collect():
            for column, value in row.asDict().items():
                if column != key and not isinstance(value, str):
                    expected[name, str(row[key]) if key else None, column] = value
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
    exports.refresh_dashboard(spark, manifest, out)
    assert len(versions.versions(spark, os.path.join(out, "market_summary"))) == 2
