"""Tables whose stored columns differ from the declared ones."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import jobs
from marketlens.sources import tables


def test_renamed_column_is_reported_and_not_read_as_null(spark, sf0001, workdir):
    raw = tables.games_raw(spark, sf0001).withColumnRenamed("price", "list_price")
    raw.write.parquet(os.path.join(workdir, "games_raw.parquet"))
    with pytest.raises(ValueError, match="price"):
        jobs.market_summary(spark, workdir)
    names = [r.column_name for r in jobs.raw_schema_report(spark, workdir).collect()]
    assert "list_price" in names and "price" not in names


def test_further_columns_are_left_out(spark, sf0001, workdir):
    raw = tables.games_raw(spark, sf0001)
    raw.selectExpr("*", "1 AS more").write.parquet(os.path.join(workdir, "games_raw.parquet"))
    assert tables.games_raw(spark, workdir).columns == raw.columns
