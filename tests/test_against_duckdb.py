"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest
from rowcompare import assert_same_rows, duckdb_rows

from marketlens.plans import duckdb_sql, jobs
from marketlens.streaming import feed_stream, review_stream

# Jobs that are not in the batch job module.
OTHER_JOBS = {
    "catalogue_feed_stream_upsert": feed_stream.catalogue_feed_stream_upsert,
    "review_stream_dedup": review_stream.review_stream_dedup,
    "review_daily_counts_stream": review_stream.review_daily_counts_stream,
}
# Built from CSV files written first; tested with their builders elsewhere.
ELSEWHERE = {"quoted_csv_ingest", "dashboard_manifest_read"}

NAMES = sorted(n for n in duckdb_sql.all_queries() if n not in ELSEWHERE)


def job(name: str):
    return OTHER_JOBS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sf001(spark, sf001, name):
    names, rows = duckdb_rows(sf001, duckdb_sql.all_queries()[name])
    assert_same_rows(job(name)(spark, sf001), names, rows)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_odd(spark, odd_dir, name):
    names, rows = duckdb_rows(odd_dir, duckdb_sql.all_queries()[name])
    assert_same_rows(job(name)(spark, odd_dir), names, rows)


def _ends_ordered(sql: str) -> bool:
    """True when the statement's outermost query ends with ORDER BY (not one inside a window or subquery)."""
    text = sql.rstrip()
    return text.rfind("ORDER BY") > text.rfind(")")


ORDERED = sorted(n for n in NAMES if _ends_ordered(duckdb_sql.all_queries()[n]))
# Exports whose order is defined only up to these columns.
SORT_KEYS = {
    "catalogue_refresh_daily": ["price", "game_id", "name"],
    "daily_refresh_incremental": ["price", "game_id", "name"],
}


@pytest.mark.parametrize("name", ORDERED)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordered_results_keep_their_order(spark, sf001, name, scale):
    from rowcompare import assert_same_order

    source = os.path.join(os.path.dirname(sf001), scale)
    names, rows = duckdb_rows(source, duckdb_sql.all_queries()[name])
    result = job(name)(spark, source)
    keys = SORT_KEYS.get(name)
    if keys:
        # Order among rows equal on every sort key is open: compare the keys' order.
        result = result.select(*keys)
        rows = [tuple(r[names.index(k)] for k in keys) for r in rows]
    assert_same_order(result, rows)
