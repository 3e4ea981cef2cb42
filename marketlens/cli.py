"""Command line: run one job over a folder of tables and show or store its result.

    python -m marketlens avg_price_by_tier /data/marketplace --master "local[8]" --show 20
    spark-submit --py-files marketlens.zip marketlens/cli.py catalogue_refresh_daily \
        s3a://bucket/marketplace --out s3a://bucket/out/refresh

``--out`` writes the result as Parquet (refusing an existing path unless
``--replace`` is given); without it the first ``--show`` rows are printed. ``--as-of`` is passed to jobs that take
a reference date. ``--set NAME=VALUE`` gives any other text argument of a job, such as ``export_path``,
``catalogue_path``, ``output_path`` or a stream's ``work_dir``, from which a later run resumes.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marketlens.plans import exports, jobs
from marketlens.streaming import feed_stream, review_stream

STREAMING = {
    "catalogue_feed_stream_upsert": feed_stream.catalogue_feed_stream_upsert,
    "review_stream_dedup": review_stream.review_stream_dedup,
    "review_daily_counts_stream": review_stream.review_daily_counts_stream,
}

# These read the file or folder given in place of the folder of tables.
EXPORTS = {
    "transform_catalogue_csv": exports.transform_catalogue_csv,
    "guess_csv_types": exports.guess_csv_types,
    "refresh_dashboard": exports.refresh_dashboard,
}

# Helpers of the job module that are not jobs themselves.
_NOT_JOBS = {"standard", "cleaned", "without_outliers", "stored", "run_standard_transform", "refresh_export",
             "model_path_for", "home_of", "train_price_model", "kpi_tables", "merged_catalogue", "quarantined_rows"}


def available_jobs() -> dict:
    """Job name to function, for every runnable job."""
    found = {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_JOBS
    }
    found.update(STREAMING)
    found.update(EXPORTS)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description="Run a marketplace job.")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("source_dir", help="folder holding games_raw, user_reviews, catalogue_feed, genre_list; or the export or manifest to read")
    parser.add_argument("--as-of", dest="as_of", help="reference date (yyyy-MM-dd) for jobs that take one")
    parser.add_argument(
        "--review-table", dest="review_table", help="a stored one-row-per-review table for the review reports"
    )
    parser.add_argument("--set", dest="settings", action="append", default=[], metavar="NAME=VALUE", help="a job's argument")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--replace", action="store_true", help="replace an existing result at --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"marketlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    job = available_jobs()[args.job]
    kwargs = {}
    params = inspect.signature(job).parameters
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.review_table and "review_table" in params:
        kwargs["review_table"] = args.review_table
    for name, _, value in (s.partition("=") for s in args.settings):
        if name not in params:
            parser.error(f"{args.job} takes no {name}")
        kwargs[name] = value
    result = job(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
