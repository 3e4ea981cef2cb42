"""Reviews as a stream: de-duplicated ingestion and per-day counts.

By default redeliveries are dropped with exact streaming de-duplication on
``review_id``: correct for any arrival order, with state growing with the
number of distinct reviews (kept in the state store, spilled to disk).
Given ``late_tolerance`` (for example ``"35 days"``), the stream instead
uses a watermark on ``posted_at``: state is bounded to that horizon, and a
review arriving later than the tolerance after newer reviews counts as late.
Use it when the source guarantees the bound.

Both jobs write through the query checkpoint, so a restart resumes without
losing or repeating rows: the review table is a Parquet file sink (its
commit log makes appends exactly-once), and the per-day counts are an
update-mode aggregation logged per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import utc_date
from marketlens.schema import REVIEW_SCHEMA
from marketlens.session import scratch_path
from marketlens.streaming.common import batch_log_writer, path_exists, read_batch_log, read_stream

COUNT_SCHEMA = "game_id bigint, review_date date, reviews bigint, recommended bigint"


def deduplicated(reviews: DataFrame, late_tolerance: str | None = None) -> DataFrame:
    """The review stream with redeliveries dropped."""
    if late_tolerance:
        return reviews.withWatermark("posted_at", late_tolerance).dropDuplicatesWithinWatermark(["review_id"])
    return reviews.dropDuplicates(["review_id"])


def _trigger(writer, available_now: bool, interval: str):
    """Catch up on everything available and stop, or keep running every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_review_ingest(
    reviews: DataFrame,
    table_path: str,
    checkpoint_path: str,
    late_tolerance: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each review once to the Parquet table at ``table_path``."""
    writer = (
        deduplicated(reviews, late_tolerance)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


def start_daily_counts(
    reviews: DataFrame,
    log_path: str,
    checkpoint_path: str,
    late_tolerance: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep reviews and recommended reviews per game and UTC posting day, updated per micro-batch."""
    unique = deduplicated(reviews, late_tolerance)
    if late_tolerance:
        day = F.window("posted_at", "1 day")
        grouped = unique.groupBy("game_id", day.alias("day"))
        date = utc_date(F.col("day.start"))
    else:
        grouped = unique.groupBy("game_id", utc_date("posted_at").alias("review_date"))
        date = F.col("review_date")
    counts = grouped.agg(
        F.count("*").alias("reviews"), F.count_if(F.col("is_recommended")).alias("recommended")
    ).select("game_id", date.alias("review_date"), "reviews", "recommended")
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(log_path))
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


def current_daily_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest count of every (game, day) across the logged micro-batches."""
    log = read_batch_log(spark, log_path, spark.createDataFrame([], COUNT_SCHEMA).schema)
    latest = F.max_by(F.struct("reviews", "recommended"), "batch_id")
    return log.groupBy("game_id", "review_date").agg(latest.alias("c")).select(
        "game_id", "review_date", "c.reviews", "c.recommended"
    )


def review_stream_dedup(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    late_tolerance: str | None = None,
    pattern: str = "user_reviews*.parquet",
) -> DataFrame:
    """Ingest the review files of ``source_dir`` as a stream and return the review table."""
    work = work_dir or scratch_path(spark, "review_stream")
    stream = read_stream(spark, source_dir, pattern, REVIEW_SCHEMA, files_per_batch)
    start_review_ingest(stream, f"{work}/reviews", f"{work}/checkpoint", late_tolerance).awaitTermination()
    if not path_exists(spark, f"{work}/reviews"):
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{work}/reviews")


def review_daily_counts_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    late_tolerance: str | None = None,
    pattern: str = "user_reviews*.parquet",
) -> DataFrame:
    """Stream the review files of ``source_dir`` into per-day counts and return the current counts."""
    work = work_dir or scratch_path(spark, "review_counts")
    stream = read_stream(spark, source_dir, pattern, REVIEW_SCHEMA, files_per_batch)
    start_daily_counts(stream, f"{work}/counts", f"{work}/checkpoint", late_tolerance).awaitTermination()
    return current_daily_counts(spark, f"{work}/counts")
