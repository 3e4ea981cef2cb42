"""Apply the catalogue change feed as a stream.

The stream keeps, per game, the winning change so far in Spark's state
store: a streaming aggregation of max over ``(changed_at, seq, ...)``. In
update mode each micro-batch emits the games whose winner changed, and the
batch is logged idempotently. Because the max is idempotent and order-free,
a redelivered change has no effect and a late change never beats a newer
one. The query's checkpoint records which files were consumed, so a
restart resumes where it stopped. State holds one row per game.

The current catalogue is the snapshot with the latest logged winner of each
game applied, exactly as the batch merge does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.changes import apply_changes, latest_changes, valid_changes
from marketlens.schema import CHANGE_FIELDS, FEED_SCHEMA
from marketlens.session import scratch_path
from marketlens.sources import tables
from marketlens.streaming.common import batch_log_writer, read_batch_log, read_stream


def start_feed_merge(
    changes: DataFrame,
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the streaming winner selection over a stream of feed rows.

    By default the query catches up on every available file and stops (a
    scheduled run); with ``available_now=False`` it keeps running, one
    micro-batch every ``interval``.
    """
    winners = latest_changes(valid_changes(changes))
    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(log_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def logged_winners(spark: SparkSession, log_path: str) -> DataFrame:
    """The winning change per game over every logged micro-batch."""
    probe = latest_changes(valid_changes(spark.createDataFrame([], FEED_SCHEMA)))
    log = read_batch_log(spark, log_path, probe.schema)
    payload = F.struct("changed_at", "seq", "is_delete", *CHANGE_FIELDS)
    return log.groupBy("game_id").agg(F.max(payload).alias("w")).select("game_id", "w.*")


def catalogue_feed_stream_upsert(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    pattern: str = "catalogue_feed*.parquet",
) -> DataFrame:
    """Stream the change feed files of ``source_dir`` into the catalogue and return the result.

    ``work_dir`` holds the query checkpoint and the winner log; reusing it
    resumes a stopped run.
    """
    work = work_dir or scratch_path(spark, "feed_stream")
    stream = read_stream(spark, source_dir, pattern, FEED_SCHEMA, files_per_batch)
    query = start_feed_merge(stream, f"{work}/winners", f"{work}/checkpoint")
    query.awaitTermination()
    raw = tables.games_raw(spark, source_dir)
    return apply_changes(raw.distinct(), logged_winners(spark, f"{work}/winners"), raw.select("game_id"))
