"""Parquet tables of the marketplace, read from a folder of ``<name>.parquet`` files.

Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet
scan of whatever plan is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.schema import FEED_SCHEMA, RAW_SCHEMA, REVIEW_SCHEMA

GAMES_RAW = "games_raw"
USER_REVIEWS = "user_reviews"
CATALOGUE_FEED = "catalogue_feed"
GENRE_LIST = "genre_list"

GENRE_SCHEMA = T.StructType([T.StructField("genre", T.StringType(), True)])

# Known table schemas: reads bind columns by name.
SCHEMAS = {
    GAMES_RAW: RAW_SCHEMA,
    USER_REVIEWS: REVIEW_SCHEMA,
    CATALOGUE_FEED: FEED_SCHEMA,
    GENRE_LIST: GENRE_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema.

    Raises ValueError if the stored table lacks a declared column, which
    would otherwise read as nulls.
    """
    stored = stored_table(spark, source_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return stored
    missing = [c for c in schema.names if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} in {source_dir} has no column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def stored_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table with the columns and types that its files have."""
    return spark.read.parquet(table_path(source_dir, name))


def games_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw catalogue export, one row per delivered game row."""
    return read_table(spark, source_dir, GAMES_RAW)


def user_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """User reviews as received, redeliveries included."""
    return read_table(spark, source_dir, USER_REVIEWS)


def catalogue_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered catalogue changes, redeliveries included."""
    return read_table(spark, source_dir, CATALOGUE_FEED)


def genre_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed genre vocabulary of the genre reports."""
    return read_table(spark, source_dir, GENRE_LIST)
