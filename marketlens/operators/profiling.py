"""Data-quality profiles: nulls, price statistics, duplicates, schema.

Profiles over all columns are one aggregation pass that yields a single
wide row, then unpivoted; the number of output rows is the number of
columns, not of data rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.cleaning import max_value
from marketlens.operators.reports import ranked


def _unpivot_struct_rows(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column: position (1-based), column_name, null_count. One pass.

    Counts non-null values per column (``count(col)``, which Parquet can
    answer from column statistics when aggregate push-down is enabled) and
    subtracts them from the row count, then unpivots the single wide row.
    """
    names = df.columns
    keys = [f"c{i}" for i in range(len(names))]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(k) for c, k in zip(names, keys)],
    )
    long = counts.unpivot(["_rows"], keys, "_key", "_filled")
    position = (F.substring("_key", 2, 10).cast("int") + 1).cast("int")
    return long.select(
        position.alias("position"),
        F.element_at(F.array(*[F.lit(c) for c in names]), position).alias("column_name"),
        (F.col("_rows") - F.col("_filled")).cast("long").alias("null_count"),
    )


def fill_counts(df: DataFrame, fills: Mapping[str, str]) -> DataFrame:
    """How many cells each fill would replace: column_name, fill_value, imputed."""
    cols = [c for c in fills if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(fills[c]).alias("fill_value"),
            F.col(f"c{i}").cast("long").alias("imputed"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot_struct_rows(counts, rows)


def numeric_summary(df: DataFrame, column: str, condition: Column | None = None) -> list[Column]:
    """Mean, sample standard deviation, minimum and maximum of ``column``, optionally for rows meeting ``condition``."""
    c = F.col(column) if condition is None else F.when(condition, F.col(column))
    return [
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    ]


def price_summary(clean: DataFrame, column: str = "price") -> DataFrame:
    """Price statistics before ('before') and after ('after') removing rows at the maximum.

    Both stages come from one pass over ``clean``: the 'after' figures are
    conditional aggregates over rows whose price differs from the maximum,
    which is a scalar subquery. Null prices count in neither.
    """
    top = max_value(clean, column)
    after = F.col(column) != top
    before_aggs = numeric_summary(clean, column)
    after_aggs = numeric_summary(clean, column, after)
    wide = clean.agg(
        *[a.alias(f"b_{n}") for a, n in zip(before_aggs, ["mean", "stddev", "min", "max"])],
        *[a.alias(f"a_{n}") for a, n in zip(after_aggs, ["mean", "stddev", "min", "max"])],
    )
    rows = [
        F.struct(
            F.lit(stage).alias("stage"),
            *[F.col(f"{p}_{n}").alias(n) for n in ["mean", "stddev", "min", "max"]],
        )
        for stage, p in [("before", "b"), ("after", "a")]
    ]
    return _unpivot_struct_rows(wide, rows)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows occurring more than once, with their ``count``; nulls compare equal.

    Grouping on every column aggregates map-side first, so repeated rows
    collapse before the shuffle.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Number of distinct whole rows that occur at least twice (``duplicate_groups``)."""
    return duplicate_rows(df).agg(F.count("*").alias("duplicate_groups"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str], alias: str = "duplicate_names") -> DataFrame:
    """Number of distinct ``keys`` values used by two or more rows."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count("*").alias(alias))


def duplicate_summary(df: DataFrame, key: str = "name") -> DataFrame:
    """Both duplicate counts from one grouping on every column.

    One row: duplicate_groups (distinct whole rows occurring at least twice)
    and duplicate_names (``key`` values used by two or more rows). The
    second count regroups the first grouping's output, which is already
    collapsed, so the table is shuffled once.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    groups = df.groupBy(*cols).agg(F.count("*").alias("_n"))
    per_key = groups.groupBy(key).agg(F.sum("_n").alias("_k"), F.count_if(F.col("_n") > 1).alias("_dup"))
    return per_key.agg(
        F.coalesce(F.sum("_dup"), F.lit(0)).cast("long").alias("duplicate_groups"),
        F.count_if(F.col("_k") > 1).alias("duplicate_names"),
    )


def top_by(df: DataFrame, column: str, k: int, columns: Sequence[str], tie: str) -> DataFrame:
    """The ``k`` rows with the highest ``column`` (nulls last, ties by ``tie``) with a 1-based rank."""
    view = df.select(*columns)
    return ranked(view, [F.col(column).desc_nulls_last(), F.col(tie).asc()], k)


def max_row(df: DataFrame, column: str) -> DataFrame:
    """One whole row carrying the highest non-null ``column``; no row if there is none."""
    return df.where(F.col(column).isNotNull()).orderBy(F.col(column).desc()).limit(1)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The table's columns in order: position, column_name, data_type (simple name), nullable."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
