"""Row filters, column drops, fills and outlier removal.

All are lazy DataFrame transforms. The outlier step compares each row with
the table's maximum through a scalar subquery: Spark computes the maximum
with a map-side partial aggregate and ships one value to the filter, so no
row leaves its partition and nothing passes through the Python driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Remove rows with a null in any ``required`` column."""
    return df.dropna(how="any", subset=list(required))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; names the table lacks are ignored."""
    return df.drop(*columns)


def fill_missing(df: DataFrame, fills: Mapping[str, str]) -> DataFrame:
    """Replace nulls with a constant per column. Empty text is not null and is kept."""
    present = {c: v for c, v in fills.items() if c in df.columns}
    return df.fillna(present) if present else df


def max_value(df: DataFrame, column: str) -> Column:
    """The highest non-null value of ``column`` as a lazily evaluated scalar."""
    return df.agg(F.max(column)).scalar()


def drop_max_rows(df: DataFrame, column: str, keep_nulls: bool = False) -> DataFrame:
    """Remove every row tied at the column's maximum.

    With ``keep_nulls`` false, rows whose value is null go too (they cannot
    be compared with the maximum); with it true they stay. An empty table or
    one whose values are all equal gives an empty result.
    """
    top = max_value(df, column)
    c = F.col(column)
    keep = c != top
    if keep_nulls:
        keep = c.isNull() | keep
    return df.where(keep)


def clean_catalogue(raw: DataFrame, required: Sequence[str], dropped: Sequence[str], fills: Mapping[str, str]) -> DataFrame:
    """Required-column filter, column drops and fills, in that order."""
    return fill_missing(drop_columns(drop_incomplete(raw, required), dropped), fills)
