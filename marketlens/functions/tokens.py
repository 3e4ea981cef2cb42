"""Comma-separated token lists (genres, categories) as Spark arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Split on every comma; blanks, padding and repeats are kept. Null stays null."""
    return F.split(_col(text), ",", -1)


def trimmed_tokens(text: Column | str) -> Column:
    """Tokens with leading and trailing spaces removed."""
    return F.transform(split_tokens(text), lambda t: F.trim(t))


def has_token(text: Column | str, token: str | Column) -> Column:
    """True when the list holds a token exactly equal to ``token`` (case and spaces matter)."""
    return F.coalesce(F.array_contains(split_tokens(text), token), F.lit(False))
