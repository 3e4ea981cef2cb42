"""Release-date parsing, game age and UTC calendar keys, as Column expressions.

All parsers are null-safe: text that does not match gives null and never
fails the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Mar 7, 2019': English month abbreviation, 1-2 digit day, 4-digit year.
MONTH_DAY_YEAR = ("^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy")
# '2019-03-07' with 1-2 digit month and day.
ISO_DATE = ("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d")
# 'Mar 2019', taken as the first of that month.
MONTH_YEAR = ("^[A-Za-z]{3} [0-9]{4}$", "MMM yyyy")

STANDARD_DATE_FORMATS = [MONTH_DAY_YEAR]
REFRESH_DATE_FORMATS = [MONTH_DAY_YEAR, ISO_DATE, MONTH_YEAR]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_as(text: Column | str, shape: str, pattern: str) -> Column:
    """The date ``text`` spells in ``pattern`` when the whole text has ``shape``."""
    t = _col(text)
    return F.when(t.rlike(shape), F.try_to_date(t, pattern))


def parse_date_first(text: Column | str, formats: list[tuple[str, str]]) -> Column:
    """The first date among ``formats`` that parses the whole text, else null."""
    parsed = [parse_date_as(text, shape, pattern) for shape, pattern in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_release_date_standard(text: Column | str) -> Column:
    """Only 'Mon d, yyyy' parses; every other text is null."""
    return parse_date_first(text, STANDARD_DATE_FORMATS)


def parse_release_date_refresh(text: Column | str) -> Column:
    """'Mon d, yyyy', then 'yyyy-M-d', then 'Mon yyyy' as the 1st of the month."""
    return parse_date_first(text, REFRESH_DATE_FORMATS)


def as_of_column(as_of: str | _dt.date | None) -> Column:
    """The date ages are measured to; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def age_years(date: Column | str, as_of: Column, year_days: float = 365.0) -> Column:
    """Years from ``date`` to ``as_of``, as whole days over ``year_days``, unrounded."""
    return F.datediff(as_of, _col(date)) / F.lit(year_days)


def age_years_rounded(
    date: Column | str, as_of: Column, digits: int = 2, year_days: float = 365.0, fill: float | None = None
) -> Column:
    """Age in years rounded to ``digits`` decimals; null without a date unless ``fill`` is given."""
    age = F.round(age_years(date, as_of, year_days), digits)
    return age if fill is None else F.coalesce(age, F.lit(float(fill)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)
