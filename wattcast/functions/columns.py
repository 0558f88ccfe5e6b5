"""Scalar column expressions: day parsing, NaN handling, calendar labels, scaling."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# A day written as a four-digit year, a one- or two-digit month and day, joined by '-'.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def without_outer_space(text: Column) -> Column:
    """Text without white space of any kind at its start and end."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def parse_day_text(text: Column) -> Column:
    """Date denoted by year-month-day text, or NULL.

    Surrounding white space is removed. The text must match ``DAY_TEXT_PATTERN`` and
    name a real calendar date (29 February only in leap years); anything else,
    such as '31/01/2013', '2013.06.07' or '2013-02-30', gives NULL instead of
    raising.
    """
    trimmed = without_outer_space(text)
    return F.when(trimmed.rlike(DAY_TEXT_PATTERN), F.try_to_date(trimmed, "yyyy-M-d"))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def is_number(col: Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def blank_to_null(col: Column) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    trimmed = without_outer_space(col)
    return F.when(trimmed != "", trimmed)


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp without time zone, as stored."""
    return F.to_date(ts)


def local_day_of(ts: Column, zone: str = "Europe/London") -> Column:
    """Calendar date of a zone-less timestamp read as UTC and shown in ``zone``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), ts))


def weekday_abbrev(day: Column) -> Column:
    """English three-letter weekday name, such as 'Mon'."""
    return F.date_format(day, "E")


def minmax_scaled(col: str, partition_by: list[str]) -> Column:
    """(x - min) / (max - min) over each partition; 0 where max equals min."""
    w = Window.partitionBy(*partition_by)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(col) - lo) / (hi - lo))
