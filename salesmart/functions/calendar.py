"""Calendar attributes of a date column and parsing of sale-day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Accepted sale-day text once spaces are trimmed: a date, optionally followed by a valid time of day.
SALE_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_sale_date(text: Column) -> Column:
    """Sale day from export text: ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real day.

    Surrounding spaces are ignored and the time is dropped; anything else,
    including impossible days such as 2023-02-30, is null. The date part is
    converted with Spark's date cast, which also takes looser notations, so the
    shape is checked first. For a plain date three of its characters settle it;
    only other texts need the pattern, which costs more than the cast.
    """
    t = F.trim(text)
    plain = (F.length(t) == 10) & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-") & F.substring(t, 10, 1).between("0", "9")
    return F.when(plain | t.rlike(SALE_DAY_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def date_key(d: Column) -> Column:
    """yyyymmdd integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(d) + 1).cast("tinyint")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (2023-01-01 is week 52)."""
    return F.weekofyear(d).cast("tinyint")


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5



def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return year.cast("int") * 12 + month.cast("int") - 1
