"""Date and time expressions: strict multi-format parsing and calendar labels.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered timestamp layouts: ISO "yyyy-MM-dd HH:mm:ss", and the US layout
# "M/d/yyyy HH:mm:ss" with optional zero padding of month and day.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_timestamp(c: Column | str) -> Column:
    """Text to a zone-less timestamp from either delivered layout; anything else is null.

    The layout is checked with one pattern match; the US layout is rewritten to
    ISO order, and the native cast then rejects impossible values (month 13,
    February 30, hour 24, second 60).
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))
        .when(c.rlike(US_TIMESTAMP),
              F.regexp_replace(c, US_TIMESTAMP, "$3-$1-$2 $4").try_cast("timestamp_ntz"))
    )


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text (spaces trimmed) to a date; other text and impossible dates give null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def month_name(c: Column | str, padded: bool = False) -> Column:
    """Full English month name; ``padded`` right-pads to nine characters."""
    c = F.col(c) if isinstance(c, str) else c
    name = F.date_format(c, "MMMM")
    return F.rpad(name, 9, " ") if padded else name


def season_label(c: Column | str) -> Column:
    """Meteorological season of a date: Dec-Feb Winter, Mar-May Spring,
    Jun-Aug Summer, Sep-Nov Fall; a null date gives ``ERROR``."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.month(c)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
        .otherwise("ERROR")
    )


def iso_weekday(c: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    c = F.col(c) if isinstance(c, str) else c
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


def weekday_name(c: Column | str) -> Column:
    """English weekday name of a date (Monday ... Sunday)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "EEEE")


def date_key(c: Column | str) -> Column:
    """A date as the number yyyymmdd."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def hour_start(c: Column | str) -> Column:
    """A zone-less timestamp truncated to its clock hour."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("hour", c).cast("timestamp_ntz")
