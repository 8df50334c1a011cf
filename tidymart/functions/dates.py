"""Dates written in several formats, and sale timestamps assembled from text parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date formats, tried in this order (Spark datetime patterns, English month names):
# 2001-03-04, 2001/03/04, 2001 March 04, March 2001 04, 03/04/2001 (month first).
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "MMMM yyyy d", "M/d/yyyy")

# Shapes of the sale-time parts: a four-digit year, a one- or two-digit month or day,
# and a time of day written HH:MM:SS.
YEAR_TEXT = r"^[0-9]{4}\z"
MONTH_OR_DAY_TEXT = r"^[0-9]{1,2}\z"
TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_mixed_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """The first format that reads the whole value as a real date wins; otherwise NULL.

    Each value is judged alone, so one odd value never changes how the others parse.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def parse_single_date(c: Column | str, fmt: str = "yyyy-M-d") -> Column:
    """Read every value with one format; values in any other format become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, fmt)


def is_bad_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """True for a non-NULL value that no accepted format reads."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & parse_mixed_date(c, formats).isNull()


def assemble_timestamp(year: Column | str, month: Column | str, day: Column | str,
                       time_of_day: Column | str) -> Column:
    """Zoneless timestamp from ``year``, ``month``, ``day`` and ``HH:MM:SS`` text.

    The text ``year-month-day time`` must read as a real date and time: a four-digit
    year, a one- or two-digit month and day, and ``HH:MM:SS``. Joining the parts adds
    exactly two dashes and one space, so that holds exactly when each part has its own
    shape; checking the parts one by one avoids parsing the joined text. NULL when a
    part is NULL or misshapen, or the date or time is not real (``2001-2-30``, month 13,
    second 60). No time zone is involved at any step.
    """
    y, m, d, t = [F.col(x) if isinstance(x, str) else x for x in (year, month, day, time_of_day)]
    shaped = (y.rlike(YEAR_TEXT) & m.rlike(MONTH_OR_DAY_TEXT) & d.rlike(MONTH_OR_DAY_TEXT)
              & t.rlike(TIME_TEXT))
    second = F.substring(t, 7, 2).cast("int")
    return F.when(shaped & (second < 60), F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"), F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"), second.cast("decimal(8,6)")))
