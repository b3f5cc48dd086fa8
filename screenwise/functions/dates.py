"""Date parsing and calendar features.

Raw extracts carry dates as free text in several spellings. Parsing is a
single regular expression plus a strict calendar check, so it stays a JVM-side
expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional time-of-day suffix of the form " 00:00:00.000".
_TIME_SUFFIX = r"( \d{2}:\d{2}:\d{2}\.\d{3})?"

# Field order of the date text: year-month-day or month-day-year, as a
# validating pattern and the matching parse format.
_PATTERNS = {
    "ymd": (r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}" + _TIME_SUFFIX + "$", "yyyy-M-d"),
    "mdy": (r"^\d{1,2}[-/]\d{1,2}[-/]\d{4}" + _TIME_SUFFIX + "$", "M-d-yyyy"),
}


def parse_date(text: Column | str, order: str = "ymd") -> Column:
    """Parse date text into a DateType column; anything unparseable is null.

    ``order`` is ``"ymd"`` (4-digit year first), ``"mdy"`` (month first) or
    both joined by ``|``, to be tried in that order.
    Separators may be ``-`` or ``/``; month and day may lack zero padding; an
    optional `` HH:MM:SS.fff`` suffix is ignored. Impossible calendar dates
    such as February 30th are null. One regular-expression match validates the
    text; the parse itself is a plain formatter call.
    """
    c = F.col(text) if isinstance(text, str) else text
    day_text = F.translate(F.substring_index(c, " ", 1), "/", "-")
    parsed = [F.when(c.rlike(pattern), F.try_to_date(day_text, fmt)) for pattern, fmt in map(_PATTERNS.get, order.split("|"))]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def age_years(dob: Column | str, on: Column | str) -> Column:
    """Whole years as floor(days / 365): a day count, not calendar age."""
    dob_c = F.col(dob) if isinstance(dob, str) else dob
    on_c = F.col(on) if isinstance(on, str) else on
    return F.floor(F.datediff(on_c, dob_c) / F.lit(365)).cast("int")


def calendar_month(day: Column | str) -> Column:
    return F.month(F.col(day) if isinstance(day, str) else day)


def calendar_weekday(day: Column | str) -> Column:
    """Day of week with Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(F.col(day) if isinstance(day, str) else day)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
