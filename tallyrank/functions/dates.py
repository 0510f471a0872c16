"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(seconds: Column) -> Column:
    """The UTC date of a time in Unix seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def taken_seconds(taken: Column) -> Column:
    """Seconds since 1970 of a time written ``YYYY-MM-DD HH:MM:SS``, with or without ``.0``, read as UTC.

    Null if the text has another form or names no existing date and time.
    """
    part = lambda start: F.substring(taken, start, 2).cast("int")
    day = F.unix_date(F.substring(taken, 1, 10).try_cast("date"))
    seconds = day.cast("long") * 86400 + part(12) * 3600 + part(15) * 60 + part(18)
    return F.when(taken.rlike(r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.0)?\z"), seconds)
