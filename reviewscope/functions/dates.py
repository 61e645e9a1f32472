"""Column expressions over the review date text.

The date is kept as text because the feed holds every kind of malformed value. Two readings are
offered: the loose numeric year (what the yearly counts use), and a strict posting-time check
(what cleaning and lateness use). Both are plain Catalyst expressions, so they run inside
whole-stage code generation and never throw on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a posting time: yyyy-MM-dd HH:mm:ss, months 01-12, days 01-31, a 24-hour clock.
POSTING_TIME_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_year(date="date") -> Column:
    """The integer before the first '-' of the date text, white space around it ignored.

    The rest of the text is not checked, so '2018-13-45' gives 2018 and '20180109' gives
    20180109; null, empty or non-integer text gives null rather than an error.
    """
    return F.substring_index(_col(date), "-", 1).try_cast("int")


def is_valid_posting_time(date="date") -> Column:
    """True when the date is exactly ``yyyy-MM-dd HH:mm:ss`` on a real Gregorian day.

    Leap years count; null and anything else give False. The day check runs only on text of the
    right shape, so no value can make it fail.
    """
    d = _col(date)
    shaped = d.rlike(POSTING_TIME_PATTERN)
    year = F.substring(d, 1, 4).cast("int")
    month = F.substring(d, 6, 2).cast("int")
    day = F.substring(d, 9, 2).cast("int")
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.coalesce(F.when(shaped, day <= month_days).otherwise(F.lit(False)), F.lit(False))


def readable_posting_time(date="date") -> Column:
    """The date text when it is a valid posting time, else null.

    Valid posting times compare as text in time order, so this is a sort key for "latest".
    """
    d = _col(date)
    return F.when(is_valid_posting_time(d), d)


def posting_epoch_seconds(date="date") -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC of a valid posting time read as UTC, else null.

    Computed from the parts of the text, so it does not depend on the session time zone.
    """
    d = _col(date)
    day_number = F.unix_date(F.make_date(F.substring(d, 1, 4).cast("int"),
                                         F.substring(d, 6, 2).cast("int"),
                                         F.substring(d, 9, 2).cast("int"))).cast("long")
    seconds = (F.substring(d, 12, 2).cast("long") * 3600 + F.substring(d, 15, 2).cast("long") * 60
               + F.substring(d, 18, 2).cast("long"))
    return F.when(is_valid_posting_time(d), day_number * 86400 + seconds)


def utc_month(ts) -> Column:
    """yyyy-MM of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")
