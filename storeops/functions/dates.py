"""Column expressions for the store's text dates, clock times and calendar keys.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen.  None depends on the session time zone: sale times are wall-clock
``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a sale time: yyyy-MM-dd, a space or T, HH:mm:ss, optional 1-6 fraction digits.
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Accepted shape of a log date: yyyy-MM-dd.
LOG_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Accepted shape of a clock time: HH:mm:ss with hours 00-23, minutes and seconds 00-59.
CLOCK_TIME_PATTERN = r"^([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_time(c) -> Column:
    """Text sale time -> ``timestamp_ntz``; anything not of the accepted shape or not a real
    calendar date and time becomes NULL (never an error, ANSI mode or not)."""
    c = _col(c)
    return F.when(c.rlike(SALE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_log_date(c) -> Column:
    """Text ``yyyy-MM-dd`` -> date; other shapes and impossible dates become NULL."""
    c = _col(c)
    return F.when(c.rlike(LOG_DATE_PATTERN), c.try_cast("date"))


def clock_seconds(c) -> Column:
    """Text ``HH:mm:ss`` -> seconds since midnight as int; NULL unless exactly that shape."""
    c = _col(c)
    ok = c.rlike(CLOCK_TIME_PATTERN)
    secs = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    )
    return F.when(ok, secs).cast("int")


def second_of_day(ts) -> Column:
    """Whole seconds since midnight of a timestamp; the fraction is dropped."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("int")


def week_start_sunday(d) -> Column:
    """The Sunday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def year_start(d) -> Column:
    """1 January of the year of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "year")


def week_of_year_monday(d) -> Column:
    """Week number 0-53 with Monday-start weeks, counted within the calendar year.

    With ISO week-numbering year ``y`` and ISO week ``w`` of the date: 0 when ``y`` is
    before the calendar year (the days before the year's first ISO week), 53 when ``y``
    is after it (the last days of December that belong to next year's week 1), else ``w``.
    """
    d = F.to_date(_col(d))
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    year = F.year(d)
    return (
        F.when(iso_year < year, F.lit(0))
        .when(iso_year > year, F.lit(53))
        .otherwise(F.weekofyear(d))
        .cast("int")
    )


def week_of_month(d) -> Column:
    """``(day of month - 1) div 7 + 1``: days 1-7 are week 1, 8-14 week 2, ... 29-31 week 5."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("int")


def weekday_name(d) -> Column:
    """English weekday name with a capital first letter (Sunday ... Saturday)."""
    return F.date_format(_col(d), "EEEE")


def wall_clock_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``, independent of
    any time zone, so differences never jump at daylight-saving changes."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
