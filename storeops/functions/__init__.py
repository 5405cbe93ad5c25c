"""Scalar column expressions shared by the reports."""

from storeops.functions.dates import (
    clock_seconds,
    month_start,
    parse_log_date,
    parse_sale_time,
    second_of_day,
    week_of_month,
    week_of_year_monday,
    week_start_sunday,
    weekday_name,
    year_start,
)

__all__ = [
    "clock_seconds",
    "month_start",
    "parse_log_date",
    "parse_sale_time",
    "second_of_day",
    "week_of_month",
    "week_of_year_monday",
    "week_start_sunday",
    "weekday_name",
    "year_start",
]
