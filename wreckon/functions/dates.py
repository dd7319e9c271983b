"""Strict date and time parsing and label lookups. All functions are time zone independent."""

from wreckon.functions.sql import text_array
from wreckon.functions.text import full_match
from wreckon.schema import TIME_BANDS, MONTHS, WEEKDAYS

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Matches every valid date except February 29.
NON_LEAP_DAY_DATE = "(?!0000)[0-9]{4}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"


def to_date(value: str) -> str:
    """Parse a strict yyyy-MM-dd string as a DATE in the years 1 to 9999; null if invalid."""
    return f"IF({full_match(value, '(?!0000)' + ISO_DATE)}, try_cast({value} AS DATE), NULL)"


def valid_time(value: str) -> str:
    """Return the value if it is a valid time of day in strict HH:mm:ss format, otherwise null."""
    return f"IF({full_match(value, TIME)}, {value}, NULL)"


def to_hour(value: str) -> str:
    """Extract the hour from a time string; null if the time is invalid."""
    return f"CAST(left({valid_time(value)}, 2) AS INT)"


def weekday_name(date_expr: str) -> str:
    """Return the weekday label for a date."""
    return f"get({text_array(WEEKDAYS)}, weekday({date_expr}))"


def month_name(date_expr: str) -> str:
    """Return the month label for a date."""
    return f"get({text_array(MONTHS)}, month({date_expr}) - 1)"


def clock_band(hour: str) -> str:
    """Return the label of the six-hour time band containing ``hour``."""
    return f"get({text_array(TIME_BANDS)}, CAST({hour} DIV 6 AS INT))"
