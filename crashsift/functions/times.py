"""Parse local accident timestamps in the three standard formats and derive time features.

The formats are ``yyyy-MM-dd HH:mm:ss`` (with a space or T), ``M/d/yyyy H:mm`` and
``M/d/yyyy h:mm:ss AM``. Results are timezone-naive, so the session time zone does not affect them.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.functions.values import ColumnOrName, as_column, first_match, level_at
from crashsift.rules import TIME_BINS, WEEKDAYS


def _month_day_pattern(zero_pad: str, separator: str) -> str:
    """Build a month-day regex that excludes February 29; ``zero_pad`` matches a leading zero."""
    return (
        rf"(?:(?:{zero_pad}[1-9]|1[0-2]){separator}(?:1\d|2[0-8]|{zero_pad}[1-9])"
        rf"|(?:{zero_pad}[13-9]|1[0-2]){separator}(?:29|30)"
        rf"|(?:{zero_pad}[13578]|1[02]){separator}31)"
    )


_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DASHED_DATE = f"(?:{_YEAR}-{_month_day_pattern('0', '-')}|{_LEAP_YEAR}-02-29)"
_SLASHED_DATE = f"(?:{_month_day_pattern('0?', '/')}/{_YEAR}|0?2/29/{_LEAP_YEAR})"
_TIME_WITH_SECONDS = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_WITHOUT_SECONDS = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_TIME_12_HOUR = r"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"

# The regex enforces month lengths and leap years, so validation takes one match per row and jobs
# that use no time fields skip timestamp parsing.
_STANDARD_TIMESTAMP = (
    rf"^(?:{_DASHED_DATE}[ Tt]{_TIME_WITH_SECONDS}"
    rf"|{_SLASHED_DATE} (?:{_TIME_WITHOUT_SECONDS}|{_TIME_12_HOUR}))\z"
)


def is_standard_timestamp(column: ColumnOrName) -> Column:
    """Check that the entire string is a valid timestamp in a standard format."""
    return F.rlike(column, F.lit(_STANDARD_TIMESTAMP))


def parse_standard_timestamp(column: ColumnOrName) -> Column:
    """Parse a timestamp in a standard format; return null for any other string."""
    return F.when(is_standard_timestamp(column), parse_validated_timestamp(column))


def parse_validated_timestamp(column: ColumnOrName) -> Column:
    """Parse a string that has already passed `is_standard_timestamp`."""
    text = as_column(column)
    return (
        F.when(
            text.contains("-"),
            F.replace(text, F.lit("t"), F.lit("T")).cast("timestamp_ntz"),
        )
        .when(_has_am_pm(text), F.to_timestamp_ntz(text, F.lit("M/d/yyyy h:mm:ss a")))
        .otherwise(F.to_timestamp_ntz(text, F.lit("M/d/yyyy H:mm")))
    )


def extract_validated_hour(column: ColumnOrName) -> Column:
    """Extract the hour from a validated string, at half the cost of `parse_validated_timestamp`."""
    text = as_column(column)
    raw_hour = F.substring(F.substring_index(text, ":", 1), -2, 2).try_cast("int")
    is_pm = F.substring(text, -2, 1).isin("P", "p").cast("int")
    return F.when(_has_am_pm(text), raw_hour % 12 + 12 * is_pm).otherwise(raw_hour)


def time_bin(
    column: ColumnOrName = "hour", bins: Mapping[str, tuple[int, int]] = TIME_BINS
) -> Column:
    """Return the label of the [start, end) bin containing an integer hour, or null if none does."""
    hour = as_column(column)
    return first_match(
        (hour.between(start, end - 1), name) for name, (start, end) in bins.items()
    )


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the English weekday name for a timestamp."""
    return level_at(F.weekday(timestamp), WEEKDAYS)


def encode_cyclic(name: str, period: int = 24) -> dict[str, Column]:
    """Encode a cyclic feature as sine and cosine columns so the period wraps around."""
    angle = 2 * math.pi * F.col(name) / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def _has_am_pm(text: Column) -> Column:
    return text.endswith("M") | text.endswith("m")
