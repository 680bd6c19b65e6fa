"""Times written any which way, such as ``10 March 2010 12:42`` or ``Apr 2, 2016 4:10 pm``.

Each value is matched against the known date layouts on its own. The month precedes the day
wherever both readings are possible. A value must state its time of day: a bare date would put the
accident at midnight and distort every hourly table. A time with a UTC offset becomes local time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.functions.times import parse_standard_timestamp
from crashsift.functions.values import (
    ColumnOrName,
    as_column,
    first_match,
    encode_ordinal,
)
from crashsift.rules import UTC_OFFSET_HOURS

# English month names; any prefix of at least three letters is accepted.
_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_MONTH_PREFIXES = "|".join(
    month[:length] for month in _MONTHS for length in range(len(month), 2, -1)
)
_MONTH_NAME = rf"(?<month>{_MONTH_PREFIXES})\.?"
_DAY = r"(?<day>\d\d?)(?:st|nd|rd|th)?"
_YEAR = r"(?<year>\d{4}|\d\d)"
_SEPARATOR = r"[-/.,\s]+"

# Date patterns in order of precedence.
_DATE_PATTERNS = {
    "year_month_day": rf"(?<year>\d{{4}}){_SEPARATOR}(?<month>\d\d?|{_MONTH_PREFIXES}){_SEPARATOR}{_DAY}",
    "compact": r"(?<year>\d{4})(?<month>\d\d)(?<day>\d\d)",
    "month_day_year": rf"(?<month>0?[1-9]|1[0-2]){_SEPARATOR}{_DAY}{_SEPARATOR}{_YEAR}",
    "day_month_year": rf"{_DAY}{_SEPARATOR}(?<month>\d\d?){_SEPARATOR}{_YEAR}",
    "day_name_year": rf"{_DAY}(?:\s+of)?(?:{_SEPARATOR})?{_MONTH_NAME}(?:{_SEPARATOR})?{_YEAR}",
    "name_day_year": rf"{_MONTH_NAME}(?:{_SEPARATOR})?{_DAY}{_SEPARATOR}{_YEAR}",
}
_WEEKDAY = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[.,\s]+)?"
_SECOND = r"(?<second>[0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d{1,3})?"
_AM_PM = r"\s*(?:(?<half>[ap])\.?m\.?)?"
_ZONE = r"\s*(?<zone>z|(?:utc|gmt)?[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?|utc|gmt)?"
_TIME = (
    rf"(?<hour>\d\d?)(?=:|\s*[ap])(?::(?<minute>\d\d)(?::{_SECOND})?)?{_AM_PM}{_ZONE}"
)
_COMPACT_TIME = rf"(?<hour>\d\d)(?<minute>\d\d)(?:{_SECOND})?{_AM_PM}{_ZONE}"
_DATETIME_PATTERNS = {
    **{
        name: rf"{_WEEKDAY}{date}(?:t|[,\s]+(?:at\s+)?){_TIME}"
        for name, date in _DATE_PATTERNS.items()
    },
    "all_compact": rf"{_DATE_PATTERNS['compact']}[t\s]?{_COMPACT_TIME}",
    "name_day_time_year": rf"{_WEEKDAY}{_MONTH_NAME}\s+{_DAY}[,\s]+{_TIME}\s+(?<year>\d{{4}})",
    **{
        f"time_{name}": rf"{_TIME}[,\s]+(?:on\s+)?{_WEEKDAY}{date}"
        for name, date in _DATE_PATTERNS.items()
    },
}
_TIMESTAMP_FORMATS = {
    name: rf"(?i)^\s*{pattern}\s*\z" for name, pattern in _DATETIME_PATTERNS.items()
}
_FIELDS = ("year", "month", "day", "hour", "minute", "second", "half", "zone")

# Two-digit years at or above this value map to the 1900s, as in POSIX.
_CENTURY_PIVOT = 69


def detect_timestamp_format(column: ColumnOrName) -> Column:
    """Return the name of the first matching timestamp format, or null if none matches."""
    text = as_column(column)
    return first_match(
        (text.rlike(pattern), name) for name, pattern in _TIMESTAMP_FORMATS.items()
    )


def parse_free_form_timestamp(column: ColumnOrName) -> Column:
    """Parse a timestamp in any known format; return null if it is not a valid date and time."""
    text = as_column(column)
    template = ",".join(f"{field}:${{{field}}}" for field in _FIELDS)
    key_value_text = first_match(
        (text.rlike(pattern), F.regexp_replace(text, pattern, template))
        for pattern in _TIMESTAMP_FORMATS.values()
    )
    # Bind the match to a lambda argument so it is evaluated once instead of once per field.
    inferred = F.transform(F.array(F.str_to_map(key_value_text)), _build_timestamp)[0]
    return F.coalesce(parse_standard_timestamp(text), inferred)


def _build_timestamp(fields: Column) -> Column:
    parsed_ts = F.try_make_timestamp_ntz(
        _full_year(fields["year"]),
        _month_number(fields["month"]),
        fields["day"].cast("int"),
        _to_24_hour(fields["hour"].cast("int"), F.lower(fields["half"])),
        F.zeroifnull(fields["minute"].try_cast("int")),
        F.zeroifnull(fields["second"].try_cast("decimal(8, 6)")),
    )
    local_ts = parsed_ts + F.make_dt_interval(
        mins=_offset_to_local_minutes(fields["zone"])
    )
    return F.when(F.year(local_ts).between(1, 9999), local_ts)


def _offset_to_local_minutes(zone: Column) -> Column:
    digits = F.rpad(F.regexp_replace(zone, r"\D", ""), 4, "0")
    minutes = 60 * F.left(digits, F.lit(2)).cast("int") + F.right(
        digits, F.lit(2)
    ).cast("int")
    offset = F.when(zone.contains("-"), -minutes).otherwise(minutes)
    return F.when(zone == "", 0).otherwise(60 * UTC_OFFSET_HOURS - offset)


def _full_year(digits: Column) -> Column:
    year = digits.cast("int")
    century = F.when(year < _CENTURY_PIVOT, 2000).otherwise(1900)
    return F.when(F.length(digits) == 2, century + year).when(year > 0, year)


def _month_number(month: Column) -> Column:
    by_name = encode_ordinal(
        F.lower(F.substring(month, 1, 3)), [name[:3] for name in _MONTHS]
    )
    return F.coalesce(by_name, month.try_cast("int"))


def _to_24_hour(hour: Column, am_pm: Column) -> Column:
    hour_24 = hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    return F.when(am_pm == "", hour).when(hour.between(1, 12), hour_24)
