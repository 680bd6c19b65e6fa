"""PII formats and the rules for matching, validating, parsing and formatting each one."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.llm.feistel import bounded_field, once

MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in MONTHS]

# This range has 73,049 = 17 * 4,297 days; the factors size the two halves of the Feistel network.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_FACTORS = (17, 4297)
# Date formats in priority order; the first that yields a valid date is used.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
_DATE_PARTS = {
    "yyyy": r"\d{4}",
    "MMMM": f"(?:{'|'.join(MONTHS)})",
    "MMM": f"(?:{'|'.join(_SHORT_MONTHS)})",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
    ".": r"\.",
}
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
    31: "MT",
}
# Characters in an email address are substituted within their own alphabet.
_ALPHABETS = (
    "0-9",
    *("a-z", "à-ö", "ø-þ"),  # Latin
    *("α-ρ", "σ-ω"),  # Greek
    *("а-я", "ѐ-џ"),  # Cyrillic
    "\u05d0-\u05ea",  # Hebrew
    *("\u0621-\u063a", "\u0641-\u064a"),  # Arabic
    "अ-ह",  # Devanagari
    "ก-ฮ",  # Thai
    *("ぁ-ゖ", "ァ-ヺ"),  # Kana
    "一-龥",  # Han
    "가-힣",  # Hangul
)
_SYMBOL = f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS).upper()}]"
# Patterns for any IPv6 hextet and for a nonzero one. Only nonzero hextets are permuted.
_HEXTET = r"\p{XDigit}{1,4}"
_NONZERO_HEXTET = r"0*[1-9A-Fa-f]\p{XDigit}*"

# Don't match numbers inside a longer word, a decimal fraction or a dotted version string.
NUMBER_START = r"(?<![0-9A-Za-z])(?<!\d\.)"
_NUMBER_END = r"(?![0-9A-Za-z]|\.\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII.

    ``fields`` parses a valid value into the fields to permute, and ``write`` formats the permuted
    integers in the original value's layout.
    """

    kind: str
    pattern: str
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th item of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, r"\d").cast("array<int>")


def _extract_digit_groups(value: Column) -> Column:
    return extract_matches(value, r"\d+").cast("array<int>")


def _digit_fields(digits: Column) -> Column:
    return F.transform(digits, lambda digit: bounded_field(digit, 0, 10))


def _bucketed_field(value: Column, edges: list[int]) -> Column:
    """Build a field bounded by the two adjacent bucket ``edges`` that enclose ``value``."""
    low = F.array_max(F.filter(F.lit(edges), lambda edge: edge <= value))
    return bounded_field(
        value, low, F.array_min(F.filter(F.lit(edges), lambda edge: edge > value)) - low
    )


def _format_digit_groups(value: Column, numbers: Column) -> Column:
    padded = F.zip_with(
        extract_matches(value, r"\d+"),
        numbers,
        lambda old, new: F.lpad(new.cast("string"), F.length(old), "0"),
    )
    return replace_matches(value, r"\d+", padded)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.when(digit < 5, digit * 2).otherwise(digit * 2 - 9)
        return F.when(index % 2 == 0, digit).otherwise(doubled)

    return (
        F.aggregate(
            F.transform(F.reverse(digits), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _card_fields(value: Column) -> Column:
    return _digit_fields(
        F.slice(_extract_digits(value), 2, F.size(_extract_digits(value)) - 2)
    )


def _format_card(value: Column, middle: Column) -> Column:
    """Keep the first digit and recompute the check digit to preserve the Luhn remainder."""
    payload = F.concat(F.slice(_extract_digits(value), 1, 1), middle)
    check_digit = F.pmod(
        _luhn_remainder(_extract_digits(value))
        - _luhn_remainder(F.array_append(payload, 0)),
        10,
    )
    return replace_matches(
        value, r"\d", F.array_append(payload, check_digit).cast("array<string>")
    )


def _iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, with the first four characters moved last and A-Z as 10-35."""
    symbols = extract_matches(
        F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), r"\w"
    )
    numbers = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10))
    return F.aggregate(
        numbers, F.lit(0), lambda acc, x: F.concat(acc, x).cast("int") % 97
    )


def _format_iban(iban: Column, digits: Column) -> Column:
    country_code = F.left(iban, F.lit(2))

    def with_check_digits(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(
            F.concat(country_code, F.lit("00"), account)
        )
        return F.concat(
            country_code, F.lpad(check_digits.cast("string"), 2, "0"), account
        )

    account = replace_matches(
        F.substr(iban, F.lit(5)), r"\d", digits.cast("array<string>")
    )
    return once(account, with_check_digits)


def _phone_fields(value: Column) -> Column:
    """Use the last ten digits, so a number maps consistently with or without its country code."""
    return _digit_fields(F.reverse(F.slice(F.reverse(_extract_digits(value)), 1, 10)))


def _format_phone(value: Column, national: Column) -> Column:
    country_code = F.slice(
        _extract_digits(value), 1, F.size(_extract_digits(value)) - F.size(national)
    )
    return replace_matches(
        value, r"\d", F.concat(country_code, national).cast("array<string>")
    )


def _social_security_fields(value: Column) -> Column:
    area, group, serial = (_extract_digit_groups(value)[index] for index in range(3))
    return F.array(
        _bucketed_field(area, [1, 666, 667, 900]),
        bounded_field(group, 1, 99),
        bounded_field(serial, 1, 9999),
    )


def _ipv6_fields(address: Column) -> Column:
    """Build fields that preserve hextet lengths and keep the address in global range 2000::/3."""
    edges = [0x1, 0x10, 0x100, 0x1000, 0x2000, 0x4000, 0x10000]
    numbers = F.transform(
        extract_matches(address, _NONZERO_HEXTET), lambda hextet: F.conv(hextet, 16, 10)
    )
    return F.transform(
        numbers.cast("array<int>"), lambda number: _bucketed_field(number, edges)
    )


def _format_ipv6(address: Column, numbers: Column) -> Column:
    hextets = F.zip_with(
        extract_matches(address, _NONZERO_HEXTET),
        numbers,
        lambda old, new: F.lpad(F.hex(new), F.length(old), "0"),
    )
    return once(
        replace_matches(address, _NONZERO_HEXTET, hextets),
        lambda new: F.when(address.rlike("[A-F]"), new).otherwise(F.lower(new)),
    )


def _strip_tld(address: Column) -> Column:
    """Remove the top-level domain from an email address."""
    return F.regexp_replace(address, r"\.[^.]+$", ".")


def _email_fields(address: Column) -> Column:
    edges = [
        edge for first, _, last in _ALPHABETS for edge in (ord(first), ord(last) + 1)
    ]
    symbols = extract_matches(_strip_tld(address), _SYMBOL)
    code_points = F.transform(symbols, lambda symbol: F.ascii(F.lower(symbol)))
    return F.transform(
        code_points, lambda code_point: _bucketed_field(code_point, edges)
    )


def _format_email(address: Column, points: Column) -> Column:
    def decode_preserving_case(old: Column, code_point: Column) -> Column:
        new = F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
        return F.when(old == F.lower(old), new).otherwise(F.upper(new))

    symbols = F.zip_with(
        extract_matches(_strip_tld(address), _SYMBOL), points, decode_preserving_case
    )
    prefix = replace_matches(_strip_tld(address), _SYMBOL, symbols)
    return F.concat(prefix, F.substring_index(address, ".", -1))


def _build_date_format(layout: str) -> PiiFormat:
    order = [part[0] for part in re.findall("y+|M+|d+", layout)]
    pattern = re.sub(r"y+|M+|d+|\.", lambda match: _DATE_PARTS[match[0]], layout)
    high_radix, low_radix = _DAY_FACTORS

    def parse_date(value: Column) -> Column:
        year, month, day = (F.split(value, r"\W+")[order.index(part)] for part in "yMd")
        if "MMM" in layout:
            month = F.array_position(F.lit(_SHORT_MONTHS), month.substr(1, 3)).cast(
                "string"
            )
        return F.concat_ws("-", year, month, day).try_cast("date")

    def extract_fields(value: Column) -> Column:
        days = F.datediff(parse_date(value), F.lit(_FIRST_DAY))
        return F.array(
            bounded_field(F.floor(days / low_radix), 0, high_radix),
            bounded_field(days % low_radix, 0, low_radix),
        )

    def format_date(_: Column, halves: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(_FIRST_DAY), halves[0] * low_radix + halves[1]), layout
        )

    return PiiFormat(
        "date",
        rf"{pattern}(?:{_NUMBER_END}|(?=T\d))",
        extract_fields,
        format_date,
        lambda value: parse_date(value).between(_FIRST_DAY, _LAST_DAY),
    )


EMAIL_FORMAT = PiiFormat(
    "email",
    r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++"
    r"@(?:[\p{L}\p{M}\p{N}-]++\.){1,8}[\p{L}\p{M}]{2,}",
    _email_fields,
    _format_email,
)

# If a value matches several formats, the first one that validates is used.
NUMERIC_FORMATS = (
    *map(_build_date_format, _DATE_FORMATS),
    PiiFormat(
        "social_security",
        r"\d{3}-\d\d-\d{4}" + _NUMBER_END,
        _social_security_fields,
        _format_digit_groups,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiFormat(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}" + _NUMBER_END,
        lambda value: F.transform(
            _extract_digit_groups(value),
            lambda n: _bucketed_field(n, [0, 10, 100, 256]),
        ),
        _format_digit_groups,
        lambda value: F.array_max(_extract_digit_groups(value)) < 256,
    ),
    PiiFormat(
        "ip_address",
        rf"[23]\p{{XDigit}}{{3}}(?:(?::{_HEXTET}){{7}}"
        rf"|(?::{_HEXTET}){{1,6}}::(?:{_HEXTET}(?::{_HEXTET}){{0,4}})?)"
        rf"(?!:\p{{XDigit}}){_NUMBER_END}",
        _ipv6_fields,
        _format_ipv6,
        lambda value: ~value.contains("::")
        | (F.size(extract_matches(value, _HEXTET)) < 8),
    ),
    PiiFormat(
        "phone",
        r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14})"
        + _NUMBER_END,
        _phone_fields,
        _format_phone,
    ),
    PiiFormat(
        "iban",
        "(?:{}){}".format(
            "|".join(
                rf"(?:{c})\d\d(?: ?[0-9A-Z]){{{n - 4}}}"
                for n, c in _IBAN_COUNTRIES.items()
            ),
            _NUMBER_END,
        ),
        lambda value: _digit_fields(_extract_digits(F.substr(value, F.lit(5)))),
        _format_iban,
        lambda value: (_iban_remainder(value) == 1) & ~value.rlike("^..(?:00|01|99)"),
    ),
    PiiFormat(
        "card",
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})" + _NUMBER_END,
        _card_fields,
        _format_card,
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
    ),
    # Sixteen consecutive digits that fail the Luhn check: an account number or a mistyped card.
    PiiFormat(
        "account",
        r"\d{16}" + _NUMBER_END,
        _card_fields,
        _format_card,
        lambda value: _luhn_remainder(_extract_digits(value)) != 0,
    ),
)
