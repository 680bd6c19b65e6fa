"""Format-preserving pseudonymization of PII, using only Spark SQL functions.

A pseudonym is a keyed permutation of the value within its format. The mapping is consistent across
documents and collision-free, and needs no lookup table or shuffle. Card numbers still pass the Luhn
check, and IP addresses and dates remain valid.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.feistel import once, permute
from crashsift.llm.personal_formats import (
    EMAIL_FORMAT,
    NUMBER_START,
    NUMERIC_FORMATS,
    PiiFormat,
    extract_matches,
    replace_matches,
)
from crashsift.llm.tables import pack_other_columns, unpack_other_columns

PII_KINDS = frozenset(fmt.kind for fmt in (EMAIL_FORMAT, *NUMERIC_FORMATS))


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    *,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize valid PII of the given ``kinds`` in ``text``, leaving the rest unchanged.

    A value maps consistently across formats: cards with or without spaces, phone numbers with or
    without a country code, dates in any layout, addresses in any case, and IPv6 addresses with or
    without zero compression. Email addresses keep their top-level domain and any letters outside
    the alphabets in `personal_formats`, such as ß or ł.

    With ``inverse``, the same key restores the values. Formatting is restored too, unless the
    pseudonym's format is ambiguous: a date may gain a leading zero or a full month name, a
    slash-separated date ending in the year is parsed month-first where possible, and an IPv6
    address may be lowercased. The query plan contains a digest of the key, so protect plans and
    event logs as you would the key.

    Returns every row with its other columns, followed by ``text``, ``n_replaced`` and
    ``pseudonyms`` (kind and new value, in text order), overwriting input columns with those names.

    Null and empty texts are unchanged, and long texts are not truncated. Rows are processed
    independently, so ids may be null or duplicated. Empty input returns no rows.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    if not kinds or not PII_KINDS.issuperset(kinds):
        raise ValueError(f"kinds must be some of {sorted(PII_KINDS)}")
    formats = [fmt for fmt in (EMAIL_FORMAT, *NUMERIC_FORMATS) if fmt.kind in kinds]
    pattern = _build_combined_pattern(formats)
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    text = F.col("text").cast("string")
    matches = F.col("found")
    # Prefilter on a digit or "@": every format has one, and it is far cheaper than the full regex.
    candidates = F.when(text.rlike("[0-9@]"), extract_matches(text, pattern)).otherwise(
        F.array()
    )
    matches_df = docs.select(
        pack_other_columns(docs, "text", "n_replaced", "pseudonyms"),
        "text",
        F.transform(
            candidates,
            lambda value: _pseudonymize_value(value, formats, key_digest, inverse),
        ).alias("found"),
    )
    pseudonyms = F.filter(matches, lambda match: match["kind"].isNotNull())
    rewritten = replace_matches(text, pattern, matches["value"])
    pseudonymized_df = matches_df.select(
        "others",
        F.when(F.size(matches) > 0, rewritten).otherwise(text).alias("text"),
        F.size(pseudonyms).cast("long").alias("n_replaced"),
        pseudonyms.alias("pseudonyms"),
    )
    return unpack_other_columns(pseudonymized_df)


def _build_combined_pattern(formats: Sequence[PiiFormat]) -> str:
    patterns = [EMAIL_FORMAT.pattern] if EMAIL_FORMAT in formats else []
    if numeric_patterns := [fmt.pattern for fmt in formats if fmt is not EMAIL_FORMAT]:
        patterns.append(f"(?=[0-9A-Z(+]){NUMBER_START}(?:{'|'.join(numeric_patterns)})")
    return "|".join(patterns)


def _pseudonymize_value(
    value: Column, formats: Sequence[PiiFormat], key: Column, inverse: bool
) -> Column:
    """Return a candidate's ``kind`` and new ``value``, or null and the original if invalid."""

    def apply_format(format_index: Column) -> Column:
        def select_by_format(options: list[Column]) -> Column:
            return F.coalesce(
                *(F.when(format_index == i, option) for i, option in enumerate(options))
            )

        kind = F.lit([fmt.kind for fmt in formats])[format_index]
        permuted = once(
            select_by_format([fmt.fields(value) for fmt in formats]),
            lambda fields: permute(fields, key, kind, inverse=inverse),
        )
        formatted = once(
            permuted,
            lambda new: select_by_format([fmt.write(value, new) for fmt in formats]),
        )
        return F.struct(kind.alias("kind"), F.coalesce(formatted, value).alias("value"))

    format_checks = (
        value.rlike(f"^(?:{fmt.pattern})$") & fmt.is_valid(value) for fmt in formats
    )
    return once(
        F.coalesce(*(F.when(is_match, i) for i, is_match in enumerate(format_checks))),
        apply_format,
    )
