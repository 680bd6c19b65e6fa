"""Street address standardization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.functions.values import ColumnOrName, as_column

# Canonical forms of direction tags, district, road type and city, mapped to their variants.
STANDARD_ABBREVIATIONS = {
    "(NB)": ("NB", "N.B.", "(NB)"),
    "(SB)": ("SB", "S.B.", "(SB)"),
    "Brgy.": ("Bgy", "Bgy.", "Brgy"),
    "Avenue": ("Ave", "Ave."),
    "Quezon City.": ("Q.C.",),
}


def is_non_blank(column: ColumnOrName) -> Column:
    """Check for any character other than a space, tab or line break; null for null input."""
    return as_column(column).rlike(r"[^ \t\r\n]")


def capitalize_words(column: ColumnOrName) -> Column:
    """Trim and collapse whitespace, then uppercase each word's initial and lowercase the rest."""
    return F.initcap(F.trim(F.regexp_replace(column, r"[ \t\r\n]{2,}|[\t\r\n]", " ")))


def standardize_address(
    column: ColumnOrName,
    abbreviations: Mapping[str, Sequence[str]] = STANDARD_ABBREVIATIONS,
) -> Column:
    """Capitalize words and replace known abbreviations with their canonical forms.

    Matching is case-insensitive and on whole words only. The transformation is idempotent.
    """
    replacements = {
        variant.capitalize(): canonical
        for canonical, variants in abbreviations.items()
        for variant in variants
    }
    lookup = F.map_from_arrays(
        F.lit(list(replacements)), F.lit(list(replacements.values()))
    )
    words = F.split(capitalize_words(column), " ")
    return F.array_join(
        F.transform(words, lambda word: F.coalesce(lookup[word], word)), " "
    )
