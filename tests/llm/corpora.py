"""Helpers for building small test corpora. All texts, including their defects, are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (None, "", " \t\r\n", "...", "one", "É\x00ß İ 日本語 🚗", "x" * 5_000)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key others found lines removed site host path score keep kept words marks bucket node parent "
    "count size cell block rank ids start n_words n_lines n_removed n_replaced component_id a.b"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (doc_id, text[, lang[, source]]) rows, adding columns with conflicting names."""
    padded = [(*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows]
    return with_conflicting_columns(
        create_small_dataframe(spark, padded, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words that contain only letters."""
    digits_to_letters = str.maketrans(string.digits, "aeioubdkmr")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def tokenize_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)
