"""One-hot encoding of categorical columns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.times import encode_cyclic
from crashsift.operators.selection import require_columns
from crashsift.rules import SEVERITIES
from crashsift.session import collect_at_most

# Default cardinality limit for categorical columns, since every task holds the vocabularies.
MAX_VOCABULARY_VALUES = 100_000


def flag_names(prefix: str, levels: Sequence[str]) -> tuple[str, ...]:
    """Return each level's indicator column name: ``Head-On`` becomes ``<prefix>_head_on``."""
    return tuple(
        f"{prefix}_{re.sub(r'[^0-9a-z]+', '_', level.lower())}" for level in levels
    )


def indicator_columns(
    column: str, levels: Sequence[str], prefix: str | None = None
) -> dict[str, Column]:
    """Build one indicator column per level, observed or not. Nulls encode as all zeros."""
    names = flag_names(prefix or column, levels)
    return {
        name: _indicator(column, level)
        for name, level in zip(names, levels, strict=True)
    }


def with_model_features(df: DataFrame) -> DataFrame:
    """Add the non-coordinate features used by all models: cyclic hour and severity indicators."""
    return df.withColumns(
        {**encode_cyclic("hour"), **indicator_columns("severity", SEVERITIES)}
    )


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_VOCABULARY_VALUES
) -> dict[str, tuple[str, ...]]:
    """Collect each string column's distinct non-null values in one pass, sorted by code point.

    Raises an error rather than truncating if the total across columns exceeds ``max_values``.
    """
    require_columns(df, columns)
    values_df = df.select(F.posexplode(F.array(*columns)).alias("source", "value"))
    description = f"distinct values to encode in {', '.join(columns)}"
    distinct_rows = collect_at_most(
        values_df.dropna().distinct(), max_values, description
    )
    return {
        column: tuple(
            sorted(value for source, value in distinct_rows if source == position)
        )
        for position, column in enumerate(columns)
    }


def one_hot_encode(
    df: DataFrame, vocabularies: Mapping[str, Sequence[str]], *, wide: bool = False
) -> DataFrame:
    """Replace each column with its one-hot encoding. Null and unseen values encode as all zeros.

    Indicators are named ``<column>_<value>``. They are returned as a ``<column>_flags`` array with
    the names in its metadata, or as separate columns if ``wide`` is set.
    """
    indicators = []
    for column, vocabulary in vocabularies.items():
        if wide:
            indicators += [
                _indicator(column, value).alias(f"{column}_{value}")
                for value in vocabulary
            ]
        else:
            indicators.append(_indicator_array(column, vocabulary))
    return df.select("*", *indicators).drop(*vocabularies)


def _indicator(column: str, level: Column | str) -> Column:
    return F.equal_null(column, F.lit(level)).cast("double")


def _indicator_array(column: str, vocabulary: Sequence[str]) -> Column:
    names = [f"{column}_{value}" for value in vocabulary]
    indicators = F.transform(
        F.lit(list(vocabulary)), lambda value: _indicator(column, value)
    )
    return indicators.alias(f"{column}_flags", metadata={"names": names})
