"""Column selection and row filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.errors import MissingColumnsError
from crashsift.rules import UNSTATED


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `MissingColumnsError` listing all missing ``columns``. Case-insensitive, like Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(columns) if name.lower() not in present]
    if missing:
        raise MissingColumnsError(missing)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in that order, and replace NaN with null."""
    require_columns(df, columns)
    return nan_as_null(df.select(*map(column_named, columns)))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that aggregates and comparisons treat both as missing."""
    float_columns = floating_columns(df)
    return df.withColumns(
        {name: F.nanvl(column_named(name), F.lit(None)) for name in float_columns}
    )


def columns_derived_from(df: DataFrame, source_columns: Sequence[str]) -> list[str]:
    """Return the source columns and their ``<source>_<value>`` indicators, in schema order."""
    prefixes = tuple(f"{source}_" for source in source_columns)
    return [name for name in df.columns if f"{name}_".startswith(prefixes)]


def exclude_label(
    df: DataFrame, column: str = "collision_type", label: str = UNSTATED
) -> DataFrame:
    """Drop the rows where ``column`` equals ``label``; nulls are kept."""
    return df.filter(~F.col(column).eqNullSafe(label))


def filter_out_of_range(
    df: DataFrame, column: str, bounds: tuple[float, float]
) -> DataFrame:
    """Return the rows whose value is non-null and outside the inclusive ``bounds``."""
    return df.filter(~F.col(column).between(*bounds))
