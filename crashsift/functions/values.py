"""Column helpers for ratios, correlations, shuffle keys and categorical encoding."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ordered (condition, result) pairs; null if no condition matches."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def encode_ordinal(column: ColumnOrName, levels: Sequence) -> Column:
    """Return the 1-based position of a value in ``levels``, or null if it is not found."""
    position = F.array_position(F.lit(list(levels)), as_column(column))
    return F.nullifzero(position).cast("int")


def level_at(index: ColumnOrName, levels: Sequence) -> Column:
    """Return the element of ``levels`` at a 0-based index, or null if out of bounds."""
    return F.get(F.lit(list(levels)), index)


def array_argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of the first maximum in an array, ignoring nulls."""
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def argmax_level(values: ColumnOrName, levels: Sequence) -> Column:
    """Return the level with the largest array value, choosing the first on ties."""
    return level_at(array_argmax(values), levels)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return F.try_divide(100.0 * as_column(part), total)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two columns.

    The result is null for a constant column or fewer than two rows. Spark's built-in ``corr`` fails
    on a constant column in ANSI mode. In each row, the values must be both null or both non-null.
    """
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(both_vary, clip(coefficient, -1.0, 1.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def shuffle_key(identifier: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash an identifier to a deterministic pseudorandom 64-bit key, independent per ``salt``.

    The hash is one-to-one on integers, so distinct integer identifiers never collide.
    """
    return F.xxhash64(F.lit(salt), F.lit(seed).cast("long"), identifier)
