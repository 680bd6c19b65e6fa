"""Count arrays with one entry per level of a fixed category list, such as the 24 hours of a day.

A count array is a fixed-size aggregate, so it is partially aggregated before the shuffle regardless
of group size. Levels that never occur have a count of zero. For pre-aggregated input, ``weight``
names the column holding the number of records each row represents.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.functions.values import ColumnOrName, as_column

# A mean resultant length or offset from midnight below this is treated as floating-point noise.
_EPSILON = 1e-9


def count_where(condition: Column, weight: str | None = None) -> Column:
    """Aggregate function: count the rows that satisfy ``condition``."""
    if weight is None:
        return F.count(F.when(condition, 1))
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def count_by_level(
    column: ColumnOrName, levels: Sequence, weight: str | None = None
) -> Column:
    """Aggregate function: return an array with the row count for each of ``levels``."""
    value = as_column(column)
    return F.array(*(count_where(value == level, weight) for level in levels))


def sum_count_arrays(column: ColumnOrName, size: int) -> Column:
    """Aggregate function: return the element-wise sum of count arrays of length ``size``."""
    counts = as_column(column)
    return F.array(*(F.sum(F.get(counts, index)) for index in range(size)))


def total_count(counts: ColumnOrName) -> Column:
    """Sum the elements of a count array."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def counts_to_percentages(counts: ColumnOrName) -> Column:
    """Convert each count to a percentage of the array's total."""
    total = total_count(counts)
    return F.transform(counts, lambda count: F.try_divide(100.0 * count, total))


def circular_mean(counts: ColumnOrName, period: int = 24) -> Column:
    """Return the circular mean of 0..period-1 weighted by ``counts``; hours 23 and 1 average to 0.

    The result is in [0, period), or null when the values cancel out and the mean is undefined.
    """
    angle_step = 2 * math.pi / period

    def sum_component(trig_fn: Callable[[Column], Column]) -> Column:
        terms = F.transform(
            counts, lambda count, level: count * trig_fn(level * angle_step)
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    sin_sum = sum_component(F.sin)
    cos_sum = sum_component(F.cos)
    has_direction = (
        F.try_divide(F.hypot(sin_sum, cos_sum), total_count(counts)) >= _EPSILON
    )
    signed_mean = F.atan2(sin_sum, cos_sum) / angle_step
    wrapped_mean = F.when(F.abs(signed_mean) > _EPSILON, F.pmod(signed_mean, period))
    return F.when(has_direction, wrapped_mean.otherwise(0.0))
