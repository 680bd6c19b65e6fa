"""Column expressions for classifier probabilities and chi-square p-values."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crashsift.functions.values import ColumnOrName, clip, encode_ordinal

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-8


def is_probability_array(values: ColumnOrName, size: int) -> Column:
    """Check that an array has exactly ``size`` non-null values, each in [0, 1]."""
    no_nulls = reduce(
        and_, (F.isnotnull(F.get(values, index)) for index in range(size))
    )
    in_range = (F.array_min(values) >= 0) & (F.array_max(values) <= 1)
    return (F.size(values) == size) & no_nulls & in_range


def cross_entropy(
    probabilities: ColumnOrName, label: ColumnOrName, classes: Sequence[str]
) -> Column:
    """Return the negative log of the true class probability, clipped but not renormalized."""
    probability = F.get(probabilities, encode_ordinal(label, classes) - 1)
    return -F.ln(clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square survival function at ``statistic`` for ``dof`` degrees of freedom.

    For integer degrees of freedom this is a finite sum of Poisson-like terms (Abramowitz and
    Stegun, 26.4.4 and 26.4.5). Terms more than twelve standard deviations from the peak are
    negligible.
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    rate = statistic / 2
    term_count = dof // 2
    is_odd = dof % 2
    peak_index = min(int(rate), term_count)
    radius = int(12 * math.sqrt(min(rate, dof))) + 60
    indices = range(max(0, peak_index - radius), min(term_count, peak_index + radius))
    powers = (index + is_odd / 2 for index in indices)
    terms = (
        math.exp(power * math.log(rate) - rate - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(rate)) if is_odd else 0.0))


def p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Apply `chi_square_tail` as a Python UDF, once per statistical test rather than per record."""

    @F.arrow_udf(DoubleType())
    def compute_p_values(statistics: pa.Array, dofs: pa.Array) -> pa.Array:
        p_values = map(chi_square_tail, statistics.to_pylist(), dofs.to_pylist())
        return pa.array(p_values, pa.float64())

    return compute_p_values(statistic, dof)
