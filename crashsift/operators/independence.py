"""Pearson's chi-square test of independence, without continuity correction.

Multiple tests run at once, one per group of the ``by`` columns. One axis of the contingency table
is a fixed list of outcomes; the other may have any cardinality and stays distributed throughout.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.functions.probabilities import p_value
from crashsift.functions.tallies import sum_count_arrays, count_by_level, total_count
from crashsift.operators.selection import require_columns
from crashsift.rules import COLLISION_TYPES

# Conventional thresholds for significance, notable residuals and the minimum expected cell count.
SIGNIFICANCE_LEVEL = 0.05
RESIDUAL_THRESHOLD = 2
MIN_EXPECTED_COUNT = 5


def contingency_cells(
    df: DataFrame,
    column: str,
    outcome: str = "collision_type",
    levels: Sequence = COLLISION_TYPES,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cross-tabulate the observed values of ``column`` and ``outcome``, including empty cells.

    Each cell has its observed and expected counts, its Pearson residual, and a ``notable`` flag for
    large residuals. Rows with a missing value or an outcome outside ``levels`` are excluded.
    """
    require_columns(df, [*by, column, outcome])
    observed_df = (
        df.dropna(subset=[*by, column])
        .filter(F.col(outcome).isin(*levels))
        .groupBy(*by, column)
        .agg(count_by_level(outcome, levels).alias("counts"))
    )
    totals_df = observed_df.groupBy(*by).agg(
        sum_count_arrays("counts", len(levels)).alias("totals")
    )
    if by:
        contingency_df = observed_df.join(totals_df, list(by))
    else:
        contingency_df = observed_df.withColumn("totals", totals_df.scalar())
    cells = F.inline(F.arrays_zip(F.lit(list(levels)), "counts", "totals"))
    expected = (
        F.col("value_total").cast("double")
        * F.col("outcome_total")
        / F.col("grand_total")
    )
    return (
        contingency_df.withColumn("value_total", total_count("counts"))
        .withColumn("grand_total", total_count("totals"))
        .select("*", cells.alias(outcome, "observed", "outcome_total"))
        .filter(F.col("outcome_total") > 0)
        .select(*by, column, outcome, "observed", expected.alias("expected"))
        .withColumn(
            "residual", (F.col("observed") - F.col("expected")) / F.sqrt("expected")
        )
        .withColumn("notable", F.abs("residual") > RESIDUAL_THRESHOLD)
    )


def chi_square_tests(
    cells: DataFrame,
    outcome: str = "collision_type",
    *,
    by: Sequence[str] = (),
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run chi-square tests on the output of `contingency_cells`.

    Returns one row per test with its statistic, p-value, assumption check and significance flag.
    """
    per_outcome_df = cells.groupBy(*by, outcome).agg(
        F.count("*").alias("values"),
        F.sum("observed").alias("observed"),
        F.sum(F.col("residual") ** 2).alias("deviation"),
        F.min("expected").alias("min_expected"),
        F.count_if(F.col("expected") < MIN_EXPECTED_COUNT).alias("thin_cells"),
    )
    dof = (F.max("values") - 1) * (F.count("*") - 1)
    tests_df = per_outcome_df.groupBy(*by).agg(
        F.sum("observed").alias("accidents"),
        F.when(dof == 0, 0.0).otherwise(F.sum("deviation")).alias("chi_square"),
        dof.alias("dof"),
        F.min("min_expected").alias("min_expected"),
        F.sum("thin_cells").alias("cells_below_five"),
    )
    return (
        tests_df.filter(F.col("accidents") > 0)
        .withColumn("p_value", p_value("chi_square", "dof"))
        .select(
            *by,
            "accidents",
            "chi_square",
            "dof",
            "p_value",
            "min_expected",
            "cells_below_five",
            (F.col("cells_below_five") == 0).alias("assumption_met"),
            (F.col("p_value") < significance).alias("associated"),
        )
    )
