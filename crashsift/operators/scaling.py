"""Standardization by the mean and the population standard deviation.

A constant column gets a scale of 1, so it standardizes to exactly 0.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crashsift.session import collect_at_most, create_small_dataframe

# One row of moments per split is collected to the driver.
MAX_SPLITS = 1_000


@dataclass(frozen=True)
class Scaler:
    """Fitted means and scales by column; both are None for a column that had no values."""

    means: Mapping[str, float | None]
    scales: Mapping[str, float | None]
    fitted_rows: int | None = None

    def fit_of(self, column: str) -> tuple[float | None, float | None]:
        """Return a column's mean and scale, or 0 and 1 if the column is not scaled."""
        return self.means.get(column, 0.0), self.scales.get(column, 1.0)

    def apply(self, column: str) -> Column:
        """Standardize ``column`` as ``<column>_scaled``, with the mean and scale in its metadata."""
        mean = self.means[column]
        scale = self.scales[column]
        scaled = (F.col(column).cast("double") - F.lit(mean)) / F.lit(scale)
        metadata = {} if mean is None else {"mean": mean, "scale": scale}
        return scaled.alias(f"{column}_scaled", metadata=metadata)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per column."""
        rows = [(name, mean, self.scales[name]) for name, mean in self.means.items()]
        return create_small_dataframe(
            spark, rows, "column_name string, mean double, scale double"
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on all rows of ``df``."""
    return _scaler_from_moments(df.agg(*_moments(columns)).collect(), columns)


def fit_out_of_fold_scalers(
    df: DataFrame, columns: Sequence[str], fold_column: str, folds: Iterable
) -> list[Scaler]:
    """Fit one scaler per fold on the rows of all other folds, in a single pass."""
    moments_df = df.groupBy(F.col(fold_column).alias("part")).agg(*_moments(columns))
    moments = collect_at_most(moments_df, MAX_SPLITS, f"values of {fold_column}")
    return [
        _scaler_from_moments([row for row in moments if row.part != fold], columns)
        for fold in folds
    ]


def _moments(columns: Sequence[str]) -> list[Column]:
    moments = (
        F.struct(
            F.count(values).alias("size"),
            F.avg(values).alias("mean"),
            F.var_pop(values).alias("variance"),
            F.min(values).alias("low"),
            F.max(values).alias("high"),
        )
        for values in (
            F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in columns
        )
    )
    return [F.count("*").alias("size"), F.array(*moments).alias("moments")]


def _scaler_from_moments(split_stats: Sequence[Row], columns: Sequence[str]) -> Scaler:
    means, scales = {}, {}
    for index, column in enumerate(columns):
        non_empty = [
            row.moments[index] for row in split_stats if row.moments[index].size
        ]
        means[column], scales[column] = (
            _mean_and_scale(non_empty) if non_empty else (None, None)
        )
    return Scaler(means, scales, sum(row.size for row in split_stats))


def _mean_and_scale(moments: Sequence[Row]) -> tuple[float, float]:
    low = min(row.low for row in moments)
    high = max(row.high for row in moments)
    if low == high:
        return low, 1.0
    count = sum(row.size for row in moments)
    mean = math.fsum(row.size * row.mean for row in moments) / count
    sum_squares = math.fsum(
        row.size * (row.variance + (row.mean - mean) ** 2) for row in moments
    )
    return mean, math.sqrt(sum_squares / count) or 1.0
