"""Data profiling for raw tables, before any filtering."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.tallies import count_where
from crashsift.functions.values import percent
from crashsift.operators.selection import column_named, nan_as_null, select_required
from crashsift.operators.validation import has_invalid_coordinates
from crashsift.rules import DEFAULT_RULES, STUDY_COLUMNS, StudyRules

# A sketch of 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# Cap the input partitions, because a single task merges the sketches from all upstream tasks.
MAX_SKETCH_TASKS = 10_000


class Fingerprint(NamedTuple):
    """A row count and order-independent checksum for comparing table contents."""

    rows: int
    checksum: int | None


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a table's row count and checksum. Assumes there are no duplicate rows."""
    return Fingerprint(*df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())


def aggregate_each_column(
    df: DataFrame, build_aggregates: Callable[[str, Column], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in one pass, returning one row per column.

    ``build_aggregates`` returns the named aggregates for a name and column. NaN counts as null.
    """

    def build_entry(name: str) -> Column:
        aggregates = build_aggregates(name, column_named(name))
        return F.struct(*(expr.alias(alias) for alias, expr in aggregates.items()))

    entries = F.array(*map(build_entry, df.columns))
    return nan_as_null(df).agg(entries.alias("entries")).select(F.inline("entries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    names = df.columns
    dtypes = dict(df.dtypes)
    row_count = F.count("*")

    def build_aggregates(name: str, column: Column) -> dict[str, Column]:
        return {
            "column_name": F.lit(name),
            "position": F.lit(names.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "filled_rows": F.count(column),
            "missing_rows": row_count - F.count(column),
        }

    return aggregate_each_column(df, build_aggregates)


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count.

    Only fixed-size HyperLogLog sketches are shuffled. Values are first hashed to 64 bits, so all
    data types are handled uniformly and empty strings count as a value.
    """

    def build_aggregates(name: str, column: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )
        return {
            "column_name": F.lit(name),
            "filled_rows": F.count(column),
            "distinct_values": F.least(F.hll_sketch_estimate(sketch), F.count(column)),
        }

    return aggregate_each_column(df.coalesce(MAX_SKETCH_TASKS), build_aggregates)


def audit(reports: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Return a single-row data quality summary of the study columns.

    Covers missing values, duplicates, distinct labels, unstated collision types and invalid
    coordinates. Counting duplicates takes one shuffle; all other metrics derive from its result.
    """
    counts_df = select_required(reports, STUDY_COLUMNS).groupBy(*STUDY_COLUMNS).count()
    row_count = F.zeroifnull(F.sum("count"))
    unstated_count = count_where(F.col("collision_type") == rules.unstated, "count")
    return counts_df.agg(
        row_count.alias("row_count"),
        *(
            count_where(F.isnull(name), "count").alias(f"missing_{name}")
            for name in STUDY_COLUMNS
        ),
        (row_count - F.count("*")).alias("duplicate_rows"),
        F.sort_array(F.collect_set("severity")).alias("severity_values"),
        F.sort_array(F.collect_set("collision_type")).alias("collision_type_values"),
        unstated_count.alias("unstated_rows"),
        percent(unstated_count, row_count).alias("unstated_percent"),
        count_where(has_invalid_coordinates(rules), "count").alias(
            "invalid_coordinate_rows"
        ),
    )
