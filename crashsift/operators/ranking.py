"""Exact order statistics, computed without a global sort."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.session import create_small_dataframe

# Target number of histogram bins collected per pass, and the minimum number of bins per range.
_BINS_PER_PASS = 8_192
_MIN_BINS = 1_024

# A range with no more rows than bins cannot exceed its bin budget, so it uses this resolution.
_MAX_BIN_RESOLUTION = 2**40

# Longer edge lists use a scalar subquery, because Spark prints literals in full on each plan update.
_MAX_LITERAL_EDGES = 100


class _Range(NamedTuple):
    """A group's value range from ``low`` to ``high``, with the number of rows below it."""

    group: Hashable
    low: float
    high: float
    below: int = 0
    size: float = math.inf

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range's bounds determine it, otherwise None."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


class OrderStatistics:
    """Exact order statistics of a double or bigint column for a small number of groups.

    Each pass builds a histogram over the ranges that contain an unresolved rank and narrows them to
    one bin, at most a thousandth as wide. Only bin counts are shuffled, duplicate values add no
    cost, and a trillion uniformly distributed rows take about four passes. Cache ``df`` beforehand.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        group_column: str,
        bounds: Mapping[Hashable, tuple[float, float]],
    ):
        """``bounds`` maps each group to finite lower and upper bounds on its values."""
        self._rows = df.select(group_column, column).toDF("group", "value")
        self._group_type, self._value_type = (dtype for _, dtype in self._rows.dtypes)
        self._bins = self._cut(
            [_Range(group, *limits) for group, limits in bounds.items()]
        )
        self.sizes = {
            group: sum(bin_.size for bin_ in self._bins[group]) for group in bounds
        }

    def at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], float]:
        """Return the value at each (group, rank), where rank 0 is the group's minimum."""
        pending, resolved, bins = set(ranks), {}, self._bins
        if any(not 0 <= rank < self.sizes[group] for group, rank in pending):
            raise IndexError("a rank lies outside its group")
        while pending:
            bins_to_refine = set()
            for group, rank in pending:
                insertion_index = bisect_right(
                    bins[group], rank, key=lambda bin_: bin_.below
                )
                containing_bin = bins[group][insertion_index - 1]
                if (value := containing_bin.value_at(rank)) is None:
                    bins_to_refine.add(containing_bin)
                else:
                    resolved[group, rank] = value
            pending -= resolved.keys()
            bins = self._cut(sorted(bins_to_refine))
        return resolved

    def _cut(self, ranges: Sequence[_Range]) -> dict[Hashable, list[_Range]]:
        """Split disjoint ranges into their non-empty bins in a single pass over the data."""
        bins = defaultdict(list)
        if not ranges:
            return bins
        histogram = (
            self._rows.join(F.broadcast(self._range_table(ranges)), "group")
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy("range_no", self._bin_number())
            .agg(F.min("value"), F.max("value"), F.count("*"))
        )
        rank_offsets = [range_.below for range_ in ranges]
        for range_no, _, low, high, size in sorted(histogram.collect()):
            group = ranges[range_no].group
            bins[group].append(_Range(group, low, high, rank_offsets[range_no], size))
            rank_offsets[range_no] += size
        return bins

    def _range_table(self, ranges: Sequence[_Range]) -> DataFrame:
        bin_budget = max(_MIN_BINS, _BINS_PER_PASS // len(ranges))
        dtype = self._value_type

        def bin_width(range_: _Range) -> float:
            span = range_.high - range_.low
            num_bins = _MAX_BIN_RESOLUTION if range_.size <= bin_budget else bin_budget
            return (
                span // num_bins + 1
                if dtype == "bigint"
                else max(span / num_bins, math.ulp(0))
            )

        rows = (
            (range_no, range_.group, range_.low, range_.high, bin_width(range_))
            for range_no, range_ in enumerate(ranges)
        )
        schema = f"range_no int, group {self._group_type}, low {dtype}, high {dtype}, width {dtype}"
        return create_small_dataframe(self._rows.sparkSession, rows, schema)

    def _bin_number(self) -> Column:
        if self._value_type == "bigint":
            # Floating-point division would round 64-bit values to doubles.
            return F.expr("value DIV width")
        return F.floor((F.col("value") - F.col("low")) / F.col("width"))


def with_bucket(
    df: DataFrame, column: str, edges: Sequence[float], output_column: str
) -> DataFrame:
    """Add a bucket index: the number of ascending ``edges`` at or below the row's value."""
    if len(edges) <= _MAX_LITERAL_EDGES:
        edge_array = F.lit(np.array(edges, float))
    else:
        edge_array = create_small_dataframe(
            df.sparkSession, [(edges,)], "edges array<double>"
        ).scalar()
    return with_bucket_from_array(df, column, edge_array, len(edges), output_column)


def with_bucket_from_array(
    df: DataFrame, column: str, edges: Column, max_edges: int, output_column: str
) -> DataFrame:
    """Add a bucket index like `with_bucket`, using an array of edges that may differ per row.

    This is a binary search. One small projection per step keeps it in generated code. Each step
    references the previous one only twice, because Catalyst inlines all steps for a join key.
    """
    value = F.col(column)
    bucket = F.col(output_column)
    df = df.withColumn(output_column, F.lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        at_or_above_edge = F.try_element_at(edges, bucket + 2**bit) <= value
        df = df.withColumn(
            output_column, bucket + F.when(at_or_above_edge, 2**bit).otherwise(0)
        )
    return df
