"""Tests for the descriptive operators on hand-checkable tables with non-default column names."""

import math
from functools import partial

import numpy as np
import pytest

from crashsift.errors import InputError, MissingColumnsError, TooManyRowsError
from crashsift.functions.probabilities import chi_square_tail
from crashsift.operators import crosstabs, encoding, grids, metrics, summaries
from crashsift.operators.duplicates import count_duplicates
from crashsift.operators.independence import chi_square_tests, contingency_cells
from crashsift.operators.profiling import profile_columns
from crashsift.operators.scaling import fit_scaler
from crashsift.operators.selection import columns_derived_from, filter_out_of_range
from crashsift.session import create_small_dataframe
from tests.support import assert_same_rows, collect_rows

CATEGORIES = ("bump", "crash", "scrape", "never")


@pytest.fixture(scope="module")
def events(spark):
    kinds = ["bump"] * 3 + ["scrape"] * 2 + ["crash"]
    hours = [3, 9, 9, 15, 21, 3]
    rows = [(kinds[i], hours[i], 10.0 + i, 2.0 * i) for i in range(6)]
    schema = "kind string, at int, east double, north double"
    return create_small_dataframe(spark, [*rows, (None, 4, math.nan, None)], schema)


def test_frequency_table_and_count_statistics(events):
    frequency_df = crosstabs.frequency_table(events, "kind", CATEGORIES)
    assert [
        (row.kind, row.accidents, row.frequency_rank) for row in frequency_df.collect()
    ] == [
        ("bump", 3, 1),
        ("scrape", 2, 2),
        ("crash", 1, 3),
    ]
    assert summaries.count_statistics(frequency_df).first() == (
        3,
        2.0,
        2.0,
        1,
        1.0,
        1,
        3,
        2,
        1.0,
    )


def test_pivot_percentages_include_unlisted_values_in_group_total(events):
    rows = collect_rows(
        crosstabs.pivot_percentages(events, "kind", "at", {9: "nine", 0: "midnight"})
    )
    assert rows[0] == {"kind": "bump", "nine": pytest.approx(200 / 3), "midnight": 0}
    assert [row["kind"] for row in rows] == ["bump", "crash", "scrape"]


def test_weighted_pre_aggregated_input_matches_raw_input(events):
    counts_df = events.groupBy("kind", "at").count()
    for summarize in (
        partial(crosstabs.frequency_table, column="kind", levels=CATEGORIES),
        partial(
            crosstabs.crosstab,
            by="kind",
            column="at",
            levels=[3, 9],
            by_levels=CATEGORIES,
        ),
        partial(
            crosstabs.count_correlations, column="kind", levels=CATEGORIES, over="at"
        ),
        partial(summaries.describe_hours, by="kind", hour="at"),
        partial(summaries.hour_peaks, by="kind", hour="at"),
    ):
        assert_same_rows(
            collect_rows(summarize(counts_df, weight="count")),
            collect_rows(summarize(events)),
        )


def test_profiling_handles_special_column_names(events):
    names = ["a.b", "c`d", "e f", "count"]
    profile = (
        profile_columns(events.toDF(*names))
        .select("column_name", "missing_rows")
        .collect()
    )
    assert profile == list(zip(names, [1, 0, 1, 1], strict=True))


def test_coordinate_summaries_skip_missing_values(events):
    east_stats = summaries.axis_statistics(events, ["east", "north"]).first()
    assert east_stats == (
        "east",
        6,
        12.5,
        12.5,
        pytest.approx(3.5**0.5),
        10,
        15,
        5,
        2.5,
    )
    assert summaries.corridor_shape(
        events, "east", "north"
    ).first().correlation == pytest.approx(1)
    with pytest.raises(InputError):
        summaries.axis_statistics(events.selectExpr("double('inf') AS far"), ["far"])


def test_grid_counts_match_numpy_on_bin_edges(spark):
    rng = np.random.default_rng(1)
    east = rng.choice(np.linspace(120.96, 121.08, 31), 900)
    north = rng.integers(0, 61, 900) / 7
    df = create_small_dataframe(
        spark, zip(east, north, strict=True), "east double, north double"
    )
    cells = collect_rows(
        grids.cell_counts(df, grids.compute_extent(df, "east", "north"))
    )
    expected, *_ = np.histogram2d(east, north, 30)
    assert [cell["accidents"] for cell in cells] == expected.ravel().tolist()


def test_find_densest_cell_returns_first_on_ties(events):
    cell = grids.find_densest_cell(
        events, grids.compute_extent(events, "east", "north"), bins=2
    ).first()
    assert (cell.accidents, cell.x_center, cell.y_center) == (3, 11.25, 2.5)


def test_hour_peaks_uses_circular_mean(spark):
    groups = {
        "midnight": [23, 1],
        "noon": [11, 13],
        "steady": [8, 8, 8],
        "opposite": [6, 18],
        "late": [22, 0],
    }
    pairs = [(name, hour) for name, hours in groups.items() for hour in hours]
    df = create_small_dataframe(spark, pairs, "name string, at int")
    peaks = summaries.hour_peaks(df, "name", "at").collect()
    assert {row.name: (row.modal_hour, row.circular_mean_hour) for row in peaks} == {
        "midnight": (1, 0),
        "noon": (11, pytest.approx(12)),
        "steady": (8, pytest.approx(8)),
        "opposite": (6, None),
        "late": (0, pytest.approx(23)),
    }


def test_selects_one_hot_columns_by_source_column(events):
    encoded_df = encoding.one_hot_encode(
        events, encoding.fit_vocabularies(events, ["kind"]), wide=True
    )
    one_hot_columns = ["kind_bump", "kind_crash", "kind_scrape"]
    assert columns_derived_from(encoded_df, ["kind", "east", "a"]) == [
        "east",
        *one_hot_columns,
    ]
    assert encoded_df.groupBy().sum(*one_hot_columns).first() == (3, 1, 2)


def test_encoding_rejects_high_cardinality_column(events):
    with pytest.raises(TooManyRowsError):
        encoding.fit_vocabularies(events, ["kind"], max_values=2)


def test_scaler_uses_population_standard_deviation(events):
    scaler = fit_scaler(
        events.selectExpr("east", "0.1D AS flat").repartition(3), ["east", "flat"]
    )
    assert scaler.means == {"east": 12.5, "flat": 0.1}
    assert scaler.scales == {"east": pytest.approx(np.std(range(6))), "flat": 1}


def test_range_filter_returns_rows_outside_inclusive_bounds(spark):
    hours_df = create_small_dataframe(
        spark, [(-1,), (0,), (23,), (24,), (None,)], "at int"
    )
    assert collect_rows(filter_out_of_range(hours_df, "at", (0, 23))) == [
        {"at": -1},
        {"at": 24},
    ]


@pytest.mark.parametrize("by_digest", [False, True])
def test_count_duplicates_compares_values_not_concatenated_strings(spark, by_digest):
    ambiguous_pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null")]
    distinct_rows = [(*pair, 1.0) for pair in ambiguous_pairs]
    duplicate_rows = [("b", "b", value) for value in (0.0, -0.0, None, math.nan, None)]
    df = create_small_dataframe(
        spark, distinct_rows + duplicate_rows, "p string, q string, r double"
    )
    assert count_duplicates(df, df.columns, by_digest=by_digest).first() == (2, 5, 3)


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([[10, 10], [10, 10]], (0, 1, 1)),
        ([[20, 0], [0, 20]], (40, 1, 2.539628589e-10)),
        ([[4, 3, 2], [2, 3, 4]], (4 / 3, 2, math.exp(-2 / 3))),
        ([[5, 7]], (0, 0, 1)),
    ],
)
def test_chi_square_on_small_contingency_tables(spark, table, expected):
    pairs = [
        (team, CATEGORIES[kind])
        for (team, kind), count in np.ndenumerate(table)
        for _ in range(count)
    ]
    df = create_small_dataframe(
        spark, [*pairs, (None, "bump"), (0, None)], "team int, kind string"
    )
    actual = chi_square_tests(
        contingency_cells(df, "team", "kind", CATEGORIES), "kind"
    ).first()
    assert (actual.chi_square, actual.dof, actual.p_value) == pytest.approx(
        expected, rel=1e-8, abs=0
    )


def test_contingency_cells_error_lists_missing_columns(events):
    with pytest.raises(MissingColumnsError, match="cluster, collision_type"):
        contingency_cells(events, "cluster")


@pytest.mark.parametrize(
    ("statistic", "dof", "tail"),
    [
        (3.841459, 1, 0.05),
        (11.344867, 3, 0.01),
        (138.5411, 6, 2.036e-27),
        (1074.679, 1000, 0.05),
    ]
    + [(1e9, 10**9, 0.5), (1.0, 10**9, 1.0), (1e12, 6, 0.0)],
)
def test_chi_square_tails_match_published_tables(statistic, dof, tail):
    assert chi_square_tail(statistic, dof) == pytest.approx(tail, rel=1e-3, abs=0)


def test_macro_metrics_with_one_misclassification(spark):
    schema = "model_name string, actual_type string, predicted_type string"
    predictions_df = create_small_dataframe(
        spark, zip("mmmm", "aabb", "aaab", strict=True), schema
    )
    actual = metrics.classification_metrics(predictions_df, ("a", "b", "c")).first()
    assert actual[1:] == pytest.approx(
        (4, 0.75, 0.75, (2 / 3 + 1) / 2, 0.75, (0.8 + 2 / 3) / 2)
    )
    assert metrics.confusion_matrices(predictions_df, ("a", "b")).first().confusion == [
        [2, 0],
        [1, 1],
    ]
