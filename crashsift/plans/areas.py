"""Data cleaning and summary metrics for multiple study areas, such as roads or districts."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.errors import InputError
from crashsift.functions.tallies import count_by_level
from crashsift.functions.values import argmax_level, array_argmax
from crashsift.operators import grids, validation
from crashsift.operators.profiling import audit
from crashsift.operators.selection import select_required
from crashsift.plans.inputs import CLEAN_COLUMNS
from crashsift.rules import DEFAULT_RULES, HOURS, STUDY_COLUMNS, UNSTATED, StudyRules
from crashsift.session import cached, run_concurrently
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_reports

AREAS = {
    "corridor": DEFAULT_RULES,
    "north": StudyRules(x_range=(121.0, 121.35), y_range=(14.64, 14.95)),
    "south": StudyRules(
        x_range=(120.95, 121.1), y_range=(14.5, 14.56), unstated=UNSTATED.lower()
    ),
}

_OUTCOMES = (*validation.ERROR_CODES, "unstated", "clean")


def compare_study_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    areas: Mapping[str, StudyRules] = AREAS,
) -> DataFrame:
    """Audit, clean and summarize all reports using each area's own bounds and unstated label.

    Areas may overlap. Writes ``area_audits``, ``area_rejects``, ``area_accidents`` (clean rows),
    ``area_outcomes`` (row counts by first error code, unstated or clean) and ``area_comparison``,
    which adds the most frequent type and hour and the densest grid cell of the clean rows.
    """
    if not areas:
        raise InputError("there is no area to compare")
    output = OutputFolder(spark, output_dir, "compare_study_areas")
    with cached(
        select_required(read_reports(spark, data_dir), ["row_id", *STUDY_COLUMNS])
    ) as rows:
        transforms = {
            "area_audits": audit,
            "area_rejects": validation.faulty_rows,
            "area_accidents": _clean,
            "area_outcomes": _outcome_counts,
        }
        tables = output.write_all(
            {
                name: _union_by_area(
                    areas, (transform(rows, rules) for rules in areas.values())
                )
                for name, transform in transforms.items()
            }
        )
    clean = tables["area_accidents"]
    densest_cell_tasks = (
        partial(_densest_cell, clean.filter(F.col("area") == area)) for area in areas
    )
    types = sorted({name for rules in areas.values() for name in rules.collision_types})
    modes_df = clean.groupBy("area").agg(
        argmax_level(count_by_level("collision_type", types), types).alias(
            "leading_type"
        ),
        array_argmax(count_by_level("hour", HOURS)).alias("modal_hour"),
    )
    comparison_df = (
        tables["area_outcomes"]
        .join(modes_df, "area", "left")
        .join(
            _union_by_area(areas, run_concurrently(spark, densest_cell_tasks)),
            "area",
            "left",
        )
    )
    return output.write("area_comparison", comparison_df)


def _union_by_area(areas: Iterable[str], dfs: Iterable[DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(area).alias("area"), "*") for area, df in zip(areas, dfs)
    )
    return reduce(DataFrame.union, tagged_dfs)


def _clean(rows: DataFrame, rules: StudyRules) -> DataFrame:
    return validation.clean_rows(rows, rules).select("row_id", *CLEAN_COLUMNS)


def _outcome_counts(rows: DataFrame, rules: StudyRules) -> DataFrame:
    valid_outcome = F.when(
        F.col("collision_type") == rules.unstated, "unstated"
    ).otherwise("clean")
    outcomes_df = validation.with_validation_error(rows, rules).select(
        F.coalesce("fault", valid_outcome).alias("is")
    )
    return outcomes_df.agg(
        *(F.count_if(F.col("is") == name).alias(name) for name in _OUTCOMES)
    )


def _densest_cell(clean: DataFrame) -> DataFrame:
    cell_df = grids.find_densest_cell(clean, grids.compute_extent(clean))
    return cell_df.select(
        F.col("accidents").alias("densest_cell_accidents"), "x_center", "y_center"
    )
