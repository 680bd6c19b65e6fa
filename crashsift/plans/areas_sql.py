"""DuckDB reference query for the study area comparison."""

from crashsift.plans.inputs_sql import UNSTATED, validation_subquery, mode_sql
from crashsift.plans.places_sql import CELLS

_ERROR_CODES = (
    "bad_severity",
    "bad_collision_type",
    "missing_value",
    "out_of_bounds",
    "bad_time",
)


def _area_query(area: str, x_range: str, y_range: str, unstated: str) -> str:
    error_counts = (
        f"count(*) FILTER (fault = '{code}') AS {code}" for code in _ERROR_CODES
    )
    return f"""(WITH
        reports AS {validation_subquery("accident_reports", x_range, y_range, unstated)},
        clean AS (SELECT * FROM reports WHERE fault IS NULL AND collision_type <> {unstated}),
        {CELLS}
    SELECT '{area}' AS area, {", ".join(error_counts)},
        count(*) FILTER (fault IS NULL AND collision_type = {unstated}) AS unstated,
        (SELECT count(*) FROM clean) AS clean,
        (SELECT {mode_sql("collision_type")} FROM clean) AS leading_type,
        (SELECT {mode_sql("hour")} FROM clean) AS modal_hour,
        (SELECT accidents FROM fullest) AS densest_cell_accidents,
        (SELECT (x_min + x_max) / 2 FROM fullest) AS x_center,
        (SELECT (y_min + y_max) / 2 FROM fullest) AS y_center
    FROM reports)"""


COMPARE_STUDY_AREAS = " UNION ALL ".join(
    [
        _area_query("corridor", "120.96 AND 121.08", "14.51 AND 14.68", UNSTATED),
        _area_query("north", "121.0 AND 121.35", "14.64 AND 14.95", UNSTATED),
        _area_query("south", "120.95 AND 121.1", "14.5 AND 14.56", UNSTATED.lower()),
    ]
)
