"""DuckDB SQL equivalents of the feature encoding and scaling jobs."""

from crashsift.plans.inputs_sql import CLEAN

_CYCLIC_HOUR = (
    "sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos"
)


def _scaled(column: str) -> str:
    return f"""if(min({column}) OVER () = max({column}) OVER (), 0,
        ({column} - favg({column}) OVER ()) / stddev_pop({column}) OVER ()) AS {column}_scaled"""


def _flags(column: str) -> str:
    vocabulary = f"""(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), [])
        FROM accident_reports WHERE {column} IS NOT NULL)"""
    indicator = f"(known IS NOT DISTINCT FROM {column})::DOUBLE"
    return f"[{indicator} FOR known IN {vocabulary}] AS {column}_flags"


PREPARE_CLASSIFIER_TABLE = f"""WITH {CLEAN}
SELECT row_id, x, y, hour, {_CYCLIC_HOUR},
    (severity = 'Fatal')::DOUBLE AS severity_fatal,
    (severity = 'Injury')::DOUBLE AS severity_injury,
    (severity = 'Property')::DOUBLE AS severity_property,
    (collision_type = 'Angle Impact')::DOUBLE AS type_angle_impact,
    (collision_type = 'Head-On')::DOUBLE AS type_head_on,
    (collision_type = 'Hit Object')::DOUBLE AS type_hit_object,
    (collision_type = 'Multiple')::DOUBLE AS type_multiple,
    (collision_type = 'Rear-End')::DOUBLE AS type_rear_end,
    (collision_type = 'Self-Accident')::DOUBLE AS type_self_accident,
    (collision_type = 'Side Swipe')::DOUBLE AS type_side_swipe
FROM clean"""

ONE_HOT_CATEGORIES = f"""
SELECT row_id, {_flags("severity")}, {_flags("collision_type")} FROM accident_reports"""

SELECT_MODEL_COLUMNS = f"""WITH {CLEAN},
    numbers AS (
        SELECT unnest(['x', 'y', 'hour_sin', 'hour_cos']) AS column_name,
            unnest([1, 2, 3, 4]) AS place,
            unnest([favg(x), favg(y), favg(hour_sin), favg(hour_cos)]) AS mean
        FROM (SELECT x, y, {_CYCLIC_HOUR} FROM clean) HAVING count(*) > 0)
SELECT 'feature' AS role, column_name, place AS position, mean FROM numbers
UNION ALL SELECT 'feature', 'severity_' || severity,
    (4 + row_number() OVER (ORDER BY severity))::INT, count(*) / sum(count(*)) OVER ()
    FROM clean GROUP BY severity
UNION ALL SELECT 'target', 'collision_type_' || collision_type,
    (row_number() OVER (ORDER BY collision_type))::INT, count(*) / sum(count(*)) OVER ()
    FROM clean GROUP BY collision_type"""

CLUSTER_FEATURES = f"""WITH {CLEAN}
SELECT row_id, {_scaled("x")}, {_scaled("y")}, {_CYCLIC_HOUR},
    (severity = 'Property')::DOUBLE AS severity_property,
    (severity = 'Injury')::DOUBLE AS severity_injury,
    (severity = 'Fatal')::DOUBLE AS severity_fatal,
    {_scaled("year")}
FROM clean"""

FEATURE_SUMMARY = f"WITH features AS MATERIALIZED ({CLUSTER_FEATURES}) " + " UNION ALL ".join(
    f"""SELECT '{col}' AS feature, avg({col}) AS mean, stddev_samp({col}) AS std, min({col}) AS minimum,
        max({col}) AS maximum, count(*) - count({col}) AS missing_rows FROM features"""
    for col in (
        "x_scaled",
        "y_scaled",
        "hour_sin",
        "hour_cos",
        "severity_property",
        "severity_injury",
        "severity_fatal",
        "year_scaled",
    )
)
