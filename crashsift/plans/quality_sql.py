"""DuckDB SQL equivalents of the data quality audits."""

from crashsift.plans.inputs_sql import (
    CLEAN,
    SEVERITIES,
    TYPES,
    UNSTATED,
    X_AND_Y,
    validation_subquery,
)
from crashsift.sources.exports import EXPORT_COLUMNS

_RAW = f"raw AS (SELECT * REPLACE ({X_AND_Y}) FROM accident_reports)"
_STUDY_COLUMNS = "datetime_pst, severity, x, y, collision_type"
_BAD_COORDINATES = (
    "(x BETWEEN 120.96 AND 121.08 AND y BETWEEN 14.51 AND 14.68) IS NOT TRUE"
)
_BAD_SEVERITY = f"severity NOT IN {SEVERITIES}"
_BAD_TYPE = f"collision_type NOT IN {TYPES} AND collision_type <> {UNSTATED}"


def _distinct_labels_sql(column: str, condition: str) -> str:
    return (
        f"coalesce(list(DISTINCT {column} ORDER BY {column}) FILTER ({condition}), [])"
    )


AUDIT_ACCIDENTS = f"""WITH {_RAW}
SELECT count(*) AS row_count,
    count(*) - count(datetime_pst) AS missing_datetime_pst,
    count(*) - count(severity) AS missing_severity,
    count(*) - count(x) AS missing_x,
    count(*) - count(y) AS missing_y,
    count(*) - count(collision_type) AS missing_collision_type,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_STUDY_COLUMNS} FROM raw)) AS duplicate_rows,
    {_distinct_labels_sql("severity", "severity IS NOT NULL")} AS severity_values,
    {_distinct_labels_sql("collision_type", "collision_type IS NOT NULL")} AS collision_type_values,
    count(*) FILTER (collision_type = {UNSTATED}) AS unstated_rows,
    100 * unstated_rows / nullif(count(*), 0) AS unstated_percent,
    count(*) FILTER ({_BAD_COORDINATES}) AS invalid_coordinate_rows
FROM raw"""

COLUMN_PROFILE = f"WITH {_RAW} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count({name}) AS filled_rows, count(*) - count({name}) AS missing_rows FROM raw"""
    for position, (name, data_type) in enumerate(
        {"row_id": "bigint", **EXPORT_COLUMNS}.items(), 1
    )
)

VALIDATION_VERDICT = f"""WITH {CLEAN},
    checks (check_no, check_name, failing_rows, offenders) AS (
        SELECT 1, 'bad_severity', count(*), {_distinct_labels_sql("severity", "true")}
        FROM reports WHERE {_BAD_SEVERITY}
        UNION ALL SELECT 2, 'bad_collision_type', count(*), {_distinct_labels_sql("collision_type", "true")}
        FROM reports WHERE {_BAD_TYPE}
        UNION ALL SELECT 3, 'missing_value', count(*), []
        FROM reports WHERE datetime_pst || severity || collision_type IS NULL OR x + y IS NULL
        UNION ALL SELECT 4, 'out_of_bounds', count(*), [] FROM reports WHERE {_BAD_COORDINATES}
        UNION ALL SELECT 5, 'bad_time', count(datetime_pst), []
            FROM reports WHERE occurred_at IS NULL)
SELECT *, check_no IS NOT DISTINCT FROM min(check_no) FILTER (failing_rows > 0) OVER () AS stops_job
FROM checks"""

INVALID_COORDINATE_ROWS = f"""WITH {_RAW}
SELECT row_id, incidentdetails_id, x, y, if(x + y IS NULL, 'missing', 'outside') AS problem
FROM raw WHERE {_BAD_COORDINATES}"""

OUT_OF_RANGE_HOURS = """
SELECT row_id, time_utc, try_cast(split_part(time_utc, ':', 1) AS INT) AS written_hour
FROM accident_reports
WHERE regexp_matches(time_utc, '^-?[0-9]{1,9}:') AND written_hour NOT BETWEEN 0 AND 23"""

DUPLICATE_COUNTS = f"WITH {_RAW} " + " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, count(*) AS repeated_groups,
        coalesce(sum(n), 0)::BIGINT AS member_rows, member_rows - repeated_groups AS extra_rows
    FROM (SELECT count(*) AS n FROM raw GROUP BY {columns} HAVING n > 1)"""
    for scope, columns in {
        "study_columns": _STUDY_COLUMNS,
        "source_row": ", ".join(EXPORT_COLUMNS),
        "identifier": "incidentdetails_id",
    }.items()
)

APPARENT_DUPLICATES = f"""WITH {_RAW}
SELECT row_id, incidentdetails_id, {_STUDY_COLUMNS},
    count(*) OVER alike AS group_size, min(row_id) OVER alike AS first_row_id
FROM raw WINDOW alike AS (PARTITION BY {_STUDY_COLUMNS}) QUALIFY group_size > 1"""

UNSTATED_SHARE_BY_GROUP = f"""WITH {CLEAN},
    groups AS (
        SELECT unnest(['year', 'severity', 'reporting_agency']) AS dimension,
            unnest([year::VARCHAR, severity, reporting_agency]) AS value, collision_type
        FROM reports WHERE fault IS NULL)
SELECT dimension, value, count(*) AS reports,
    count(*) FILTER (collision_type = {UNSTATED}) AS unstated,
    100 * unstated / count(*) AS unstated_percent
FROM groups WHERE value IS NOT NULL GROUP BY dimension, value"""

CLEAN_VALUE_RANGES = f"""WITH {CLEAN}
SELECT count(*) AS accidents, min(occurred_at) AS first_time, max(occurred_at) AS last_time,
    min(hour) AS hour_min, max(hour) AS hour_max,
    min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM clean"""

UTC_TIME_MISMATCHES = f"""WITH {CLEAN},
    in_utc AS (SELECT * REPLACE (date_utc || ' ' || time_utc AS datetime_pst) FROM accident_reports)
SELECT row_id, r.date_utc, r.time_utc,
    strftime(r.occurred_at - INTERVAL 8 HOURS, '%Y-%m-%d %H:%M:%S') AS expected_utc,
    epoch(utc.occurred_at - r.occurred_at)::BIGINT + 8 * 3600 AS seconds_off
FROM reports r JOIN {validation_subquery("in_utc")} utc USING (row_id)
WHERE expected_utc IS NOT NULL AND seconds_off IS DISTINCT FROM 0"""

CASUALTY_MISMATCHES = f"""
SELECT row_id, severity, implied_severity, killed_total, injured_total,
    [name FOR name IN suspects IF name IS NOT NULL] AS conflicts
FROM (
    SELECT *,
        CASE WHEN killed_total > 0 THEN 'Fatal'
             WHEN killed_total = 0 AND injured_total > 0 THEN 'Injury'
             WHEN killed_total = 0 AND injured_total = 0 THEN 'Property' END AS implied_severity,
        [if(killed_total <> killed_driver::BIGINT + killed_passenger + killed_pedestrian
                + killed_uncategorized, 'killed_total', NULL),
         if(injured_total <> injured_driver::BIGINT + injured_passenger + injured_pedestrian
                + injured_uncategorized, 'injured_total', NULL),
         if(severity IN {SEVERITIES} AND severity <> implied_severity, 'severity', NULL)
        ] AS suspects
    FROM accident_reports)
WHERE list_count(suspects) > 0"""
