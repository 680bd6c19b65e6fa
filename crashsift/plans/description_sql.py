"""DuckDB SQL equivalents of the descriptive statistics jobs."""

from crashsift.plans.inputs_sql import (
    CIRCULAR_MEAN_HOUR,
    CLEAN,
    SEVERITIES,
    TYPES,
    mode_sql,
)
from crashsift.plans.places_sql import GRID

_HOURLY = f"""{CLEAN},
    hourly AS (
        SELECT hour::INT AS hour, collision_type, count(row_id) AS accidents
        FROM (SELECT * FROM range(24) hours(hour), unnest({TYPES}) types(collision_type))
        LEFT JOIN clean USING (hour, collision_type) GROUP BY ALL)"""

_BY_SEVERITY = f"""{CLEAN},
    by_severity AS (
        SELECT collision_type, level AS severity, count(*) FILTER (severity = level) AS accidents,
            100 * count(*) FILTER (severity = level) / count(*) AS percent
        FROM clean, unnest({SEVERITIES}) levels(level) GROUP BY collision_type, level)"""

_CORRELATION = """if(min(a.accidents) < max(a.accidents) AND min(b.accidents) < max(b.accidents),
    corr(a.accidents, b.accidents), NULL)"""


def contingency_ctes(observations_sql: str) -> str:
    """Build the ``crossed`` and ``tests`` CTEs from a query of (test, level, collision_type) rows.

    The p-value is the upper tail of the chi-square density, integrated with Simpson's rule.
    Integrating over the square root of the variable avoids the singularity at zero.
    """
    return f"""observations AS ({observations_sql}),
    crossed AS (
        SELECT test, level, collision_type, coalesce(n, 0) AS observed,
            level_rows::DOUBLE * type_rows / test_rows AS expected
        FROM (SELECT test, level, count(*) AS level_rows FROM observations GROUP BY ALL)
        JOIN (SELECT test, collision_type, count(*) AS type_rows FROM observations GROUP BY ALL)
            USING (test)
        JOIN (SELECT test, count(*) AS test_rows FROM observations GROUP BY ALL) USING (test)
        LEFT JOIN (SELECT test, level, collision_type, count(*) AS n FROM observations GROUP BY ALL)
            USING (test, level, collision_type)),
    statistics AS (
        SELECT test, sum(observed)::BIGINT AS accidents,
            (count(DISTINCT level) - 1) * (count(DISTINCT collision_type) - 1) AS dof,
            sum((observed - expected) ^ 2 / expected) AS chi_square,
            min(expected) AS min_expected, count(*) FILTER (expected < 5) AS cells_below_five
        FROM crossed GROUP BY test),
    heights AS (
        SELECT test, CASE WHEN i = 0 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS weight,
            greatest(sqrt(chi_square), sqrt(dof) - 10, 1e-100) + i * 0.0005::DOUBLE AS root,
            exp((dof - 1) * ln(root) - root ^ 2 / 2 - (dof / 2 - 1) * ln(2) - lgamma(dof / 2))
                AS density
        FROM statistics, range(40000) steps(i) WHERE dof > 0),
    tests AS (
        SELECT statistics.*, coalesce(area, 1) AS p_value FROM statistics
        LEFT JOIN (
            SELECT test, sum(weight * density) * 0.0005 / 3 AS area FROM heights GROUP BY test)
            USING (test))"""


DESCRIBE_ACCIDENTS = f"""WITH {GRID}
SELECT collision_type, count(*) AS accidents, 100 * count(*) / sum(count(*)) OVER () AS percent,
    avg(hour) AS mean_hour, {mode_sql("hour")} AS modal_hour,
    100 * avg((hour < 6)::INT) AS night_percent,
    100 * avg((severity = 'Injury')::INT) AS injury_percent,
    100 * avg((severity = 'Fatal')::INT) AS fatal_percent,
    count(fullest.accidents) AS densest_cell_accidents
FROM placed LEFT JOIN fullest USING (x_index, y_index) GROUP BY collision_type"""

COLLISION_FREQUENCY = f"""WITH {CLEAN}
SELECT collision_type, count(*) AS accidents, 100 * count(*) / sum(count(*)) OVER () AS percent,
    (row_number() OVER (ORDER BY count(*) DESC, collision_type))::INT AS frequency_rank
FROM clean GROUP BY collision_type"""

COLLISION_COUNT_STATISTICS = f"""WITH {CLEAN}
SELECT count(*) AS types, avg(n) AS mean, median(n) AS median, {mode_sql("n")} AS mode,
    stddev_samp(n) AS std, min(n) AS minimum, max(n) AS maximum, max(n) - min(n) AS count_range,
    quantile_cont(n, 0.75) - quantile_cont(n, 0.25) AS iqr
FROM (SELECT count(*) AS n FROM clean GROUP BY collision_type)"""

HOUR_STATISTICS = f"""WITH {CLEAN}
SELECT collision_type, count(*) AS accidents, avg(hour) AS mean, stddev_samp(hour) AS std,
    min(hour) AS minimum, quantile_cont(hour, 0.25) AS q1, quantile_cont(hour, 0.5) AS median,
    quantile_cont(hour, 0.75) AS q3, max(hour) AS maximum
FROM clean GROUP BY collision_type"""

PEAK_HOURS = f"""WITH {CLEAN}
SELECT collision_type, {mode_sql("hour")} AS modal_hour,
    list_max(map_values(histogram(hour)))::BIGINT AS modal_accidents,
    {CIRCULAR_MEAN_HOUR} AS circular_mean_hour
FROM clean GROUP BY collision_type"""

TIME_BIN_DISTRIBUTION = f"""WITH {CLEAN}
SELECT collision_type,
    100 * avg((hour // 6 = 0)::INT) AS night_percent,
    100 * avg((hour // 6 = 1)::INT) AS morning_percent,
    100 * avg((hour // 6 = 2)::INT) AS afternoon_percent,
    100 * avg((hour // 6 = 3)::INT) AS evening_percent
FROM clean GROUP BY collision_type"""

HOURLY_COLLISION_PROFILE = f"""WITH {_HOURLY}
SELECT *, 100 * accidents / nullif(sum(accidents) OVER (PARTITION BY collision_type), 0)
    AS percent_of_type
FROM hourly"""

HOURLY_PATTERN_CORRELATIONS = f"""WITH {_HOURLY}
SELECT a.collision_type AS type_a, b.collision_type AS type_b, {_CORRELATION} AS correlation
FROM hourly a JOIN hourly b USING (hour) GROUP BY ALL"""

SEVERITY_DISTRIBUTION = f"""WITH {_BY_SEVERITY}
SELECT *, (row_number() OVER (PARTITION BY severity ORDER BY percent, collision_type))::INT
    AS share_rank
FROM by_severity"""

SEVERITY_COUNT_CORRELATIONS = f"""WITH {_BY_SEVERITY}
SELECT * FROM (SELECT * FROM unnest({SEVERITIES}) a(severity_a), unnest({SEVERITIES}) b(severity_b))
LEFT JOIN (
    SELECT a.severity AS severity_a, b.severity AS severity_b, {_CORRELATION} AS correlation
    FROM by_severity a JOIN by_severity b USING (collision_type) GROUP BY ALL
) USING (severity_a, severity_b)"""

_FACTOR_VALUES = """SELECT * FROM (
    SELECT unnest(['severity', 'time_bin', 'year', 'weekday',
            'weather', 'road', 'location_text']) AS test,
        unnest([severity, time_bin, year::VARCHAR, dayname(occurred_at),
            weather, road, location_text])
            AS level,
        collision_type
    FROM clean) WHERE level IS NOT NULL"""

ASSOCIATION_TESTS = f"""WITH {CLEAN}, {contingency_ctes(_FACTOR_VALUES)}
SELECT test AS factor, accidents, chi_square, dof, p_value, cells_below_five FROM tests"""

YEARLY_COLLISION_SHARES = f"""WITH {CLEAN}
SELECT year, level AS collision_type, count(*) FILTER (clean.collision_type = level) AS accidents,
    100 * accidents / count(*) AS percent
FROM clean, unnest({TYPES}) levels(level) GROUP BY year, level"""
