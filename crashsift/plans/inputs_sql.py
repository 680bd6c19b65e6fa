"""DuckDB SQL fragments for shared job inputs, used by the other ``_sql`` modules."""

TYPES = """[
    'Angle Impact', 'Head-On', 'Hit Object', 'Multiple', 'Rear-End', 'Self-Accident', 'Side Swipe'
]"""
SEVERITIES = "['Property', 'Injury', 'Fatal']"
UNSTATED = "'No Collision Stated'"

# Coordinate columns with NaN converted to null.
X_AND_Y = "if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y"

_OCCURRED_AT = r"""CASE
    WHEN regexp_matches(datetime_pst, '^0000|/0000') THEN NULL
    WHEN regexp_full_match(datetime_pst, '\d{4}-\d\d-\d\d[ Tt]\d\d:\d\d:\d\d')
        THEN try_strptime(translate(datetime_pst, 'Tt', '  '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(datetime_pst, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(datetime_pst, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(datetime_pst, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
        THEN try_strptime(upper(datetime_pst), '%m/%d/%Y %I:%M:%S %p')
    END"""


def validation_subquery(
    table: str,
    x_range: str = "120.96 AND 121.08",
    y_range: str = "14.51 AND 14.68",
    unstated: str = UNSTATED,
) -> str:
    """Build a subquery that adds time columns and each row's first validation error to ``table``."""
    return f"""(
    SELECT *, year(occurred_at)::INT AS year, hour(occurred_at)::INT AS hour,
        ['Night (0-6)', 'Morning (6-12)', 'Afternoon (12-18)', 'Evening (18-24)']
            [hour(occurred_at) // 6 + 1] AS time_bin,
        CASE WHEN severity NOT IN {SEVERITIES} THEN 'bad_severity'
             WHEN collision_type NOT IN {TYPES} AND collision_type <> {unstated}
                 THEN 'bad_collision_type'
             WHEN datetime_pst IS NULL OR severity IS NULL OR collision_type IS NULL
                 OR x IS NULL OR y IS NULL THEN 'missing_value'
             WHEN x NOT BETWEEN {x_range} OR y NOT BETWEEN {y_range} THEN 'out_of_bounds'
             WHEN occurred_at IS NULL THEN 'bad_time' END AS fault
    FROM (SELECT * REPLACE ({X_AND_Y}), {_OCCURRED_AT} AS occurred_at FROM {table}))"""


def mode_sql(column: str) -> str:
    """Build an aggregate expression for the mode of ``column``, breaking ties by smallest value."""
    entries = f"map_entries(histogram({column}))"
    return f"list_min([{{'rarity': -e.value::BIGINT, 'level': e.key}} FOR e IN {entries}]).level"


_HOUR_ANGLE = "2 * pi() * hour / 24"
_RAW_CIRCULAR_MEAN = (
    f"(atan2(avg(sin({_HOUR_ANGLE})), avg(cos({_HOUR_ANGLE}))) * 12 / pi() + 24) % 24"
)

# Aggregate expression for the circular mean of the hour of day.
CIRCULAR_MEAN_HOUR = f"""CASE
    WHEN sqrt(avg(sin({_HOUR_ANGLE})) ^ 2 + avg(cos({_HOUR_ANGLE})) ^ 2) < 1e-9 THEN NULL
    WHEN {_RAW_CIRCULAR_MEAN} BETWEEN 1e-9 AND 24 - 1e-9 THEN {_RAW_CIRCULAR_MEAN} ELSE 0 END"""

# CTEs: all reports with their validation result, and the clean subset.
CLEAN = f"""
    reports AS {validation_subquery("accident_reports")},
    clean AS (SELECT * FROM reports WHERE fault IS NULL AND collision_type <> {UNSTATED})"""

# CTE: deduplicated feed messages with their validation result.
MESSAGES = f"messages AS {validation_subquery('(SELECT DISTINCT * FROM report_feed)')}"
