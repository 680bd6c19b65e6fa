"""DuckDB SQL equivalents of the spatial analysis jobs."""

from crashsift.plans.cleaning_sql import STANDARDIZED_ADDRESS
from crashsift.plans.inputs_sql import CLEAN, SEVERITIES, mode_sql


def _bins(axis: str) -> str:
    return f"""{axis}_bins AS (
        SELECT i::INT AS {axis}_index, low + i * ((high - low) / 30) AS {axis}_min,
            if(i = 29, high, low + (i + 1) * ((high - low) / 30)) AS {axis}_max
        FROM range(30) steps(i), (
            SELECT if(min({axis}) = max({axis}), 0.5, 0) AS room,
                min({axis}) - room AS low, max({axis}) + room AS high
            FROM clean HAVING count(*) > 0))"""


# CTEs: clean rows with their cell indices, counts for all cells, and the densest cell.
CELLS = f"""{_bins("x")}, {_bins("y")},
    placed AS (
        SELECT clean.*, x_index, y_index FROM clean
        JOIN x_bins ON x >= x_min AND (x < x_max OR x_index = 29)
        JOIN y_bins ON y >= y_min AND (y < y_max OR y_index = 29)),
    cells AS (
        SELECT x_index, y_index, count(row_id) AS accidents, x_min, x_max, y_min, y_max
        FROM (SELECT * FROM x_bins, y_bins) LEFT JOIN placed USING (x_index, y_index) GROUP BY ALL),
    fullest AS (SELECT * FROM cells ORDER BY accidents DESC, x_index, y_index LIMIT 1)"""
GRID = f"{CLEAN}, {CELLS}"

COORDINATE_STATISTICS = f"WITH {CLEAN} " + " UNION ALL ".join(
    f"""SELECT '{axis}' AS axis, count(*) AS accidents, favg({axis}) AS mean, median({axis}) AS median,
        stddev_samp({axis}) AS std, min({axis}) AS minimum, max({axis}) AS maximum,
        maximum - minimum AS value_range,
        quantile_cont({axis}, 0.75) - quantile_cont({axis}, 0.25) AS iqr FROM clean"""
    for axis in ("x", "y")
)

COORDINATE_CORRELATION = f"""WITH {CLEAN}
SELECT count(*) AS accidents,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    1 / cos(radians(avg(y))) AS aspect_factor
FROM clean"""

DENSITY_GRID = f"WITH {GRID} SELECT * FROM cells"

DENSEST_CELL = f"""WITH {GRID}
SELECT accidents, (x_min + x_max) / 2 AS x_center, (y_min + y_max) / 2 AS y_center,
    x_min, x_max, y_min, y_max
FROM fullest"""

DENSEST_CELL_BY_TYPE_AND_YEAR = f"""WITH {GRID}
SELECT collision_type, year, x_index, y_index, count(*) AS accidents,
    100 * count(*) / sum(count(*)) OVER peers AS percent, count(*) OVER peers AS occupied_cells
FROM placed GROUP BY collision_type, year, x_index, y_index
WINDOW peers AS (PARTITION BY collision_type, year)
QUALIFY row_number() OVER (peers ORDER BY count(*) DESC, x_index, y_index) = 1"""

HEXAGON_DENSITY = f"""WITH {CLEAN},
    extent AS (
        SELECT if(min(x) = max(x), 0.1 * min(x), 0) AS x_room,
            min(x) - x_room AS x0, max(x) + x_room AS x1,
            if(min(y) = max(y), 0.1 * min(y), 0) AS y_room,
            min(y) - y_room AS y0, max(y) + y_room AS y1
        FROM clean),
    frame AS (
        SELECT x0 - 1e-9 * (x1 - x0) AS west, (x1 + 1e-9 * (x1 - x0) - west) / 45 AS sx,
            y0 AS south, (y1 - y0) / 25 AS sy
        FROM extent),
    offers AS (
        SELECT frame.*, (x - west) / sx AS u, (y - south) / sy AS v,
            round_even(u, 0) AS u1, round_even(v, 0) AS v1,
            floor(u) + 0.5 AS u2, floor(v) + 0.5 AS v2,
            (u - u1) ^ 2 + 3 * (v - v1) ^ 2 < (u - u2) ^ 2 + 3 * (v - v2) ^ 2 AS on_first,
            if(on_first, u1, u2) AS cu, if(on_first, v1, v2) AS cv
        FROM clean, frame)
SELECT if(on_first, 1, 2) AS lattice, floor(cu)::INT AS i, floor(cv)::INT AS j,
    west + cu * sx AS x_center, south + cv * sy AS y_center,
    count(*) AS accidents, log10(count(*)) AS log_accidents
FROM offers GROUP BY ALL"""

HOTSPOT_PROFILES = f"""WITH {GRID}
SELECT (row_number() OVER (ORDER BY count(*) DESC, x_index, y_index))::INT AS hotspot_rank,
    x_index, y_index, count(*) AS accidents, 100 * count(*) / sum(count(*)) OVER () AS percent,
    100 * count(*) FILTER (severity <> 'Property') / count(*) AS casualty_percent,
    {mode_sql("hour")} AS modal_hour, {mode_sql("collision_type")} AS leading_type
FROM placed GROUP BY x_index, y_index QUALIFY hotspot_rank <= 10"""

ADDRESS_PROFILES = f"""WITH {CLEAN},
    addressed AS (SELECT *, {STANDARDIZED_ADDRESS} AS place FROM clean)
SELECT place AS address, count(*) AS accidents, count(DISTINCT address) AS spellings,
    avg(list_position({SEVERITIES}, severity)) AS mean_severity,
    {mode_sql("hour")} AS modal_hour, {mode_sql("collision_type")} AS leading_type
FROM addressed WHERE place IS NOT NULL GROUP BY place"""
