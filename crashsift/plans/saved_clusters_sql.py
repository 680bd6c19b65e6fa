"""DuckDB SQL equivalents of the jobs that use saved cluster models."""

from crashsift.plans.description_sql import contingency_ctes
from crashsift.plans.inputs_sql import (
    CIRCULAR_MEAN_HOUR,
    CLEAN,
    SEVERITIES,
    TYPES,
    mode_sql,
)


def cluster_assignment_subquery(table: str) -> str:
    """Build a subquery assigning each row of ``table`` to its nearest centroid per saved model."""
    return f"""(
    SELECT *, list_min(gaps) AS squared_distance, list_position(gaps, list_min(gaps)) AS cluster
    FROM (
        SELECT r.*, k, [
            ((x - x_mean) / x_scale - c[1]) ^ 2 + ((y - y_mean) / y_scale - c[2]) ^ 2
            + (sin(2 * pi() * hour / 24) - c[3]) ^ 2 + (cos(2 * pi() * hour / 24) - c[4]) ^ 2
            + ((severity = 'Property')::INT - c[5]) ^ 2 + ((severity = 'Injury')::INT - c[6]) ^ 2
            + ((severity = 'Fatal')::INT - c[7]) ^ 2 FOR c IN centres] AS gaps
        FROM {table} r, cluster_models))"""


_ASSIGNED = f"{CLEAN}, assigned AS {cluster_assignment_subquery('clean')}"
_CONTINGENCY = f"""{_ASSIGNED},
    {contingency_ctes("SELECT k AS test, cluster AS level, collision_type FROM assigned")}"""

ASSIGN_SAVED_CLUSTERS = f"""WITH {_ASSIGNED}
SELECT row_id, collision_type, cluster, squared_distance FROM assigned WHERE k = 2"""

SAVED_CLUSTER_QUALITY = f"""WITH {_ASSIGNED},
    sized AS (
        SELECT k, count(*) AS n, sum(squared_distance) AS squares FROM assigned GROUP BY k, cluster)
SELECT k, sum(squares) AS wcss,
    100 * (1 - sum(squares) / nullif(lag(sum(squares)) OVER (ORDER BY k), 0))
        AS wcss_reduction_percent,
    count(*) AS used_clusters, min(n) AS min_cluster_size, max(n) AS max_cluster_size
FROM sized GROUP BY k"""

CLUSTER_SUMMARY = f"""WITH {_ASSIGNED}
SELECT k, cluster, count(*) AS accidents, 100 * count(*) / (SELECT count(*) FROM clean) AS percent,
    favg(x) AS x_mean, favg(y) AS y_mean, stddev_samp(x) AS x_std, stddev_samp(y) AS y_std,
    {mode_sql("hour")} AS modal_hour, {CIRCULAR_MEAN_HOUR} AS circular_mean_hour
FROM assigned GROUP BY k, cluster"""

CLUSTER_COMPOSITION = f"""WITH {_ASSIGNED},
    categories (dimension, category) AS (
        SELECT 'severity', unnest({SEVERITIES})
        UNION ALL SELECT 'collision_type', unnest({TYPES})
        UNION ALL SELECT 'hour', unnest(range(24))::VARCHAR)
SELECT k, cluster, dimension, category,
    count(*) FILTER (category IN (severity, collision_type, hour::VARCHAR)) AS accidents,
    100 * accidents / count(*) AS percent
FROM assigned, categories GROUP BY k, cluster, dimension, category"""

CLUSTER_RESIDUALS = f"""WITH {_CONTINGENCY}
SELECT test AS k, level AS cluster, collision_type, observed, expected,
    (observed - expected) / sqrt(expected) AS residual, abs(residual) > 2 AS notable
FROM crossed"""

CLUSTER_CHI_SQUARE = f"""WITH {_CONTINGENCY}
SELECT test AS k, chi_square, dof, p_value, min_expected, cells_below_five,
    cells_below_five = 0 AS assumption_met, p_value < 0.05 AS associated
FROM tests"""

CLUSTER_CENTROIDS = f"""WITH {_ASSIGNED},
    members AS (
        SELECT k, cluster, [favg((x - x_mean) / x_scale), favg((y - y_mean) / y_scale),
            favg(sin(2 * pi() * hour / 24)), favg(cos(2 * pi() * hour / 24)),
            avg((severity = 'Property')::INT), avg((severity = 'Injury')::INT),
            avg((severity = 'Fatal')::INT)] AS means
        FROM assigned JOIN cluster_models USING (k) GROUP BY k, cluster),
    saved AS (
        SELECT k, generate_subscripts(centres, 1) AS cluster, unnest(centres) AS point
        FROM cluster_models)
SELECT k, cluster,
    ['x', 'y', 'hour_sin', 'hour_cos', 'severity_property', 'severity_injury', 'severity_fatal'][i]
        AS feature,
    point[i] AS centre, means[i] AS member_mean, means[i] - point[i] AS drift
FROM saved LEFT JOIN members USING (k, cluster), range(1, 8) features(i)"""
