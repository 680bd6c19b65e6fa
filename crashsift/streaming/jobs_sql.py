"""DuckDB reference queries that compute the streaming jobs' results from the complete tables."""

from crashsift.plans.evaluation_sql import ACCURACY_AND_LOSS, VALID_SCORES
from crashsift.plans.inputs_sql import MESSAGES, TYPES, UNSTATED
from crashsift.plans.saved_classifiers_sql import scoring_ctes
from crashsift.plans.saved_clusters_sql import cluster_assignment_subquery

_COUNTED = f"""{MESSAGES},
    counted AS (
        SELECT * FROM messages WHERE fault IS NULL AND incidentdetails_id IS NOT NULL
        QUALIFY collision_type <> {UNSTATED}
            AND row_number() OVER (
                PARTITION BY incidentdetails_id ORDER BY sent_at DESC, message_id DESC) = 1
    )"""

STREAM_CLEAN_REPORTS = f"""WITH {MESSAGES}
SELECT message_id, sent_at, incidentdetails_id, occurred_at, severity, x, y, collision_type, hour,
    time_bin
FROM messages WHERE fault IS NULL AND collision_type <> {UNSTATED}"""

STREAM_DAILY_AUDIT = f"""WITH {MESSAGES}
SELECT sent_at::DATE AS sent_date, count(*) AS messages,
    count(*) FILTER (fault = 'bad_severity') AS bad_severity,
    count(*) FILTER (fault = 'bad_collision_type') AS bad_collision_type,
    count(*) FILTER (fault = 'missing_value') AS missing_value,
    count(*) FILTER (fault = 'out_of_bounds') AS out_of_bounds,
    count(*) FILTER (fault = 'bad_time') AS bad_time,
    count(*) FILTER (fault IS NULL AND collision_type = {UNSTATED}) AS unstated,
    count(*) FILTER (fault IS NULL AND collision_type <> {UNSTATED}) AS clean,
    count(*) FILTER (fault IS NULL AND sent_at - occurred_at > INTERVAL 168 HOURS) AS late
FROM messages GROUP BY sent_date"""

STREAM_HOURLY_COUNTS = f"""WITH {_COUNTED}
SELECT hour::INT AS hour, collision_type, count(message_id) AS accidents
FROM (SELECT * FROM range(24) hours(hour), unnest({TYPES}) types(collision_type))
LEFT JOIN counted USING (hour, collision_type) GROUP BY ALL"""

STREAM_CLUSTER_MIX = f"""WITH {_COUNTED}
SELECT cluster, collision_type, count(*) AS accidents,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS percent
FROM {cluster_assignment_subquery("counted")} WHERE k = 2 GROUP BY cluster, collision_type"""

STREAM_TYPE_SUGGESTIONS = f"""WITH {MESSAGES},
    {scoring_ctes(f"(SELECT * FROM messages WHERE fault IS NULL AND collision_type = {UNSTATED})")}
SELECT message_id, model_name, incidentdetails_id, predicted_type AS suggested_type, confidence
FROM network"""

STREAM_MODEL_ACCURACY = f"""WITH {VALID_SCORES}
SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, {ACCURACY_AND_LOSS}
FROM usable GROUP BY ALL"""
