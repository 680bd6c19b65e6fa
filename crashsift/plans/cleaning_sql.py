"""DuckDB SQL equivalents of the cleaning jobs."""

from crashsift.plans.inputs_sql import CLEAN, MESSAGES, SEVERITIES, UNSTATED, X_AND_Y

_WORDS = r"regexp_extract_all(address, '[^ \t\r\n]+')"

STANDARDIZED_ADDRESS = f"""nullif(array_to_string([
    CASE WHEN lower(w) IN ('nb', 'n.b.', '(nb)') THEN '(NB)'
         WHEN lower(w) IN ('sb', 's.b.', '(sb)') THEN '(SB)'
         WHEN lower(w) IN ('bgy', 'bgy.', 'brgy') THEN 'Brgy.'
         WHEN lower(w) IN ('ave', 'ave.') THEN 'Avenue'
         WHEN lower(w) = 'q.c.' THEN 'Quezon City.'
         ELSE upper(w[1]) || lower(w[2:]) END
    FOR w IN {_WORDS}], ' '), '')"""

CLEAN_ACCIDENTS = f"""WITH {CLEAN}
SELECT row_id, occurred_at, severity, x, y, collision_type, hour, time_bin FROM clean"""

REJECTED_ACCIDENTS = f"""WITH {CLEAN}
SELECT row_id, fault, datetime_pst, severity, x, y, collision_type
FROM reports WHERE fault IS NOT NULL"""

KNOWN_COLLISION_ROWS = f"""
SELECT row_id, datetime_pst, severity, {X_AND_Y}, collision_type
FROM accident_reports WHERE collision_type IS DISTINCT FROM {UNSTATED}"""

PARSE_ACCIDENT_TIMES = f"""WITH {CLEAN}
SELECT row_id,
    CASE WHEN occurred_at IS NOT NULL THEN 'parsed'
         WHEN datetime_pst IS NULL THEN 'missing' ELSE 'unparseable' END AS status,
    occurred_at, year, hour, time_bin
FROM reports"""

CLEAN_ADDRESS_RECORDS = f"""WITH {CLEAN}
SELECT row_id, {STANDARDIZED_ADDRESS} AS address, hour, time_bin,
    list_position({SEVERITIES}, severity) AS severity_num, x, y, collision_type
FROM reports WHERE len({_WORDS}) > 0"""

UPSERT_ACCIDENT_REPORTS = f"""WITH {CLEAN}, {MESSAGES},
    versions AS (SELECT * FROM reports UNION ALL BY NAME SELECT * FROM messages)
SELECT incidentdetails_id,
    CASE WHEN count(message_id) OVER report = 0 THEN 'kept'
         WHEN count(row_id) OVER report = 0 THEN 'inserted' ELSE 'updated' END AS outcome,
    occurred_at, severity, x, y, collision_type
FROM versions WHERE fault IS NULL AND incidentdetails_id IS NOT NULL
WINDOW report AS (PARTITION BY incidentdetails_id)
QUALIFY row_number() OVER (
    report ORDER BY sent_at DESC NULLS LAST, message_id DESC, row_id DESC) = 1"""
