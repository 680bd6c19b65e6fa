"""DuckDB SQL equivalents of the evaluation jobs."""

from crashsift.plans.inputs_sql import CLEAN, TYPES, mode_sql

# CTE of valid, deduplicated scores with each row's prediction and log loss.
VALID_SCORES = f"""usable AS (
    SELECT DISTINCT *, {TYPES}[list_position(probabilities, list_max(probabilities))]
        AS predicted_type,
        -ln(least(greatest(probabilities[list_position({TYPES}, actual_type)], 1e-8), 1 - 1e-8))
            AS row_loss
    FROM submitted_scores
    WHERE actual_type IN {TYPES} AND len(probabilities) = 7
        AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 7)"""

# Aggregate expressions over the ``usable`` CTE.
ACCURACY_AND_LOSS = """count(*) AS scored_rows,
    avg((predicted_type = actual_type)::INT) AS accuracy,
    avg(row_loss) AS loss"""

_PER_CLASS = f"""{VALID_SCORES},
    per_class AS (
        SELECT model_name, label, count(*) FILTER (actual_type = label) AS support,
            count(*) FILTER (predicted_type = label) AS predicted_rows,
            count(*) FILTER (actual_type = label AND predicted_type = label) AS hits,
            if(hits = 0, 0, hits / predicted_rows) AS precision,
            if(hits = 0, 0, hits / support) AS recall,
            if(hits = 0, 0, 2 * hits / (predicted_rows + support)) AS f1
        FROM usable, unnest({TYPES}) labels(label)
        GROUP BY model_name, label HAVING support + predicted_rows > 0)"""

_CURVES = f"""curves AS (
    SELECT *, sum(n) OVER downward AS flagged, sum(gained) OVER downward AS found,
        sum(gained) OVER (PARTITION BY model_name, collision_type) AS positives
    FROM (
        SELECT model_name, {TYPES}[i] AS collision_type, probabilities[i] AS threshold,
            count(*) AS n,
            count(*) FILTER (actual_type = {TYPES}[i]) AS gained
        FROM usable, range(1, 8) classes(i) GROUP BY ALL)
    WINDOW downward AS (PARTITION BY model_name, collision_type ORDER BY threshold DESC)),
    ranked AS (
        SELECT model_name, collision_type, max(positives)::BIGINT AS positives,
            count(*) AS thresholds,
            sum(if(gained = 0, 0, gained / positives * found / flagged)) AS average_precision
        FROM curves GROUP BY ALL)"""

MODEL_COMPARISON = f"""WITH {_PER_CLASS}, {_CURVES}
SELECT * FROM (
    SELECT model_name, sum(support)::BIGINT AS scored_rows, sum(hits) / sum(support) AS accuracy,
        avg(recall) FILTER (support > 0) AS balanced_accuracy, avg(precision) AS macro_precision,
        avg(recall) AS macro_recall, avg(f1) AS macro_f1
    FROM per_class GROUP BY model_name)
JOIN (SELECT model_name, avg(average_precision) AS macro_average_precision FROM ranked GROUP BY ALL)
    USING (model_name)"""

CONFUSION_MATRIX = f"""WITH {_PER_CLASS}
SELECT model_name, actual_type, predicted_type, count(row_id) AS accidents
FROM (SELECT model_name, label AS actual_type FROM per_class)
JOIN (SELECT model_name, label AS predicted_type FROM per_class) USING (model_name)
LEFT JOIN usable USING (model_name, actual_type, predicted_type) GROUP BY ALL"""

PER_CLASS_REPORT = f"""WITH {_PER_CLASS}
SELECT model_name, label, precision, recall, f1, support, predicted_rows FROM per_class
UNION ALL
SELECT model_name, unnest(['accuracy', 'macro avg', 'weighted avg']),
    unnest([sum(hits) / sum(support), avg(precision), weighted_avg(precision, support)]),
    unnest([sum(hits) / sum(support), avg(recall), weighted_avg(recall, support)]),
    unnest([sum(hits) / sum(support), avg(f1), weighted_avg(f1, support)]),
    sum(support)::BIGINT, sum(support)::BIGINT
FROM per_class GROUP BY model_name"""

BASELINE_TARGETS = f"""WITH {_PER_CLASS}
SELECT model_name, majority_type, max(support) / sum(support) AS majority_accuracy,
    sum(hits) / sum(support) AS accuracy, avg(f1) AS macro_f1,
    sum(hits) > max(support) AS beats_majority,
    avg(f1 ORDER BY f1) > (SELECT avg(f1 ORDER BY f1) FROM per_class WHERE model_name = 'baseline')
        AS beats_baseline,
    coalesce(list(label ORDER BY label) FILTER (support > 0 AND hits = 0), []) AS missed_types
FROM per_class
JOIN (
    SELECT model_name, {mode_sql("actual_type")} AS majority_type FROM usable GROUP BY model_name)
    USING (model_name)
GROUP BY model_name, majority_type"""

MODEL_AGREEMENT = f"""WITH {VALID_SCORES},
    votes AS (SELECT *, predicted_type = actual_type AS hit FROM usable)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_rows,
    count(*) FILTER (a.predicted_type = b.predicted_type) AS same_prediction,
    same_prediction / shared_rows AS agreement,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit > b.hit) AS only_a_right,
    count(*) FILTER (a.hit < b.hit) AS only_b_right,
    count(*) FILTER (NOT (a.hit OR b.hit)) AS neither_right
FROM votes a JOIN votes b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name"""

AVERAGE_PRECISION_BY_CLASS = f"WITH {VALID_SCORES}, {_CURVES} SELECT * FROM ranked"

BEST_CLASS_THRESHOLDS = f"""WITH {VALID_SCORES}, {_CURVES}
SELECT model_name, collision_type, threshold, flagged::BIGINT AS flagged_rows,
    found / flagged AS precision, found / positives AS recall,
    2 * found / (flagged + positives) AS f1
FROM curves WHERE positives > 0
QUALIFY row_number() OVER (
    PARTITION BY model_name, collision_type ORDER BY f1 DESC, threshold DESC) = 1"""

ERROR_SLICES = f"""WITH {VALID_SCORES}, {CLEAN}
SELECT model_name, severity, time_bin, {ACCURACY_AND_LOSS}
FROM usable JOIN clean USING (row_id) GROUP BY ALL"""

PRIOR_CORRECTED_DECISIONS = f"""WITH {VALID_SCORES}, {CLEAN},
    priors AS (SELECT collision_type, count(*) AS n FROM clean GROUP BY ALL)
SELECT model_name, row_id, actual_type, predicted_type AS plain_type,
    first(collision_type
          ORDER BY probabilities[list_position({TYPES}, collision_type)] / n DESC, collision_type)
        AS corrected_type
FROM usable LEFT JOIN priors ON true GROUP BY ALL"""

DECISION_RULE_COMPARISON = f"""WITH decided AS ({PRIOR_CORRECTED_DECISIONS}),
    ruled AS (
        SELECT model_name, actual_type, unnest(['plain', 'corrected']) AS rule,
            unnest([plain_type, corrected_type]) AS chosen
        FROM decided),
    per_class AS (
        SELECT model_name, rule, count(*) FILTER (actual_type = label) AS support,
            count(*) FILTER (chosen = label) AS choices,
            count(*) FILTER (actual_type = label AND chosen = label) AS hits
        FROM ruled, unnest({TYPES}) labels(label) WHERE chosen IS NOT NULL
        GROUP BY model_name, rule, label HAVING support + choices > 0)
SELECT model_name, rule, sum(support)::BIGINT AS scored_rows, sum(hits) / sum(support) AS accuracy,
    avg(hits / support) FILTER (support > 0) AS balanced_accuracy,
    avg(hits / greatest(choices, 1)) AS macro_precision,
    avg(hits / greatest(support, 1)) AS macro_recall,
    avg(2 * hits / (choices + support)) AS macro_f1
FROM per_class GROUP BY model_name, rule"""
