"""DuckDB SQL equivalents of the saved classifier jobs."""

from crashsift.plans.inputs_sql import CLEAN, TYPES, UNSTATED, validation_subquery

_FEATURES = """[(x - x_mean) / x_scale, (y - y_mean) / y_scale,
    sin(2 * pi() * hour / 24), cos(2 * pi() * hour / 24),
    (severity = 'Fatal')::DOUBLE, (severity = 'Injury')::DOUBLE, (severity = 'Property')::DOUBLE]"""


def _dense_layer_sql(inputs: str, weights: str, bias: str) -> str:
    products = f"list_transform({inputs}, lambda signal, i: signal * {weights}[i][j])"
    return f"list_transform({bias}, lambda shift, j: shift + list_sum({products}))"


def _prediction_ctes(family: str) -> str:
    return f"""
    {family}_powers AS (
        SELECT *, [exp(s - list_max(scores)) FOR s IN scores] AS powers FROM {family}_scores),
    {family} AS (
        SELECT *, '{family}' AS family, list_max(probabilities) AS confidence,
            {TYPES}[list_position(probabilities, list_max(probabilities))] AS predicted_type,
            -ln(least(
                greatest(probabilities[list_position({TYPES}, collision_type)], 1e-8), 1 - 1e-8))
                AS row_loss,
            list_transform(probabilities, lambda p, j: p - ({TYPES}[j] = collision_type)::INT)
                AS errors
        FROM (SELECT *, [power / list_sum(powers) FOR power IN powers] AS probabilities
            FROM {family}_powers)
    )"""


def scoring_ctes(table: str) -> str:
    """Build the ``linear`` and ``network`` CTEs, which score ``table`` with each saved model."""
    return f"""
    linear_scores AS (
        SELECT *, {_dense_layer_sql("features", "weights", "bias")} AS scores
        FROM (SELECT *, {_FEATURES} AS features FROM {table}, linear_models)),
    hidden_units AS (
        SELECT *, [greatest(unit, 0) FOR unit IN {_dense_layer_sql("features", "w1", "b1")}] AS hidden
        FROM (SELECT *, {_FEATURES} AS features FROM {table}, network_models)),
    network_scores AS (SELECT *, {_dense_layer_sql("hidden", "w2", "b2")} AS scores FROM hidden_units),
    {_prediction_ctes("linear")}, {_prediction_ctes("network")}"""


def _gradient_step_query(family: str, gradient_terms: str, current_value: str) -> str:
    return f"""WITH {_SCORED}, terms (model_name, tensor, i, j, term) AS ({gradient_terms})
SELECT model_name, tensor, (i - 1)::INT AS i, (j - 1)::INT AS j, gradient,
    {current_value} - 0.05 * gradient AS new_value, loss, accuracy
FROM (SELECT model_name, tensor, i, j, avg(term) AS gradient FROM terms GROUP BY ALL)
JOIN {family}_models USING (model_name)
JOIN (SELECT model_name, avg(row_loss) AS loss,
    avg((predicted_type = collision_type)::INT) AS accuracy
      FROM {family} GROUP BY model_name) USING (model_name)"""


def _outer_product_sql(table: str, tensor: str, inputs: str, errors: str) -> str:
    return f"""SELECT model_name, '{tensor}', i, generate_subscripts(back, 1), signal * unnest(back)
        FROM (SELECT model_name, {errors} AS back, unnest({inputs}) AS signal,
                  generate_subscripts({inputs}, 1) AS i FROM {table})"""


_SCORED = f"{CLEAN}, {scoring_ctes('(SELECT row_id, x, y, hour, severity, collision_type FROM clean)')}"
_SCORE_COLUMNS = (
    "row_id, model_name, collision_type AS actual_type, predicted_type, probabilities"
)
_BOTH_FAMILIES = "(FROM linear UNION ALL BY NAME FROM network)"

SCORE_LINEAR_MODELS = f"WITH {_SCORED} SELECT {_SCORE_COLUMNS} FROM linear"

SCORE_NETWORK_MODELS = f"WITH {_SCORED} SELECT {_SCORE_COLUMNS} FROM network"

_MODELS = """models (family, model_name) AS (
    SELECT 'linear', model_name FROM linear_models
    UNION ALL SELECT 'network', model_name FROM network_models)"""

EVALUATE_SAVED_MODELS = f"""WITH {_SCORED}, {_MODELS}
SELECT family, model_name, count(row_id) AS accidents,
    count(*) FILTER (predicted_type = collision_type) AS correct,
    correct / nullif(accidents, 0) AS accuracy, avg(row_loss) AS loss
FROM models LEFT JOIN {_BOTH_FAMILIES} USING (family, model_name) GROUP BY family, model_name"""

_UNLABELED_FEED = (
    f"(SELECT DISTINCT * REPLACE ({UNSTATED} AS collision_type) FROM report_feed)"
)

PREDICT_COLLISION_TYPES = f"""WITH {_MODELS},
    records AS {validation_subquery(_UNLABELED_FEED)},
    {scoring_ctes("(SELECT * FROM records WHERE fault IS NULL)")}
SELECT message_id, family, model_name, 'predicted' AS status, predicted_type, confidence
FROM {_BOTH_FAMILIES}
UNION ALL
SELECT message_id, family, model_name, fault, NULL, NULL
FROM records, models WHERE fault IS NOT NULL"""

LINEAR_TRAINING_STEP = _gradient_step_query(
    "linear",
    f"""{_outer_product_sql("linear", "weights", "features", "errors")}
    UNION ALL {_outer_product_sql("linear", "bias", "[1]", "errors")}""",
    "if(tensor = 'bias', bias[j], weights[i][j])",
)

_HIDDEN_ERRORS = """
    list_transform(hidden, lambda unit, h: if(unit > 0, list_dot_product(w2[h], errors), 0))"""

NETWORK_TRAINING_STEP = _gradient_step_query(
    "network",
    f"""{_outer_product_sql("network", "w1", "features", _HIDDEN_ERRORS)}
    UNION ALL {_outer_product_sql("network", "b1", "[1]", _HIDDEN_ERRORS)}
    UNION ALL {_outer_product_sql("network", "w2", "hidden", "errors")}
    UNION ALL {_outer_product_sql("network", "b2", "[1]", "errors")}""",
    """CASE tensor WHEN 'w1' THEN w1[i][j] WHEN 'b1' THEN b1[j]
        WHEN 'w2' THEN w2[i][j] ELSE b2[j] END""",
)
