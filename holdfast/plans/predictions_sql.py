"""DuckDB SQL reference queries for the jobs that process published predictions."""

from holdfast.plans.common_sql import (
    EVENTS_CTE,
    IS_VALID_PREDICTION,
    NULL_COUNT_SQL,
    number,
    risk_level_sql,
)

PREDICTION_QUALITY_GATE = f"""
WITH counts AS (
    SELECT abs(count(*) - (SELECT count(*) FROM scoring_customers)) AS row_count,
        {NULL_COUNT_SQL} AS null_cells,
        count(*) FILTER (churn_prediction NOT IN (0, 1)) AS prediction_values,
        count(*) FILTER ({number("churn_probability")} NOT BETWEEN 0 AND 1) AS probability_range,
        count(customer_id) - count(DISTINCT customer_id) AS repeated_ids
    FROM published_predictions)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)
"""

PREDICTION_RECONCILIATION = """
SELECT customer_id, coalesce(inputs, 0) AS scoring_rows, coalesce(outputs, 0) AS prediction_rows,
    CASE WHEN outputs IS NULL THEN 'unscored' WHEN inputs IS NULL THEN 'unknown'
        ELSE 'count_differs' END AS status
FROM (SELECT customer_id, count(*) AS inputs FROM scoring_customers GROUP BY ALL)
FULL JOIN (SELECT customer_id, count(*) AS outputs FROM published_predictions GROUP BY ALL)
    USING (customer_id)
WHERE customer_id IS NOT NULL AND inputs IS DISTINCT FROM outputs
"""

EXPORT_VALID_PREDICTIONS = f"""
SELECT customer_id, churn_prediction, churn_probability
FROM published_predictions WHERE {IS_VALID_PREDICTION}
"""

RISK_BANDS = f"""
SELECT line_no, customer_id, {number("churn_probability")} AS churn_probability,
    IF(churn_prediction = 1, 'Churn', 'Active') AS prediction_label,
    {risk_level_sql("churn_probability")} AS risk_level,
    CASE risk_level WHEN 'High' THEN 2 WHEN 'Minimal' THEN 0 ELSE 1 END AS severity
FROM published_predictions
"""

MERGE_PREDICTION_FEED = f"""
WITH published AS (
    SELECT * FROM published_predictions WHERE {IS_VALID_PREDICTION}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1),
rescored AS (
    SELECT * FROM prediction_feed WHERE {IS_VALID_PREDICTION} AND scored_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC) = 1)
SELECT customer_id, churn_prediction, churn_probability,
    make_timestamp(epoch_us(scored_at)) AS scored_at,
    IF(customer_id IN (SELECT customer_id FROM published), 'updated', 'inserted') AS change_kind
FROM rescored
UNION ALL
SELECT customer_id, churn_prediction, churn_probability, NULL, 'kept'
FROM published ANTI JOIN rescored USING (customer_id)
"""

RISK_BAND_MIGRATION = f"""
WITH {EVENTS_CTE},
steps AS (
    SELECT customer_id, risk_level AS to_level,
        lag(risk_level) OVER (PARTITION BY customer_id ORDER BY scored_at, event_id) AS from_level
    FROM events)
SELECT from_level, to_level, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS transition_share
FROM steps WHERE from_level IS NOT NULL GROUP BY from_level, to_level
"""
