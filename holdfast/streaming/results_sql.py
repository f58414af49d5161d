"""DuckDB SQL for the expected result of each stream after it has processed its whole table."""

from holdfast.plans.common_sql import (
    FEATURE_VALUES_CTES,
    EVENTS_CTE,
    TUNING_CTES,
    risk_level_sql,
)
from holdfast.plans.predictions_sql import MERGE_PREDICTION_FEED
from holdfast.plans.stored_model_sql import STORED_MODEL_SCORES

SCORED_CUSTOMERS = f"""
SELECT * EXCLUDE (log_odds), {risk_level_sql("churn_probability")} AS risk_level
FROM ({STORED_MODEL_SCORES})
"""

INPUT_COUNTS = f"""
WITH {FEATURE_VALUES_CTES},
arrived AS (
    SELECT feature_name, value IS NULL AS is_missing,
        (value BETWEEN lowest AND highest) IS TRUE AS is_known
    FROM numbers LEFT JOIN ranges USING (feature_name) WHERE dataset = 'scoring'
    UNION ALL
    SELECT feature_name, value IS NULL, EXISTS (
        FROM texts AS known WHERE known.dataset = 'labelled'
            AND known.feature_name = texts.feature_name AND known.value = texts.value)
    FROM texts WHERE dataset = 'scoring')
SELECT feature_name, count(is_missing) AS row_count, count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_known) AS novel_count
FROM features LEFT JOIN arrived USING (feature_name) GROUP BY feature_name
"""

DAILY_RISK_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT scored_day, risk_level, count(*) AS event_count, avg(churn_probability) AS mean_probability,
    count(*) FILTER (epoch_us(received_at) - epoch_us(scored_at) > 3600000000) AS late_count
FROM events GROUP BY ALL
"""

CURRENT_RISK = f"""
WITH {EVENTS_CTE}
SELECT customer_id, event_id, make_timestamp(epoch_us(scored_at)) AS scored_at, churn_probability,
    risk_level
FROM events
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC) = 1
"""

DASHBOARD_KPIS = f"""
SELECT count(*) AS customers, count(scored_at) AS rescored_customers,
    count(*) FILTER (churn_prediction = 1) AS pred_churners,
    count(*) FILTER (churn_prediction = 0) AS pred_active,
    100 * avg(churn_prediction) AS churn_rate_pred,
    count(*) FILTER (churn_probability > 0.5) AS high_risk
FROM ({MERGE_PREDICTION_FEED})
"""

COMPLAINT_ESCALATIONS = f"""
WITH {EVENTS_CTE},
complaints AS (
    SELECT customer_id, max(unresolved_complaint_count) AS unresolved_complaint_count
    FROM scoring_customers GROUP BY customer_id)
SELECT customer_id, scored_day AS alert_day,
    make_timestamp(min(epoch_us(scored_at))) AS first_scored_at,
    max(churn_probability) AS peak_probability, unresolved_complaint_count
FROM events JOIN complaints USING (customer_id)
WHERE churn_probability > 0.5 AND unresolved_complaint_count > 0 GROUP BY ALL
"""

CURRENT_THRESHOLDS = f"""
WITH {TUNING_CTES}
SELECT model_name, row_count, churners, tuned.threshold, tuned.cost AS tuned_cost,
    untuned.cost AS default_cost, untuned.cost - tuned.cost AS savings
FROM tuned JOIN untuned USING (model_name) JOIN (
    SELECT model_name, count(*) AS row_count, sum(churn)::BIGINT AS churners
    FROM scores GROUP BY ALL
) USING (model_name)
"""
