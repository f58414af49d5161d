"""DuckDB SQL reference queries for the follow-up jobs."""

from holdfast.plans.common_sql import EVENTS_CTE

COMPLAINT_SLA_BY_RISK = f"""
WITH {EVENTS_CTE},
steps AS (FROM service_events WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL),
opened AS (
    SELECT customer_id, case_id, min(occurred_at) AS opened_at
    FROM steps WHERE event_type = 'complaint_opened' GROUP BY ALL),
handled AS (
    SELECT customer_id, case_id, opened_at, bool_or(event_type = 'complaint_escalated') AS raised,
        (min(epoch_us(occurred_at))
            FILTER (event_type = 'complaint_resolved' AND occurred_at >= opened_at)
         - epoch_us(opened_at)) / 3600e6 AS took
    FROM opened JOIN steps USING (customer_id, case_id) GROUP BY customer_id, case_id, opened_at),
rated AS (
    SELECT handled.*, coalesce(risk_level, 'Unscored') AS risk_level
    FROM handled LEFT JOIN events
        ON events.customer_id = handled.customer_id AND scored_at <= opened_at
    QUALIFY row_number() OVER (
        PARTITION BY handled.customer_id, case_id ORDER BY scored_at DESC, event_id DESC) = 1)
SELECT date_trunc('month', make_timestamp(epoch_us(opened_at)))::DATE AS opened_month, risk_level,
    count(*) AS complaints, count(*) FILTER (raised) AS escalated,
    count(*) - count(took) AS still_open,
    list(took ORDER BY took NULLS LAST)[(count(took) + 1) // 2] AS median_hours,
    list(took ORDER BY took NULLS LAST)[(9 * count(took) + 9) // 10] AS p90_hours
FROM rated GROUP BY 1, 2
"""

CHURN_WARNING_LEAD_TIME = f"""
WITH {EVENTS_CTE},
gone AS (
    SELECT customer_id, min(closed_at) AS closed_at
    FROM account_closures WHERE closed_at IS NOT NULL GROUP BY ALL),
history AS (
    SELECT *, row_number() OVER backwards = 1 AS is_last,
        min(churn_prediction) OVER backwards = 1 AS in_final_run
    FROM events JOIN gone USING (customer_id)
    WHERE churn_prediction IN (0, 1) AND scored_at < closed_at
    WINDOW backwards AS (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC))
SELECT customer_id, closed_at, count(event_id) AS rescores,
    max(churn_probability) FILTER (is_last) AS last_probability,
    CASE WHEN rescores = 0 THEN 'unscored' WHEN bool_or(in_final_run) THEN 'warned'
        WHEN max(churn_prediction) = 1 THEN 'withdrawn' ELSE 'missed' END AS status,
    min(scored_at) FILTER (in_final_run) AS warned_since,
    (epoch_us(closed_at) - epoch_us(warned_since)) / 86400e6 AS lead_days
FROM gone LEFT JOIN history USING (customer_id, closed_at) GROUP BY customer_id, closed_at
"""
