"""DuckDB SQL reference queries for the retention jobs."""

from holdfast.plans.common_sql import number, risk_level_sql

_PEAKS = """peaks AS (
    SELECT customer_id, max(churn_probability) AS churn_probability
    FROM published_predictions WHERE churn_probability BETWEEN 0 AND 1 GROUP BY customer_id)"""


def _rule_flags_sql(customers: str) -> str:
    """Build CTEs that add portfolio thresholds and rule flags to each row of ``customers``."""
    return f"""
limits AS (
    SELECT avg(total_digital_logins) AS baseline, avg(escalation_count) AS escalation_cutoff,
        list(balance ORDER BY balance NULLS LAST)[(3 * count(balance) + 3) // 4] AS balance_cutoff
    FROM (SELECT *, {number("avg_monthly_balance")} AS balance FROM labelled_customers)),
judged AS (
    SELECT *, {number("avg_monthly_balance")} AS balance,
        (unresolved_complaint_count > 0) IS TRUE AS complains,
        ({number("balance_decline_percentage")} > 15) IS TRUE AS declines,
        (total_digital_logins < baseline) IS TRUE AS is_idle,
        (balance >= balance_cutoff AND escalation_count > escalation_cutoff) IS TRUE AS is_upset
    FROM {customers}, limits)"""


RULE_OPEN_COMPLAINTS = f"""
WITH {_PEAKS}
SELECT customer_id, churn_probability, max(unresolved_complaint_count) AS unresolved_complaint_count
FROM scoring_customers JOIN peaks USING (customer_id)
GROUP BY ALL HAVING churn_probability > 0.5 AND max(unresolved_complaint_count) > 0
"""

RULE_BALANCE_DECLINE = f"""
WITH {_rule_flags_sql("scoring_customers")}
SELECT customer_id, balance_decline_percentage, balance AS avg_monthly_balance
FROM judged WHERE declines
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY balance_decline_percentage DESC, balance DESC NULLS LAST) = 1
"""

RULE_LOW_LOGINS = f"""
WITH {_rule_flags_sql("scoring_customers")}
SELECT customer_id, min(total_digital_logins) AS total_digital_logins, baseline
FROM judged WHERE is_idle GROUP BY ALL
"""

RULE_RM_OUTREACH = f"""
WITH {_rule_flags_sql("scoring_customers")}
SELECT customer_id, avg_monthly_balance, escalation_count, balance_cutoff, escalation_cutoff
FROM judged WHERE is_upset
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY balance DESC, escalation_count DESC) = 1
"""

RETENTION_ACTION_PLAN = f"""
WITH {_PEAKS}, {_rule_flags_sql("scoring_customers")}
SELECT customer_id, churn_probability, {risk_level_sql("churn_probability")} AS risk_level,
    bool_or(complains) AND risk_level = 'High' AS escalate, bool_or(declines) AS deposit_offer,
    bool_or(is_idle) AS reengage, bool_or(is_upset) AS manager_call,
    escalate::INT + deposit_offer::INT + reengage::INT + manager_call::INT AS action_count
FROM judged LEFT JOIN peaks USING (customer_id) GROUP BY customer_id, churn_probability
"""

RULE_BACKTEST = f"""
WITH {_rule_flags_sql("labelled_customers")},
high_risk AS (
    SELECT customer_id FROM holdout_scores
    WHERE model_name = 'production' AND probability > 0.5 AND probability <= 1),
customers AS (
    SELECT max(churn) = 1 AS churned,
        bool_or(complains AND customer_id IN (FROM high_risk)) AS escalate,
        bool_or(declines) AS deposit_offer, bool_or(is_idle) AS reengage,
        bool_or(is_upset) AS manager_call
    FROM judged GROUP BY customer_id),
choices AS (
    UNPIVOT (
        SELECT *, escalate OR deposit_offer OR reengage OR manager_call AS "any" FROM customers)
    ON COLUMNS(* EXCLUDE (churned)) INTO NAME rule_name VALUE chosen)
SELECT rule_name, count(*) FILTER (chosen) AS selected,
    count(*) FILTER (chosen AND churned) AS reached,
    count(*) FILTER (churned AND NOT chosen) AS missed,
    reached / nullif(selected, 0) AS precision_score,
    40000 * missed + 500 * (selected - reached) AS cost
FROM (SELECT unnest(['escalate', 'deposit_offer', 'reengage', 'manager_call', 'any']) AS rule_name)
LEFT JOIN choices USING (rule_name) GROUP BY rule_name
"""

BALANCE_AT_RISK = f"""
WITH {_PEAKS},
customers AS (
    SELECT coalesce(min(customer_segment), 'nan') AS segment,
        {risk_level_sql("churn_probability")} AS level, coalesce(churn_probability, 0) AS chance,
        coalesce(max({number("avg_monthly_balance")}), 0) AS balance
    FROM scoring_customers LEFT JOIN peaks USING (customer_id)
    GROUP BY customer_id, churn_probability)
SELECT grain, IF(grain = 'total', '(all)', segment) AS customer_segment,
    IF(grain = 'detail', level, '(all)') AS risk_level, count(*) AS customers,
    sum(balance) AS total_balance, sum(balance * chance) AS expected_loss
FROM customers, (SELECT unnest(['detail', 'segment', 'total']) AS grain) GROUP BY ALL
UNION ALL SELECT 'total', '(all)', '(all)', 0, 0, 0 WHERE NOT EXISTS (FROM customers)
"""
