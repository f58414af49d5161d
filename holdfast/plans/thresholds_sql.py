"""DuckDB SQL equivalents of the threshold jobs."""

from holdfast.plans.common_sql import (
    CURVE_CTE,
    METRIC_COLUMNS_SQL,
    SCORES_CTE,
    TUNING_CTES,
    number,
    scores_with_category_sql,
)

THRESHOLD_SWEEP = f"WITH {TUNING_CTES} SELECT * FROM sweep"

CONFUSION_AT_THRESHOLD = f"""
WITH {SCORES_CTE}
SELECT model_name, fold, policy, threshold, {METRIC_COLUMNS_SQL}
FROM scores, (VALUES ('default', 5e-1), ('deployed', 31e-3)) AS policies(policy, threshold)
GROUP BY model_name, fold, policy, threshold
"""

BEST_THRESHOLD = f"""
WITH {TUNING_CTES}
SELECT model_name, step_no, threshold, tied_steps, fn, fp, cost, f1
FROM tuned JOIN (
    SELECT model_name, cost, count(*)::INT AS tied_steps FROM sweep GROUP BY ALL
) USING (model_name, cost)
"""

EXECUTIVE_COST_REPORT = f"""
WITH {TUNING_CTES}
SELECT model_name, policy, threshold, tn, fp, fn, tp, cost, f1, default_cost - cost AS savings,
    100 * savings / nullif(default_cost, 0) AS savings_pct
FROM (SELECT 'tuned' AS policy, * FROM tuned UNION ALL SELECT 'default', * FROM untuned)
JOIN (SELECT model_name, cost AS default_cost FROM untuned) USING (model_name)
"""

GRIDLESS_BEST_THRESHOLD = f"""
WITH {TUNING_CTES}, {CURVE_CTE},
candidates AS (
    SELECT *, 40000 * fn + 500 * fp AS cost FROM (
        SELECT model_name, threshold, (churners - tp)::BIGINT AS fn, fp FROM curve
        UNION SELECT model_name, NULL, churners::BIGINT, 0 FROM curve))
SELECT own.*, tuned.cost AS grid_cost, tuned.cost - own.cost AS grid_loss
FROM candidates AS own JOIN tuned USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY own.cost, own.threshold NULLS LAST) = 1
"""

APPLY_TUNED_THRESHOLD = f"""
WITH {TUNING_CTES}
SELECT line_no, customer_id, (churn_probability >= threshold)::INT AS churn_prediction,
    churn_probability, threshold,
    published.churn_prediction IS DISTINCT FROM (churn_probability >= threshold)::INT AS changed
FROM published_predictions AS published,
    (SELECT coalesce(min(threshold), 0) AS threshold FROM tuned WHERE model_name = 'production')
WHERE customer_id IS NOT NULL AND churn_probability BETWEEN 0 AND 1
"""

NESTED_THRESHOLD_COST = f"""
WITH {TUNING_CTES},
own AS (
    SELECT model_name, fold, step_no, threshold, {METRIC_COLUMNS_SQL}
    FROM scores, grid GROUP BY model_name, fold, step_no, threshold),
judged AS (
    SELECT *, (SELECT coalesce(sum(cost), 0) FROM own AS other
               WHERE other.model_name = own.model_name AND other.step_no = own.step_no
                   AND other.fold != own.fold) AS others_cost
    FROM own)
SELECT model_name, fold, threshold, fn, fp, cost AS tuned_cost, default_cost,
    default_cost - cost AS savings
FROM judged JOIN (
    SELECT model_name, fold, cost AS default_cost FROM own WHERE step_no = 500
) USING (model_name, fold)
QUALIFY row_number() OVER (PARTITION BY model_name, fold ORDER BY others_cost, step_no) = 1
"""

COST_SENSITIVITY = f"""
WITH {TUNING_CTES}
SELECT model_name, fn_cost, fp_cost, sweep.threshold, sweep.fn, sweep.fp,
    fn_cost * sweep.fn + fp_cost * sweep.fp AS tuned_cost,
    fn_cost * untuned.fn + fp_cost * untuned.fp AS default_cost,
    default_cost - tuned_cost AS savings
FROM sweep JOIN untuned USING (model_name),
    (SELECT unnest([10000, 20000, 40000, 80000]) AS fn_cost),
    (SELECT unnest([250, 500, 1000, 2000]) AS fp_cost)
QUALIFY row_number() OVER (
    PARTITION BY model_name, fn_cost, fp_cost ORDER BY tuned_cost, sweep.step_no) = 1
"""

BRANCH_THRESHOLDS = f"""
WITH {TUNING_CTES},
branches AS (
    SELECT model_name, branch_code, threshold, count(*) AS row_count, {METRIC_COLUMNS_SQL}
    FROM ({scores_with_category_sql("branch_code")}), grid GROUP BY model_name, branch_code, threshold)
SELECT model_name, branch_code, row_count,
    first(own.threshold ORDER BY own.cost, own.threshold) AS threshold, min(own.cost) AS tuned_cost,
    tuned.threshold AS bank_threshold,
    min(own.cost) FILTER (own.threshold = tuned.threshold) AS bank_cost
FROM branches AS own JOIN tuned USING (model_name)
GROUP BY model_name, branch_code, row_count, tuned.threshold
"""

MISSED_CHURNERS = f"""
WITH {TUNING_CTES},
missed AS (
    SELECT model_name, customer_id, min(probability) AS probability
    FROM scores WHERE churn = 1 AND probability < 0.5 GROUP BY ALL)
SELECT missed.*, probability >= threshold AS caught_when_tuned,
    (SELECT max({number("avg_monthly_balance")}) FROM labelled_customers
     WHERE customer_id = missed.customer_id) AS avg_monthly_balance
FROM missed JOIN tuned USING (model_name)
"""
