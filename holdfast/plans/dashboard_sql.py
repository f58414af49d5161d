"""DuckDB reference queries for the dashboard and figure jobs."""

from holdfast.plans.common_sql import (
    CURVE_CTE,
    IMPORTANCE_CTE,
    NULL_COUNT_SQL,
    METRIC_COLUMNS_SQL,
    number,
    average_precision_sql,
    risk_level_sql,
)
from holdfast.plans.stored_model_sql import TOP_DRIVERS


def _production_sweep_sql(num_steps: int) -> str:
    """Build CTEs for the production model's scores and threshold sweep, even with no scores."""
    return f"""
scores AS (
    SELECT * FROM holdout_scores WHERE model_name = 'production' AND probability BETWEEN 0 AND 1),
sweep AS (
    SELECT threshold, {METRIC_COLUMNS_SQL}
    FROM (SELECT k * (1 / {num_steps}) AS threshold FROM generate_series(0, {num_steps}) AS steps(k))
    LEFT JOIN scores ON true GROUP BY threshold),
tuned AS (SELECT * FROM sweep ORDER BY cost, threshold LIMIT 1),
untuned AS (SELECT * FROM sweep WHERE threshold = 0.5)"""


DASHBOARD_SUMMARY = f"""
WITH {_production_sweep_sql(1000)}, {IMPORTANCE_CTE},
published AS (
    SELECT count(*) AS pred_rows, count(*) FILTER (churn_prediction = 1) AS pred_churners,
        count(*) FILTER (churn_prediction = 0) AS pred_active, {NULL_COUNT_SQL} AS null_count
    FROM published_predictions)
SELECT (SELECT count(*) FROM labelled_customers) AS train_rows,
    (SELECT count(*)::INT - 2 FROM (DESCRIBE labelled_customers)) AS train_features,
    (SELECT count(*) FROM scoring_customers) AS test_rows, pred_rows,
    (SELECT 100 * avg(churn) FROM labelled_customers) AS churn_rate_train,
    100 * pred_churners / nullif(pred_churners + pred_active, 0) AS churn_rate_pred,
    pred_churners, pred_active,
    (SELECT avg(average_precision) FROM ({average_precision_sql("fold")})) AS pr_auc,
    untuned.f1 AS f1_default, tuned.f1 AS f1_optimized, tuned.threshold,
    untuned.cost AS cost_default, tuned.cost AS cost_optimized,
    untuned.cost - tuned.cost AS cost_savings,
    100 * cost_savings / nullif(untuned.cost, 0) AS cost_savings_pct,
    (SELECT feature_name FROM importance WHERE driver_rank = 1) AS top_driver, null_count
FROM published, tuned, untuned
"""

DASHBOARD_CHART_DATA = f"""
WITH {_production_sweep_sql(1000)}, {IMPORTANCE_CTE},
shown AS (
    SELECT churn_probability AS p FROM published_predictions WHERE p BETWEEN 0 AND 1),
span AS (
    SELECT min(p) - IF(min(p) = max(p), 0.5, 0) AS lo, max(p) + IF(min(p) = max(p), 0.5, 0) AS hi
    FROM shown),
bins AS (
    SELECT k, lo + k * ((hi - lo) / 50) AS edge, lead(edge, 1, 2) OVER (ORDER BY k) AS next_edge
    FROM span, range(50) AS bars(k) WHERE lo IS NOT NULL)
SELECT 'class_dist' AS chart, churn AS bar_no, NULL::VARCHAR AS label, count(*)::DOUBLE AS height,
    100 * count(*) / sum(count(*)) OVER () AS detail
FROM labelled_customers GROUP BY churn
UNION ALL
SELECT 'pred_dist', churn_prediction, NULL, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM published_predictions WHERE churn_prediction IS NOT NULL GROUP BY churn_prediction
UNION ALL
SELECT 'prob_hist', k::INT, NULL, count(p), edge
FROM bins LEFT JOIN shown ON p >= edge AND p < next_edge GROUP BY k, edge
UNION ALL
SELECT 'feature_imp', driver_rank, feature_name, importance, NULL
FROM importance WHERE driver_rank <= 10
UNION ALL
SELECT 'cost_compare', 1, NULL, cost, threshold FROM untuned
UNION ALL
SELECT 'cost_compare', 2, NULL, cost, threshold FROM tuned
"""

PREDICTION_LISTING = f"""
SELECT row_number() OVER (ORDER BY line_no)::INT AS row_no, customer_id, churn_prediction,
    {number("churn_probability")} AS churn_probability,
    IF(churn_prediction = 1, 'Churn', 'Active') AS prediction_label,
    CASE WHEN abs(pct) * 8 % 2 = 1 THEN printf('%.2f%%', pct + sign(pct) * 1e-3)
        WHEN isfinite(pct) THEN printf('%.2f%%', pct) END AS probability_text,
    {risk_level_sql("churn_probability")} AS risk_level
FROM (SELECT *, 100 * churn_probability AS pct FROM published_predictions) QUALIFY row_no <= 100
"""

EVALUATION_FIGURE_DATA = f"""
WITH {_production_sweep_sql(100)}, {CURVE_CTE}
SELECT 'class' AS series, churn::DOUBLE AS x, count(*)::DOUBLE AS y, NULL::VARCHAR AS label
FROM scores GROUP BY churn
UNION ALL
SELECT 'roc', fp / greatest(actives, 1), tp / greatest(churners, 1), NULL FROM curve
UNION ALL SELECT 'roc', 0, 0, NULL
UNION ALL SELECT 'pr', tp / greatest(churners, 1), tp / (tp + fp), NULL FROM curve
UNION ALL SELECT 'pr', 0, 1, NULL
UNION ALL SELECT 'cost', threshold, cost / 1000000, NULL FROM sweep
UNION ALL SELECT 'f1', threshold, f1, NULL FROM sweep
UNION ALL SELECT 'driver', driver_rank, importance, readable_label FROM ({TOP_DRIVERS})
"""
