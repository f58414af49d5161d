"""DuckDB SQL reference queries for the ranking metric jobs."""

from holdfast.plans.common_sql import (
    CURVE_CTE,
    METRIC_COLUMNS_SQL,
    SCORES_CTE,
    auc_sql,
    average_precision_sql,
    scores_with_category_sql,
)

POOLED_RANKING_METRICS = f"""
WITH {SCORES_CTE}
SELECT model_name, row_count, churners, churners / row_count AS no_skill, average_precision,
    auc AS roc_auc
FROM ({average_precision_sql("model_name")})
JOIN ({auc_sql("model_name", "probability", "scores")}) USING (model_name)
"""

AVERAGE_PRECISION_BY_FOLD = (
    f"WITH {SCORES_CTE} {average_precision_sql('model_name, fold')}"
)

MODEL_LEADERBOARD = f"""
WITH models AS (
    SELECT model_name, count(*)::INT AS folds, avg(average_precision) AS mean_pr_auc,
        stddev_pop(average_precision) AS std_pr_auc
    FROM ({AVERAGE_PRECISION_BY_FOLD}) GROUP BY model_name)
SELECT *, row_number() OVER (ORDER BY mean_pr_auc DESC, model_name)::INT AS model_rank,
    mean_pr_auc - (SELECT mean_pr_auc FROM models WHERE model_name = 'production')
        AS gain_over_production
FROM models
"""

ROC_CURVE = f"""
WITH {SCORES_CTE}, {CURVE_CTE},
corners AS (
    SELECT * FROM curve
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY (lag(fp) OVER falling + lead(fp) OVER falling = 2 * fp
        AND lag(tp) OVER falling + lead(tp) OVER falling = 2 * tp) IS NOT TRUE)
SELECT model_name, threshold, fp, tp, fp / nullif(actives, 0) AS fpr,
    tp / nullif(churners, 0) AS tpr
FROM (FROM corners UNION SELECT model_name, NULL, 0, 0, churners, actives FROM curve)
"""

PR_CURVE = f"""
WITH {SCORES_CTE}, {CURVE_CTE}
SELECT model_name, threshold, tp + fp AS flagged, tp, tp / (tp + fp) AS precision_score,
    tp / nullif(churners, 0) AS recall_score
FROM curve
UNION SELECT model_name, NULL, 0, 0, 1, 0 FROM curve
"""

SCORE_CALIBRATION = f"""
WITH {SCORES_CTE}
SELECT model_name,
    list_max([b FOR b IN range(10) IF probability >= b / 10])::INT AS bin_no,
    count(*) AS row_count, sum(churn)::BIGINT AS churners, avg(probability) AS mean_probability,
    avg(churn) AS churn_rate, avg((probability - churn) ** 2) AS brier_score
FROM scores GROUP BY 1, 2
"""

CAMPAIGN_GAINS = f"""
WITH {SCORES_CTE}, {CURVE_CTE},
deciles AS (
    SELECT model_name, decile::INT AS decile,
        falling[(decile * len(falling) + 9) // 10] AS threshold
    FROM (SELECT model_name, list(probability ORDER BY probability DESC) AS falling
          FROM scores GROUP BY model_name),
        range(1, 11) AS tenths(decile))
SELECT model_name, decile, threshold, tp + fp AS contacted, tp AS reached,
    tp / nullif(churners, 0) AS recall_score,
    tp / (tp + fp) / (nullif(churners, 0) / (churners + actives)) AS lift,
    (40000 * (churners - tp) + 500 * fp)::BIGINT AS cost
FROM deciles JOIN curve USING (model_name, threshold)
"""

SEGMENT_MODEL_QUALITY = f"""
WITH {SCORES_CTE},
segmented AS (SELECT *, 31e-3 AS threshold FROM ({scores_with_category_sql("customer_segment")}))
SELECT ranked.*, fn, fp, cost
FROM ({average_precision_sql("model_name, customer_segment", "segmented")}) AS ranked JOIN (
    SELECT model_name, customer_segment, {METRIC_COLUMNS_SQL}
    FROM segmented GROUP BY model_name, customer_segment
) USING (model_name, customer_segment)
"""
