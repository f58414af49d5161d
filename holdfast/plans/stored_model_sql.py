"""DuckDB SQL reference queries for the stored model jobs."""

from holdfast.plans.common_sql import IMPORTANCE_CTE, tree_traversal_sql

STORED_MODEL_SCORES = f"""
WITH RECURSIVE {tree_traversal_sql("scoring_customers")}
SELECT customer_id, (churn_probability >= 31e-3)::INT AS churn_prediction, churn_probability,
    log_odds
FROM scored
"""

STORED_MODEL_STAGED_LOSS = f"""
WITH RECURSIVE {tree_traversal_sql("labelled_customers")},
stages AS (
    SELECT row_no, (count(*) OVER so_far)::INT AS trees, sum(node_value) OVER so_far AS s
    FROM steps WHERE feature_name IS NULL WINDOW so_far AS (PARTITION BY row_no ORDER BY tree_no))
SELECT trees, avg(ln(1 + exp(IF(churn = 1, -s, s)))) AS log_loss,
    count(*) FILTER (churn = 1 AND 1 / (1 + exp(-s)) < 31e-3) AS fn,
    count(*) FILTER (churn = 0 AND 1 / (1 + exp(-s)) >= 31e-3) AS fp,
    40000 * fn + 500 * fp AS cost
FROM stages JOIN input USING (row_no) GROUP BY trees
"""

CUSTOMER_RISK_REASONS = f"""
WITH RECURSIVE {tree_traversal_sql("scoring_customers")},
credits AS (
    SELECT row_no, credited AS feature_name, sum(credit) AS contribution FROM steps GROUP BY ALL)
SELECT customer_id,
    row_number() OVER (PARTITION BY row_no ORDER BY contribution DESC, feature_name)::INT
        AS reason_no,
    feature_name, contribution
FROM credits JOIN scored USING (row_no)
WHERE log_odds > 0 AND contribution > 0 QUALIFY reason_no <= 3
"""

_BEFORE_AND_AFTER = """(
    SELECT * REPLACE (IF(is_after, 0, unresolved_complaint_count) AS unresolved_complaint_count)
    FROM (FROM scoring_customers WHERE unresolved_complaint_count > 0),
        (SELECT unnest([false, true]) AS is_after))"""

COMPLAINT_RESOLUTION_WHAT_IF = f"""
WITH RECURSIVE {tree_traversal_sql(_BEFORE_AND_AFTER)}
SELECT coalesce(customer_segment, 'nan') AS customer_segment, count(*) // 2 AS row_count,
    sum(churn_probability) FILTER (NOT is_after) AS expected_before,
    sum(churn_probability) FILTER (is_after) AS expected_after,
    100 * (1 - expected_after / expected_before) AS reduction_pct
FROM scored GROUP BY 1
"""

TOP_DRIVERS = f"""
WITH {IMPORTANCE_CTE}
SELECT driver_rank, feature_name, coalesce(readable_label, feature_name) AS readable_label, splits,
    importance, driver_rank <= 2 AS is_leading, importance >= 1e-1 AS is_major
FROM importance LEFT JOIN feature_catalog USING (feature_name) WHERE driver_rank <= 10
"""

IMPORTANCE_BY_FEATURE_GROUP = f"""
WITH {IMPORTANCE_CTE}
SELECT coalesce(feature_group, 'unlisted') AS feature_group, count(*)::INT AS features_used,
    sum(splits)::BIGINT AS splits, sum(importance) AS importance,
    first(feature_name ORDER BY driver_rank) AS top_feature
FROM importance LEFT JOIN feature_catalog USING (feature_name) GROUP BY 1
"""
