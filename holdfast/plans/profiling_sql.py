"""DuckDB SQL reference queries for the profiling jobs."""

from holdfast.plans.common_sql import FEATURE_VALUES_CTES, NUMERIC_FEATURES, auc_sql

NULL_PROFILE = f"""
WITH {FEATURE_VALUES_CTES}
SELECT dataset, feature_name, count(row_no) AS row_count,
    count(row_no) - count(value) AS missing_count,
    missing_count / nullif(row_count, 0) AS missing_share
FROM (SELECT unnest(['labelled', 'scoring']) AS dataset, feature_name FROM features)
LEFT JOIN cells USING (dataset, feature_name)
GROUP BY dataset, feature_name
"""

NUMERIC_PROFILE = f"""
WITH {FEATURE_VALUES_CTES}
SELECT dataset, feature_name, count(value) AS value_count, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (SELECT unnest(['labelled', 'scoring']) AS dataset, feature_name FROM features)
LEFT JOIN numbers USING (dataset, feature_name)
WHERE feature_name IN {NUMERIC_FEATURES} GROUP BY dataset, feature_name
"""

CUSTOMER_ID_AUDIT = f"""
WITH {FEATURE_VALUES_CTES},
records AS (
    SELECT row_no, dataset, customer_id, churn, list(value ORDER BY feature_name) AS version
    FROM cells GROUP BY ALL)
SELECT customer_id, count(*) FILTER (dataset = 'labelled') AS labelled_rows,
    count(*) FILTER (dataset = 'scoring') AS scoring_rows,
    count(DISTINCT version) AS feature_versions, count(DISTINCT churn) > 1 AS label_conflict,
    count(DISTINCT dataset) > 1 AS in_both
FROM records GROUP BY customer_id HAVING count(*) > 1
"""

FEATURE_DRIFT = f"""
WITH {FEATURE_VALUES_CTES},
deciles AS (
    SELECT feature_name, [rising[(j * len(rising) + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM (SELECT feature_name, list(value ORDER BY value) AS rising FROM numbers
          WHERE dataset = 'labelled' AND value IS NOT NULL GROUP BY feature_name)),
bucketed AS (
    SELECT feature_name, dataset, value AS bucket FROM texts
    UNION ALL
    SELECT feature_name, dataset, CASE WHEN value IS NOT NULL
        THEN coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR END
    FROM numbers LEFT JOIN deciles USING (feature_name)),
shares AS (
    SELECT feature_name,
        greatest(count(*) FILTER (dataset = 'labelled')
            / (SELECT nullif(count(*), 0) FROM labelled_customers), 1e-4) AS a,
        greatest(count(*) FILTER (dataset = 'scoring')
            / (SELECT nullif(count(*), 0) FROM scoring_customers), 1e-4) AS b
    FROM bucketed GROUP BY feature_name, bucket)
SELECT feature_name, count(a) AS buckets, coalesce(sum((b - a) * ln(b / a)), 0) AS stability_index
FROM features LEFT JOIN shares USING (feature_name) GROUP BY feature_name
"""

_RATES = """count(*) AS row_count, sum(churn)::BIGINT AS churners, avg(churn) AS churn_rate,
    avg(churn) / (SELECT nullif(avg(churn), 0) FROM labelled_customers) AS lift"""

CHURN_RATE_BY_BAND = f"""
WITH {FEATURE_VALUES_CTES},
limits(feature_name, low, middle) AS (VALUES
    ('unresolved_complaint_count', 0, 1), ('balance_decline_percentage', 0, 15),
    ('total_digital_logins', 12, 52))
SELECT feature_name, CASE WHEN value IS NULL THEN 'missing' WHEN value <= low THEN 'low'
    WHEN value <= middle THEN 'middle' ELSE 'high' END AS band, {_RATES}
FROM numbers JOIN limits USING (feature_name) WHERE dataset = 'labelled' GROUP BY 1, 2
"""

CHURN_RATE_BY_CATEGORY = f"""
WITH {FEATURE_VALUES_CTES}
SELECT feature_name, category, {_RATES} FROM texts WHERE dataset = 'labelled' GROUP BY 1, 2
"""

FEATURE_CHURN_CONTRAST = f"""
WITH {FEATURE_VALUES_CTES},
known AS (SELECT * FROM numbers WHERE dataset = 'labelled'),
means AS (
    SELECT feature_name, count(value) FILTER (churn = 1) AS churner_values,
        count(value) FILTER (churn = 0) AS active_values,
        avg(value) FILTER (churn = 1) AS churner_mean, avg(value) FILTER (churn = 0) AS active_mean
    FROM features LEFT JOIN known USING (feature_name)
    WHERE feature_name IN {NUMERIC_FEATURES} GROUP BY feature_name)
SELECT means.*, auc AS feature_auc
FROM means LEFT JOIN ({auc_sql("feature_name", "value", "known")}) USING (feature_name)
"""
