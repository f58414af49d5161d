"""DuckDB SQL reference queries for the cleaning and encoding jobs."""

from holdfast.plans.common_sql import FEATURE_VALUES_CTES, STRING_FEATURES

_LEARNED = f"""{FEATURE_VALUES_CTES},
cardinalities AS (
    SELECT feature_name, count(DISTINCT value) AS distinct_values
    FROM features LEFT JOIN (FROM cells WHERE dataset = 'labelled') USING (feature_name)
    GROUP BY feature_name),
kept AS (
    SELECT feature_name, row_number() OVER (ORDER BY feature_no)::INT AS kept_no
    FROM cardinalities JOIN features USING (feature_name) WHERE distinct_values > 1),
codes AS (
    SELECT feature_name, category,
        (row_number() OVER (PARTITION BY feature_name ORDER BY category) - 1)::INT AS code,
        count(*) AS row_count
    FROM texts WHERE dataset = 'labelled' GROUP BY feature_name, category),
coded AS (
    SELECT row_no, dataset, customer_id, churn, feature_name, coalesce(code, -1) AS value
    FROM texts LEFT JOIN codes USING (feature_name, category))"""

FEATURE_ROLES = f"""
WITH {_LEARNED}
SELECT feature_name, distinct_values, CASE WHEN distinct_values <= 1 THEN 'constant'
    WHEN feature_name IN {STRING_FEATURES} THEN 'categorical' ELSE 'numeric' END AS feature_role, kept_no
FROM cardinalities LEFT JOIN kept USING (feature_name)
"""

CATEGORY_DICTIONARY = (
    f"WITH {_LEARNED} SELECT * FROM codes SEMI JOIN kept USING (feature_name)"
)

ORDINAL_ENCODE = f"""
WITH {_LEARNED}
SELECT customer_id,
    {", ".join(f"min(value) FILTER (feature_name = '{name}') AS {name}" for name in STRING_FEATURES)}
FROM coded WHERE dataset = 'scoring' GROUP BY row_no, customer_id
"""

UNSEEN_CATEGORIES = f"""
WITH {_LEARNED}
SELECT feature_name, category, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    count(*) / (SELECT count(*) FROM scoring_customers) AS row_share
FROM texts ANTI JOIN codes USING (feature_name, category) GROUP BY feature_name, category
"""

ENCODED_FEATURE_MATRIX = f"""
WITH {_LEARNED},
matrix AS (
    SELECT row_no, list(value ORDER BY kept_no) AS features
    FROM (FROM numbers UNION ALL FROM coded) JOIN kept USING (feature_name) GROUP BY row_no)
SELECT dataset, customer_id, churn, coalesce(features, []) AS features
FROM extracts LEFT JOIN matrix USING (row_no)
"""

MISSING_DUAL_COLUMNS = f"""
WITH {_LEARNED},
versions AS (
    SELECT row_no, list(coalesce(value, lowest - 1) ORDER BY kept_no) AS lows,
        list(coalesce(value, highest + 1) ORDER BY kept_no) AS highs
    FROM numbers JOIN kept USING (feature_name) JOIN ranges USING (feature_name)
    WHERE feature_name IN (SELECT feature_name FROM numbers WHERE value IS NULL)
    GROUP BY row_no)
SELECT dataset, customer_id, coalesce(lows, []) AS low_values, coalesce(highs, []) AS high_values
FROM extracts LEFT JOIN versions USING (row_no)
"""
