"""CTEs and SQL fragments shared by the DuckDB reference queries of several jobs.

The queries follow the definitions as literally as possible, regardless of performance, so that
they share no optimizations with the Spark code they verify.
"""

from holdfast.sources.schemas import FEATURE_TYPES

STRING_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "string"]
NUMERIC_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype != "string"]


def number(name: str) -> str:
    return f"IF(isnan({name}), NULL, {name}::DOUBLE)"


def risk_level_sql(probability_col: str) -> str:
    return f"""CASE WHEN isnan({probability_col}) THEN 'Minimal'
        WHEN {probability_col} > 5e-1 THEN 'High' WHEN {probability_col} > 1e-1 THEN 'Medium'
        WHEN {probability_col} > 31e-3 THEN 'Low' ELSE 'Minimal' END"""


SCORES_CTE = (
    "scores AS (SELECT * FROM holdout_scores WHERE probability BETWEEN 0 AND 1)"
)

METRIC_COLUMNS_SQL = """
    count(*) FILTER (churn = 0 AND probability < threshold) AS tn,
    count(*) FILTER (churn = 0 AND probability >= threshold) AS fp,
    count(*) FILTER (churn = 1 AND probability < threshold) AS fn,
    count(*) FILTER (churn = 1 AND probability >= threshold) AS tp,
    40000 * fn + 500 * fp AS cost,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

TUNING_CTES = f"""{SCORES_CTE},
grid AS (SELECT k::INT AS step_no, k * 1e-3 AS threshold FROM range(1001) AS steps(k)),
sweep AS (
    SELECT model_name, step_no, threshold, {METRIC_COLUMNS_SQL}
    FROM scores, grid GROUP BY model_name, step_no, threshold),
tuned AS (
    SELECT * FROM sweep
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, step_no) = 1),
untuned AS (SELECT * FROM sweep WHERE step_no = 500)"""


def average_precision_sql(group_cols: str, source: str = "scores") -> str:
    """Build SQL for average precision per group: the mean precision at each churner's score."""
    return f"""
    SELECT {group_cols}, count(*) AS row_count, sum(churn)::BIGINT AS churners,
        coalesce(avg(share) FILTER (churn = 1), 0) AS average_precision
    FROM (SELECT *, avg(churn) OVER (PARTITION BY {group_cols} ORDER BY probability DESC) AS share
          FROM {source})
    GROUP BY {group_cols}"""


def auc_sql(group_cols: str, value_col: str, source: str) -> str:
    """Build SQL for AUC per group: the Mann-Whitney statistic of ``value_col``, from mean ranks."""
    return f"""
    SELECT {group_cols}, (sum(place * churn) - sum(churn) * (sum(churn) + 1) / 2)
        / nullif(sum(churn) * sum(1 - churn), 0) AS auc
    FROM (SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS place
          FROM {source} WHERE {value_col} IS NOT NULL
          WINDOW ascending AS (PARTITION BY {group_cols} ORDER BY {value_col}))
    GROUP BY {group_cols}"""


CURVE_CTE = """curve AS (
    SELECT DISTINCT model_name, probability AS threshold,
        (sum(churn) OVER falling)::BIGINT AS tp, (sum(1 - churn) OVER falling)::BIGINT AS fp,
        sum(churn) OVER model AS churners, sum(1 - churn) OVER model AS actives
    FROM scores
    WINDOW model AS (PARTITION BY model_name),
        falling AS (PARTITION BY model_name ORDER BY probability DESC))"""


def scores_with_category_sql(category_col: str) -> str:
    """Build SQL that joins scores to each customer's minimum value of a categorical feature."""
    return f"""
    SELECT scores.*, coalesce(smallest, 'nan') AS {category_col}
    FROM scores LEFT JOIN (
        SELECT customer_id, min({category_col}) AS smallest FROM labelled_customers GROUP BY ALL
    ) USING (customer_id)"""


FEATURE_VALUES_CTES = f"""
features AS (
    SELECT unnest({list(FEATURE_TYPES)}) AS feature_name,
        unnest(range({len(FEATURE_TYPES)})) AS feature_no),
extracts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT 'labelled' AS dataset, * FROM labelled_customers
        UNION ALL BY NAME SELECT 'scoring' AS dataset, * FROM scoring_customers)),
numbers AS (
    SELECT row_no, dataset, customer_id, churn, unnest({NUMERIC_FEATURES}) AS feature_name,
        unnest([{", ".join(map(number, NUMERIC_FEATURES))}]) AS value
    FROM extracts),
texts AS (
    SELECT *, coalesce(value, 'nan') AS category FROM (
        SELECT row_no, dataset, customer_id, churn, unnest({STRING_FEATURES}) AS feature_name,
            unnest([{", ".join(STRING_FEATURES)}]) AS value
        FROM extracts)),
cells AS (
    SELECT * REPLACE ((value + 0)::VARCHAR AS value) FROM numbers
    UNION ALL SELECT * EXCLUDE (category) FROM texts),
ranges AS (
    SELECT feature_name, min(value) AS lowest, max(value) AS highest
    FROM numbers WHERE dataset = 'labelled' GROUP BY ALL)"""

IMPORTANCE_CTE = """importance AS (
    SELECT *, row_number() OVER (ORDER BY importance DESC, feature_name)::INT AS driver_rank
    FROM (SELECT feature_name, count(*) AS splits,
              avg(split_gain) / sum(avg(split_gain)) OVER () AS importance
          FROM model_nodes WHERE feature_name IS NOT NULL GROUP BY feature_name))"""


def tree_traversal_sql(customers_table: str) -> str:
    """Build CTEs for each row's path through the stored trees (``steps``) and score (``scored``)."""
    return f"""
input AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {customers_table}),
input_values AS MATERIALIZED (
    SELECT row_no, unnest({NUMERIC_FEATURES}) AS feature_name,
        unnest([{", ".join(map(number, NUMERIC_FEATURES))}]) AS value
    FROM input),
steps AS (
    SELECT row_no, root.*, NULL::VARCHAR AS credited, 0::DOUBLE AS credit
    FROM input, model_nodes AS root WHERE node_no = 0
    UNION ALL
    SELECT here.row_no, child.*, here.feature_name, child.node_value - here.node_value
    FROM steps AS here JOIN input_values USING (row_no, feature_name)
    JOIN model_nodes AS child ON child.tree_no = here.tree_no AND child.node_no
        = 2 * here.node_no + IF(coalesce(value < here.split_value, here.missing_left), 1, 2)),
scored AS (
    SELECT *, 1 / (1 + exp(-log_odds)) AS churn_probability
    FROM input JOIN (
        SELECT row_no, sum(node_value) AS log_odds FROM steps
        WHERE feature_name IS NULL GROUP BY row_no
    ) USING (row_no))"""


IS_VALID_PREDICTION = """customer_id IS NOT NULL AND churn_prediction IN (0, 1)
    AND churn_probability BETWEEN 0 AND 1"""

NULL_COUNT_SQL = f"""count(*) FILTER (customer_id IS NULL) + count(*) FILTER (churn_prediction IS NULL)
    + count(*) FILTER ({number("churn_probability")} IS NULL)"""

EVENTS_CTE = f"""events AS (
    SELECT DISTINCT *, {risk_level_sql("churn_probability")} AS risk_level,
        make_timestamp(epoch_us(scored_at))::DATE AS scored_day
    FROM prediction_feed
    WHERE customer_id IS NOT NULL AND scored_at IS NOT NULL
        AND churn_probability BETWEEN 0 AND 1)"""
