"""Explicit schemas for sources that do not provide their own: CSV files and streams."""

from pyspark.sql.types import StructType

# The 97 features of a customer extract in column order, grouped by banking domain:
# profile, tenure, transactions, products, credit, digital, service and marketing.
_FEATURES_DDL = """
    age int, gender string, marital_status string, education_level string, income_group string,
    occupation string, home_town string, dependent_count int, annual_income double,
    credit_score int,

    branch_code string, customer_segment string, onboarding_channel string,
    onboarding_month string, tenure_months int, months_since_kyc int, referral_count int,
    household_account_count int, relationship_value double, inactive_months_12m int,

    account_type string, avg_monthly_balance double, current_balance double,
    min_balance_breach_count int, balance_decline_percentage double, total_trans_count int,
    total_trans_amount double, monthly_trans_count int, upi_trans_count int,
    net_banking_trans_count int, debit_card_trans_count int, cash_withdrawal_count int,
    cash_deposit_count int, declined_trans_count int, salary_credit_flag int,
    standing_order_count int, days_since_last_trans int, trans_count_change_ratio double,
    outward_transfer_share double,

    product_count int, savings_account_flag int, current_account_flag int, credit_card_flag int,
    fixed_deposit_count int, recurring_deposit_flag int, insurance_flag int, investment_flag int,
    home_loan_flag int, personal_loan_flag int, products_closed_12m int,

    card_tier string, credit_limit double, revolving_balance double, card_spend_12m double,
    avg_utilization_ratio double, peak_utilization_ratio double, card_trans_count int,
    late_card_payment_count int, minimum_due_paid_count int, cash_advance_count int,
    active_loan_count int, loan_outstanding double, emi_amount double,
    emi_payment_delay_count int,

    preferred_channel string, total_digital_logins int, mobile_login_count int,
    web_login_count int, failed_login_count int, days_since_last_login int,
    avg_session_minutes double, bill_payment_count int, digital_trans_share double,
    push_opt_in_flag int, paperless_flag int, app_rating_given double,

    feedback_sentiment string, total_complaint_count int, unresolved_complaint_count int,
    escalation_count int, avg_resolution_days double, service_request_count int,
    call_centre_contact_count int, branch_visit_count int,
    relationship_manager_interaction_count int, satisfaction_score int, fee_reversal_count int,

    last_offer_type string, campaign_received_count int, campaign_response_count int,
    email_open_rate double, reward_points_balance int, reward_redemption_count int,
    retention_offer_count int, retention_offer_accepted_count int, days_since_last_contact int,
    consent_flag int
"""

SCORING_CUSTOMERS_SCHEMA = f"customer_id bigint, {_FEATURES_DDL}"
LABELLED_CUSTOMERS_SCHEMA = f"{SCORING_CUSTOMERS_SCHEMA}, churn int"
PREDICTIONS_SCHEMA = (
    "customer_id bigint, churn_prediction int, churn_probability double"
)
PREDICTION_FEED_SCHEMA = (
    f"event_id bigint, {PREDICTIONS_SCHEMA}, scored_at timestamp, received_at timestamp"
)
HOLDOUT_SCORES_SCHEMA = (
    "customer_id bigint, model_name string, fold int, churn int, probability double"
)
MODEL_NODES_SCHEMA = """node_id bigint, tree_no int, node_no int, feature_name string, split_value double,
    missing_left boolean, split_gain double, node_value double"""

FEATURE_TYPES = dict(column.split() for column in _FEATURES_DDL.split(","))
PREDICTION_COLUMNS = ("customer_id", "churn_prediction", "churn_probability")


def labelled_schema() -> StructType:
    return StructType.fromDDL(LABELLED_CUSTOMERS_SCHEMA)
