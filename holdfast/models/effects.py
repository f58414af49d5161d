"""Treatment effect estimation for retention programs, based on the labelled customers.

Treatment is confounded: offers go to customers who already look likely to churn. The doubly
robust estimator corrects for this with two models. An outcome model predicts each customer's churn
without treatment, and a propensity model reweights the control group to match the treated group.
The estimate is consistent if either model is correct, provided there are no unobserved confounders.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features import ID_COL, LABEL_COL
from holdfast.functions.values import nan_to_null
from holdfast.models.classifiers import LogisticRegressionConfig, with_probability
from holdfast.models.inputs import Vectorizer
from holdfast.models.validation import Training, run_parallel_fits, build_training_table
from holdfast.operators.customers import BALANCE_COL
from holdfast.operators.frames import union_by_name

CROSS_FIT_FOLDS = 5
Z_95 = 1.96


@dataclass(frozen=True)
class TreatmentProgram:
    """A retention program, defined by SQL predicates for eligibility and treatment.

    ``consequences`` lists the post-treatment features, which record or result from the treatment.
    Adjusting for them would mask the treatment effect.
    """

    name: str
    eligible: str
    treated: str
    consequences: Sequence[str]


PROGRAMS = (
    TreatmentProgram(
        "complaint_resolution",
        eligible="total_complaint_count > 0",
        treated="unresolved_complaint_count = 0",
        consequences=(
            "unresolved_complaint_count",
            "escalation_count",
            "avg_resolution_days",
            "satisfaction_score",
            "feedback_sentiment",
        ),
    ),
    TreatmentProgram(
        "retention_offer",
        eligible="true",
        treated="retention_offer_count > 0",
        consequences=(
            "retention_offer_count",
            "retention_offer_accepted_count",
            "last_offer_type",
            "days_since_last_contact",
        ),
    ),
)

# The same programs for ``build_landmark_cohort`` output, where all other features are pre-treatment.
_DATED_POST_TREATMENT_FEATURES = ("cases_still_open", "offers_sent")
DATED_PROGRAMS = (
    TreatmentProgram(
        "complaint_resolution",
        "cases_opened > 0",
        "cases_still_open = 0",
        _DATED_POST_TREATMENT_FEATURES,
    ),
    TreatmentProgram(
        "retention_offer", "true", "offers_sent > 0", _DATED_POST_TREATMENT_FEATURES
    ),
)


def estimate_program_effects(
    labelled: DataFrame, programs: Sequence[TreatmentProgram] = PROGRAMS
) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT), returning one row per program.

    ``naive_effect`` is the raw difference in churn rate and ``adjusted_effect`` is the doubly
    robust estimate; negative values mean the program reduces churn. ``churners_saved`` and
    ``deposits_saved`` are totals over the treated group. The effect and deposits include 95%
    confidence intervals. ``comparable_rows`` is the effective sample size of the weighted control
    group: a small value, or a ``top_propensity`` near 1, indicates poor overlap. Estimates are null
    if either group is too small.
    """
    vectorizer = Vectorizer.fit(labelled)
    fits = [
        partial(_estimate_effect, labelled, vectorizer, program) for program in programs
    ]
    return union_by_name(run_parallel_fits(labelled.sparkSession, fits, len(fits)))


def _cross_fit_nuisance_models(
    labelled: DataFrame, vectorizer: Vectorizer, program: TreatmentProgram
) -> DataFrame:
    """Return eligible rows with a ``propensity`` score and ``baseline`` (untreated) churn risk.

    Each fold is scored by models trained on the remaining folds.
    """
    eligible_df = (
        labelled.filter(program.eligible)
        .withColumn("treated", F.expr(program.treated).cast("int"))
        .withColumn("balance", F.coalesce(nan_to_null(BALANCE_COL), F.lit(0.0)))
        .withColumn("part", F.pmod(F.xxhash64(ID_COL), F.lit(CROSS_FIT_FOLDS)))
        .filter("treated IS NOT NULL")
    )
    group_counts = eligible_df.groupBy("treated", "part").count().collect()
    if min(sum(row.treated == arm for row in group_counts) for arm in (0, 1)) < 2:
        null_score = F.lit(None).cast("double")
        return eligible_df.withColumns(
            {"propensity": null_score, "baseline": null_score}
        )
    encoded_df = vectorizer.encode(eligible_df)
    covariates = vectorizer.linear_vector(encoded_df, without=program.consequences)
    input_df = encoded_df.select(LABEL_COL, "treated", "balance", "part", covariates)
    table = build_training_table(input_df, sum(row["count"] for row in group_counts))

    def cross_fit_fold(fold: int) -> DataFrame:
        train_df = table.filter(F.col("part") != fold)
        holdout_df = table.filter(F.col("part") == fold)
        holdout_df = with_probability(
            LogisticRegressionConfig(label="treated").fit(train_df),
            holdout_df,
            "propensity",
        )
        return with_probability(
            LogisticRegressionConfig().fit(train_df.filter("treated = 0")),
            holdout_df,
            "baseline",
        )

    fits = [partial(cross_fit_fold, fold) for fold in range(CROSS_FIT_FOLDS)]
    return union_by_name(
        run_parallel_fits(labelled.sparkSession, fits, Training().fits_at_once(table))
    )


def _estimate_effect(
    labelled: DataFrame, vectorizer: Vectorizer, program: TreatmentProgram
) -> DataFrame:
    is_treated = F.col("treated") == 1
    label = F.col(LABEL_COL)
    propensity = F.col("propensity")
    # 2**-53 is the double spacing just below 1, so this floor only prevents division by zero when
    # the propensity rounds to 1.
    odds = F.when(~is_treated, propensity / F.greatest(1 - propensity, F.lit(2.0**-53)))
    treated_count = F.count_if(is_treated)

    def compute_mean_difference(value: Column) -> tuple[Column, Column]:
        """Return the treated mean minus the weighted control mean, and its margin of error."""
        treated_mean, treated_variance = _weighted_mean(value, F.when(is_treated, 1.0))
        control_mean, control_variance = _weighted_mean(value, odds)
        return treated_mean - control_mean, Z_95 * F.sqrt(
            treated_variance + control_variance
        )

    effect, margin = compute_mean_difference(label - F.col("baseline"))
    deposit_loss, deposit_margin = compute_mean_difference(
        (label - F.col("baseline")) * F.col("balance")
    )
    treated_rate = F.avg(F.when(is_treated, label))
    control_rate = F.avg(F.when(~is_treated, label))
    return _cross_fit_nuisance_models(labelled, vectorizer, program).agg(
        F.lit(program.name).alias("program"),
        F.count("*").alias("eligible_rows"),
        treated_count.alias("treated_rows"),
        treated_rate.alias("treated_churn_rate"),
        control_rate.alias("untreated_churn_rate"),
        (treated_rate - control_rate).alias("naive_effect"),
        effect.alias("adjusted_effect"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
        (-effect * treated_count).alias("churners_saved"),
        (-deposit_loss * treated_count).alias("deposits_saved"),
        ((-deposit_loss - deposit_margin) * treated_count).alias("deposits_saved_low"),
        ((-deposit_loss + deposit_margin) * treated_count).alias("deposits_saved_high"),
        F.try_divide(F.sum(odds) ** 2, F.sum(odds * odds)).alias("comparable_rows"),
        F.max(propensity).alias("top_propensity"),
    )


def _weighted_mean(value: Column, weight: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the normalized weighted mean and its variance."""
    mean = F.try_divide(F.sum(weight * value), F.sum(weight))
    sum_w2_x2, sum_w2_x, sum_w2 = (
        F.sum(weight * weight * value**power) for power in (2, 1, 0)
    )
    squared_deviations = F.abs(sum_w2_x2 - 2 * mean * sum_w2_x + mean * mean * sum_w2)
    return mean, F.try_divide(squared_deviations, F.sum(weight) ** 2)
