"""K-fold cross-validation and out-of-fold scoring for classifiers."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

from pyspark import inheritable_thread_target
from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.errors import ModelFitError
from holdfast.features import ID_COL, LABEL_COL
from holdfast.functions.decisions import Costs, ThresholdGrid
from holdfast.models.classifiers import (
    Boosting,
    ClassifierConfig,
    RandomForestConfig,
    with_probability,
)
from holdfast.models.inputs import LINEAR_FEATURES_COL
from holdfast.operators import ranking, thresholds
from holdfast.operators.folds import FOLD_COL
from holdfast.operators.frames import compute_content_hash, union_by_name
from holdfast.session import storage_bytes
from holdfast.sources.sinks import Output
from holdfast.sources.storage import Storage
from holdfast.workspace import checkpoint

log = logging.getLogger(__name__)

BOOSTED_TREES = "boosted_trees"

# Boosting scans the data once per tree level, and on each pass every task shuffles that level's
# full histograms. The task count therefore scales with the square root of the row count and is
# split across concurrent fits, with a cap on rows per task so partitions still fit in the cache.
ROWS_PER_SQUARED_TASK = 12_000
MAX_TASK_ROWS = 1_000_000

# Executor memory cached by a running fit, per row and per feature value. Tree models store only
# each value's bin index; random forests also store each row's bootstrap sample count per tree.
CACHED_ROW_BYTES = 200
CACHED_VALUE_BYTES = 12
CACHED_BIN_BYTES = 5
CACHED_DRAW_BYTES = 4


@dataclass(frozen=True)
class Training:
    """Training and tuning settings for a churn model.

    ``parallel_fits`` limits the number of concurrent fits and does not affect results.
    """

    boosting: Boosting = Boosting()
    folds: int = 5
    seed: int = 42
    costs: Costs = Costs()
    grid: ThresholdGrid = ThresholdGrid()
    parallel_fits: int = 8

    @property
    def fold_numbers(self) -> range:
        return range(1, self.folds + 1)

    def fits_at_once(
        self, table: DataFrame, classifiers: Iterable[ClassifierConfig] = ()
    ) -> int:
        """Return how many concurrent fits can each cache a copy of ``table`` in executor memory."""
        vector_bytes = max(
            len(value)
            * (CACHED_VALUE_BYTES if name == LINEAR_FEATURES_COL else CACHED_BIN_BYTES)
            for name, value in table.first().asDict().items()
            if isinstance(value, Vector)
        )
        max_forest_trees = max(
            (
                config.trees
                for config in classifiers
                if isinstance(config, RandomForestConfig)
            ),
            default=0,
        )
        bytes_per_fit = table.count() * (
            CACHED_ROW_BYTES + vector_bytes + max_forest_trees * CACHED_DRAW_BYTES
        )
        return max(
            1,
            min(self.parallel_fits, storage_bytes(table.sparkSession) // bytes_per_fit),
        )

    def tune(self, scores_df: DataFrame) -> DataFrame:
        """Find the threshold that minimizes misclassification cost for each model."""
        counts_df = thresholds.step_counts(scores_df, grid=self.grid)
        return thresholds.tune_thresholds(counts_df, costs=self.costs, grid=self.grid)


def run_parallel_fits[T](
    spark: SparkSession, fits: Sequence[Callable[[], T]], at_once: int
) -> list[T]:
    """Run independent fits concurrently, since a single fit leaves executors idle between jobs.

    With more than ``at_once`` fits, the pool is sized for balanced batches (3 + 2, not 4 + 1).
    """
    if len(fits) > at_once:
        at_once = ceil(len(fits) / ceil(len(fits) / at_once))
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def num_tasks_per_fit(row_count: int, fits: int = 1) -> int:
    """Return the task count per fit when ``fits`` concurrent fits share the cluster."""
    total_tasks = sqrt(row_count / ROWS_PER_SQUARED_TASK)
    return ceil(max(2, total_tasks / fits, row_count / MAX_TASK_ROWS))


def build_training_table(rows: DataFrame, row_count: int, fits: int = 1) -> DataFrame:
    """Repartition and checkpoint labels and feature vectors for ``fits`` concurrent fits to share.

    MLlib samples per partition. Partition assignment and sort order depend only on the data, so
    the same rows and seed produce the same model on any cluster.
    """
    if row_count < 2:
        raise ModelFitError(f"A model cannot be trained on {row_count} rows.")
    num_partitions = num_tasks_per_fit(row_count, fits)
    row_hash = F.xxhash64(*rows.columns)
    copy_count = F.col("_copies")
    salt = F.col("_turn")
    # Distribute duplicate rows round-robin, since hashing alone would skew them into one partition.
    salted_df = (
        rows.groupBy(rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_turn",
            F.explode(
                F.sequence(F.lit(0), F.least(copy_count, F.lit(num_partitions)) - 1)
            ),
        )
        .repartitionById(
            num_partitions,
            F.pmod(row_hash % num_partitions + salt, F.lit(num_partitions)).cast("int"),
        )
        .sortWithinPartitions(row_hash)
    )
    copy_index = F.explode(F.sequence(salt, copy_count - 1, F.lit(num_partitions)))
    return checkpoint(salted_df.withColumn("_turn", copy_index).select(rows.columns))


def repartition_training_table(table: DataFrame, num_partitions: int) -> DataFrame:
    """Reduce the partition count. Unlike ``coalesce``, this is balanced and deterministic."""
    if table.rdd.getNumPartitions() <= num_partitions:
        return table
    indexed_df = table.withColumn("_place", F.monotonically_increasing_id())
    repartitioned_df = indexed_df.repartitionById(
        num_partitions, (F.col("_place") % num_partitions).cast("int")
    )
    return checkpoint(repartitioned_df.sortWithinPartitions("_place").drop("_place"))


def score_fold(
    table: DataFrame, name: str, classifier: ClassifierConfig, fold: int
) -> DataFrame:
    """Train on all other folds and predict ``probability`` for the held-out fold."""
    model = classifier.fit(table.filter(F.col(FOLD_COL) != fold))
    log.info("Fitted %s without fold %d", name, fold)
    scores_df = with_probability(
        model, table.filter(F.col(FOLD_COL) == fold), "probability"
    )
    return scores_df.select(
        F.lit(name).alias("model_name"), ID_COL, LABEL_COL, FOLD_COL, "probability"
    )


def build_fold_fits(
    table: DataFrame, classifiers: Mapping[str, ClassifierConfig], folds: Sequence[int]
) -> list[Callable[[], DataFrame]]:
    """Build one ``score_fold`` callable per classifier and fold for ``run_parallel_fits``."""

    def fit_and_score(name: str, fold: int) -> DataFrame:
        return checkpoint(score_fold(table, name, classifiers[name], fold))

    return [
        partial(fit_and_score, name, fold) for name in classifiers for fold in folds
    ]


def score_out_of_fold(
    table: DataFrame,
    classifiers: Mapping[str, ClassifierConfig],
    config: Training,
    folds: Sequence[int] | None = None,
) -> DataFrame:
    """Score ``folds`` (default: all) with each classifier, identified by ``model_name``."""
    fits = build_fold_fits(table, classifiers, folds or config.fold_numbers)
    parallelism = config.fits_at_once(table, classifiers.values())
    return union_by_name(run_parallel_fits(table.sparkSession, fits, parallelism))


def score_out_of_fold_resumable(
    table: DataFrame, config: Training, output_dir: str
) -> DataFrame:
    """Compute out-of-fold scores, saving each fold and skipping those already completed.

    The output path includes a hash of the data and settings, so stale folds are never reused.
    """
    spark = table.sparkSession
    cache_key = repr((compute_content_hash(table), config.boosting, config.folds))
    output = Output(
        f"{output_dir}/{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
    )

    def load_or_score_fold(fold: int) -> DataFrame:
        name = f"fold-{fold}"
        if Storage(spark).exists(output.path(name)):
            log.info("Fold %d was finished by an earlier run", fold)
            return spark.read.parquet(output.path(name))
        return output.table(
            name, score_fold(table, BOOSTED_TREES, config.boosting, fold)
        )

    fits = [partial(load_or_score_fold, fold) for fold in config.fold_numbers]
    return union_by_name(run_parallel_fits(spark, fits, config.fits_at_once(table)))


def compute_fold_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute row counts and PR AUC per model and fold, plus each model's PR AUC mean and stddev."""
    model_window = Window.partitionBy("model_name")
    return ranking.ranking_metrics_from_scores(
        scores_df, ["model_name", FOLD_COL]
    ).select(
        "model_name",
        FOLD_COL,
        (F.sum("row_count").over(model_window) - F.col("row_count")).alias(
            "training_rows"
        ),
        F.col("row_count").alias("validation_rows"),
        F.col("churners").alias("validation_churners"),
        F.col("average_precision").alias("pr_auc"),
        F.avg("average_precision").over(model_window).alias("mean_pr_auc"),
        F.stddev_pop("average_precision").over(model_window).alias("std_pr_auc"),
    )
