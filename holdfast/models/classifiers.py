"""Churn classifier configurations, each holding the hyperparameters of an MLlib estimator."""

from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import LABEL_COL
from holdfast.models.inputs import LINEAR_FEATURES_COL, TREE_FEATURES_COL


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree settings. ``row_share`` is per tree and ``feature_share`` per split.

    MLlib does not regularise leaf values, so without ``min_leaf_rows`` small leaves overfit and
    held-out precision drops.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    seed: int = 42
    max_bins: int = 256
    min_leaf_rows: int = 20
    row_share: float = 1.0
    feature_share: float = 1.0
    churner_weight: float = 1.0
    input_column: str = TREE_FEATURES_COL

    def fit(self, train_df: DataFrame) -> classification.GBTClassificationModel:
        weight = F.when(F.col(LABEL_COL) == 1, float(self.churner_weight)).otherwise(
            1.0
        )
        return classification.GBTClassifier(
            featuresCol=self.input_column,
            labelCol=LABEL_COL,
            weightCol="_weight",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
        ).fit(train_df.withColumn("_weight", weight))


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest settings."""

    trees: int = 100
    max_depth: int = 8
    seed: int = 42
    min_leaf_rows: int = 5

    def fit(
        self, train_df: DataFrame
    ) -> classification.RandomForestClassificationModel:
        return classification.RandomForestClassifier(
            featuresCol=TREE_FEATURES_COL,
            labelCol=LABEL_COL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            minInstancesPerNode=self.min_leaf_rows,
        ).fit(train_df)


@dataclass(frozen=True)
class LogisticRegressionConfig:
    """L2-regularised logistic regression settings.

    Minimises the total log loss plus ``penalty / 2`` times the sum of squared coefficients,
    excluding the intercept. With ``standardise``, the penalty applies to standardised coefficients.
    """

    penalty: float = 25.0
    standardise: bool = True
    label: str = LABEL_COL
    max_iterations: int = 100
    tolerance: float = 1e-4

    def fit(self, train_df: DataFrame) -> classification.LogisticRegressionModel:
        return classification.LogisticRegression(
            featuresCol=LINEAR_FEATURES_COL,
            labelCol=self.label,
            regParam=self.penalty / train_df.count(),
            standardization=self.standardise,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(train_df)


ClassifierConfig = Boosting | RandomForestConfig | LogisticRegressionConfig


def truncate_ensemble(
    model: classification.GBTClassificationModel, num_trees: int
) -> classification.GBTClassificationModel:
    """Return a model with the first ``num_trees`` trees, as if boosting had stopped early."""
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    trees_and_weights = (
        java_model.trees()[:num_trees],
        java_model.treeWeights()[:num_trees],
    )
    truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        model.uid, *trees_and_weights
    )
    return classification.GBTClassificationModel(truncated).setFeaturesCol(
        model.getFeaturesCol()
    )


def with_probability(
    model: ProbabilisticClassificationModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the model's predicted probability of class 1 as ``output_col``."""
    if getattr(model, "hasSummary", False):
        # The training summary references the session, which Spark 4.1 cannot serialise for tasks
        # once it has observed a DataFrame.
        model._java_obj.setSummary(
            df.sparkSession.sparkContext._jvm.scala.Option.empty()
        )
    output_params = {
        model.probabilityCol: output_col,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    # A model trained without positive examples only outputs a probability for class 0.
    probability = F.coalesce(F.get(vector_to_array(F.col(output_col)), 1), F.lit(0.0))
    return model.transform(df, output_params).withColumn(output_col, probability)
