"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from holdfast.errors import InputError
from holdfast.functions.values import is_probability

# Name of the deployed model in the backtest scores.
PRODUCTION_MODEL = "production"


def load(reader: DataFrameReader, path: str) -> DataFrame:
    """Read ``path``, raising an ``InputError`` with the path if it is missing or empty."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"There is no input at {path}.") from error
        raise


@dataclass(frozen=True)
class Tables:
    """The tables in one data directory, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return load(self.spark.read.format("parquet"), self.path(name))

    @cached_property
    def labelled(self) -> DataFrame:
        """The training extract: ID, features and label."""
        return self.read("labelled_customers")

    @cached_property
    def scoring(self) -> DataFrame:
        """The customers to score: ID and features."""
        return self.read("scoring_customers")

    @cached_property
    def deliveries(self) -> DataFrame:
        """Raw CSV files of additional customers, one row per line."""
        return self.read("delivery_lines")

    @cached_property
    def backtest(self) -> DataFrame:
        """Each model's labelled holdout scores, excluding invalid probabilities."""
        return self.read("holdout_scores").filter(is_probability("probability"))

    @cached_property
    def published(self) -> DataFrame:
        """The published predictions shown on the dashboard."""
        return self.read("published_predictions")

    @cached_property
    def feed(self) -> DataFrame:
        """Subsequent rescore events for individual customers."""
        return self.read("prediction_feed")

    @cached_property
    def model_nodes(self) -> DataFrame:
        """A saved boosted tree model, one row per node."""
        return self.read("model_nodes")

    @cached_property
    def catalog(self) -> DataFrame:
        """Each feature's banking domain and display label."""
        return self.read("feature_catalog")

    @cached_property
    def service_events(self) -> DataFrame:
        """Dated lifecycle events for complaints and retention offers."""
        return self.read("service_events")

    @cached_property
    def closures(self) -> DataFrame:
        """Customer account closure dates."""
        return self.read("account_closures")
