"""Spark session setup for jobs run from the CLI."""

from pyspark.sql import SparkSession

# These settings do not affect results; they only keep large runs stable and efficient.
_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("holdfast").config(
        map=_SPARK_CONFIG | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def storage_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the active executors, in bytes.

    Spark lists the driver as an executor, but it only caches data in local mode.
    """
    context = spark.sparkContext._jsc.sc()
    driver_id = context.env().blockManager().blockManagerId()
    return sum(
        executor.totalOnHeapStorageMemory()
        for executor in context.statusTracker().getExecutorInfos()
        if context.isLocal()
        or (executor.host(), executor.port()) != (driver_id.host(), driver_id.port())
    )
