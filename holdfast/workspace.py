"""Shared storage for checkpoints and default job output directories."""

import logging
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import InputError

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then works in the folder that the
    environment variable ``HOLDFAST_WORK_DIR`` names, or else in the session's warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get("HOLDFAST_WORK_DIR") or f"{warehouse_dir}/holdfast-work"


def enable_checkpoints(spark: SparkSession) -> None:
    """Configure reliable checkpoints, including MLlib's, to use the shared directory."""
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, or a unique path in shared storage named after the job."""
    if output_dir:
        return str(output_dir).rstrip("/")
    default_dir = (
        f"{get_shared_root(spark).rstrip('/')}/holdfast/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, default_dir)
    return default_dir
