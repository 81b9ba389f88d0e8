"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), wall-clock timestamps, and
# Arrow for the few Python operators.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def build_session(app_name: str = "storelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to all executors, where Python functions of its jobs need it.

    Not needed where it is installed on every machine or passed with ``--py-files``.
    """
    folder = tempfile.mkdtemp()  # Spark copies the archive from here to the executors
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/storelens", "zip", root, "storelens"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, written intermediate tables and job outputs that
    have no explicit destination go below it, so that every executor sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for it")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/storelens/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result (cleaned records, neighbour lists)
    feeds many later steps: it is computed once, survives executor loss, and
    the plans that read it stay small.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/storelens/rdd")
    return df.checkpoint(eager=True)
