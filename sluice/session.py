"""Session helpers: where a run keeps its topic, tables and checkpoints, and a local session.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path: streams and
topic runs must survive losing an executor or restarting the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return str(found).rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/sluice-runs/{kind}-{uuid.uuid4().hex[:16]}"


def new_id() -> str:
    return uuid.uuid4().hex[:16]


def local_session(app: str = "sluice", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
