"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "revlens") -> SparkSession:
    """A session configured the way the operators expect (UTC, AQE on).

    It runs on ``cores`` local cores, or on the cluster that ``spark-submit`` was given.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:  # set by spark-submit, which brings its own master and settings
        builder = builder.master(f"local[{cores}]").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written stages, state and checkpoints.

    This is ``spark.checkpoint.dir`` (or the folder given to
    ``setCheckpointDir``); when neither is set, the session's SQL warehouse
    location, where Spark itself writes managed tables. Work written there
    survives the loss of an executor. The library never picks a machine-local
    temporary folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir before running revlens jobs")
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared folder for one job's outputs."""
    return "/".join([shared_dir(spark), "revlens", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared folder for one run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
