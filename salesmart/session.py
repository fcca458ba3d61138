"""Spark session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI arithmetic and AQE.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


#: Folders made for local sessions that name none, by application.
_local_folders: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "salesmart") -> SparkSession:
    """A local session for trying the library on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or _local_folders.get(sc.applicationId) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for the tables of one job run."""
    return f"{shared_dir(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers find this package where the session's own process found it.

    That is enough where all machines see the same path; elsewhere the package
    has to be installed or passed with --py-files.
    """
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    home = str(Path(__file__).resolve().parents[1])
    if home not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, known), home])
