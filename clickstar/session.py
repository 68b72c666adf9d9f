"""Spark session and shared working-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "clickstar",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are handled in UTC; adaptive execution re-plans joins and coalesces
    small shuffles at run time; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job state and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only
    when the session names none (local runs and tests) a fresh local folder
    is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="clickstar-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps its tables and state.

    With ``spark.clickstar.home`` set it is a fixed folder there, so that a rerun
    replaces or resumes the run before it; otherwise every run has its own.
    """
    home = spark.conf.get("spark.clickstar.home", None)
    return f"{home.rstrip('/')}/{purpose}" if home else run_dir(spark, purpose)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
