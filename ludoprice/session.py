"""Session helpers: configuration for the jobs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on.  AQE re-plans joins at run time (size-checked
#: broadcast, skew splitting, partition coalescing); ANSI mode is assumed, so
#: payload data is always read with try_* functions.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Stored result pages can be very long; small Arrow batches keep the
    # HTML census within a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str | None = None, app_name: str = "ludoprice",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without one (a test or a trial run) gets a fresh local
    folder, registered so that checkpoint() and written tables still work; a
    cluster session without the setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            configured = jdir.get()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="ludoprice-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``.

    Each run writes only below its own folder, so no run ever overwrites or
    removes what another run wrote.
    """
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
