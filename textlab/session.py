"""Session settings and the shared folder where jobs keep their outputs.

Jobs write their tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``, so every executor can read them back after a failure.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Rows of text that go to a Python worker at once.
BATCH_ROWS = 1_000


def build_session(master: str | None = None, app_name: str = "textlab", **conf) -> SparkSession:
    """A session with adaptive execution on and UTC time; extra settings as keywords."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; jobs need it for checkpoints and outputs."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/textlab/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def small_batches(spark: SparkSession) -> None:
    """Make the session hand rows to Python in batches of at most ``BATCH_ROWS``; a smaller setting stays.

    Each batch is held several times, in the JVM and in the worker, so that long batches of whole texts
    take most of the memory that an executor has beside its heap.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers inside the task closures.

    Workers then need only PySpark, NumPy and pandas installed, not this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
