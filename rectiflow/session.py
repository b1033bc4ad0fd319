"""Session settings and the folders jobs write to.

Every job writes under one shared root, taken from the session's
``spark.checkpoint.dir``: on a cluster that setting names a folder all
executors can reach (HDFS, object store), so written tables and stream
checkpoints survive the loss of any executor.  Only a local session that
leaves the setting unset gets a private temporary root.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a job session should carry; on a cluster they normally come from
# spark-defaults or the submit command, so build_session only fills gaps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Dense rows built from sparse cells can be 65,536 floats wide; a byte
    # cap keeps one Arrow batch of them within a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rectiflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints.

    Uses ``spark.checkpoint.dir`` (or a checkpoint dir set on the context).
    A local session without one gets a fresh temporary folder, registered as
    its checkpoint dir; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="rectiflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a batch job."""
    return f"{work_root(spark)}/rectiflow/{job}/run-{uuid.uuid4().hex}"


def source_key(source: str) -> str:
    """Short stable name for an input folder, so reruns find their state."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


# Bumped whenever a streaming job's output or state layout changes, so a new
# version starts from fresh state instead of resuming an incompatible one.
STREAM_LAYOUT = 6


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable folder of a streaming job over ``source``.

    The same job over the same source always gets the same folder, so a
    restarted stream resumes from its checkpoint instead of starting over.
    """
    return f"{work_root(spark)}/rectiflow/{job}/stream-v{STREAM_LAYOUT}-{source_key(source)}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (Arrow-batched UDFs, grouped pandas
    functions) refer to functions of this package by name.  Unless the
    package is installed on every executor, it is zipped once per session
    and added with ``addPyFile`` - what ``spark-submit --py-files`` does.
    """
    context = spark.sparkContext
    if getattr(context, "_rectiflow_shipped", False):
        return
    import os
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="rectiflow-code-"), "rectiflow.zip")
    with zipfile.ZipFile(archive, "w") as zipped:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zipped.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._rectiflow_shipped = True
