"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for. Times are UTC throughout, AQE re-plans
#: shuffles at run time (partition coalescing and skew splitting), and stream
#: state lives in RocksDB so deduplication state can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start(name: str) -> SparkSession:
    """A session with the recommended settings, for a job run from the command line."""
    builder = SparkSession.builder.appName(f"changeflow-{name}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    given to ``SparkContext.setCheckpointDir``). Jobs that must survive the
    loss of an executor write there, never to a machine-local folder.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session without a shared folder: its own disk is
        # the only one there is.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path)"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
