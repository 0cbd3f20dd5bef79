"""Session construction and the shared folder that jobs write into.

Jobs that persist results (clean tables, quarantined rows, streaming progress)
write under the cluster's shared checkpoint folder, which Spark exposes as
``spark.checkpoint.dir``.  That folder is read from the session and never
invented here, because a machine-local folder would not survive the loss of
an executor on a cluster.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings that suit the survey jobs: adaptive execution re-plans joins and
# coalesces the small shuffles that replicate aggregation produces, UTC
# keeps fieldwork dates independent of the machine's zone, and the RocksDB
# state store holds the streaming jobs' per-household de-duplication state
# off the JVM heap (it grows with the number of distinct households).
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "surveyframe", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted job output: ``spark.checkpoint.dir``.

    The configured root is preferred over the context's checkpoint folder,
    which adds a per-application subfolder, so that tables built once (such
    as a clean cache) are found again by later applications.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return path.rstrip("/")


def source_key(source: str) -> str:
    """Short stable tag for an input location, so outputs of different inputs never mix."""
    norm = source.rstrip("/")
    if "://" not in norm and not norm.startswith("file:"):
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


# Version of the layout of persisted job state (stream checkpoints, build-once
# tables, upserted tables).  A change to a stream's state or a stored table's
# columns bumps it, so a new version never resumes from an older one's state.
STATE_VERSION = "v2"


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """Folder that job ``job`` owns for input ``source`` under the shared folder."""
    return f"{shared_dir(spark)}/surveyframe/{STATE_VERSION}/{job}/{source_key(source)}"
