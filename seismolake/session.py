"""Session settings and the shared work folder for jobs that write.

Jobs that must write (sinks, lineage cuts, streaming checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. A job takes
a fresh sub-folder for each run, so concurrent or repeated runs never
touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC clocks, adaptive execution (which
# coalesces small shuffle partitions and splits skewed join partitions) and
# streaming state kept in RocksDB on local disk rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "seismolake", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must not fall back to a
    machine-local folder that other executors cannot see.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
