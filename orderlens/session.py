"""Session settings and the shared work folder used for checkpoints and side outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew-join
# splitting, and Arrow for the few Python steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target bytes per task, for scans and for shuffle partitions after adaptive coalescing.
TASK_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, task_bytes: int = TASK_BYTES) -> int:
    """Initial shuffle partitions for jobs reading ``input_bytes``: one per ``task_bytes``
    of input (at least 200).  Adaptive execution merges them down to ``task_bytes``
    each for smaller stages, so the number only needs to be large enough for the
    largest shuffle."""
    return max(200, -(-int(input_bytes) // task_bytes))


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session.

    With ``input_bytes`` (the size of the tables a run reads) the session is also sized
    for it: scan splits and post-shuffle partitions of about ``TASK_BYTES``, and enough
    initial shuffle partitions that no reducer of the largest shuffle must spill far
    beyond that; skewed join partitions above a few times the target are split.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        partitions = str(shuffle_partitions_for(input_bytes))
        sizing = {
            "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions,
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TASK_BYTES),
        }
        for key, value in sizing.items():
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("orderlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system.  Only a local-mode session
    without the setting gets a fresh folder of its own under the system temp folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="orderlens-")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), "outputs", name, uuid.uuid4().hex)
    return path
