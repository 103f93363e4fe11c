"""Session helpers: a local session for development, and shared work folders.

Jobs that must cut lineage or stage output write to the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh private folder, so library code never falls back to a machine-local
folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "linesmith", memory: str = "16g"
) -> SparkSession:
    """A local session with settings suited to these jobs (UTC, AQE, no UI).

    In local mode the driver JVM runs every task, so ``memory`` is its heap.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``.  A
    local-mode session with neither gets a fresh folder; any other session must
    have the setting, since executors need a shared file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linesmith-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")


def work_dir(spark: SparkSession, name: str = "work") -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linesmith-{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a cache or a local checkpoint this survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
