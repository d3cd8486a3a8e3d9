"""Session settings and the shared work folder.

Jobs that write side outputs (late rows, quarantine tables, labelled folders,
replication targets, stream checkpoints) place them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors, so a machine-local temporary folder is only used as a fallback on a
local master, where no setting was made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "sluice") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is created and set,
    as tests do. On a cluster an unset folder is an error: executors could not
    see a folder on one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def default_buckets(spark: SparkSession) -> int:
    """Number of arrival ranges for ordered scans: four per shuffle partition, so it
    grows with the setting that is raised for larger inputs."""
    return max(4, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
