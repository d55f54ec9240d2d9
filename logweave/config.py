"""Session settings and the shared work folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

# Settings that suit these jobs on a cluster.  Adaptive execution re-plans
# joins from measured sizes (a side becomes a broadcast only once it is
# known to be small), coalesces small shuffle partitions and splits skewed
# ones.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


# Settings that must be given when the session is launched.  Checkpoints
# written by the ordered operators are removed once their DataFrames are
# garbage collected only with this cleaner setting.
LAUNCH_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_recommended(spark: SparkSession) -> None:
    """Apply :data:`RECOMMENDED` to a session."""
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor sees.  Only a
    local-mode session without the setting gets a fresh temporary folder,
    which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "logweave",
                          f"{purpose}-{uuid.uuid4().hex}")


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Make a Python data source known to the session, and return its name."""
    spark.createDataFrame([], "n int")  # makes this session the active one, where Spark looks sources up
    spark.dataSource.register(source)
    return source.name()
