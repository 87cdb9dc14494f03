"""Spark session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting), exchange wall time read as UTC so nothing shifts, and
# Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    # Checkpoint files of derived tables are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# On a cluster shuffles start with this many partitions and adaptive execution
# merges them up to the advisory size; it can merge but never split, so the
# start is generous (about 1 GB each for 8 TB of shuffle input; raise it for
# larger shuffles). Scan splits use the same target size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "barsmith", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` defaults to 8 in local mode and to ``CLUSTER_CONF``'s
    count otherwise; ``extra`` settings override everything.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if not master.startswith("local"):
        conf.update(CLUSTER_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    elif master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = "8"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a private temporary folder; on a cluster a missing setting is
    an error, because a machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    root = conf_dir or sc_dir
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="barsmith-")
        spark.conf.set("spark.checkpoint.dir", root)
        log.warning("spark.checkpoint.dir unset in local mode; using %s", root)
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df):
    """Checkpoint ``df`` eagerly into the shared folder, cutting its lineage.

    Used for small derived tables (plans, intervals, partition lists) that are
    read more than once or must not be recomputed after a table they came
    from is rewritten.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Derived tables up to this many rows are broadcast to the side they meet.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df, limit: int = BROADCAST_ROW_LIMIT):
    """Checkpoint a small derived table and broadcast it only if it counts
    under ``limit`` rows; otherwise leave the join strategy to the planner.

    The checkpoint (in the shared checkpoint folder) means the count and the
    join read the same materialised rows instead of computing them twice.
    """
    materialised = materialise(df)
    return F.broadcast(materialised) if materialised.count() <= limit else materialised


def remove_dir(spark: SparkSession, made: str) -> None:
    """Remove a folder that the caller got from ``fresh_dir`` and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A path of its own under the shared folder, for the writer to create."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
