"""Session helpers: the shared work folder and a session builder for the command line.

Jobs that write intermediate or output tables put them under the folder named by the
session's ``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, S3, ...), so every executor and a restarted driver can read it. Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local, a new
    folder is created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, since a machine-local folder would not survive a lost executor.
    """
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and job tables survive lost executors"
        )
    root = tempfile.mkdtemp(prefix="cardflow-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def delete_made_here(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job itself has made, and nothing else."""
    fs, at = hadoop_path(spark, path)
    fs.delete(at, True)


def checkpointed(df, eager: bool = True):
    """Cut a long lineage by writing ``df`` to the reliable checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def build_session(app_name: str = "cardflow", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streams remember every delivery; this store keeps them on disk, not in the executors' heaps.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession):
    """While the block runs, a task that writes to a partitioned table does not sort its rows first.

    Meant for tasks that hold rows of one partition each. Should a task meet a second one, Spark
    sorts what follows, so no task has more than two files open."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def bucketed(df, *keys: str):
    """``df`` written as a table bucketed on ``keys``, for as long as the block runs.

    Unlike a checkpoint, a bucketed table keeps its hash layout when read, so joins on
    ``keys`` in later steps shuffle only the other side. Loops that join a large fixed table
    against a changing one use this to move the fixed table once. Its files lie in the shared
    work folder. They and the catalog entry go at the end; results must be stored by then.
    """
    spark = df.sparkSession
    name = f"cardflow_bucketed_{uuid.uuid4().hex}"
    path = fresh_dir(spark, "bucketed")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        delete_made_here(spark, path)
