"""Session helpers: scratch locations for jobs that write intermediate datasets."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary = WeakKeyDictionary()  # table -> the folder materialize made for it


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...). When the setting is
    absent, a local session gets a fresh local folder, registered as its checkpoint
    directory; on a cluster, whose machines share no such folder, that is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="grist-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/grist-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table under the checkpoint root and return it read
    back. Later branches of a job read the table instead of recomputing ``df``, and a lost
    executor does not send recomputation back through ``df``'s lineage. The shuffle files of the
    write are deleted with its end, as nothing can need them any more."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_KEY, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def dealt(df, key: str, rows: int, rows_per_task: int = 500_000):
    """``df`` dealt by ``key`` to tasks of about ``rows_per_task`` of its ``rows``. Spark would merge
    small shuffle partitions by their compressed size, which says little about the memory their
    rows take, so that tasks would need more of it the larger the table is."""
    return df.repartition(max(1, -(-rows // rows_per_task)), key)


def discard(*tables) -> None:
    """Delete the files of tables that :func:`materialize` wrote in this run, once no result
    still to be computed reads them. Other tables are left alone."""
    for table in tables:
        path = _written.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            target = context._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
