"""Running streaming queries into a result table that survives restarts.

Each micro-batch's output is written to its own folder, ``<table>/batch_id=<n>``, with
overwrite. Structured Streaming replays a batch after a failure with the same id and the
same input (its offsets and state are checkpointed), so a replay rewrites the same folder
and nothing is lost or counted twice. Readers combine the folders: for running totals
each key's row from the latest batch wins; for monotone results (maxima) any merge works.

Compaction merges all batches so far into ``<table>/_merged/upto=<n>``. Once that folder is
complete, readers take it and the later batches only, so what they open doesn't grow with the
number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_made: dict[str, dict[str, int]] = {}  # table -> folders written in this run, with their last batch


def _path(spark: SparkSession, path: str):
    """The path and its file system."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(context._jsc.hadoopConfiguration())


def batch_folder_sink(
    table_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    after_batch: Callable[[SparkSession, int], None] | None = None,
):
    """A ``foreachBatch`` function writing each micro-batch to ``table_dir/batch_id=<n>``, then
    calling ``after_batch`` with the session and that number."""
    root = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        folder = f"{root}/batch_id={batch_id}"
        out.write.mode("overwrite").parquet(folder)
        _made.setdefault(root, {})[folder] = batch_id
        if after_batch:
            after_batch(batch.sparkSession, batch_id)

    return write


def run_to_table(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    after_batch: Callable[[SparkSession, int], None] | None = None,
):
    """Start ``stream`` writing micro-batches into ``table_dir``.

    With ``available_now`` the query processes everything that has arrived (in as many
    micro-batches as the source's rate limits give) and stops; running it again with the
    same checkpoint resumes after the last committed batch. Otherwise it runs with a
    processing-time trigger and the caller owns the returned query handle.
    """
    folder, store = _path(stream.sparkSession, table_dir)
    store.mkdirs(folder)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_folder_sink(table_dir, transform, after_batch))
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def merged_until(spark: SparkSession, table_dir: str) -> int:
    """The last batch that a complete compaction holds; -1 if there is none."""
    folder, store = _path(spark, f"{table_dir.rstrip('/')}/_merged")
    found = [x.getPath() for x in store.listStatus(folder)] if store.exists(folder) else []
    complete = [x.getName() for x in found if store.exists(_path(spark, f"{x}/_SUCCESS")[0])]
    return max((int(name.removeprefix("upto=")) for name in complete), default=-1)


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of a result table with their ``batch_id``: the last compaction and the batches
    after it. No rows before the first batch; a table that doesn't exist is an error."""
    root, last = table_dir.rstrip("/"), merged_until(spark, table_dir)
    reader = spark.read.schema(f"{schema}, batch_id BIGINT")
    batches = reader.parquet(root)
    return batches if last < 0 else batches.where(F.col("batch_id") > last).union(reader.parquet(f"{root}/_merged/upto={last}"))


def compact(spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str]) -> None:
    """Merge all batches so far into one folder that holds each key's latest row.

    Readers see the same values before, during and after it, and a compaction that stopped
    midway is ignored. Merged folders that this run wrote are deleted; those of earlier runs
    stay, but are no longer opened. Run it from the stream or while no batch is written.
    """
    root, before = table_dir.rstrip("/"), merged_until(spark, table_dir)
    rows = read_batches(spark, root, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None or last <= before:
        return
    values = [c for c in rows.columns if c not in keys]
    folder = f"{root}/_merged/upto={last}"
    latest_per_key(rows, keys, values).write.mode("overwrite").parquet(folder)
    made = _made.setdefault(root, {})
    for old in [path for path, batch in made.items() if batch <= last]:
        path, store = _path(spark, old)
        store.delete(path, True)
        del made[old]
    made[folder] = last


def latest_per_key(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's values from the latest batch that wrote the key."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
