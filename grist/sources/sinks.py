"""Writers: Parquet datasets, tuned layouts and tab-separated JSON key/value lines."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grist.session import discard, materialize


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy") -> None:
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """Write so that all rows sharing a value of ``keys`` land in one data file.

    Hash repartitioning on the keys sends each key to exactly one task, and each task
    writes one file; adaptive execution may merge small partitions but never splits a key.
    """
    df.repartition(*[F.col(k) for k in keys]).write.mode(mode).parquet(path)


def write_filtered_clustered(df: DataFrame, path: str, where: Column, keys: Sequence[str], mode: str = "overwrite") -> None:
    """Store only the rows a query needs, clustered by its group keys."""
    write_clustered(df.where(where), path, keys, mode)


def write_partitioned(
    df: DataFrame, path: str, partition_by: str, files: int | None = None, mode: str = "overwrite"
) -> None:
    """One directory per value of ``partition_by``.

    Rows are range-partitioned on the value, then on a hash of the whole row: Spark
    samples the data to cut the ranges, so rare values share a writer task (one file per
    value in it) while a value holding a large share of the rows is cut across several
    tasks. The cut is deterministic, so a retried task writes the same rows.
    """
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [F.col(partition_by).asc_nulls_first(), tiebreak]
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    ranged.write.mode(mode).partitionBy(partition_by).parquet(path)


def write_sorted(df: DataFrame, path: str, sort_by: Sequence[str], mode: str = "overwrite", files: int | None = None) -> None:
    """Range-partition and sort, so each file holds a consecutive range of ``sort_by``
    and Parquet statistics let readers skip row groups and files.

    A hash of the whole row is the last range key: a single value of ``sort_by`` that
    holds a large share of the rows can then span several files (each file still sorted,
    the ranges overlapping only at that value) instead of landing in one writer task.
    """
    order = [F.col(c).asc_nulls_first() for c in sort_by]
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [*order, tiebreak]
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*order).write.mode(mode).parquet(path)


def write_lookup_blocks(
    df: DataFrame, path: str, slice_by: str, sort_by: str, bloom: str, rows_per_block: int = 1_000_000,
    least_slices: int = 8, mode: str = "overwrite",
) -> None:
    """Write so that looking up one value of any of three columns skips most row groups.

    Rows are cut into files by ranges of ``slice_by``, and each file into row groups by ranges of
    ``sort_by``, with as many files as row groups in a file. Either column's statistics then rule
    out all but about one in ``sqrt(number of row groups)``. ``bloom`` gets a Bloom filter per row
    group, which rules out values that don't occur even where they sort between others.

    A row group takes ``rows_per_block`` rows, or fewer if there would be less than
    ``least_slices`` files. A hash of the whole row ends the range key, so a value that many
    rows share spans several files.
    """
    rows = df.count()
    slices = max(least_slices, math.ceil(math.sqrt(rows / rows_per_block)))
    block = max(1, math.ceil(rows / slices**2))
    whole_row = F.xxhash64(*[F.col(c) for c in df.columns])
    (
        df.repartitionByRange(slices, F.col(slice_by).asc_nulls_first(), whole_row)
        .sortWithinPartitions(F.col(sort_by).asc_nulls_first())
        .write.mode(mode)
        .option("parquet.block.row.count.limit", block)
        .option(f"parquet.bloom.filter.enabled#{bloom}", "true")
        .option(f"parquet.bloom.filter.expected.ndv#{bloom}", block)
        # Parquet leaves the filter out where a dictionary already lists all values.
        .option(f"parquet.enable.dictionary#{bloom}", "false")
        .parquet(path)
    )


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Store as the catalog table ``table`` with files at ``path``, divided by a hash of ``key``.

    Tables with the same number of buckets join on the key, and total by it, without a
    shuffle. Rows are brought together first, so each bucket is one sorted file.
    """
    (
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        .option("path", path).saveAsTable(table)
    )


def write_single_file(df: DataFrame, path: str, sort_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write one part file, sorted by ``sort_by``. A global sort lands in one partition,
    so this is for results small enough for one writer task."""
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode(mode).parquet(path)


def write_in_order(df: DataFrame, sort_by: Sequence[str], outputs: Mapping[str, Column], drop: Sequence[str] = (), rows_per_run: int = 2_000_000) -> None:
    """Write the rows that meet each condition of ``outputs`` as one part file at its path, sorted by
    ``sort_by`` and without the columns ``drop``. Earlier output there is replaced.

    Many tasks sort a range of the rows each and store it. The one task that writes a file reads
    the ranges one after the other, so it never holds more than it is writing.
    """
    rows = materialize(df, "rows")
    runs = max(1, math.ceil(rows.count() / rows_per_run))
    # All columns cut the ranges, so that many rows with equal keys span several.
    ranges = rows.repartitionByRange(runs, *sort_by, *(c for c in df.columns if c not in sort_by))
    stored = materialize(ranges.sortWithinPartitions(*sort_by), "sorted")
    files = sorted(stored.inputFiles(), key=lambda f: f.rsplit("/", 1)[-1])  # numbered by range
    ordered = reduce(DataFrame.union, [df.sparkSession.read.schema(df.schema).parquet(unquote(f)) for f in files])
    for path, condition in outputs.items():
        ordered.where(condition).drop(*drop).coalesce(1).write.mode("overwrite").parquet(path)
    discard(rows, stored)


def json_value(col: Column) -> Column:
    """JSON text of a scalar column (string, number or boolean)."""
    return F.to_json(col.cast("variant"))


def json_array(*cols: Column) -> Column:
    """JSON text of a mixed-type array of scalar columns."""
    return F.to_json(F.array(*[c.cast("variant") for c in cols]))


def key_value_lines(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Lines of ``JSON key <tab> JSON value``, the output format of line-oriented batch jobs."""
    return df.select(F.concat_ws("\t", key, value).alias("value"))


def write_key_value_lines(df: DataFrame, path: str, key: Column, value: Column, mode: str = "overwrite") -> None:
    key_value_lines(df, key, value).write.mode(mode).text(path)
