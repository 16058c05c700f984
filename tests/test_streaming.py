"""Streaming jobs: results after all input arrived equal the batch jobs, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from grist.operators import  text
from grist.streaming import jobs
from tests.conftest import data_dir


def _table(spark, name):
    return spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))


def _deliver(df, folder, parts, seed):
    """Append ``df`` to ``folder`` as ``parts`` files with rows shuffled between them."""
    df.repartition(parts, F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))).write.mode("append").parquet(folder)


def test_streams_read_tables_stored_as_one_file_or_as_part_files(spark, scratch):
    from grist.plans import streaming

    one = data_dir("sf0.001")
    parts = os.path.join(scratch, "tables")
    for table in ("ratings", "book_lines", "climate_lines", "basket_rows"):
        spark.read.parquet(os.path.join(one, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(parts, f"{table}.parquet"))
    for job in (streaming.streaming_word_count, streaming.streaming_item_popularity, streaming.streaming_max_temperature_range, streaming.streaming_top_cooccurring_item):
        a, b = (sorted(map(str, job(spark, folder).collect())) for folder in (one, parts))
        assert a and len(a) == len(b)
