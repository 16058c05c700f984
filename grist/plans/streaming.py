"""Streaming jobs over a data folder: the table is read as a file stream, processed to
completion, and the result table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grist.session import scratch_path
from grist.sources.tables import read_table_stream
from grist.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    return scratch_path(spark, f"{name}-table"), scratch_path(spark, f"{name}-checkpoint")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of book lines kept current as line files arrive."""
    table, ckpt = _paths(spark, "word-count")
    jobs.start_word_count(read_table_stream(spark, data_dir, "book_lines"), table, ckpt)
    return jobs.read_word_count(spark, table)


def streaming_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped average rating of every movie kept current as ratings arrive."""
    table, ckpt = _paths(spark, "popularity")
    jobs.start_item_popularity(read_table_stream(spark, data_dir, "ratings"), table, ckpt)
    return jobs.read_item_popularity(spark, table)


def compacted_popularity(ratings: DataFrame) -> DataFrame:
    """Popularity of every movie from a stream of ratings whose result table is compacted
    every second batch and at the end."""
    spark = ratings.sparkSession
    table, ckpt = _paths(spark, "compacted-popularity")
    jobs.start_item_popularity(ratings, table, ckpt, compact_every=2)
    jobs.compact_item_popularity(spark, table)
    return jobs.read_item_popularity(spark, table)


def streaming_max_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's largest daily temperature range kept current as lines arrive."""
    table, ckpt = _paths(spark, "temperature")
    jobs.start_max_temperature_range(read_table_stream(spark, data_dir, "climate_lines"), table, ckpt)
    return jobs.read_max_temperature_range(spark, table)


def streaming_top_cooccurring_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's most frequent basket partner kept current as basket rows arrive."""
    table, ckpt = _paths(spark, "baskets")
    jobs.start_top_cooccurring_item(read_table_stream(spark, data_dir, "basket_rows"), table, ckpt)
    return jobs.read_top_cooccurring_item(spark, table)


ITEM_POPULARITY_ALL_ROWS_SQL = """
SELECT movie_id, sum(rating) AS sum_rating, count(rating) AS n_ratings,
       sum(rating) / (count(rating) + 10000.0) AS score
FROM ratings GROUP BY movie_id
"""
