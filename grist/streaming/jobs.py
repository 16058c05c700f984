"""Streaming versions of the word count, popularity, temperature-range and basket jobs.

Each ``start_*`` function takes a streaming DataFrame of the input table and runs it into
a result table folder with a checkpoint folder; each ``read_*`` function returns the
current result from that folder. Stopping and starting again with the same checkpoint
continues where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import baskets, climate, text
from grist.streaming.incremental import compact, latest_per_key, read_batches, run_to_table

# ---- word count ---------------------------------------------------------------------------

def start_word_count(lines: DataFrame, table_dir: str, checkpoint_dir: str, text_col: str = "value", **trigger):
    """Running count per normalised word; each batch writes the new totals of changed words."""
    counts = text.words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return run_to_table(counts, table_dir, checkpoint_dir, "update", **trigger)


def read_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, table_dir, "word STRING, n BIGINT"), ["word"], ["n"])


# ---- item popularity ----------------------------------------------------------------------

POPULARITY_SCHEMA = "movie_id BIGINT, sum_rating DOUBLE, n_ratings BIGINT"


def start_item_popularity(ratings: DataFrame, table_dir: str, checkpoint_dir: str, compact_every: int = 0, **trigger):
    """Running sum and count of non-NULL ratings per movie. The result table is compacted
    after every ``compact_every`` batches, if given."""

    def tidy(spark: SparkSession, batch_id: int) -> None:
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_item_popularity(spark, table_dir)

    agg = ratings.groupBy("movie_id").agg(F.sum("rating").alias("sum_rating"), F.count("rating").alias("n_ratings"))
    return run_to_table(agg, table_dir, checkpoint_dir, "update", after_batch=tidy, **trigger)


def compact_item_popularity(spark: SparkSession, table_dir: str) -> None:
    """Merge the batches of the popularity table, so that it stays quick to read."""
    compact(spark, table_dir, POPULARITY_SCHEMA, ["movie_id"])


def read_item_popularity(spark: SparkSession, table_dir: str, beta: float = 10000) -> DataFrame:
    batches = read_batches(spark, table_dir, POPULARITY_SCHEMA)
    latest = latest_per_key(batches, ["movie_id"], ["sum_rating", "n_ratings"])
    return latest.withColumn("score", F.col("sum_rating") / (F.col("n_ratings") + F.lit(float(beta))))


# ---- temperature range --------------------------------------------------------------------

def _station_maxima(extremes: DataFrame) -> DataFrame:
    return climate.max_temperature_range(climate.ranges_from_extremes(extremes))


def start_max_temperature_range(lines: DataFrame, table_dir: str, checkpoint_dir: str, **trigger):
    """Running highest TMAX and lowest TMIN per station-day (streaming state); each batch
    writes, per station, the largest range among the days it changed. A day's range can
    only grow as values arrive, so the maximum over all batches is the current answer."""
    extremes = climate.daily_extremes(climate.valid_observations(climate.daily_records(lines)))
    return run_to_table(extremes, table_dir, checkpoint_dir, "update", transform=_station_maxima, **trigger)


def read_max_temperature_range(spark: SparkSession, table_dir: str) -> DataFrame:
    batches = read_batches(spark, table_dir, "station_id STRING, t_range INT")
    return batches.groupBy("station_id").agg(F.max("t_range").alias("t_range"))


# ---- basket partners ----------------------------------------------------------------------

BASKET_ROW_SCHEMA = "user_id STRING, date STRING, item STRING"


def start_top_cooccurring_item(rows: DataFrame, table_dir: str, checkpoint_dir: str, **trigger):
    """Keep the distinct (basket, item) rows seen so far: streaming deduplication holds
    every basket item once in its state and appends only rows new to their basket, so
    rows of one basket may arrive in any batches and a repeated item counts once."""
    distinct = rows.dropDuplicates(["user_id", "date", "item"])
    return run_to_table(distinct, table_dir, checkpoint_dir, "append", **trigger)


def read_top_cooccurring_item(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best partners over all basket items so far. Each read counts the pairs anew."""
    items = read_batches(spark, table_dir, BASKET_ROW_SCHEMA).drop("batch_id")
    return baskets.top_cooccurring_item(items)
