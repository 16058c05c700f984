"""Named tables stored as Parquet in one data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the tables the jobs read (Spark DDL).
SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "people": (
        "first_name STRING, last_name STRING, age INT, income FLOAT, zipcode INT, "
        "orders INT, loyalty BOOLEAN, rewards BOOLEAN"
    ),
    "sailors": "sid BIGINT, sname STRING, rating BIGINT, age DOUBLE",
    "boats": "bid INT, bname STRING, color STRING",
    "reserves": "sid BIGINT, bid INT, date STRING",
    "tracks": "track_id STRING, title STRING, release STRING, year INT, duration FLOAT, artist_id STRING",
    "artist_terms": "artist_id STRING, term STRING",
    "book_lines": "book_id BIGINT, line_no INT, value STRING",
    "basket_rows": "user_id STRING, date STRING, item STRING",
    "climate_lines": "file_name STRING, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table. The declared schema is applied when the table is known,
    so a job's plan does not depend on footer inference and Catalyst can prune columns."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Read a named table as a file stream: every new Parquet file of the table becomes input
    of a later micro-batch, whether the table is one file or a folder of part files."""
    schema = SCHEMAS.get(name) or spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a pattern, which a stream accepts for a single file, too.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None):
    """A file stream over a folder that receives new Parquet files of one table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
