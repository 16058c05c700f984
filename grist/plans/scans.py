"""Loading jobs for raw files: sailors as JSON lines, boats and tracks as CSV, books as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grist.operators.profiles import column_profiles
from grist.sources.files import read_csv_typed, read_csv_untyped, read_json_lines, read_text_glob

BOATS_CSV_SCHEMA = "bid INT, bname STRING, color STRING"
TRACKS_CSV_SCHEMA = "trackID STRING, title STRING, release STRING, year INT, duration FLOAT, artistID STRING"


def sailors_from_json(spark: SparkSession, path: str, view: str = "sailors_json") -> DataFrame:
    """Sailors from JSON lines with an inferred schema, registered as the SQL view ``view``."""
    sailors = read_json_lines(spark, path)
    sailors.createOrReplaceTempView(view)
    return spark.table(view)


def boats_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Boats from headerless CSV with fields after ``", "``; fields keep their leading space."""
    return read_csv_typed(spark, path, BOATS_CSV_SCHEMA, header=False)


def tracks_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tracks from headerless, quoted CSV with a declared schema; empty fields read as NULL."""
    return read_csv_typed(spark, path, TRACKS_CSV_SCHEMA, header=False)


def csv_profile(spark: SparkSession, path: str) -> DataFrame:
    """Which type each column of headerless CSV needs and how well it is filled, learnt from all
    rows, so one odd field anywhere counts."""
    return column_profiles(read_csv_untyped(spark, path))


def books_from_text(spark: SparkSession, folder: str, pattern: str = "book_*.txt") -> DataFrame:
    """Every line of the book files matching ``pattern``, with the file name."""
    return read_text_glob(spark, folder, pattern)
