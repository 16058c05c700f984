"""Word counts over text lines and title counts over the movie catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.functions.text import normalize_token, title_without_year, title_year, tokenize


def words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per normalised token of every line (blank lines give none)."""
    return lines.select(F.explode(tokenize(F.col(text_col))).alias("token")).select(
        normalize_token(F.col("token")).alias("word")
    )


def word_count(lines: DataFrame, text_col: str = "value", drop_empty: bool = False) -> DataFrame:
    """Occurrences of each normalised word. A token made only of ASCII punctuation
    normalises to the empty word and is counted unless ``drop_empty``.

    The count is an ordinary aggregate, so Spark combines counts inside each task before
    the shuffle, and a frequent word costs one row per task, not one per occurrence.
    """
    w = words(lines, text_col)
    if drop_empty:
        w = w.where(F.col("word") != "")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def genre_titles(movies: DataFrame, genres: Sequence[str] = ("Western", "Sci-Fi")) -> DataFrame:
    """(year, genre, title) for each movie and each of its distinct genres among ``genres``;
    rows whose title does not end in a four-digit year are dropped."""
    exploded = movies.select(
        F.col("title"), F.explode(F.array_distinct(F.split(F.col("genres"), r"\|"))).alias("genre")
    ).where(F.col("genre").isin(list(genres)))
    return exploded.select(
        title_year(F.col("title")).alias("year"),
        F.col("genre"),
        title_without_year(F.col("title")).alias("title"),
    ).where(F.col("year").isNotNull())


def titles_by_year_genre(movies: DataFrame, genres: Sequence[str] = ("Western", "Sci-Fi")) -> DataFrame:
    """Distinct titles per (year, genre); equal titles under other ids count once."""
    return genre_titles(movies, genres).groupBy("year", "genre").agg(F.count_distinct("title").alias("n"))
