"""Text jobs: word counts of book lines and title counts per year and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import text
from grist.session import materialize
from grist.sources.files import read_text_glob
from grist.sources.sinks import json_array, json_value, write_key_value_lines
from grist.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each normalised word over all book lines."""
    return text.word_count(read_table(spark, data_dir, "book_lines"), "value")


def word_count_of_files(spark: SparkSession, folder: str, pattern: str, out_path: str) -> DataFrame:
    """Count the words of every line of the text files matching ``pattern`` and write
    ``JSON word <tab> count`` lines to ``out_path``; returns the counts."""
    counts = materialize(text.word_count(read_text_glob(spark, folder, pattern), "value"), "word-count")
    write_key_value_lines(counts, out_path, json_value(F.col("word")), F.col("n").cast("string"))
    return counts


def titles_by_year_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per release year for the Western and Sci-Fi genres."""
    return text.titles_by_year_genre(read_table(spark, data_dir, "movies"), ("Western", "Sci-Fi"))


def write_titles_by_year_genre(counts: DataFrame, out_path: str) -> None:
    """Write ``[year, genre] <tab> count`` lines."""
    write_key_value_lines(counts, out_path, json_array(F.col("year"), F.col("genre")), F.col("n").cast("string"))


TITLES_BY_YEAR_GENRE_SQL = r"""
WITH g AS (
  SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies
), y AS (
  SELECT CAST(substring(title, length(title) - 4, 4) AS INTEGER) AS year, genre,
         substring(title, 1, greatest(length(title) - 6, 0)) AS t
  FROM g
  WHERE genre IN ('Western', 'Sci-Fi') AND length(title) >= 5
    AND regexp_matches(substring(title, length(title) - 4, 4), '^[0-9]{4}$')
)
SELECT year, genre, count(DISTINCT t) AS n FROM y GROUP BY year, genre
"""

# Tokens are runs of characters outside Unicode white space and U+001C..U+001F; the
# 32 ASCII punctuation characters are stripped from both ends, then the token is lower-cased.
WORD_COUNT_SQL = r"""
WITH t AS (
  SELECT unnest(regexp_extract_all(value,
    '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS tok
  FROM book_lines
)
SELECT lower(trim(tok, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~')) AS word, count(*) AS n
FROM t GROUP BY 1
"""
