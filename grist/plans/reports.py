"""Report jobs over the sailing-club, music and customer tables.

Each job takes the folder holding the tables and returns the result DataFrame. The SQL
constants state the same results in plain SQL over views named after the tables; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grist.operators import reports, relational
from grist.sources.tables import read_table


def sailors_over_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sailors older than 40, answered in SQL over the ``sailors`` view (the DataFrame form,
    ``reports.sailors_over_age``, gives the same rows)."""
    return reports.sailors_over_age_sql(spark, read_table(spark, data_dir, "sailors"), 40)


def reservation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations per sailor, leaving out boat 101."""
    return reports.reservation_counts(read_table(spark, data_dir, "reserves"), 101)


def distinct_boats_per_sailor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different boats each sailor reserved."""
    sailors, reserves, boats = (read_table(spark, data_dir, n) for n in ("sailors", "reserves", "boats"))
    return reports.distinct_boats_per_sailor(sailors, reserves, boats)


def term_track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artist terms with the shortest mean track duration, with their statistics."""
    return reports.term_track_stats(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "artist_terms"))


def term_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms linked to the most distinct tracks."""
    return reports.term_popularity(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "artist_terms"), 10, False)


def term_popularity_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms linked to the fewest distinct tracks."""
    return reports.term_popularity(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "artist_terms"), 10, True)


def first_people_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five people by last name, then first name."""
    return reports.first_people_by_name(read_table(spark, data_dir, "people"), 5)


def orders_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders per zipcode."""
    return reports.orders_by_zipcode(read_table(spark, data_dir, "people"))


def big_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names without a rewards card whose orders total at least 100."""
    return reports.big_spenders(read_table(spark, data_dir, "people"), 100)


def non_loyal_by_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people named Brian outside the loyalty programme."""
    return reports.non_loyal_by_first_name(read_table(spark, data_dir, "people"), "Brian")


def ratings_global_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies of the ratings table."""
    counts = relational.global_counts(read_table(spark, data_dir, "ratings"), ["user_id", "movie_id"])
    return counts.withColumnsRenamed({"n_user_id": "n_users", "n_movie_id": "n_movies"})


SAILORS_OVER_AGE_SQL = "SELECT sid, sname, age FROM sailors WHERE age > 40"

RESERVATION_COUNTS_SQL = "SELECT sid, count(*) AS n FROM reserves WHERE bid <> 101 GROUP BY sid"

DISTINCT_BOATS_PER_SAILOR_SQL = """
SELECT s.sid, s.sname, count(DISTINCT r.bid) AS n
FROM reserves r JOIN sailors s ON r.sid = s.sid JOIN boats b ON r.bid = b.bid
GROUP BY s.sid, s.sname
"""

TERM_TRACK_STATS_SQL = """
SELECT a.term,
       CAST(quantile_disc(t.year, 0.5) AS INTEGER) AS median_year,
       max(t.duration) AS max_duration,
       count(DISTINCT t.artist_id) AS n_artists,
       avg(t.duration) AS avg_duration
FROM tracks t JOIN artist_terms a ON t.artist_id = a.artist_id
GROUP BY a.term
ORDER BY avg_duration ASC NULLS FIRST, a.term
LIMIT 10
"""

TERM_POPULARITY_TOP_SQL = """
SELECT a.term, count(DISTINCT t.track_id) AS n_tracks
FROM tracks t JOIN artist_terms a ON t.artist_id = a.artist_id
GROUP BY a.term ORDER BY n_tracks DESC, a.term LIMIT 10
"""

TERM_POPULARITY_BOTTOM_SQL = """
SELECT a.term, count(DISTINCT t.track_id) AS n_tracks
FROM tracks t JOIN artist_terms a ON t.artist_id = a.artist_id
GROUP BY a.term ORDER BY n_tracks ASC, a.term LIMIT 10
"""

ORDERS_BY_ZIPCODE_SQL = """
SELECT zipcode, CAST(sum(orders) AS BIGINT) AS total_orders, count(orders) AS n_values
FROM people GROUP BY zipcode
"""

BIG_SPENDERS_SQL = """
SELECT last_name, first_name, CAST(sum(orders) AS BIGINT) AS total_orders
FROM people WHERE rewards = false
GROUP BY last_name, first_name
HAVING sum(orders) >= 100
"""

NON_LOYAL_BY_FIRST_NAME_SQL = """
SELECT DISTINCT last_name, first_name, zipcode
FROM people WHERE first_name = 'Brian' AND loyalty = false
"""

RATINGS_GLOBAL_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings
"""
