"""Jobs over tracks and artist terms that keep stored tables for repeated use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from grist.operators import music
from grist.session import scratch_path
from grist.sources import sinks
from grist.sources.tables import read_table


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's tracks and terms, from both tables stored in buckets by artist. There are
    as many buckets as the session has shuffle partitions."""
    buckets, stored = int(spark.conf.get("spark.sql.shuffle.partitions")), []
    for name in ("tracks", "artist_terms"):
        path = scratch_path(spark, f"{name}-by-artist")
        table = path.rsplit("/", 1)[1].replace("-", "_")
        sinks.write_bucketed(read_table(spark, data_dir, name), table, path, "artist_id", buckets)
        stored.append(spark.table(table))
    return music.artist_profiles(*stored)


def add_durations(new_tracks: DataFrame, artist_terms: DataFrame, path: str, former: str | None = None) -> str:
    """Store at ``path`` the summaries at ``former`` with new tracks added, and return ``path``.

    Tracks added earlier aren't read again. The former table stays as it is, so its readers go
    on undisturbed and a failed load can be repeated.
    """
    summaries = music.duration_summaries(new_tracks, artist_terms)
    if former:
        stored = new_tracks.sparkSession.read.parquet(former)
        summaries = music.merge_summaries(stored.unionByName(summaries), "term", "year")
    sinks.write_parquet(summaries, path, mode="error")
    return path


def term_duration_quantiles(spark: SparkSession, loads: list[DataFrame], artist_terms: DataFrame) -> DataFrame:
    """Duration quantiles per term after tracks arrived in several loads, answered from the
    stored summaries alone."""
    path = reduce(
        lambda former, tracks: add_durations(tracks, artist_terms, scratch_path(spark, "term-durations"), former), loads, None
    )
    return music.duration_quantiles(spark.read.parquet(path))


ARTIST_PROFILES_SQL = """
WITH t AS (
  SELECT artist_id, count(*) AS n_tracks, sum(CAST(duration AS DOUBLE)) AS total_duration, min(nullif(year, 0)) AS first_year
  FROM tracks GROUP BY artist_id
), a AS (
  SELECT artist_id, list(DISTINCT term ORDER BY term) AS terms FROM artist_terms GROUP BY artist_id
)
SELECT artist_id, coalesce(n_tracks, 0) AS n_tracks, total_duration, first_year, coalesce(terms, []) AS terms
FROM t FULL JOIN a USING (artist_id)
"""
