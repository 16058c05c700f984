"""Artists' tracks and terms: profiles, and duration quantiles from mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this many items a sketch's ranks are off by about 0.2 % of its rows; up to as many rows
# it keeps every value. Its size stays within some tens of kilobytes.
SKETCH_ITEMS = 2048
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def artist_profiles(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """One row per artist of either table: (artist_id, n_tracks, total_duration, first_year, terms).

    ``first_year`` leaves out year 0 (unknown); ``terms`` holds distinct terms in order of code
    points, and is empty for artists without any. Both sides are totalled by artist before they
    meet, so terms never multiply tracks. Over tables bucketed by artist nothing is shuffled.
    """
    totals = tracks.groupBy("artist_id").agg(
        F.count("*").alias("n_tracks"),
        F.sum(F.col("duration").cast("double")).alias("total_duration"),
        F.min(F.when(F.col("year") != 0, F.col("year"))).alias("first_year"),
    )
    terms = artist_terms.groupBy("artist_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    return totals.join(terms, "artist_id", "full_outer").select(
        "artist_id", F.coalesce("n_tracks", F.lit(0)).alias("n_tracks"), "total_duration", "first_year",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )


def duration_summaries(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """Per term and release year: the number of tracks with a duration and a quantile sketch.
    A term listed twice for an artist counts that artist's tracks twice."""
    timed = tracks.where(F.col("duration").isNotNull()).select("artist_id", "year", "duration")
    return timed.join(artist_terms.select("artist_id", "term"), "artist_id").groupBy("term", "year").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_float("duration", SKETCH_ITEMS).alias("sketch")
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per value of ``keys`` in place of several."""
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_float("sketch", SKETCH_ITEMS).alias("sketch")
    )


def duration_quantiles(summaries: DataFrame) -> DataFrame:
    """Per term, the exact number of tracks and approximate quantiles of their duration."""
    return merge_summaries(summaries, "term").select(
        "term", "n",
        *[F.kll_sketch_get_quantile_float("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
