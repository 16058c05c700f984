"""Relational reports over the sailing-club, music and customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# ---- sailing club -------------------------------------------------------------------------

def sailors_over_age(sailors: DataFrame, min_age: float = 40) -> DataFrame:
    """Sailors strictly older than ``min_age``; NULL ages drop out of the comparison."""
    return sailors.where(F.col("age") > F.lit(min_age)).select("sid", "sname", "age")


def sailors_over_age_sql(spark: SparkSession, sailors: DataFrame, min_age: float = 40, view: str = "sailors") -> DataFrame:
    """The same report in SQL over a named view of the sailors table."""
    sailors.createOrReplaceTempView(view)
    return spark.sql(f"SELECT sid, sname, age FROM {view} WHERE age > :min_age", args={"min_age": min_age})


def reservation_counts(reserves: DataFrame, excluded_bid: int = 101) -> DataFrame:
    """Reservations per sailor id, leaving out one boat (and NULL boats)."""
    return (
        reserves.where(F.col("bid") != F.lit(excluded_bid))
        .groupBy("sid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_boats_per_sailor(sailors: DataFrame, reserves: DataFrame, boats: DataFrame) -> DataFrame:
    """Distinct boats reserved per sailor, through inner joins to sailors and boats.

    The (sid, bid) pairs are reduced to distinct pairs and counted per sailor before the
    join to sailors, so the join sees one row per sailor instead of one per reservation.
    The boats side only filters (a semi join); boat ids are unique.
    """
    per_sailor = (
        reserves.select("sid", "bid")
        .join(boats.select("bid"), "bid", "left_semi")
        .groupBy("sid")
        .agg(F.count_distinct("bid").alias("n"))
    )
    return per_sailor.join(sailors.select("sid", "sname"), "sid").select("sid", "sname", "n")


# ---- tracks and artist terms --------------------------------------------------------------

def term_track_stats(tracks: DataFrame, artist_terms: DataFrame, k: int = 10) -> DataFrame:
    """Per term, over the tracks of its artists (a term listed twice for an artist counts
    that artist's tracks twice): the median year (year 0 included), the longest track,
    the number of distinct artists with tracks, and the mean duration. Keeps the ``k``
    terms with the shortest mean duration (NULL means first, ties by term).

    Tracks are reduced per artist before the join: duration sums, counts and maxima per
    artist, and a (year -> count) histogram per artist. Per term, the histogram has at
    most one row per distinct year, so the median is the exact lower median found by a
    running count over that short histogram: the smallest year whose cumulative count
    reaches half the rows (rounded up). No per-track row crosses the join and no group
    sorts more than its distinct years, however many tracks a term or artist has.
    """
    links = artist_terms.select("artist_id", "term")
    per_artist = tracks.groupBy("artist_id").agg(
        F.sum("duration").alias("_sum"), F.count("duration").alias("_n"), F.max("duration").alias("_max")
    )
    per_artist_year = (
        tracks.where(F.col("year").isNotNull()).groupBy("artist_id", "year").agg(F.count(F.lit(1)).alias("_c"))
    )
    durations = links.join(per_artist, "artist_id").groupBy("term").agg(
        F.max("_max").alias("max_duration"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_duration"),
    )
    artists = links.distinct().join(per_artist.select("artist_id"), "artist_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_artists")
    )
    histogram = links.join(per_artist_year, "artist_id").groupBy("term", "year").agg(F.sum("_c").alias("_c"))
    running = Window.partitionBy("term").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    medians = (
        histogram.withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_total", F.sum("_c").over(Window.partitionBy("term")))
        .groupBy("term")
        .agg(F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("year"))).cast("int").alias("median_year"))
    )
    stats = artists.join(durations, "term").join(medians, "term", "left").select(
        "term", "median_year", "max_duration", "n_artists", "avg_duration"
    )
    return stats.orderBy(F.col("avg_duration").asc_nulls_first(), F.col("term")).limit(k)


def term_track_counts(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """Distinct tracks per term through the artist link.

    Track ids are unique, so the distinct tracks of a term are the tracks of its distinct
    artists: tracks are counted per artist first (a small table), then summed per term over
    distinct (artist, term) rows. No per-track row crosses the join.
    """
    per_artist = tracks.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_artist_tracks"))
    links = artist_terms.select("artist_id", "term").distinct()
    return links.join(per_artist, "artist_id").groupBy("term").agg(F.sum("n_artist_tracks").cast("bigint").alias("n_tracks"))


def term_popularity(tracks: DataFrame, artist_terms: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """The ``k`` terms linked to the most (or fewest) distinct tracks, ties by term."""
    counts = term_track_counts(tracks, artist_terms)
    n = F.col("n_tracks").asc() if ascending else F.col("n_tracks").desc()
    return counts.orderBy(n, F.col("term")).limit(k)


# ---- customers ----------------------------------------------------------------------------

def first_people_by_name(people: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` people by last name, then first name (code-point order, NULLs first)."""
    return people.orderBy(F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first()).limit(k)


def orders_by_zipcode(people: DataFrame) -> DataFrame:
    """Total orders per zipcode (NULL zipcode is a group), with the count of non-NULL orders."""
    return people.groupBy("zipcode").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count("orders").alias("n_values"),
    )


def big_spenders(people: DataFrame, min_orders: int = 100, keys: tuple[str, ...] | None = ("last_name", "first_name")) -> DataFrame:
    """Among people without a rewards card (NULL excluded), the names whose orders total at
    least ``min_orders``. Namesakes merge, since the table has no person id; ``keys=None``
    applies the threshold to single rows instead."""
    no_card = people.where(F.col("rewards") == F.lit(False))
    if keys is None:
        return no_card.where(F.col("orders") >= min_orders).select(
            "last_name", "first_name", F.col("orders").cast("bigint").alias("total_orders")
        )
    return (
        no_card.groupBy(*keys)
        .agg(F.sum("orders").cast("bigint").alias("total_orders"))
        .where(F.col("total_orders") >= F.lit(min_orders))
    )


def non_loyal_by_first_name(people: DataFrame, first_name: str = "Brian") -> DataFrame:
    """Distinct (last_name, first_name, zipcode) of people with exactly this first name
    who are outside the loyalty programme (NULL loyalty excluded)."""
    return (
        people.where((F.col("first_name") == F.lit(first_name)) & (F.col("loyalty") == F.lit(False)))
        .select("last_name", "first_name", "zipcode")
        .distinct()
    )
