"""Items that the same users rate alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grist.session import dealt, materialize


def similar_items(current: DataFrame, k: int = 20, min_users: int = 10) -> DataFrame:
    """For each movie, the ``k`` most similar others: (movie_id, rank, other, similarity, n_users).

    ``current`` holds one rating per user and movie. Ratings are centred on their user's mean,
    and two movies are as similar as the cosine of their centred ratings, rounded to 6 decimals,
    if it is above 0 and at least ``min_users`` users rated both. Ties go to the smaller id.

    A movie that fewer than ``min_users`` users rated can't have a partner, nor can one whose
    centred ratings are all 0, so both leave before pairs are formed. Each pair of a user's other
    movies is formed once, with the smaller id first, and summed before it is shuffled. The movies'
    lengths go to every task, so that the ratings of a very popular movie need not meet in one.
    """
    mean = F.avg("rating").over(Window.partitionBy("user_id"))
    centred = materialize(current.select("user_id", "movie_id", (F.col("rating") - mean).alias("x")), "centred-ratings")
    lengths = (
        centred.groupBy("movie_id").agg(F.count("*").alias("n"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
        .where((F.col("n") >= min_users) & (F.col("length") > 0)).drop("n")
    )
    scaled = centred.join(F.broadcast(lengths), "movie_id").select("user_id", "movie_id", (F.col("x") / F.col("length")).alias("x"))
    # A user has at most one entry per movie of the catalog.
    lists = dealt(scaled, "user_id", centred.count()).groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("movie_id", "x"))).alias("rated"))
    firsts = lists.select("rated", F.posexplode("rated").alias("at", "one"))
    both = firsts.select("one", F.explode(F.slice("rated", F.col("at") + 2, F.size("rated"))).alias("two"))
    pairs = (
        both.groupBy(F.col("one.movie_id").alias("a"), F.col("two.movie_id").alias("b"))
        .agg(F.round(F.sum(F.col("one.x") * F.col("two.x")), 6).alias("similarity"), F.count("*").alias("n_users"))
        .where((F.col("n_users") >= min_users) & (F.col("similarity") > 0))
    )
    directed = pairs.select(
        F.inline(F.array(
            F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other")),
        )), "similarity", "n_users",
    )
    best = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), "other")
    return directed.select(
        "movie_id", F.row_number().over(best).alias("rank"), "other", "similarity", "n_users"
    ).where(F.col("rank") <= k)
