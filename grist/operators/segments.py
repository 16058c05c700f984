"""User segments: users with a similar taste, by the genres of the movies they rated."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import dealt, materialize


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, ``n_movies`` (different rated movies that the catalog has) and ``profile``: for
    each genre of the catalog, in ascending order, the share of these movies that carry it.

    The genre names are collected to the driver: a catalog has some dozens of them. The catalog goes
    to every task, so that the ratings of a very popular movie need not meet in one.
    """
    catalog = movies.select("movie_id", F.split("genres", r"\|").alias("genres"))
    genres = [r[0] for r in catalog.select(F.explode("genres").alias("g")).distinct().orderBy("g").collect()]
    rated = dealt(ratings.select("user_id", "movie_id"), "user_id", ratings.count()).distinct().join(F.broadcast(catalog), "movie_id")
    carried = [F.count_if(F.array_contains("genres", g)) for g in genres]
    return rated.groupBy("user_id").agg(
        F.count("*").alias("n_movies"), F.transform(F.array(*carried), lambda n: n / F.count("*")).alias("profile")
    )


def segment_profiles(profiles: DataFrame, segments: int = 10, seed: int = 42, max_iter: int = 50) -> DataFrame:
    """``profiles`` with a ``segment`` from 0 to ``segments`` - 1, found by k-means.

    Equal profiles are clustered as one row with a weight: many users rated few movies, and their
    profiles coincide. These rows are stored in a fixed order, since the seed draws the first
    centres by position; so a rerun gives the same segments.
    """
    vectors = lambda rows: rows.withColumn("features", array_to_vector("profile"))
    distinct = profiles.groupBy("profile").agg(F.count("*").cast("double").alias("weight"))
    distinct = materialize(distinct.repartition("profile").sortWithinPartitions("profile"), "profiles")
    if distinct.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    model = KMeans(k=segments, seed=seed, maxIter=max_iter, tol=1e-6, weightCol="weight").fit(vectors(distinct))
    return model.transform(vectors(profiles)).withColumnRenamed("prediction", "segment").drop("features")
