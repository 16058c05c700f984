"""Train, validation and test splits, and repeatable sampling of rating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grist.functions.hashing import unit_interval

SPLITS = ("train", "validation", "test")


# Bucket of rows without a time: sorts before every real bucket, as NULL times sort first.
_NULL_BUCKET = -(2**63)


def _time_buckets(df: DataFrame, time: str, bucket_width: int) -> DataFrame:
    bucket = F.coalesce(F.floor(F.col(time) / F.lit(bucket_width)).cast("bigint"), F.lit(_NULL_BUCKET))
    return df.withColumn("_bucket", bucket)


def _bucket_prefix(bucket_counts: DataFrame, user: str) -> DataFrame:
    """Per (user, bucket): rows in the user's earlier buckets, and the user's row count.
    One row per bucket a user spans, so the per-user window stays short."""
    earlier = Window.partitionBy(user).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return bucket_counts.select(
        user, "_bucket",
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_below_buckets"),
        F.sum("_bc").over(Window.partitionBy(user)).alias("_m"),
    )


def _percent(below: Column) -> Column:
    return F.when(F.col("_m") > 1, below.cast("double") / (F.col("_m") - 1).cast("double")).otherwise(F.lit(0.0))


def time_percent_rank(
    ratings: DataFrame, user: str = "user_id", time: str = "rated_at", bucket_width: int = 86400
) -> DataFrame:
    """(user, time, p) for every distinct (user, time): p = (r - 1) / (m - 1), where m is
    the user's row count and r - 1 the number of the user's rows with a smaller time
    (p = 0 when m = 1). Repeated rows are counted.

    Computed without sorting any user's rows in one task, so a user holding a large share
    of all rows stays parallel. Rows are first counted per (user, time), which also folds
    copies of a row into one. Times fall into buckets of ``bucket_width``; a running count
    inside each (user, bucket) sorts at most ``bucket_width`` distinct times, and a running
    count over each user's bucket totals sorts one row per bucket. Their sum is r - 1.
    """
    keyed = _time_buckets(ratings.select(user, time), time, bucket_width)
    per_time = keyed.groupBy(user, "_bucket", time).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(user, "_bucket").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = per_time.withColumn("_below_in_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    prefix = _bucket_prefix(per_time.groupBy(user, "_bucket").agg(F.sum("_c").alias("_bc")), user)
    p = _percent(F.col("_below_in_bucket") + F.col("_below_buckets"))
    return in_bucket.join(prefix, [user, "_bucket"]).select(user, time, p.alias("p"))


def held_out_from(
    ratings: DataFrame, train_fraction: float, user: str = "user_id", time: str = "rated_at", bucket_width: int = 86400
) -> DataFrame:
    """(user, held_from): the first time from which a user's rows have a percent rank above
    ``train_fraction``. The rank rises with time, so one time per user settles all its rows.
    Users without such rows are absent."""
    ranks = time_percent_rank(ratings, user, time, bucket_width)
    return ranks.where(F.col("p") > F.lit(train_fraction)).groupBy(user).agg(F.min(time).alias("held_from"))


def temporal_split(
    ratings: DataFrame,
    user: str = "user_id",
    time: str = "rated_at",
    train_fraction: float = 0.8,
    cohorts: str = "id",
    bucket_width: int = 86400,
) -> DataFrame:
    """Label every rating row 'train', 'validation' or 'test'.

    With n distinct users, users whose id is below n/3 form the validation cohort and
    users above 2n/3 the test cohort; the rest is training data. A cohort user's rows
    whose percent rank in time order, (r - 1) / (m - 1), exceeds ``train_fraction`` are
    held out; equal times share a rank and a lone row has rank 0. ``cohorts='hash'``
    assigns cohorts by a hash of the id instead, for sparse or string ids.

    n is a scalar subquery, so it stays inside the plan. Each cohort user's rows are held out
    from one time on (:func:`held_out_from`; ``time`` must be numeric, such as epoch seconds).
    """
    if cohorts == "id":
        third = ratings.select(F.count_distinct(user) / F.lit(3.0)).scalar()
        uid = F.col(user)
        in_valid = uid < third
        in_test = uid > F.lit(2.0) * third  # doubling is exact, so this equals 2n/3
    elif cohorts == "hash":
        u = unit_interval(F.col(user), 17)
        in_valid = u < F.lit(1 / 3)
        in_test = u >= F.lit(2 / 3)
    else:
        raise ValueError(f"unknown cohorts: {cohorts}")
    # Only cohort users can have held-out rows; the middle cohort needs no times.
    cohort = F.coalesce(in_valid | in_test, F.lit(False))
    times = held_out_from(ratings.where(cohort), train_fraction, user, time, bucket_width)
    times = times.select(F.col(user).alias("_u"), F.col("held_from").alias("_from"))
    latest = F.col(time) >= F.col("_from")
    split = F.when(in_valid & latest, "validation").when(in_test & latest, "test").otherwise("train")
    return ratings.join(times, F.col(user) == F.col("_u"), "left").select(*ratings.columns, split.alias("split"))


def row_place(seed: int) -> Column:
    """A number in [0, 1) drawn for each row of a file source from its file name, its place in
    the file and ``seed``. It doesn't depend on how many tasks read the files."""
    place = F.concat_ws(":", "_metadata.file_name", F.col("_metadata.row_index").cast("string"))
    return unit_interval(place, seed)


def random_split(df: DataFrame, weights: Sequence[float] = (0.6, 0.2, 0.2), seed: int = 42, names: Sequence[str] = SPLITS) -> DataFrame:
    """Label each row with one of ``names`` at random, with probabilities ``weights``.

    ``df`` must come from Parquet files: each row draws its number by :func:`row_place`, so
    copies of a row are assigned independently, and the same files and seed give the same
    labels on any cluster.
    """
    total = float(sum(weights))
    u = row_place(seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        label = F.when(F.col("_u") < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn("_u", u).withColumn("split", label).drop("_u")


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling,
    without replacement). ``df`` must come from Parquet files; the same files and seed give the
    same rows on any cluster."""
    return df.where(row_place(seed) < F.lit(fraction))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest non-null rating of each movie; of several at that time, the highest.

    Repeated and late rows don't matter, and the result fed back in stays as it is.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    return (
        ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(latest)
        .select("user_id", "movie_id", "latest.rating", "latest.rated_at")
    )
