"""Recommender jobs: time-based splits, the popularity baseline and its evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import metrics, popularity, splits
from grist.operators.similar_items import similar_items
from grist.session import materialize as materialize_table
from grist.session import scratch_path
from grist.sources.sinks import write_in_order
from grist.sources.tables import read_table

K = 100
BETA = 10000


def labelled_ratings(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Ratings with the split label of :func:`grist.operators.splits.temporal_split`.

    Jobs that use several splits of the result (train for scoring, held-out rows for
    truth) pass ``materialize=True``: the labelled rows are then written once as a table
    in the session's checkpoint folder, so the per-user window runs once instead of once
    per branch, and lineage is cut (a lost executor does not recompute the ranking).
    """
    labelled = splits.temporal_split(read_table(spark, data_dir, "ratings"))
    return materialize_table(labelled, "labelled-ratings") if materialize else labelled


def write_splits(labelled: DataFrame, out_dir: str, single_file: bool = False) -> dict[str, str]:
    """Write train, validation and test as three Parquet datasets ``<out_dir>/split=<name>``
    in one job (the labelling runs once), replacing earlier output, each sorted by
    user id.

    ``single_file`` writes each dataset as one part file, for tools that expect that (see
    :func:`write_in_order`). Otherwise rows are range-partitioned by (split, user) so the write
    stays parallel and each file covers its own user range.
    """
    paths = {name: f"{out_dir.rstrip('/')}/split={name}" for name in splits.SPLITS}
    if single_file:
        write_in_order(labelled, ["split", "user_id"], {path: F.col("split") == name for name, path in paths.items()}, ["split"])
        return paths
    laid_out = labelled.repartitionByRange("split", "user_id").sortWithinPartitions("split", "user_id")
    laid_out.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    spark = labelled.sparkSession
    written = {r[0] for r in spark.read.schema(labelled.schema).parquet(out_dir).select("split").distinct().collect()}
    for name in paths.keys() - written:  # a split without rows is an empty dataset
        spark.createDataFrame([], labelled.drop("split").schema).write.parquet(paths[name])
    return paths


SPLIT_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """One split dataset. A path that doesn't exist is an error."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(path)


def read_splits(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The split datasets read back and labelled by their name."""
    parts = [read_split(spark, p).withColumn("split", F.lit(name)) for name, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def split_ratings_to(spark: SparkSession, ratings_path: str, out_dir: str, single_file: bool = False) -> dict[str, str]:
    """Read ratings from ``ratings_path``, split them and write the three datasets."""
    ratings = spark.read.schema(SPLIT_SCHEMA).parquet(ratings_path)
    return write_splits(splits.temporal_split(ratings), out_dir, single_file)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings, write the three datasets, and return their rows labelled by split."""
    out = scratch_path(spark, "temporal-split")
    paths = split_ratings_to(spark, f"{data_dir.rstrip('/')}/ratings.parquet", out, single_file=True)
    return read_splits(spark, paths)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings labelled at random with weights 0.6 / 0.2 / 0.2 and seed 42."""
    return splits.random_split(read_table(spark, data_dir, "ratings"), (0.6, 0.2, 0.2), 42)


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of about a tenth of the rating rows."""
    return splits.sample_rows(read_table(spark, data_dir, "ratings"), 0.1, 42)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie, as clean input for recommenders."""
    return splits.current_ratings(read_table(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the twenty movies that the same users rate alike."""
    return similar_items(current_ratings(spark, data_dir))


def _train(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == "train")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped average rating of each movie in the training split."""
    return popularity.item_popularity(_train(labelled_ratings(spark, data_dir)), beta=BETA)


def top_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most popular movies of the training split, ranked."""
    return popularity.top_popular_items(item_popularity(spark, data_dir), K)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top hundred popular movies recommended to every training user.

    Every user has training rows: a user's earliest rating has percent rank 0 and is never
    held out. So the users are simply the distinct users of the ratings table, and the
    split is only needed for the popularity scores.
    """
    ratings = read_table(spark, data_dir, "ratings")
    top = popularity.top_popular_items(popularity.item_popularity(_train(splits.temporal_split(ratings)), beta=BETA), K)
    return popularity.recommend_popular(ratings.select("user_id").distinct(), top, K)


def recommend_popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user of the ratings table gets the ten most popular catalog movies and titles."""
    labelled = labelled_ratings(spark, data_dir)
    scores = popularity.item_popularity(_train(labelled), beta=BETA)
    users = read_table(spark, data_dir, "ratings").select("user_id").distinct()
    return popularity.recommend_popular_titles(scores, read_table(spark, data_dir, "movies"), users, 10)


def ground_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out user's sorted set of true movies, per split."""
    return metrics.ground_truth_lists(labelled_ratings(spark, data_dir))


def top_rated_heldout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation user's best-rated held-out movies up to rank 100, ties included."""
    valid = labelled_ratings(spark, data_dir).where(F.col("split") == "validation")
    return metrics.top_rated_items(valid, K)


def popularity_user_metrics(labelled: DataFrame, k: int = K, beta: float = BETA) -> DataFrame:
    """Per held-out user, the metrics of the shared popularity list."""
    top = popularity.top_popular_items(popularity.item_popularity(_train(labelled), beta=beta), k)
    truth = metrics.ground_truth_items(labelled)
    return metrics.user_metrics(metrics.hits_of_shared_list(truth, top), truth, k)


def _one_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    per_user = popularity_user_metrics(labelled_ratings(spark, data_dir, materialize=True))
    return metrics.summarize(per_user, [name]).withColumnRenamed(name, "value")


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision of the popularity list per held-out split."""
    return _one_metric(spark, data_dir, "map")


def map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision at 100 of the popularity list per held-out split."""
    return _one_metric(spark, data_dir, "map_at_k")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 100 of the popularity list per held-out split."""
    return _one_metric(spark, data_dir, "precision_at_k")


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall at 100 of the popularity list per held-out split."""
    return _one_metric(spark, data_dir, "recall_at_k")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG at 100 of the popularity list per held-out split."""
    return _one_metric(spark, data_dir, "ndcg_at_k")


def mean_reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reciprocal rank of the first relevant popular movie per held-out split."""
    return _one_metric(spark, data_dir, "mrr")


def evaluate_popularity_from(spark: SparkSession, train_path: str, valid_path: str, test_path: str, k: int = K) -> DataFrame:
    """Score popularity on the train dataset, recommend its top ``k`` to every train user
    and report MAP, precision, NDCG and MRR on the validation and test datasets."""
    labelled = read_splits(spark, {"train": train_path, "validation": valid_path, "test": test_path})
    per_user = popularity_user_metrics(labelled, k)
    return metrics.summarize(per_user, ["map", "precision_at_k", "ndcg_at_k", "mrr"])


def evaluate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings to datasets, then evaluate the popularity baseline from them."""
    paths = split_ratings_to(spark, f"{data_dir.rstrip('/')}/ratings.parquet", scratch_path(spark, "popularity-splits"))
    return evaluate_popularity_from(spark, paths["train"], paths["validation"], paths["test"])


# ---- SQL statements of the same results ---------------------------------------------------

TEMPORAL_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN user_id < c.n / 3 AND p > 0.8 THEN 'validation'
            WHEN user_id > 2 * c.n / 3 AND p > 0.8 THEN 'test'
            ELSE 'train' END AS split
FROM (SELECT *, percent_rank() OVER (PARTITION BY user_id ORDER BY rated_at) AS p FROM ratings) r,
     (SELECT count(DISTINCT user_id) AS n FROM ratings) c
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

ITEM_POPULARITY_SQL = f"""
SELECT movie_id, sum(rating) AS sum_rating, count(rating) AS n_ratings,
       sum(rating) / (count(rating) + 10000.0) AS score
FROM ({TEMPORAL_SPLIT_SQL}) l WHERE split = 'train' GROUP BY movie_id
"""

TOP_POPULAR_ITEMS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, movie_id) AS INTEGER) AS rank, movie_id, score
  FROM ({ITEM_POPULARITY_SQL}) p
) WHERE rank <= 100
"""

RECOMMEND_POPULAR_SQL = f"""
SELECT u.user_id, t.rank, t.movie_id
FROM (SELECT DISTINCT user_id FROM ({TEMPORAL_SPLIT_SQL}) l WHERE split = 'train') u,
     ({TOP_POPULAR_ITEMS_SQL}) t
"""

RECOMMEND_POPULAR_TITLES_SQL = f"""
WITH top AS (
  SELECT p.movie_id, m.title, row_number() OVER (ORDER BY p.score DESC NULLS LAST, p.movie_id) AS r
  FROM ({ITEM_POPULARITY_SQL}) p JOIN movies m ON m.movie_id = p.movie_id
  QUALIFY r <= 10
), lists AS (
  SELECT list(movie_id ORDER BY r) AS movie_ids, list(title ORDER BY r) AS titles FROM top
)
SELECT u.user_id, lists.movie_ids, lists.titles
FROM (SELECT DISTINCT user_id FROM ratings) u, lists
"""

GROUND_TRUTH_LISTS_SQL = f"""
SELECT split, user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM ({TEMPORAL_SPLIT_SQL}) l WHERE split IN ('validation', 'test') GROUP BY split, user_id
"""

TOP_RATED_HELDOUT_ITEMS_SQL = f"""
SELECT * FROM (
  SELECT user_id, movie_id, rating,
         CAST(rank() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rnk
  FROM ({TEMPORAL_SPLIT_SQL}) l WHERE split = 'validation'
) WHERE rnk <= 100
"""

POPULARITY_USER_METRICS_SQL = f"""
WITH lab AS ({TEMPORAL_SPLIT_SQL}),
top AS ({TOP_POPULAR_ITEMS_SQL}),
truth AS (SELECT DISTINCT split, user_id, movie_id FROM lab WHERE split IN ('validation', 'test')),
sizes AS (SELECT split, user_id, count(*) AS n_true FROM truth GROUP BY split, user_id),
hits AS (
  SELECT t.split, t.user_id, p.rank,
         row_number() OVER (PARTITION BY t.split, t.user_id ORDER BY p.rank) AS h
  FROM truth t JOIN top p ON t.movie_id = p.movie_id
)
SELECT s.split, s.user_id,
       coalesce(sum(h.h / h.rank), 0) / s.n_true AS map,
       coalesce(sum(CASE WHEN h.rank <= 100 THEN h.h / h.rank END), 0) / least(s.n_true, 100) AS map_at_k,
       count(CASE WHEN h.rank <= 100 THEN 1 END) / 100.0 AS precision_at_k,
       count(CASE WHEN h.rank <= 100 THEN 1 END) / s.n_true AS recall_at_k,
       coalesce(sum(CASE WHEN h.rank <= 100 THEN 1 / log2(h.rank + 1) END), 0)
         / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(s.n_true, 100) + 1) t(i)) AS ndcg_at_k,
       coalesce(1.0 / min(h.rank), 0) AS mrr
FROM sizes s LEFT JOIN hits h ON s.split = h.split AND s.user_id = h.user_id
GROUP BY s.split, s.user_id, s.n_true
"""


def _metric_sql(metric: str) -> str:
    return f"SELECT split, count(*) AS n_users, avg({metric}) AS value FROM ({POPULARITY_USER_METRICS_SQL}) m GROUP BY split"


MEAN_AVERAGE_PRECISION_SQL = _metric_sql("map")
MAP_AT_K_SQL = _metric_sql("map_at_k")
PRECISION_AT_K_SQL = _metric_sql("precision_at_k")
RECALL_AT_K_SQL = _metric_sql("recall_at_k")
NDCG_AT_K_SQL = _metric_sql("ndcg_at_k")
MEAN_RECIPROCAL_RANK_SQL = _metric_sql("mrr")

EVALUATE_POPULARITY_SQL = f"""
SELECT split, count(*) AS n_users, avg(map) AS map, avg(precision_at_k) AS precision_at_k,
       avg(ndcg_at_k) AS ndcg_at_k, avg(mrr) AS mrr
FROM ({POPULARITY_USER_METRICS_SQL}) m GROUP BY split
"""

SIMILAR_MOVIES_SQL = f"""
WITH c AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM ({CURRENT_RATINGS_SQL}) r),
l AS (SELECT movie_id, sqrt(sum(x * x)) AS length FROM c GROUP BY movie_id),
p AS (
  SELECT a.movie_id, b.movie_id AS other, sum(a.x * b.x) AS dot, count(*) AS n_users
  FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 10
), s AS (
  SELECT p.movie_id, other, round(dot / (l.length * m.length), 6) AS similarity, n_users
  FROM p JOIN l ON l.movie_id = p.movie_id JOIN l m ON m.movie_id = p.other
  WHERE l.length > 0 AND m.length > 0
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other) AS INTEGER) AS rank,
       other, similarity, n_users
FROM s WHERE similarity > 0
QUALIFY rank <= 20
"""
