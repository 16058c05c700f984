"""Latent-factor recommender jobs: fit, save and reload, predict, recommend, tune, evaluate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import als, intervals, metrics, popularity
from grist.plans.recommend import BETA, labelled_ratings, read_split, read_splits, split_ratings_to
from grist.session import materialize, scratch_path

log = logging.getLogger(__name__)

RANK, MAX_ITER, REG, SEED, K = 200, 15, 0.01, 42, 100
RANKS, REGS = (10, 50, 100, 200), (0.01, 0.1, 1.0)


def _train(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == "train")


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of a rank-200 non-negative ALS model fitted on the training split."""
    model = als.fit(_train(labelled_ratings(spark, data_dir)), RANK, MAX_ITER, REG, SEED)
    return als.factor_rows(model)


def train_and_save(spark: SparkSession, train_path: str, model_path: str) -> float:
    """Read the train dataset from ``train_path``, fit the model and save it at
    ``model_path`` (replacing any model there). Returns the training time in seconds."""
    train = read_split(spark, train_path)
    model, seconds = als.timed_fit(train, rank=RANK, max_iter=MAX_ITER, reg=REG, seed=SEED)
    log.info("ALS training took %.1f s", seconds)
    als.save(model, model_path)
    return seconds


def als_train_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings to datasets, train from the train dataset, save the model and return
    the factors of the model as loaded back from disk."""
    paths = split_ratings_to(spark, f"{data_dir.rstrip('/')}/ratings.parquet", scratch_path(spark, "als-splits"))
    model_path = scratch_path(spark, "als-model")
    train_and_save(spark, paths["train"], model_path)
    return als.factor_rows(als.load(model_path))


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model for the validation rows it can score."""
    labelled = labelled_ratings(spark, data_dir, materialize=True)
    model = als.fit(_train(labelled), RANK, MAX_ITER, REG, SEED)
    valid = labelled.where(F.col("split") == "validation").select("user_id", "movie_id", "rating")
    return als.predict(model, valid).select("user_id", "movie_id", "rating", "prediction")


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred best-scored movies for every held-out user that has factors."""
    labelled = labelled_ratings(spark, data_dir, materialize=True)
    model = als.fit(_train(labelled), RANK, MAX_ITER, REG, SEED)
    users = labelled.where(F.col("split").isin("validation", "test")).select("user_id").distinct()
    return als.recommend(model, users, K)


def als_rank_heldout(spark: SparkSession, data_dir: str, rank: int = RANK) -> DataFrame:
    """Each validation user's own held-out movies, ranked by the rating that the model predicts."""
    labelled = labelled_ratings(spark, data_dir, materialize=True)
    model = als.fit(_train(labelled), rank, MAX_ITER, REG, SEED)
    return als.rank_candidates(model, labelled.where(F.col("split") == "validation"), K)


def als_grid_search(spark: SparkSession, data_dir: str, ranks=RANKS, regs=REGS) -> DataFrame:
    """RMSE and ranking metrics on validation data for each (rank, reg_param) setting."""
    labelled = labelled_ratings(spark, data_dir, materialize=True)
    valid = labelled.where(F.col("split") == "validation")
    top = metrics.top_rated_items(valid, K)
    truth = top.select(F.lit("validation").alias("split"), "user_id", "movie_id").distinct()
    rows = als.grid_search(_train(labelled), valid.select("user_id", "movie_id", "rating"), truth, ranks, regs, 5, K, SEED)
    schema = ("rank int, reg_param double, rmse double, map double, map_at_k double, precision_at_k double, "
              "ndcg_at_k double, recall_at_k double, selected boolean")
    cols = ["rank", "reg_param", "rmse", "map", "map_at_k", "precision_at_k", "ndcg_at_k", "recall_at_k", "selected"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def compared_users(labelled: DataFrame, model: als.FactorModel, k: int = K) -> DataFrame:
    """Ranking metrics of every test user whom the model knows, once for the model's ``k`` best
    movies and once for the popular ones: ``model`` ('als' or 'popularity'), user and metrics."""
    truth = metrics.ground_truth_items(labelled, ["test"])
    trained = _train(labelled).where(F.col("rating").isNotNull()).select("user_id").distinct()
    users = materialize(truth.select("split", "user_id").distinct().join(trained, "user_id", "left_semi"), "test-users")
    top = popularity.top_popular_items(popularity.item_popularity(_train(labelled), beta=BETA), k)
    hits = {
        "als": metrics.hits_of_user_lists(truth, als.recommend(model, users, k)),
        "popularity": metrics.hits_of_shared_list(truth, top),
    }
    scored = [metrics.user_metrics(found, truth, k, evaluated=users).withColumn("model", F.lit(name)) for name, found in hits.items()]
    return scored[0].unionByName(scored[1])


def tune_and_compare(spark: SparkSession, labelled: DataFrame, model_path: str, ranks=RANKS, regs=REGS, max_iter: int = MAX_ITER) -> DataFrame:
    """Choose the setting with the lowest validation error, fit it anew on the train rows, save
    that model at ``model_path``, and compare it with the popular movies on the test users.

    Settings are compared by short fits of 5 iterations. Test rows are only read for the
    comparison, when the model is saved already.
    """
    valid = labelled.where(F.col("split") == "validation").select("user_id", "movie_id", "rating")
    tried = als.grid_search(_train(labelled), valid, None, ranks, regs, 5, K, SEED)
    best = next((row for row in tried if row["selected"]), tried[0])  # without validation rows, the first
    log.info("chosen: rank %d, regularisation %g", best["rank"], best["reg_param"])
    als.save(als.fit(_train(labelled), best["rank"], max_iter, best["reg_param"], SEED), model_path)
    names = ["map_at_k", "precision_at_k", "ndcg_at_k"]
    means = compared_users(labelled, als.load(model_path)).groupBy("model").agg(F.count("*").alias("n_users"), *(F.avg(m).alias(m) for m in names))
    chosen = [F.when(F.col("model") == "als", F.lit(best[c])).cast(t).alias(c) for c, t in (("rank", "int"), ("reg_param", "double"))]
    return means.select("model", *chosen, "n_users", *names)


def tuned_recommender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the recommender, refit and save the best setting, and compare it with the popularity
    baseline on the same test users."""
    return tune_and_compare(spark, labelled_ratings(spark, data_dir, materialize=True), scratch_path(spark, "tuned-model"))


def compare_with_popularity(labelled: DataFrame, model: als.FactorModel, draws: int = 2000, k: int = K) -> DataFrame:
    """Per metric: the means of the model and of the popular movies over the same test users, and
    their difference with its 95 % confidence interval."""
    names = ["map_at_k", "precision_at_k", "ndcg_at_k"]
    of = lambda model, m: F.max(F.when(F.col("model") == model, F.col(m)))
    users = compared_users(labelled, model, k).groupBy("user_id").agg(*(of(x, m).alias(f"{x}_{m}") for x in ("als", "popularity") for m in names))
    users = materialize(users.withColumns({m: F.col(f"als_{m}") - F.col(f"popularity_{m}") for m in names}), "compared-users")
    means = [F.struct(F.lit(m).alias("metric"), F.count("*").alias("n_users"), F.avg(f"als_{m}").alias("als"), F.avg(f"popularity_{m}").alias("popularity")) for m in names]
    rows = users.agg(F.array(*means).alias("rows")).select(F.inline("rows")).where("n_users > 0")
    return rows.join(intervals.mean_intervals(users, names, draws, SEED), "metric").select(
        "metric", "n_users", "als", "popularity", (F.col("als") - F.col("popularity")).alias("difference"), "low", "high"
    )


def als_vs_popularity_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the latent-factor recommender beats the popularity baseline on test users, with a
    confidence interval per metric."""
    labelled = labelled_ratings(spark, data_dir, materialize=True)
    return compare_with_popularity(labelled, als.fit(_train(labelled), RANK, MAX_ITER, REG, SEED))


def evaluate_als_from(spark: SparkSession, model_path: str, valid_path: str, test_path: str, k: int = K) -> DataFrame:
    """Load a saved model and report MAP@k, NDCG@k and precision@k of its top ``k`` lists
    on the validation and test datasets, against the same truth as the popularity baseline."""
    model = als.load(model_path)
    heldout = read_splits(spark, {"validation": valid_path, "test": test_path})
    truth = metrics.ground_truth_items(heldout)
    recs = als.recommend(model, heldout.select("user_id").distinct(), k)
    evaluated = truth.select("split", "user_id").distinct().join(recs.select("user_id").distinct(), "user_id")
    per_user = metrics.user_metrics(metrics.hits_of_user_lists(truth, recs), truth, k, evaluated=evaluated)
    return metrics.summarize(per_user, ["map_at_k", "ndcg_at_k", "precision_at_k"])


def evaluate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, train and save a model, then evaluate it from the saved files."""
    paths = split_ratings_to(spark, f"{data_dir.rstrip('/')}/ratings.parquet", scratch_path(spark, "als-eval-splits"))
    model_path = scratch_path(spark, "als-eval-model")
    train_and_save(spark, paths["train"], model_path)
    return evaluate_als_from(spark, model_path, paths["validation"], paths["test"])
