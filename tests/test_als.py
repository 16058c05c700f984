"""Latent-factor model properties on a complete low-rank matrix."""

import random

import numpy
import pytest
from pyspark.sql import functions as F
from grist.plans import als as jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def low_rank(spark):
    rng = random.Random(1)
    users = [[rng.uniform(0.2, 1.0), rng.uniform(0.2, 1.0)] for _ in range(40)]
    items = [[rng.uniform(0.5, 2.0), rng.uniform(0.5, 2.0)] for _ in range(30)]
    rows = [(u, i, float(numpy.dot(users[u], items[i])), 0) for u in range(40) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    held = df.where((F.col("user_id") * 31 + F.col("movie_id") * 17) % 5 == 0)
    train = df.exceptAll(held)
    return train, held


def test_train_from_path_and_evaluate_saved_model(spark, low_rank, scratch):
    train, held = low_rank
    train_path, valid_path, test_path = (f"{scratch}/{n}" for n in ("train", "validation", "test"))
    train.write.parquet(train_path)
    held.where("user_id % 2 = 0").write.parquet(valid_path)
    held.where("user_id % 2 = 1").write.parquet(test_path)
    model_path = f"{scratch}/model"
    seconds = jobs.train_and_save(spark, train_path, model_path)
    assert seconds > 0
    report = {r["split"]: r for r in jobs.evaluate_als_from(spark, model_path, valid_path, test_path, k=10).collect()}
    assert set(report) == {"validation", "test"}
    assert report["validation"]["n_users"] == 20 and report["test"]["n_users"] == 20
    for r in report.values():
        for m in ("map_at_k", "ndcg_at_k", "precision_at_k"):
            assert 0.0 <= r[m] <= 1.0


def labelled(low_rank, spark):
    train, held = low_rank
    half = F.when(F.col("user_id") < 20, "validation").otherwise("test")
    unknown = spark.createDataFrame([(900, 1, 3.0, 0), (901, 2, None, 0)], train.schema)
    silent = spark.createDataFrame([(901, 3, None, 0)], train.schema)  # no rating to learn from
    return (
        train.unionByName(silent).withColumn("split", F.lit("train"))
        .unionByName(held.withColumn("split", half)).unionByName(unknown.withColumn("split", F.lit("test")))
    )


def test_heldout_rankings_of_a_data_folder(spark):
    """A small model is enough: which rows appear does not depend on its size."""
    folder = data_dir("sf0.001")
    found = jobs.als_rank_heldout(spark, folder, rank=5)
    assert found.columns == ["user_id", "rnk", "movie_id", "prediction"]
    rows = jobs.labelled_ratings(spark, folder).collect()
    users, movies = ({r[c] for r in rows if r.split == "train" and r.rating is not None} for c in ("user_id", "movie_id"))
    expected = {(r.user_id, r.movie_id) for r in rows if r.split == "validation" and r.user_id in users and r.movie_id in movies}
    assert {(r.user_id, r.movie_id) for r in found.collect()} == expected and expected
