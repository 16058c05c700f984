"""Splits, popularity and ranking metrics."""

import os

import pytest
from pyspark.sql import functions as F

from grist.operators import  splits
from grist.plans import recommend
from tests.conftest import data_dir

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


def test_temporal_split_cohorts_ties_and_lone_rows(spark):
    rows = []
    # 9 distinct users, so n/3 = 3 and 2n/3 = 6: users 0-2 validation, 7-8 test, 3-6 train
    rows += [(0, 1, 4.0, 100)]                                    # lone row: rank 0, train
    rows += [(1, m, 3.0, 50) for m in range(5)]                    # all tied: all train
    rows += [(2, m, 3.0, 10 * m) for m in range(6)]                # six times: last held out
    rows += [(3, m, 3.0, 10 * m) for m in range(6)]                # id exactly n/3: train only
    rows += [(4, 1, None, 5), (5, 1, 1.0, 5)]
    rows += [(6, m, 3.0, 10 * m) for m in range(6)]                # id exactly 2n/3: train only
    rows += [(7, m, 3.0, 10 * m) for m in range(6)]
    rows += [(8, 1, 2.0, 1), (8, 1, 2.0, 1)]
    df = spark.createDataFrame(rows, RATINGS)
    labelled = splits.temporal_split(df)
    got = {}
    for r in labelled.collect():
        got.setdefault(r["user_id"], []).append((r["rated_at"], r["split"]))
    assert got[0] == [(100, "train")]
    assert {s for _, s in got[1]} == {"train"}
    assert sorted(got[2]) == [(0, "train"), (10, "train"), (20, "train"), (30, "train"), (40, "train"), (50, "validation")]
    assert {s for _, s in got[3]} == {"train"} and {s for _, s in got[6]} == {"train"}
    assert sorted(got[7])[-1] == (50, "test") and [s for _, s in sorted(got[7])].count("test") == 1
    assert labelled.count() == df.count()


def test_write_splits_one_sorted_file_each(spark, scratch):
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ratings.parquet"))
    labelled = splits.temporal_split(df)
    paths = recommend.write_splits(labelled, scratch, single_file=True)
    total = 0
    for name, path in paths.items():
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        assert len(files) == 1
        part = spark.read.parquet(path)
        ids = [r["user_id"] for r in part.collect()]
        assert ids == sorted(ids)
        total += len(ids)
    assert total == df.count()
    back = recommend.read_splits(spark, paths)
    assert back.groupBy("split").count().count() == 3


def test_random_split_shares_and_repeatability(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.1"), "ratings.parquet"))
    a = splits.random_split(df, (0.6, 0.2, 0.2), 42)
    shares = {r["split"]: r["count"] / df.count() for r in a.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.6) < 0.01 and abs(shares["validation"] - 0.2) < 0.01 and abs(shares["test"] - 0.2) < 0.01
    b = splits.random_split(df, (0.6, 0.2, 0.2), 42)
    key = ["user_id", "movie_id", "rated_at", "split"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    assert a.drop("split").exceptAll(df).count() == 0 and a.count() == df.count()


def test_sample_share_and_repeatability(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.1"), "ratings.parquet"))
    s1 = splits.sample_rows(df, 0.1, 7)
    assert abs(s1.count() / df.count() - 0.1) < 0.005
    assert s1.exceptAll(splits.sample_rows(df, 0.1, 7)).count() == 0
    assert s1.exceptAll(df).count() == 0


def _metric_inputs(spark):
    recs = spark.createDataFrame(
        [(1, i + 1, m) for i, m in enumerate([1, 2, 3, 4, 5])] + [(2, i + 1, m) for i, m in enumerate([4, 5])],
        "user_id long, rank int, movie_id long",
    )
    truth = spark.createDataFrame(
        [("validation", 1, m) for m in (3, 1, 9)] + [("validation", 2, m) for m in (5, 6, 7, 8)],
        "split string, user_id long, movie_id long",
    )
    return recs, truth


def test_percent_rank_with_small_buckets_matches_brute_force(spark):
    import random

    rng = random.Random(2)
    rows = [(u, rng.randrange(50), 3.0, rng.randrange(60)) for u in range(4) for _ in range(rng.randrange(1, 40))]
    rows += [(9, 1, 3.0, t) for t in range(200)] + [(9, 2, 3.0, 5)] * 30  # one heavy user with many ties
    df = spark.createDataFrame(rows, RATINGS)
    got = {(r["user_id"], r["rated_at"]): r["p"] for r in splits.time_percent_rank(df, bucket_width=7).collect()}
    by_user = {}
    for u, _, _, t in rows:
        by_user.setdefault(u, []).append(t)
    for (u, t), p in got.items():
        times = by_user[u]
        m = len(times)
        expected = 0.0 if m == 1 else sum(1 for x in times if x < t) / (m - 1)
        assert p == pytest.approx(expected, abs=1e-12)
    assert len(got) == len({(u, t) for u, _, _, t in rows})


def test_hash_cohorts_and_parallel_split_files(spark, scratch):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ratings.parquet"))
    labelled = splits.temporal_split(df, cohorts="hash")
    per_user = labelled.groupBy("user_id").agg(F.collect_set("split").alias("s"))
    # a user's held-out rows all belong to one cohort, and every user keeps training rows
    assert per_user.where(F.array_contains("s", "validation") & F.array_contains("s", "test")).count() == 0
    assert per_user.where(~F.array_contains("s", "train")).count() == 0
    paths = recommend.write_splits(labelled, scratch, single_file=False)
    back = recommend.read_splits(spark, paths)
    assert back.count() == df.count()
    for path in paths.values():
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                ids = [r["user_id"] for r in spark.read.parquet(os.path.join(path, f)).collect()]
                assert ids == sorted(ids)


def test_held_out_times_match_percent_ranks_of_rows(spark):
    import random

    rng = random.Random(4)
    rows = [(u, rng.randrange(50), 3.0, rng.randrange(40)) for u in range(5) for _ in range(rng.randrange(1, 30))]
    rows += [(9, 2, 3.0, 5)] * 25 + [(9, 1, 3.0, t) for t in range(60)]  # many copies of one row
    df = spark.createDataFrame(rows, RATINGS)
    start = {r["user_id"]: r["held_from"] for r in splits.held_out_from(df, 0.8, bucket_width=7).collect()}
    times = {}
    for u, _, _, t in rows:
        times.setdefault(u, []).append(t)
    for u, ts in times.items():
        for t in ts:
            rank = 0.0 if len(ts) == 1 else sum(1 for x in ts if x < t) / (len(ts) - 1)
            assert (rank > 0.8) == (u in start and t >= start[u])


def test_random_draws_do_not_depend_on_the_number_of_tasks(spark):
    path = os.path.join(data_dir("sf0.1"), "ratings.parquet")
    found = []
    for size in ("128m", "1m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        df = spark.read.parquet(path)
        found.append((splits.random_split(df).collect(), splits.sample_rows(df, 0.01).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for a, b in zip(*found):
        assert sorted(map(str, a)) == sorted(map(str, b))


def test_missing_split_is_an_error_and_an_empty_one_is_not(spark, scratch):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        recommend.read_split(spark, os.path.join(scratch, "nothing-here"))
    rows = spark.createDataFrame([(1, 1, 3.0, 1)], RATINGS).selectExpr("*", "'train' AS split")
    paths = recommend.write_splits(rows, os.path.join(scratch, "splits"))
    assert [recommend.read_split(spark, paths[n]).count() for n in ("train", "validation", "test")] == [1, 0, 0]
