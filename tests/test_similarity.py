"""Min-hash signatures, LSH candidates, exact Jaccard scores and rating correlation."""

import itertools
import os
import random

import numpy
import pytest

from grist.operators import similarity
from tests.conftest import data_dir

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


def _sets_table(spark, sets):
    rows = [(u, m, 3.0, 0) for u, items in sets.items() for m in items]
    return spark.createDataFrame(rows, RATINGS)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_signatures_equal_for_equal_sets_and_repeatable(spark):
    sets = {1: {1, 2, 3}, 2: {3, 2, 1}, 3: {4, 5}}
    df = _sets_table(spark, sets)
    sig = {r["user_id"]: r["signature"] for r in similarity.minhash_signatures(df, 30, 5).collect()}
    assert sig[1] == sig[2] and sig[1] != sig[3]
    assert all(len(s) == 30 and all(0 <= v < 2**31 for v in s) for s in sig.values())
    again = {r["user_id"]: r["signature"] for r in similarity.minhash_signatures(df, 30, 5).collect()}
    assert again == sig


def test_signature_agreement_estimates_jaccard(spark):
    rng = random.Random(11)
    base = set(rng.sample(range(1, 5000), 200))
    other = set(list(base)[:150]) | set(rng.sample(range(5000, 9000), 50))
    df = _sets_table(spark, {1: base, 2: other})
    sig = {r["user_id"]: r["signature"] for r in similarity.minhash_signatures(df, 400, 3).collect()}
    agree = sum(a == b for a, b in zip(sig[1], sig[2])) / 400
    assert agree == pytest.approx(_jaccard(base, other), abs=0.08)


def test_exact_overlap_matches_brute_force(spark):
    rng = random.Random(5)
    sets = {u: set(rng.sample(range(40), rng.randrange(1, 15))) for u in range(1, 12)}
    df = _sets_table(spark, sets)
    pairs = spark.createDataFrame(list(itertools.combinations(sorted(sets), 2)), "a long, b long")
    got = {(r["a"], r["b"]): (r["overlap"], r["jaccard"]) for r in similarity.pair_overlap(pairs, df).collect()}
    for (a, b), (overlap, jac) in got.items():
        assert overlap == len(sets[a] & sets[b])
        assert jac == pytest.approx(_jaccard(sets[a], sets[b]))
    assert len(got) == 55


def test_band_candidates_agree_on_whole_bands(spark):
    sigs = spark.createDataFrame(
        [(1, [1, 2, 3, 4]), (2, [1, 2, 9, 9]), (3, [7, 7, 3, 4]), (4, [5, 6, 7, 8])], "user_id long, signature array<long>"
    )
    got = sorted(tuple(r) for r in similarity.band_candidates(sigs, 2, 2).collect())
    assert got == [(1, 2), (1, 3)]


def test_similarity_join_finds_near_copies_and_scores_exactly(spark):
    rng = random.Random(9)
    sets = {}
    for u in range(1, 21, 2):
        items = set(rng.sample(range(1, 3000), 120))
        sets[u] = items
        twin = set(items)
        for m in list(items)[:6]:
            twin.discard(m)
        sets[u + 1] = twin
    df = _sets_table(spark, sets)
    got = {(r["a"], r["b"]): r["distance"] for r in similarity.jaccard_similarity_join(df, 0.9, 5, 100).collect()}
    for u in range(1, 21, 2):
        assert (u, u + 1) in got
    for (a, b), d in got.items():
        assert d == pytest.approx(1 - _jaccard(sets[a], sets[b]))
        assert d < 0.9 and a < b
    top = similarity.top_pairs(similarity.jaccard_similarity_join(df, 0.9, 5, 100), 3).collect()
    assert len(top) == 3 and top[0]["jaccard"] >= top[1]["jaccard"] >= top[2]["jaccard"]


def test_correlation_null_cases(spark):
    ratings = spark.createDataFrame(
        [
            (1, 10, 4.0, 0), (1, 11, 2.0, 0), (1, 12, 5.0, 0), (1, 12, 3.0, 0),
            (2, 10, 5.0, 0), (2, 11, 1.0, 0), (2, 12, 4.0, 0),
            (3, 10, 3.0, 0), (3, 11, 3.0, 0),
            (4, 10, 1.0, 0),
            (5, 99, 1.0, 0), (5, 10, None, 0),
        ],
        RATINGS,
    )
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (1, 5)], "a long, b long")
    got = {(r["a"], r["b"]): (r["n"], r["corr"]) for r in similarity.pair_rating_correlation(pairs, ratings).collect()}
    # user 1's two ratings of movie 12 average to 4: x = (4, 2, 4), y = (5, 1, 4)
    assert got[(1, 2)][0] == 3 and got[(1, 2)][1] == pytest.approx(numpy.corrcoef([4, 2, 4], [5, 1, 4])[0, 1])
    assert got[(1, 3)] == (2, None)
    assert got[(1, 4)] == (1, None)
    assert got[(1, 5)] == (0, None)


def test_random_pairs_are_distinct_users_and_repeatable(spark):
    users = spark.createDataFrame([(u,) for u in range(500)], "user_id long")
    a = [tuple(r) for r in similarity.random_user_pairs(users, 100, 3).collect()]
    b = [tuple(r) for r in similarity.random_user_pairs(users, 100, 3).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 100
    assert all(x != y for x, y in a) and len({u for p in a for u in p}) == 200
    c = [tuple(r) for r in similarity.random_user_pairs(users, 100, 4).collect()]
    assert sorted(c) != sorted(a)


def test_planted_near_copies_are_found_in_the_ratings(spark):
    ratings = spark.read.parquet(os.path.join(data_dir("sf0.1"), "ratings.parquet"))
    top = similarity.top_pairs(similarity.jaccard_similarity_join(ratings, 0.9, 5, 100), 100).collect()
    assert top and top[0]["jaccard"] > 0.5
    assert sum(1 for r in top if r["b"] == r["a"] + 1 and r["jaccard"] > 0.5) >= 1


def test_hashed_set_features_count_each_movie_once(spark):
    from grist.plans import similarity as jobs

    folder = data_dir("sf0.001")
    feats = {r["user_id"]: r["features"] for r in jobs.hashed_set_features(spark, folder).collect()}
    ratings = spark.read.parquet(os.path.join(folder, "ratings.parquet"))
    sets = {}
    for r in ratings.select("user_id", "movie_id").collect():
        sets.setdefault(r["user_id"], set()).add(r["movie_id"])
    assert set(feats) == set(sets)
    for user, vec in feats.items():
        assert vec.size == 1 << 18
        assert sum(vec.values) == len(sets[user])
        assert vec.numNonzeros() <= len(sets[user])


def test_similar_versus_random_groups(spark):
    from grist.plans import similarity as jobs

    rows = {r["group"]: r for r in jobs.similar_vs_random_correlation(spark, data_dir("sf0.1")).collect()}
    assert set(rows) == {"similar", "random"}
    assert rows["random"]["n_pairs"] == 100
    for r in rows.values():
        assert 0 <= r["n_defined"] <= r["n_pairs"] <= 100
        assert r["mean_corr"] is None or -1.0 <= r["mean_corr"] <= 1.0


def test_constant_side_has_no_correlation_after_merging_partial_results(spark):
    ratings = [(1, m, 3.1, 0) for m in range(400)] + [(2, m, 1.0 + m % 5, 0) for m in range(400)]
    df = spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at long").repartition(16)
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for k, v in keys.items():
        spark.conf.set(k, v)
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    assert similarity.pair_rating_correlation(pairs, df).first()["corr"] is None
    for k in keys:
        spark.conf.unset(k)


def test_users_of_one_popular_movie_are_compared_in_several_tasks(spark, monkeypatch):
    rng = random.Random(4)
    sets = {u: {1} | set(rng.sample(range(2, 60), rng.randrange(12, 30))) for u in range(1, 40)}
    df = _sets_table(spark, sets)
    monkeypatch.setattr(similarity, "USERS_PER_BLOCK", 10)
    monkeypatch.setattr(similarity, "ITEMS_AT_ONCE", 16)
    found = similarity.jaccard_similarity_join(df, 0.8, 5, 10)
    assert found.rdd.getNumPartitions() == 10
    candidates = similarity.band_candidates(similarity.minhash_signatures(df, 5, 7), 5, 1)
    near = {(r["a"], r["b"]): (r["overlap"], r["jaccard"]) for r in similarity.pair_overlap(candidates, df).collect() if 1 - r["jaccard"] < 0.8}
    assert near and {(r["a"], r["b"]): (r["overlap"], r["jaccard"]) for r in found.collect()} == near
