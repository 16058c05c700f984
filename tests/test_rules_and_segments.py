"""Association rules against all combinations, and the properties of user segments."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from grist.operators import rules, segments
from grist.plans import similarity as similarity_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def all_rules(rows, share):
    baskets = defaultdict(set)
    for user, date, item in rows:
        baskets[user, date].add(item)
    n, counts = len(baskets), Counter()
    frequent = {i for i, c in Counter(i for b in baskets.values() for i in b).items() if c >= share * n - 1e-9}
    for items in baskets.values():
        kept = sorted(items & frequent)
        for size in range(1, len(kept) + 1):
            counts.update(combinations(kept, size))
    out = []
    for found, c in counts.items():
        if len(found) > 1 and c >= share * n - 1e-9:
            for item in found:
                others = tuple(i for i in found if i != item)
                out.append((list(others), item, c, c / n, c / counts[others], c / counts[others] / (counts[item,] / n)))
    return out


@pytest.mark.parametrize("share, baskets", [(0.01, 700), (0.07, 100), (0.5, 9), (1.0, 3)])
def test_rules_match_all_combinations(spark, share, baskets):
    """700 baskets at 1 % and 100 at 7 % need exactly 7, where rounding could ask for 8."""
    rng = random.Random(baskets)
    items = ["tea", "tea ", "Tea", "éclair", "b", "\U0001f600", "milk", "zz"] + [f"i{i}" for i in range(20)]
    rows = [(f"u{b % 50}", f"d{b // 50}", i) for b in range(baskets) for i in rng.choices(items, [2 ** -(j / 3) for j in range(28)], k=rng.randint(1, 6))]
    rows += [(f"u{b % 50}", f"d{b // 50}", i) for b in range(baskets if share == 1.0 else 0) for i in ("tea", "b")]
    got = rules.association_rules(spark.createDataFrame(rows + rows[:40], "user_id string, date string, item string").repartition(5), share)
    assert got.columns == ["antecedent", "consequent", "n", "support", "confidence", "lift"]
    expected = all_rules(rows, share)
    assert expected or share == 0.5
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_rules_of_an_empty_table(spark):
    assert rules.association_rules(spark.createDataFrame([], "user_id string, date string, item string")).collect() == []


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def mean(vectors):
    return [sum(x) / len(vectors) for x in zip(*vectors)]


def test_segments_of_a_data_folder(spark):
    folder = data_dir("sf0.01")
    genres = {r.movie_id: r.genres.split("|") for r in spark.read.parquet(f"{folder}/movies.parquet").collect()}
    names = sorted({g for gs in genres.values() for g in gs})
    rated = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/ratings.parquet").collect():
        if r.movie_id in genres:
            rated[r.user_id].add(r.movie_id)
    profiles = {u: tuple(sum(g in genres[m] for m in ms) / len(ms) for g in names) for u, ms in rated.items()}
    found = similarity_jobs.user_segments(spark, folder)
    assert found.columns == ["user_id", "n_movies", "segment"]
    rows = found.collect()
    assert {r.user_id: r.n_movies for r in rows} == {u: len(ms) for u, ms in rated.items()}
    members = defaultdict(list)
    for r in rows:
        members[r.segment].append(profiles[r.user_id])
    assert set(members) <= set(range(10)) and len(members) > 1
    assert len({(profiles[r.user_id], r.segment) for r in rows}) == len(set(profiles.values()))  # equal profiles stay together
    centres = {s: mean(vectors) for s, vectors in members.items()}
    near = sum(squared(v, centres[s]) <= min(squared(v, c) for c in centres.values()) + 1e-12 for s, vs in members.items() for v in vs)
    assert near >= 0.9 * len(rows)
    middle = mean(list(profiles.values()))
    within = sum(squared(v, centres[s]) for s, vs in members.items() for v in vs)
    assert within <= 0.8 * sum(squared(v, middle) for v in profiles.values())
    assert {tuple(r) for r in similarity_jobs.user_segments(spark, folder).collect()} == {tuple(r) for r in rows}


def test_segments_don_t_depend_on_the_order_of_rows(spark):
    rng = random.Random(4)
    movies = spark.createDataFrame([(m, rng.choice(["A|B", "B", "C|D|A", "(no genres listed)", "D"])) for m in range(60)], "movie_id long, genres string")
    rows = [(u, rng.randrange(70)) for u in range(400) for _ in range(rng.randint(1, 6))]
    results = []
    for parts in (1, 7):
        rng.shuffle(rows)
        ratings = spark.createDataFrame(rows + rows[:9], "user_id long, movie_id long").repartition(parts)
        results.append({tuple(r) for r in segments.segment_profiles(segments.genre_profiles(ratings, movies), 4, 7).select("user_id", "segment").collect()})
    assert results[0] == results[1]


def test_segments_of_few_or_no_users(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B")], "movie_id long, genres string")
    ratings = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "user_id long, movie_id long")
    found = segments.segment_profiles(segments.genre_profiles(ratings, movies)).collect()
    assert {r.user_id for r in found} == {1, 2} and len({r.segment for r in found}) == 2
    for none in (ratings.limit(0), ratings.where("user_id = 3")):
        assert segments.segment_profiles(segments.genre_profiles(none, movies)).collect() == []
