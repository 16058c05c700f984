"""Word counts, title parsing and basket co-occurrence on small hand-made tables."""

import pytest

from grist.operators import baskets, text


def test_word_count_tokens_and_normalisation(spark):
    lines = spark.createDataFrame(
        [("--Don't!",), ("***",), ("“Hi”",), ("one two",), ("",), ("   ",), ("A\ta a",), ("x\x1cy",)],
        "value string",
    )
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got == {"don't": 1, "": 1, "“hi”": 1, "one": 1, "two": 1, "a": 3, "x": 1, "y": 1}


def test_word_count_can_drop_empty_words(spark):
    lines = spark.createDataFrame([("*** ok ...",)], "value string")
    assert {r["word"] for r in text.word_count(lines, drop_empty=True).collect()} == {"ok"}


def test_titles_by_year_genre_edge_cases(spark):
    movies = spark.createDataFrame(
        [
            (1, "Dust, The (Polvo) (1971)", "Western"),
            (2, "Dust, The (Polvo) (1971)", "Western|Drama"),
            (3, "No Year", "Western"),
            (4, "Trailing (1980) ", "Western"),
            (5, "Range (1999-2001)", "Sci-Fi|Sci-Fi"),
            (6, "Other (1990)", "Comedy"),
            (7, "western (1990)", "western"),
        ],
        "movie_id long, title string, genres string",
    )
    got = sorted(tuple(r) for r in text.titles_by_year_genre(movies).collect())
    assert got == [(1971, "Western", 1), (2001, "Sci-Fi", 1)]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_id string, date string, item string")


def test_pair_counts_dedupe_items_and_skip_single_baskets(spark):
    # made-up shopping baskets for the test
    rows = _rows(spark, [
        ("u1", "d1", "milk"), ("u1", "d1", "milk"), ("u1", "d1", "bread"),
        ("u2", "d1", "milk"), ("u2", "d1", "bread"), ("u2", "d1", "eggs"),
        ("u3", "d1", "milk"),
        ("u4", "d2", "milk "), ("u4", "d2", "bread"),
    ])
    got = {(r["item"], r["other"]): r["n"] for r in baskets.item_pair_counts(rows).collect()}
    assert got[("milk", "bread")] == 2 and got[("bread", "milk")] == 2
    assert got[("milk", "eggs")] == 1 and got[("eggs", "milk")] == 1
    assert got[("milk ", "bread")] == 1
    assert ("milk", "milk") not in got
    assert all(got[(b, a)] == n for (a, b), n in got.items())


def test_top_partner_ties_go_to_smallest_name(spark):
    rows = _rows(spark, [
        ("u1", "d1", "a"), ("u1", "d1", "c"),
        ("u2", "d1", "a"), ("u2", "d1", "b"),
        ("u3", "d1", "solo"),
    ])
    got = {r["item"]: (r["other"], r["n"]) for r in baskets.top_cooccurring_item(rows).collect()}
    assert got == {"a": ("b", 1), "b": ("a", 1), "c": ("a", 1)}


def test_top_partner_matches_brute_force(spark):
    import itertools
    import random

    rng = random.Random(3)
    data = [(f"u{rng.randrange(6)}", f"d{rng.randrange(3)}", f"i{rng.randrange(8)}") for _ in range(120)]
    baskets_by_key = {}
    for u, d, i in data:
        baskets_by_key.setdefault((u, d), set()).add(i)
    counts = {}
    for items in baskets_by_key.values():
        for a, b in itertools.permutations(items, 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = {}
    for (a, b), n in counts.items():
        best = expected.get(a)
        if best is None or n > best[1] or (n == best[1] and b < best[0]):
            expected[a] = (b, n)
    got = {r["item"]: (r["other"], r["n"]) for r in baskets.top_cooccurring_item(_rows(spark, data)).collect()}
    assert got == expected


def _brute_best(data):
    import itertools

    baskets_by_key = {}
    for u, d, i in data:
        baskets_by_key.setdefault((u, d), set()).add(i)
    counts = {}
    for items in baskets_by_key.values():
        for a, b in itertools.permutations(items, 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    best = {}
    for (a, b), n in counts.items():
        cur = best.get(a)
        if cur is None or n > cur[1] or (n == cur[1] and b < cur[0]):
            best[a] = (b, n)
    return best


@pytest.mark.parametrize("seed", [8, 9, 10])
def test_heavy_baskets_give_the_same_partners(spark, seed):
    import random

    rng = random.Random(seed)
    data = [(f"u{rng.randrange(8)}", f"d{rng.randrange(3)}", f"i{rng.randrange(30)}") for _ in range(150)]
    # three oversized baskets sharing some items, and a copy of one of them
    data += [("hot", "d0", f"i{k}") for k in range(0, 30, 2)]
    data += [("hot", "d1", f"i{k}") for k in range(0, 30, 3)]
    data += [("hot", "d2", f"i{k}") for k in range(5, 25)]
    data += [("hot2", "d2", f"i{k}") for k in range(5, 25)]
    data += [("hot", "d0", "x-only-heavy"), ("hot", "d0", "i0")]
    rows = _rows(spark, data)
    expected = _brute_best(data)
    got = {r["item"]: (r["other"], r["n"]) for r in baskets.top_cooccurring_item(rows).collect()}
    assert got == expected
