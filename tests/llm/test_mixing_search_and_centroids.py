"""Mixing, ranked search and clustering against brute-force versions. All rows are made up."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grist.llm import centroids, lexical_search, mixing
from tests.conftest import data_dir

WORDS = "river stone cloud the a of Fox fox ist Straße naïve 42 tree bird".split()


def filled_targets(sizes, weights, share, most):
    """Targets by handing out what is above the limits again and again."""
    left, open_, targets = share * sum(sizes.values()), set(sizes), dict.fromkeys(sizes, 0.0)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = sum(max(0, targets[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if targets[s] >= most * sizes[s]:
                targets[s] = most * sizes[s]
                open_.discard(s)
    return targets


def mixed(spark, rows, share, most=2):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string, hash int, s string").repartition(3)
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.coalesce(F.length("source"), F.lit(2)))
    return mixing.mix_sources(docs, mixing.fair_targets(sources, share, most)).collect()


@pytest.mark.parametrize("share", [0.0, 0.4, 1.5, 2.0, 3.0])
def test_sources_come_as_near_to_their_targets_as_one_document_allows(spark, share):
    draw = np.random.default_rng(3)
    names = ["aaaa", "b", "cc", None, "empty"]
    rows = [(i, names[int(draw.choice(4, p=[0.7, 0.2, 0.05, 0.05]))], int(draw.integers(0, 90)), "x", i, "y") for i in range(3000)]
    rows += [(9001, "empty", 0, "x", 1, "y"), (9002, "empty", None, "x", 1, "y"), rows[0], rows[0]]
    got = mixed(spark, rows, share)
    assert len(got) == len(rows)
    sizes = Counter()
    for _, source, size, *_ in rows:
        sizes[source] += size or 0
    expected = filled_targets(sizes, {s: len(s) if s else 2 for s in sizes}, share, 2)
    taken = Counter()
    for row in got:
        taken[row.source] += (row["size"] or 0) * row.copies
        assert 0 <= row.copies <= 2 and row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 3 * 90 / 2  # the repeated row goes as one


def test_larger_mixes_hold_all_of_smaller_ones_and_reruns_agree(spark):
    rows = [(i, "ab"[i % 7 == 0], i % 50, None, None, None) for i in range(2000)]
    copies = [{r.doc_id: r.copies for r in mixed(spark, rows, share)} for share in (0.3, 0.9, 0.9, 1.4)]
    assert copies[1] == copies[2]
    for less, more in zip(copies, copies[1:]):
        assert all(less[i] <= more[i] for i in less)


def test_an_empty_table_and_sources_without_target(spark):
    assert mixed(spark, [], 1.5) == []
    docs = spark.createDataFrame([(1, "a", 5)], "doc_id long, source string, size long")
    none = spark.createDataFrame([], "source string, source_size long, target double")
    assert [tuple(r) for r in mixing.mix_sources(docs, none).collect()] == [(1, "a", 5, None, None, 0)]


def test_words_are_counted_between_ascii_white_space(spark):
    texts = ["", None, " \t\n\v\f\r ", "one", " a  b c\nd\x00 ", "w " * 50000, "x" * 100000]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.word_count(F.col("t"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_the_mix_of_a_data_folder(spark):
    folder = data_dir("sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
    sizes, largest = Counter(), Counter()
    for r in rows:
        sizes[r.source] += words[r.doc_id]
        largest[r.source] = max(largest[r.source], words[r.doc_id])
    order = sorted(sizes, key=lambda s: (s is None, s))
    targets = filled_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    result = mixing.mixed_documents(spark, folder)
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    source, taken = {r.doc_id: r.source for r in rows}, Counter()
    for r in result.collect():
        assert r["size"] == words[r.doc_id] and r.taken <= 2 * r["size"] and r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 for s in sizes)


def ranked(docs, queries, k):
    """Every document scored against every query, as plain Python."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counts = [(i, Counter(split(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total, held = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for i, text in queries:
        asked[i].update(split(text))
    out = []
    for query, terms in asked.items():
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores += [(-score, i)] if score else []
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k, batch", [(1, 10), (3, 64), (10, 10000)])
def test_search_matches_scoring_everything(spark, k, batch):
    draw = np.random.default_rng(k)
    share = 1 / np.arange(1, len(WORDS) + 1)
    text = lambda n: " ".join(draw.choice(WORDS, n, p=share / share.sum()))
    docs = [(i * 7 % 1009, text(int(draw.integers(1, 40)))) for i in range(700)]
    docs += [(2000, None), (2001, ""), (2002, " -- "), (2003, "the " * 5000), (2004, "rare,Rare;RARE"), (2005, "rare"), (2005, "rare"), (2006, "Ä ä")]
    queries = [(i, text(5)) for i in range(20)] + [(50, "rare the"), (51, None), (52, "?"), (53, "unseen"), (54, "Ä"), (55, "the the fox"), (56, "stone"), (56, "cloud")]
    left = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(4)
    right = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = [tuple(r) for r in lexical_search.rank_documents(left, right, k).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(got) == ranked(docs, queries, k)


def test_search_in_several_passes_and_in_empty_tables(spark, monkeypatch):
    docs, queries = [(i, WORDS[i % 9] + " the") for i in range(50)], [(i, WORDS[i]) for i in range(9)]
    left, right = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    assert sorted(tuple(r) for r in lexical_search.rank_documents(left, right, 5).collect()) == ranked(docs, queries, 5)
    for a, b in [(left.limit(0), right), (left, right.limit(0))]:
        assert lexical_search.rank_documents(a, b).collect() == []


def test_the_best_documents_of_a_data_folder(spark):
    folder = data_dir("sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()] for t, i in [("documents", "doc_id"), ("benchmark", "item_id")])
    result = lexical_search.benchmark_neighbours(spark, folder)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in result.collect()) == ranked(docs, items, 10)


def clustered(vectors, k, rounds):
    """Plain Lloyd rounds in Python integers."""
    first = sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centres = [list(v) for _, v in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in vectors:
            groups[nearest(v)[1]].append(v)
        for i, members in groups.items():
            centres[i] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, *nearest(v)[::-1]) for i, v in vectors), centres


@pytest.mark.parametrize("spread", [1, 1e5])
def test_clusters_match_plain_rounds(spark, spread):
    """Also where values lie too far apart for one table of all values between them."""
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=3) * spread).tolist()) for i in range(300)]
    rows += [rows[0], (400, rows[1][1]), (401, [0.5, 0.5, 0.5]), (401, [-0.5, 0.0, 0.1])]
    odd = [(500, None), (501, []), (502, [1.0, 2.0]), (503, [1.0, None, 2.0]), (504, [1.0, math.nan, 0.0]), (505, [math.inf, 0.0, 0.0]), (506, [0.0] * 4)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, id int, v string").repartition(3)
    vectors = centroids.integer_vectors(table, 3, 256)
    found, centres = centroids.cluster_vectors(vectors, 7, 4)
    expected, expected_centres = clustered([(i, [math.floor(256 * x) for x in v]) for i, v in rows], 7, 4)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert centres.tolist() == expected_centres


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    vectors = centroids.integer_vectors(table, 2, 256)
    assert sorted(r.distance for r in centroids.cluster_vectors(vectors, 5, 2)[0].collect()) == [0, 0]
    assert centroids.cluster_vectors(vectors.limit(0), 5, 2)[0].collect() == []


def test_the_clusters_of_a_data_folder(spark):
    folder = data_dir("sf0.001")
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and len(r.embedding) == 64]
    expected, centres = clustered(rows, 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    sums = Counter()
    for _, cluster, distance in expected:
        sums[cluster] += distance
    result = centroids.clustered_embeddings(spark, folder)
    assert result.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in result.collect()) == [(i, c, d, sums[c], sums.total(), digests[c]) for i, c, d in expected]
