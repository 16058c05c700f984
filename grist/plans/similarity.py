"""User-similarity jobs over the ratings table."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.hashing import hash_family
from grist.operators import segments, similarity
from grist.session import materialize
from grist.sources.sinks import write_parquet
from grist.sources.tables import read_table

MIN_ITEMS = 100
NUM_PERM = 30
BANDS = 6
SEED = 1


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten segments of users with a similar taste, by the genres of the movies they rated."""
    profiles = segments.genre_profiles(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
    return segments.segment_profiles(materialize(profiles, "genre-profiles"), 10, 42).select("user_id", "n_movies", "segment")


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's set of rated movies, for users with more than 100 movies."""
    return similarity.user_item_sets(read_table(spark, data_dir, "ratings"), MIN_ITEMS)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 30-value min-hash signature of every user's movie set."""
    return similarity.minhash_signatures(read_table(spark, data_dir, "ratings"), NUM_PERM, SEED)


def hashed_set_features(spark: SparkSession, data_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """Each user's movie set hashed into a sparse count vector of ``num_features`` slots."""
    sets = similarity.user_item_sets(read_table(spark, data_dir, "ratings"), 0)
    tokens = sets.select("user_id", F.transform("movie_ids", lambda m: m.cast("string")).alias("tokens"))
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features).transform(tokens).select("user_id", "features")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of heavy users whose signatures agree on one of 6 bands of 5 values."""
    return similarity.lsh_candidate_pairs(read_table(spark, data_dir, "ratings"), MIN_ITEMS, NUM_PERM, BANDS, SEED)


def jaccard_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of heavy users within Jaccard distance 0.9, from 5 one-hash tables."""
    ratings = read_table(spark, data_dir, "ratings")
    return similarity.jaccard_similarity_join(ratings, 0.9, 5, MIN_ITEMS, materialize=True).select("a", "b", "distance")


def top_similar_pairs_to(spark: SparkSession, ratings_path: str, out_path: str, k: int = 100) -> DataFrame:
    """Read ratings from ``ratings_path``, find the ``k`` most similar heavy-user pairs by
    Jaccard similarity, write them as Parquet at ``out_path`` and return them."""
    ratings = spark.read.parquet(ratings_path)
    pairs = similarity.top_pairs(similarity.jaccard_similarity_join(ratings, 0.9, 5, MIN_ITEMS, materialize=True), k, "jaccard")
    write_parquet(pairs, out_path)
    return spark.read.parquet(out_path)


def top_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most similar pairs of heavy users by Jaccard similarity."""
    ratings = read_table(spark, data_dir, "ratings")
    return similarity.top_pairs(similarity.jaccard_similarity_join(ratings, 0.9, 5, MIN_ITEMS, materialize=True), 100, "jaccard")


def top_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred LSH candidate pairs sharing the most movies. The heavy users' distinct
    movies are written once and feed both the signatures and the exact overlaps."""
    ratings = read_table(spark, data_dir, "ratings")
    items = materialize(similarity.heavy_user_items(ratings, MIN_ITEMS), "heavy-user-items")
    signatures = similarity.minhash_signatures(items, NUM_PERM, SEED)
    candidates = similarity.band_candidates(signatures, BANDS, NUM_PERM // BANDS)
    return similarity.top_pairs(similarity.pair_overlap(candidates, items), 100, "overlap")


def random_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded control group of 100 pairs of different users."""
    return similarity.random_user_pairs(read_table(spark, data_dir, "ratings"), 100, 42)


def similar_vs_random_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating correlation of the most similar pairs against random pairs: per group,
    the number of pairs, how many have a defined correlation, and their mean."""
    ratings = read_table(spark, data_dir, "ratings")
    similar = similarity.top_pairs(similarity.jaccard_similarity_join(ratings, 0.9, 5, MIN_ITEMS, materialize=True), 100, "jaccard")
    pairs = similar.select(F.lit("similar").alias("group"), "a", "b").unionByName(
        similarity.random_user_pairs(ratings, 100, 42).select(F.lit("random").alias("group"), "a", "b")
    )
    corr = similarity.pair_rating_correlation(pairs.select("a", "b").distinct(), ratings)
    return (
        pairs.join(corr, ["a", "b"], "left")
        .groupBy("group")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.count("corr").alias("n_defined"), F.avg("corr").alias("mean_corr"))
    )


# ---- SQL statements of the same results ---------------------------------------------------
# The hash family is the seeded one the jobs use, written out as a VALUES list.

def _family_values(num_perm: int, seed: int) -> str:
    return ", ".join(f"({j}, {a}, {b})" for j, (a, b) in enumerate(hash_family(num_perm, seed)))


_ITEM_KEY = "((movie_id % 2147483647) + 2147483647) % 2147483647"

USER_ITEM_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids, CAST(count(DISTINCT movie_id) AS INTEGER) AS n_items
FROM ratings GROUP BY user_id HAVING count(DISTINCT movie_id) > 100
"""

MINHASH_SIGNATURES_SQL = f"""
WITH k AS (SELECT user_id, {_ITEM_KEY} AS x FROM ratings),
f(j, a, b) AS (VALUES {_family_values(NUM_PERM, SEED)}),
h AS (SELECT user_id, j, min((a * x + b) % 2147483647) AS v FROM k, f GROUP BY user_id, j)
SELECT user_id, list(v ORDER BY j) AS signature FROM h GROUP BY user_id
"""

LSH_CANDIDATE_PAIRS_SQL = f"""
WITH heavy AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT movie_id) > 100),
k AS (SELECT user_id, {_ITEM_KEY} AS x FROM ratings WHERE user_id IN (SELECT user_id FROM heavy)),
f(j, a, b) AS (VALUES {_family_values(NUM_PERM, SEED)}),
h AS (SELECT user_id, j, min((a * x + b) % 2147483647) AS v FROM k, f GROUP BY user_id, j),
bands AS (SELECT user_id, j // 5 AS band, list(v ORDER BY j) AS key FROM h GROUP BY user_id, j // 5)
SELECT DISTINCT x.user_id AS a, y.user_id AS b
FROM bands x JOIN bands y ON x.band = y.band AND x.key = y.key AND x.user_id < y.user_id
"""

_PAIR_SCORES = """
items AS (SELECT DISTINCT user_id, movie_id FROM ratings),
sizes AS (SELECT user_id, count(*) AS n FROM items GROUP BY user_id),
ov AS (
  SELECT c.a, c.b, count(ib.movie_id) AS overlap
  FROM cand c JOIN items ia ON ia.user_id = c.a
  LEFT JOIN items ib ON ib.user_id = c.b AND ib.movie_id = ia.movie_id
  GROUP BY c.a, c.b
),
scored AS (
  SELECT ov.a, ov.b, CAST(ov.overlap AS INTEGER) AS overlap,
         ov.overlap / (sa.n + sb.n - ov.overlap) AS jaccard
  FROM ov JOIN sizes sa ON sa.user_id = ov.a JOIN sizes sb ON sb.user_id = ov.b
)
"""

_JACCARD_CANDIDATES = f"""
WITH heavy AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT movie_id) > 100),
k AS (SELECT user_id, {_ITEM_KEY} AS x FROM ratings WHERE user_id IN (SELECT user_id FROM heavy)),
f(j, a, b) AS (VALUES {_family_values(5, 7)}),
h AS (SELECT user_id, j, min((a * x + b) % 2147483647) AS v FROM k, f GROUP BY user_id, j),
cand AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM h x JOIN h y ON x.j = y.j AND x.v = y.v AND x.user_id < y.user_id),
{_PAIR_SCORES}
"""

JACCARD_SIMILARITY_JOIN_SQL = f"""
{_JACCARD_CANDIDATES}
SELECT a, b, 1.0 - jaccard AS distance FROM scored WHERE 1.0 - jaccard < 0.9
"""

TOP_SIMILAR_PAIRS_SQL = f"""
{_JACCARD_CANDIDATES}
SELECT a, b, overlap, jaccard FROM scored WHERE 1.0 - jaccard < 0.9
ORDER BY jaccard DESC, a, b LIMIT 100
"""

TOP_OVERLAP_PAIRS_SQL = f"""
WITH cand AS ({LSH_CANDIDATE_PAIRS_SQL}),
{_PAIR_SCORES}
SELECT a, b, overlap, jaccard FROM scored ORDER BY overlap DESC, a, b LIMIT 100
"""

RANDOM_USER_PAIRS_SQL = """
WITH u AS (
  SELECT user_id, ('0x' || substring(md5(CAST(user_id AS VARCHAR) || ':42'), 1, 13))::BIGINT AS h
  FROM (SELECT DISTINCT user_id FROM ratings)
), first AS (
  SELECT user_id, row_number() OVER (ORDER BY h, user_id) AS i FROM u QUALIFY i <= 200
)
SELECT x.user_id AS a, y.user_id AS b FROM first x JOIN first y ON y.i = x.i + 1 WHERE x.i % 2 = 1
"""
