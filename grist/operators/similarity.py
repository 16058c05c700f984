"""User similarity over movie sets: min-hash signatures, LSH candidates, exact Jaccard,
and rating correlation of user pairs.

Candidate search follows the banding technique (Leskovec, Rajaraman and Ullman, *Mining
of Massive Datasets*, ch. 3): a pair with Jaccard similarity s agrees on a band of r
signature values with probability s^r, so with b bands it becomes a candidate with
probability 1 - (1 - s^r)^b. Candidate pairs are then scored on the real sets, so every
returned value is exact; only which pairs are found is probabilistic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grist.functions.hashing import hash_family, integer_key, universal_hash, unit_interval
from grist.session import dealt
from grist.session import materialize as materialize_table

USERS_PER_BLOCK = 2048
ITEMS_AT_ONCE = 4096


def user_item_sets(ratings: DataFrame, min_items: int = 100, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Each user's sorted set of distinct items and its size; keeps sets strictly larger
    than ``min_items``. Sizes are counted first, so only the kept users' sets are built;
    a set is bounded by the catalog size."""
    distinct = ratings.select(user, item).distinct()
    sizes = distinct.groupBy(user).agg(F.count(F.lit(1)).cast("int").alias("n_items")).where(F.col("n_items") > min_items)
    return (
        distinct.join(sizes.select(user), user, "left_semi")
        .groupBy(user)
        .agg(F.array_sort(F.collect_list(item)).alias(f"{item}s"))
        .join(sizes, user)
    )


def heavy_user_items(ratings: DataFrame, min_items: int = 100, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Distinct (user, item) rows of the users with more than ``min_items`` distinct items."""
    distinct = ratings.select(user, item).distinct()
    heavy = distinct.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_items)
    return distinct.join(heavy.select(user), user, "left_semi")


def item_keys(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """(user, x) where x is the item id reduced modulo 2^31 - 1, the hash family's domain."""
    return ratings.select(F.col(user), integer_key(F.col(item)).alias("_x"))


def minhash_signatures(ratings: DataFrame, num_perm: int = 30, seed: int = 1, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Per user, the minimum of each of ``num_perm`` seeded hash functions over their items.

    h_j(x) = (a_j x + b_j) mod (2^31 - 1) on the item id x (reduced modulo 2^31 - 1). All minima are plain
    ``min`` aggregates of one grouping, so they combine inside each task before the shuffle
    and no (user, item, function) rows are materialised.
    """
    family = hash_family(num_perm, seed)
    keyed = item_keys(ratings, user, item)
    mins = [F.min(universal_hash(F.col("_x"), a, b)).alias(f"_h{j}") for j, (a, b) in enumerate(family)]
    return keyed.groupBy(user).agg(*mins).select(
        user, F.array(*[F.col(f"_h{j}") for j in range(num_perm)]).alias("signature")
    )


def band_candidates(signatures: DataFrame, bands: int, rows_per_band: int, user: str = "user_id") -> DataFrame:
    """Pairs (a, b), a < b, whose signatures are equal on all values of at least one band.

    Each user is exploded into one row per band, keyed by (band, values); pairs come from
    an equi-join on that key. Adaptive execution splits a bucket that is much larger than
    the others. The output is distinct pairs.
    """
    banded = signatures.select(
        F.col(user),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.slice("signature", i * rows_per_band + 1, rows_per_band))
        ).alias("band", "key"),
    )
    left = banded.select("band", "key", F.col(user).alias("a"))
    right = banded.select("band", "key", F.col(user).alias("b"))
    return left.join(right, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def pair_overlap(pairs: DataFrame, ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Exact overlap |A and B| and Jaccard |A and B| / |A or B| of each pair's item sets.

    Each user's items are gathered into one array, which is joined to the pairs once per side.
    So a pair stays one row, however many items its users have.
    """
    sets = ratings.select(user, item).distinct().groupBy(user).agg(F.collect_list(item).alias("_items"))
    side = lambda name: sets.select(F.col(user).alias(name), F.col("_items").alias(f"_{name}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    counted = joined.select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("overlap"), (F.size("_a") + F.size("_b")).alias("_both"))
    return counted.select("a", "b", "overlap", (F.col("overlap") / (F.col("_both") - F.col("overlap"))).alias("jaccard"))


def lsh_candidate_pairs(ratings: DataFrame, min_items: int = 100, num_perm: int = 30, bands: int = 6, seed: int = 1) -> DataFrame:
    """Candidate pairs of users with more than ``min_items`` items whose ``num_perm``-value
    signatures agree on a whole band (``bands`` bands)."""
    sig = minhash_signatures(heavy_user_items(ratings, min_items), num_perm, seed)
    return band_candidates(sig, bands, num_perm // bands)


def _user_blocks(items: DataFrame, signatures: DataFrame, user: str, item: str) -> tuple[DataFrame, int]:
    """Blocks of about ``USERS_PER_BLOCK`` users with their sets and signatures, one per row, and
    their number."""

    def pack(batches):
        parts = [b for b in batches if b.num_rows]
        if parts:
            block, ids, sizes = (np.concatenate([b.column(c).to_numpy() for b in parts]) for c in range(3))
            sets, values = (np.concatenate([b.column(c).flatten().to_numpy() for b in parts]) for c in (3, 4))
            row = [pa.array(block[:1]), *(pa.array([v.tobytes()]) for v in (ids, sizes, sets, values))]
            yield pa.record_batch(row, ["block", "ids", "sizes", "items", "signatures"])

    sets = items.groupBy(user).agg(F.collect_list(F.col(item).cast("long")).alias("items")).join(signatures, user)
    sets = materialize_table(sets.select(F.col(user).cast("long").alias("id"), "items", "signature"), "user-sets")
    blocks = max(1, -(-sets.count() // USERS_PER_BLOCK))
    dealt = sets.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", F.size("items").alias("size"), "items", "signature")
    packed = dealt.repartitionById(blocks, "block").mapInArrow(pack, "block int, ids binary, sizes binary, items binary, signatures binary")
    return materialize_table(packed, "user-blocks"), blocks


def _overlaps(sizes: tuple[np.ndarray, np.ndarray], items: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many items each user of one block shares with each of another."""
    common = np.intersect1d(*items)
    found = []
    for size, known in zip(sizes, items):
        row, at = np.repeat(np.arange(len(size)), size), np.searchsorted(common, known)
        here = at < len(common)
        here[here] = common[at[here]] == known[here]
        found.append((row[here], at[here]))
    total = np.zeros((len(sizes[0]), len(sizes[1])), np.float32)
    for first in range(0, len(common), ITEMS_AT_ONCE):
        sides = []
        for size, (row, at) in zip(sizes, found):
            some = (at >= first) & (at < first + ITEMS_AT_ONCE)
            side = np.zeros((len(size), min(ITEMS_AT_ONCE, len(common) - first)), np.float32)
            side[row[some], at[some] - first] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int32)


def jaccard_similarity_join(
    ratings: DataFrame,
    max_distance: float = 0.9,
    tables: int = 5,
    min_items: int = 100,
    seed: int = 7,
    materialize: bool = False,
) -> DataFrame:
    """Pairs of heavy users with exact Jaccard distance strictly below ``max_distance``,
    among candidates that share the minimum of at least one of ``tables`` hash functions
    (a pair of similarity s is missed with probability (1 - s)^tables).

    A movie that many users rated makes candidates of all of them. So blocks of users meet, each
    two of them in a task of their own, whose work is bounded however popular a movie is. There
    the candidates are found by their signatures and scored by matrix products of the sets.

    The heavy users' distinct items feed both the signatures and the exact overlaps;
    with ``materialize`` they are written once under the checkpoint folder and read back
    instead of being derived from the ratings for each use.
    """

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                kinds = np.int64, np.int32, np.int64, np.int64
                read = [np.frombuffer(c[row].as_buffer(), t) for c, t in zip(batch.columns[2:], kinds * 2)]
                (ids, sizes, items, values), (ids_b, sizes_b, items_b, values_b) = read[:4], read[4:]
                values, values_b = values.reshape(-1, tables), values_b.reshape(-1, tables)
                meet = np.zeros((len(ids), len(ids_b)), bool)
                for j in range(tables):
                    meet |= values[:, j, None] == values_b[None, :, j]
                if batch.column(0)[row] == batch.column(1)[row]:
                    meet &= ids[:, None] < ids_b
                a, b = np.nonzero(meet)
                overlap = _overlaps((sizes, sizes_b), (items, items_b))[a, b]
                jaccard = overlap / (sizes[a] + sizes_b[b] - overlap)
                near = 1.0 - jaccard < max_distance
                a, b = ids[a[near]], ids_b[b[near]]
                found = [np.minimum(a, b), np.maximum(a, b), 1.0 - jaccard[near], overlap[near], jaccard[near]]
                yield pa.record_batch([*map(pa.array, found)], ["a", "b", "distance", "overlap", "jaccard"])

    items = heavy_user_items(ratings, min_items)
    if materialize:
        items = materialize_table(items, "heavy-user-items")
    users, blocks = _user_blocks(items, minhash_signatures(items, tables, seed), "user_id", "movie_id")
    columns = ["ids", "sizes", "items", "signatures"]
    sides = [users.select(F.col("block").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in columns)) for s in ("a", "b")]
    pairs = sides[0].crossJoin(sides[1]).where("a <= b").select("a", "b", *(f"{s}_{c}" for s in ("a", "b") for c in columns))
    dealt_pairs = pairs.repartitionById(blocks * (blocks + 1) // 2, F.expr("cast(b * (b + 1) / 2 + a as int)"))
    return dealt_pairs.mapInArrow(score, "a long, b long, distance double, overlap int, jaccard double")


def top_pairs(scored: DataFrame, k: int = 100, by: str = "jaccard") -> DataFrame:
    """The ``k`` pairs with the largest ``by`` (jaccard or overlap), ties by a then b."""
    return scored.orderBy(F.col(by).desc(), "a", "b").limit(k).select("a", "b", "overlap", "jaccard")


def pair_rating_correlation(
    pairs: DataFrame, ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating"
) -> DataFrame:
    """Pearson correlation of two users' ratings over the items both rated.

    A user's rating of an item is the mean of their non-NULL ratings of it. corr is the
    population covariance over the product of population standard deviations; it is NULL,
    without error, for fewer than two common items or a constant side.
    """
    paired = pairs.select(F.col("a").alias(user)).union(pairs.select("b")).distinct()
    rated = dealt(ratings.where(F.col(rating).isNotNull()).select(user, item, rating), user, ratings.count())
    means = rated.join(paired, user, "left_semi").groupBy(user, item).agg(F.avg(rating).alias("_r"))
    ra = means.select(F.col(user).alias("a"), F.col(item).alias("_item"), F.col("_r").alias("x"))
    rb = means.select(F.col(user).alias("b"), F.col(item).alias("_item"), F.col("_r").alias("y"))
    common = pairs.select("a", "b").join(ra, "a").join(rb, ["b", "_item"])
    stats = common.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
        # Deviations of a constant side can keep a rounding rest when partial results merge.
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varied"),
    )
    corr = F.when((F.col("n") >= 2) & F.col("_varied"), F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    result = pairs.select("a", "b").join(stats, ["a", "b"], "left").select(
        "a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), corr.alias("corr")
    )
    return result


def random_user_pairs(users: DataFrame, n: int = 100, seed: int = 42, user: str = "user_id") -> DataFrame:
    """``n`` pairs of different users: the first 2n distinct users in a seeded hash order,
    paired off in that order. Every user has the same chance and no pair repeats."""
    ordered = users.select(user).distinct().withColumn("_u", unit_interval(F.col(user), seed))
    first = ordered.orderBy("_u", user).limit(2 * n)
    numbered = first.select(user, F.row_number().over(Window.orderBy("_u", user)).alias("_i"))
    a = numbered.where(F.col("_i") % 2 == 1).select(F.col(user).alias("a"), ((F.col("_i") + 1) / 2).cast("int").alias("_p"))
    b = numbered.where(F.col("_i") % 2 == 0).select(F.col(user).alias("b"), (F.col("_i") / 2).cast("int").alias("_p"))
    return a.join(b, "_p").select("a", "b")
