"""Connected groups of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import discard, materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every id that has an edge: columns ``id`` and ``root``.

    Alternates two steps until nothing changes: every id points its larger neighbours to the
    smallest neighbour it knows, then its smaller ones. Groups become stars after a number of
    rounds that grows with the logarithm of their size. Both steps aggregate before they
    shuffle, and each round is written to the shared checkpoint folder, so neither a huge
    group nor a lost executor sends work back to the first round. Loops (a = b), nulls and
    repeated edges do no harm.
    """
    links = materialize(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    last = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (
            both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        before, links = links, materialize(
            smaller.select("a", F.col("m").alias("b"))
            .union(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            "links",
        )
        discard(before)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    roots = links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "id")
    return roots.union(roots.select(F.col("root").alias("id"), "root").distinct())
