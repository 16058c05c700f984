"""Shopping-basket co-occurrence: which items are bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.relational import argmax_per_group


def basket_items(rows: DataFrame, basket_cols: Sequence[str] = ("user_id", "date"), item: str = "item") -> DataFrame:
    """Distinct (basket, item) rows: an item repeated in a basket counts once.
    Items are compared exactly, so case and trailing spaces make different items."""
    return rows.select(*basket_cols, item).distinct()


def item_pair_counts(rows: DataFrame, basket_cols: Sequence[str] = ("user_id", "date"), item: str = "item") -> DataFrame:
    """For every ordered pair of different items, the number of baskets holding both.

    Each unordered pair is formed once, by an equi-join of the distinct basket items with
    themselves on the basket key (adaptive execution splits a crowded basket), counted with
    partial counts before the shuffle, and then listed in both orders.
    """
    items = basket_items(rows, basket_cols, item)
    left = items.select(*basket_cols, F.col(item).alias("item"))
    right = items.select(*basket_cols, F.col(item).alias("other"))
    pairs = left.join(right, list(basket_cols)).where(F.col("item") < F.col("other"))
    counts = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return counts.select(F.inline(both), "n")


def top_cooccurring_item(rows: DataFrame, basket_cols: Sequence[str] = ("user_id", "date"), item: str = "item") -> DataFrame:
    """Each item's most frequent basket partner, ties to the smallest partner name.
    Items only ever bought alone have no pair and are absent."""
    return best_partner(item_pair_counts(rows, basket_cols, item))


def best_partner(pair_counts: DataFrame) -> DataFrame:
    """Per item, the partner with the largest count (smallest name on ties)."""
    return argmax_per_group(pair_counts, ["item"], "other", "n")
