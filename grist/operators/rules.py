"""Association rules: which items shoppers add to which combinations of items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.baskets import basket_items
from grist.session import discard, materialize


def frequent_item_sets(rows: DataFrame, share: float, basket_cols: Sequence[str] = ("user_id", "date"), item: str = "item") -> tuple[DataFrame, int]:
    """Sets of any size that at least ``share`` of all baskets hold, as ``items`` (ascending) and
    ``n``, the number of these baskets; and the number of all baskets.

    Items that are rare by themselves can't be part of such a set and are left out first, so
    a basket becomes a list of at most the frequent items, however many rows it has.
    """
    pairs = materialize(basket_items(rows, basket_cols, item), "basket-items")
    baskets = pairs.select(*basket_cols).distinct().count()
    least = max(1, -int(-round(baskets * share, 6) // 1))
    frequent = pairs.where(F.col(item).isNotNull()).groupBy(item).count().where(F.col("count") >= least).select(item)
    lists = pairs.join(frequent, item).groupBy(*basket_cols).agg(F.collect_list(item).alias("items")).select("items")
    lists = materialize(lists, "baskets")
    discard(pairs)
    # FP-growth rounds its least share of the lists up to a number of them; half a basket less
    # than that number is safe from rounding errors.
    miner = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(lists.count(), 1)))
    found = miner.fit(lists).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")), baskets


def association_rules(rows: DataFrame, share: float = 0.01, basket_cols: Sequence[str] = ("user_id", "date"), item: str = "item") -> DataFrame:
    """One rule for every item of every frequent set of two or more items: the others are its
    ``antecedent``, and the item is its ``consequent``.

    ``n`` baskets hold the whole set, which is ``support`` of all; ``confidence`` is the share of
    them among those with the antecedent, and ``lift`` tells how many times as high that is as the share of
    the consequent among all baskets.
    """
    sets, baskets = frequent_item_sets(rows, share, basket_cols, item)
    sets = materialize(sets, "item-sets")
    rules = sets.where(F.size("items") > 1).select("n", "items", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n")
    known = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_antecedent")
    return rules.join(known, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "n", (F.col("n") / F.lit(baskets)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_consequent") / F.lit(baskets))).alias("lift"),
    )
