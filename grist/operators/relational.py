"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def argmax_per_group(df: DataFrame, keys: Sequence[str], value: str, score: str) -> DataFrame:
    """Per group, the ``value`` with the highest ``score``; ties go to the smallest value.

    Written as ``min(struct(-score, value))`` so it is an ordinary aggregate with a
    map-side partial step, not a window that sorts whole groups.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(value).alias("v"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col("_best.v").alias(value), (-F.col("_best.neg")).alias(score)
    )


def global_counts(df: DataFrame, distinct_cols: Sequence[str], prefix: str = "n_") -> DataFrame:
    """One row: the number of rows and the number of distinct values of each column."""
    return df.agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        *[F.count_distinct(c).alias(f"{prefix}{c}") for c in distinct_cols],
    )


def constant_rows_literal(rows: list[dict], fields: Sequence[tuple[str, str]]) -> Column:
    """An array-of-structs literal built from a small, bounded list of rows.

    Used to give every row of a large table the same short list without a join.
    """
    structs = [
        F.struct(*[F.lit(r[name]).cast(dtype).alias(name) for name, dtype in fields]) for r in rows
    ]
    if not structs:
        ddl = ", ".join(f"{n} {t}" for n, t in fields)
        return F.array().cast(f"array<struct<{ddl}>>")
    return F.array(*structs)
