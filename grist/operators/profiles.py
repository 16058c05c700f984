"""Profiles of raw text columns: how well they are filled, and which type fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_profiles(texts: DataFrame) -> DataFrame:
    """Per column of an all-text table: (position from 1, n_values, n_empty, n_distinct, type).

    A field is empty if it is null or has no characters. ``type`` is the narrowest of bigint,
    double and string that fits every other field of the column, string if there is none. A
    table without rows has no profile.

    Equal fields are counted together first, in one pass over all columns, so a value is tested
    once however often it occurs and the exact distinct count needs no set in memory.
    """
    fields = F.array(*[
        F.struct(F.lit(i).alias("position"), F.nullif(F.col(f"`{name}`"), F.lit("")).alias("value"))
        for i, name in enumerate(texts.columns, 1)
    ])
    values = texts.select(F.inline(fields)).groupBy("position", "value").agg(F.count("*").alias("n"))
    value = F.col("value")
    tested = values.select(
        "position", "value", "n",
        (value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()).alias("whole"),
        value.rlike(DECIMAL_NUMBER).alias("decimal"),
    )
    return tested.groupBy("position").agg(
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("n_empty"),
        F.count("value").alias("n_distinct"),
        F.when(F.every("whole"), "bigint").when(F.every("decimal"), "double").otherwise("string").alias("type"),
    )
