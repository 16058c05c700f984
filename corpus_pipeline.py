"""Turn raw documents into packed training sequences.

The stages run in order; each takes what the one before it kept, stored as Parquet:

1. drop documents that are likely toxic,
2. take out lines that repeat earlier ones, and documents of which nothing else remains,
3. keep one document of each group of near copies,
4. drop documents that hold benchmark items,
5. tokenise the rest and pack it into sequences of 2048 tokens.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.decontaminate import find_leaks
from grist.llm.jaccard_join import jaccard_groups
from grist.llm.line_dedup import drop_repeated_lines
from grist.llm.packing import pack_pieces, token_pieces
from grist.llm.toxicity import labelled_model, score_toxicity
from grist.session import materialize
from grist.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7, learnt from the ``labels`` table."""
    scores = score_toxicity(docs, labelled_model(docs, read_table(spark, data_dir, "labels")))
    return docs.join(scores.where("score >= 0.7").select("doc_id"), "doc_id", "left_anti")


def drop_line_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines. Texts that consist of such lines alone go; null and
    empty ones stay. ``n_chars`` is counted anew where lines were taken out."""
    cleaned = drop_repeated_lines(docs).where(~((F.col("lines_dropped") > 0) & (F.trim("text") == "")))
    size = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that links at 80 % of the five-word
    shingles."""
    groups = jaccard_groups(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table, nor one with other values."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece of a document with its place in a training sequence."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_line_copies),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
