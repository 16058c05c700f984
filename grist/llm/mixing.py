"""Mix documents of several sources so that each source gives a stated number of words.

Every document has a fixed hash, and a source's share is the documents below a threshold of it,
so nothing is sorted. The thresholds come from histograms: sizes are summed by source and hash
bucket, the bucket in which a source's budget runs out is the only one looked into further, by
finer buckets, until it holds a single document. A larger budget keeps all documents that a
smaller one took. Budgets above a source's size take it whole, and then again in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.session import discard, materialize
from grist.sources.tables import read_table

SPACES = " \t\n\v\f\r"
HASH_BITS, BUCKET_BITS = 60, 12
SHARE, MOST_REPEATS, WEIGHTS = 1.5, 2, (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), SPACES, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def fair_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """``sources`` (one row each, with ``source_size`` and ``weight`` above 0) with ``target``:
    ``share`` times all sizes, divided by weight. No target exceeds ``most_repeats`` times its
    source's size; what is above goes to the others by weight. If all reach that, all stay there.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    everything = Window.partitionBy()
    # Sources fill up in order of size by weight. ``level`` is the target per unit of weight if
    # exactly the earlier ones are full; it holds from the first source that doesn't fill up.
    order = Window.orderBy(most / F.col("weight"), F.col("source"))
    level = (
        (F.sum("source_size").over(everything) * share - F.sum(most).over(order) + most)
        / (F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight"))
    )
    levels = sources.withColumn("level", level).withColumn("order", F.row_number().over(order))
    found = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct("order", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least(most, found * F.col("weight")), most)).drop("level", "order")


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``repeats``, how often it is taken whole, and ``below``: documents with a
    smaller hash are taken once more. ``docs`` has source, size and hash."""
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = targets.withColumn("repeats", whole).withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
    kept = ["source", "source_size", "target", "repeats", "budget"]
    edge = budgets.select(*kept, F.lit(0).alias("before"), F.lit(0).alias("bucket"))
    stored = None
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        at = edge.select(F.col("source").alias("s"), F.col("bucket").alias("b"))
        inside = docs.join(at, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("hash", bits + BUCKET_BITS) == F.col("b")))
        buckets = inside.groupBy("source", F.shiftright("hash", bits).alias("next")).agg(
            F.sum("size").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("next"))
        sums = buckets.withColumn("upto", upto).withColumnRenamed("source", "s")
        crossed = (
            edge.select(*kept, "before").join(sums, F.col("source").eqNullSafe(F.col("s"))).where(F.col("before") + F.col("upto") > F.col("budget"))
            .groupBy(*kept).agg(F.min(F.struct("next", (F.col("before") + F.col("upto") - F.col("n")).alias("before"), "n", "low", "high")).alias("e"))
            .select(*kept, "e.before", F.col("e.next").alias("bucket"), "e.n", "e.low", "e.high")
        )
        last, stored = stored, materialize(crossed, "thresholds")
        edge = stored
        if last is not None:
            discard(last)
        if edge.where("low < high").isEmpty():
            break
    nearer = 2 * (F.col("budget") - F.col("before")) >= F.col("n")
    below = edge.select(F.col("source").alias("s"), F.when(nearer, F.col("high") + 1).otherwise(F.col("low")).alias("below"))
    return budgets.join(below, F.col("source").eqNullSafe(F.col("s")), "left").select(*kept[:4], F.coalesce("below", F.lit(0)).alias("below"))


def mix_sources(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target``, and ``copies``: how often the mix holds each row.

    ``targets`` has one row per source: ``source``, ``source_size`` (the sum of its sizes) and
    ``target``. The sum of size times copies comes as close to the target as whole documents below
    one threshold can. Null is a source like others; a null size counts as 0. Rows with the
    same id, or without one, are taken together. Sources without a target have 0 copies and nulls. Columns
    of ``docs`` with the names of the new ones are replaced. ``docs`` is read several times,
    but only these three columns, so its sizes should be stored.
    """
    docs = docs.drop("source_size", "target", "copies")
    digest = F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_col}`").cast("string")), 64 - HASH_BITS)
    size = F.coalesce(F.col(f"`{size_col}`"), F.lit(0)).cast("long")
    narrow = docs.select(F.col(f"`{source_col}`").alias("source"), size.alias("size"), digest.alias("hash"))
    cuts = materialize(_thresholds(narrow, targets), "cuts").select(F.struct("*").alias("cut"))
    names = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), digest.alias("hash"))
    copies = F.col("cut.repeats") + (F.col("hash") < F.col("cut.below")).cast("long")
    return rows.join(cuts, F.col("row")[source_col].eqNullSafe(F.col("cut.source")), "left").select(
        *(F.col("row")[c].alias(c) for c in names), "cut.source_size", "cut.target", F.coalesce(copies, F.lit(0)).alias("copies")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as all documents,
    with sources weighted 3, 1, 2 in turn and no document taken more than twice."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    targets = materialize(fair_targets(totals.withColumn("weight", weight), SHARE, MOST_REPEATS), "targets")
    return mix_sources(sized, targets).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
