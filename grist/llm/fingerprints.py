"""Document fingerprints: bottom-k sketches of word shingle hashes.

A fingerprint holds the k smallest 64-bit hashes of a text's distinct shingles in rising order.
Fingerprints of parts merge into that of the whole, and two of them estimate resemblance,
containment and the number of distinct shingles. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.llm.decontaminate import once
from grist.session import materialize
from grist.sources.tables import read_table

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
NEIGHBOUR_IDS = 4096


def fingerprint(text: Column, size: int = SKETCH_SIZE) -> Column:
    """The text's fingerprint. Words are runs without white space, A-Z as a-z; a text of fewer
    than five words has one shingle, and one without words (or null) an empty fingerprint."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(plain, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        made = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(SHINGLE_WORDS))))
        return F.when(F.size(w) > 0, F.slice(F.sort_array(F.array_distinct(made)), 1, size)).otherwise(F.array().cast("array<bigint>"))

    return once(words, hashes)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts: the share of both among the smallest hashes
    of either. Two empty fingerprints are alike (1), an empty one and another are not (0)."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = lambda s: F.size(F.array_intersect(s, F.array_intersect(a, b))) / F.size(s)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(once(smallest, shared))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the fingerprint isn't full."""
    filled = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / filled)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 0 for an empty a."""
    like = resemblance(a, b, size)
    both = like / (1 + like) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 0.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def merge_fingerprints(parts: DataFrame, by: str, sketch_col: str = "fingerprint", size: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per value of ``by`` over all its parts. Each task passes on no more than
    ``size`` hashes of a value, however many parts it has. Values with empty parts only are
    left out."""
    hashes = parts.select(by, F.explode(sketch_col).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy("hash"))
    return (
        hashes.withColumn("rank", rank).where(F.col("rank") <= size)
        .groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias(sketch_col))
    )


def next_ids(ids: DataFrame, id_col: str) -> DataFrame:
    """Each id with the next larger one as ``next_id``; after the largest comes the smallest.
    The ids are sorted in ranges, so only the ranges' first ids meet in one task."""
    ranged = materialize(ids.select(id_col).repartitionByRange(id_col).withColumn("part", F.spark_partition_id()), "ids")
    first = ranged.groupBy("part").agg(F.min(id_col).alias("first"))
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(everywhere))
    own = F.lead(id_col).over(Window.partitionBy("part").orderBy(id_col))
    return ranged.withColumn("own", own).join(first.select("part", after.alias("after")), "part").select(id_col, F.coalesce("own", "after").alias("next_id"))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with the named columns of the document with the next larger id, as ``next_...``.

    Documents meet their neighbour in ranges of ``NEIGHBOUR_IDS`` ids, which unique ids keep
    small; the first document of each range is also handed to the range before it. So texts
    are shuffled once."""
    rows = docs.withColumns({"range": F.floor(F.col(id_col) / NEIGHBOUR_IDS), "guest": F.lit(0)})
    firsts = docs.select(id_col).groupBy(F.floor(F.col(id_col) / NEIGHBOUR_IDS)).agg(F.min(id_col).alias(id_col))
    guests = materialize(next_ids(firsts, id_col).select(F.floor(F.col(id_col) / NEIGHBOUR_IDS).alias("range"), F.col("next_id").alias(id_col)), "guests")
    placed = rows.unionByName(rows.drop("range", "guest").join(guests, id_col).withColumn("guest", F.lit(1)))
    order = Window.partitionBy("range").orderBy("guest", id_col)
    return placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("guest = 0").drop("range", "guest")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited text: its last half (rounded down)
    replaced by as many leading characters of the next document, or all it has.

    ``near_edited`` and ``near_next`` say how alike the document is to the edited text and to
    the next document. Null texts count as empty; ids must be unique, rows with a null id are
    left out, and other columns are ignored."""
    rows = (
        docs.where(F.col(id_col).isNotNull()).select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("sketch", fingerprint(F.col("text")))
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    printed = lambda s: F.concat_ws("", F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")))
    return (
        with_next(rows, id_col, ["text", "sketch"])
        .select(id_col, F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch", once(edited, lambda t: F.struct(F.sha2(t.cast("binary"), 256).alias("sha256"), fingerprint(t).alias("sketch"))).alias("edited"))
        .select(
            id_col, "n_chars", F.col("edited.sha256").alias("edited_sha256"),
            printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited.sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited.sketch")).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with half-replaced texts and with neighbours."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
