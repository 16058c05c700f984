"""Find benchmark items in documents, also with other numbers, names and units.

Texts become templates: every number, every name (a capitalised word inside a sentence) and
every unit behind a number is replaced by a placeholder of its type. Windows of the benchmark's
templates are joined by hash with windows of the documents' templates. Where a window matches,
item and document are laid side by side: enough of the template must agree, and each value of
the item must correspond to one value of the document throughout, as it does in a question
asked again with other values.

Both have a window at every word, so a partial or altered item is found wherever it stands, if
one window is intact. Items shorter than a window are sought by one of their full length. All of
it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.session import discard, materialize
from grist.sources.tables import read_table

WINDOW_WORDS = 8
BROADCAST_BYTES = 64 << 20
NAME = "\u0001"  # put before names while templates are made
# Units that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years percent dollar dollars cent cents euro euros degree degrees"
).split()


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often lambdas in it refer
    to the value."""
    return F.get(F.transform(F.array(value), use), 0)


def words_of(text: Column) -> Column:
    """Words and numbers in lower case; names start with the ``NAME`` mark. Null gives none."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[\p{Ll}\p{Nd},;] )(?=\p{Lu}\p{Ll})", NAME)
    return F.regexp_extract_all(F.lower(marked), F.lit(NAME + r"?\p{L}+|\p{Nd}+(?:[.,]\p{Nd}+)*"), F.lit(0))


def template_of(words: Column) -> Column:
    """The words with placeholders: 0 for numbers, 1 for names, 2 for units."""
    number = lambda x: (x >= "0") & (x < ":")

    def placed(word, before):
        unit = number(before) & word.isin(UNITS)
        return F.when(word >= ":", F.when(unit, "2").otherwise(word)).when(word < "0", "1").otherwise("0")

    return once(words, lambda all_: F.transform(all_, lambda word, i: placed(word, F.get(all_, i - 1))))


def _windows(template: Column, sizes: list[Column]) -> Column:
    """(at, hash) of the template's windows of each of the ``sizes``, beginning at every word."""

    def made(words: Column, size: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size(words)), F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, size)).alias("hash")))

    return once(template, lambda words: F.concat(*(made(words, size) for size in sizes)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``id_col``, ``item_col``, ``at`` (the document's word where the item begins; before
    0 if its first words are missing), ``share`` of the item's template found there, and
    ``changed``, the number of values that differ. Items of fewer than 8 words are found only if
    their whole template stands there. Null texts match nothing; repeated items are each reported.
    """
    items = materialize(
        benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("item_words"))
        .withColumn("item_template", template_of(F.col("item_words"))).where(F.size("item_words") > 0),
        "items",
    )
    size = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    sizes, total = items.agg(F.collect_set(size), F.sum(F.size("item_words"))).first()
    # A window of placeholders alone fits any row of numbers. It is sought only if the item has no other.
    tells = lambda words: F.exists(words, lambda word: word >= ":")
    sought = items.withColumn("length", F.size("item_words")).select("item", "length", "item_template", size.alias("size"), F.inline(_windows(F.col("item_template"), [size])))
    sought = sought.where(tells(F.slice("item_template", F.col("at") + 1, F.col("size"))) | ~tells(F.col("item_template")))
    sought = sought.select("item", "length", F.col("at").alias("item_at"), "hash")
    if (total or 0) * 48 <= BROADCAST_BYTES:
        sought = F.broadcast(sought)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (
        texts.select("id", F.inline(_windows(template_of(words_of(F.col("text"))), [F.lit(n) for n in sizes or [WINDOW_WORDS]])))
        .join(sought, "hash").select("id", "item", "length", (F.col("at") - F.col("item_at")).alias("at")).distinct()
    )
    found = materialize(found.groupBy("id").agg(F.collect_list(F.struct("item", "length", "at")).alias("places")), "found")

    def beside(words: Column) -> Column:
        """The document's words at every place, as many as the item has."""
        part = lambda p: F.slice(words, F.greatest(p["at"], F.lit(0)) + 1, p["length"] + F.least(p["at"], F.lit(0)))
        return F.transform("places", lambda p: F.struct(p["item"].alias("item"), p["length"].alias("length"), p["at"].alias("at"), part(p).alias("words")))

    aligned = materialize(
        texts.join(found, "id").select("id", F.inline(once(words_of(F.col("text")), beside)))
        .join(items.withColumn("length", F.size("item_words")), ["item", "length"])
        .withColumn("template", template_of(F.col("words"))),
        "aligned",
    )
    skipped = F.greatest(-F.col("at"), F.lit(0))
    pairs = F.transform(
        F.col("template"),
        lambda t, i: F.struct(
            (t == F.get(F.col("item_template"), i + skipped)).alias("same"), (t < ":").alias("slot"),
            F.get(F.col("item_words"), i + skipped).alias("item_value"), F.get(F.col("words"), i).alias("value"),
        ),
    )
    slots = F.array_distinct(F.transform(F.filter("pairs", lambda p: p.same & p.slot), lambda p: F.struct(p.item_value, p.value)))
    one_to_one = (F.size(F.array_distinct(F.col("slots.item_value"))) == F.size("slots")) & (F.size(F.array_distinct(F.col("slots.value"))) == F.size("slots"))
    compared = materialize(aligned.select("id", "item", "at", F.size("item_words").alias("size"), pairs.alias("pairs")), "compared")
    discard(items, found, aligned)
    return (
        compared.withColumn("slots", slots)
        .withColumn("share", F.size(F.filter("pairs", lambda p: p.same)) / F.col("size"))
        .where((F.col("share") >= least_share) & one_to_one)
        .groupBy("id", "item")
        .agg(F.max(F.struct("share", (-F.col("at")).alias("before"), F.size(F.filter("slots", lambda s: s.item_value != s.value)).alias("changed"))).alias("best"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("at"), "best.share", "best.changed")
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, verbatim or with other values."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
