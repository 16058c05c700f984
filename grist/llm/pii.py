"""Personal data in texts: exact patterns, and further spans chosen by boosted trees.

Four patterns find mail addresses, ip addresses, card numbers and phone numbers. Beside them,
loose generators propose many more candidates: addresses with written-out "at" and "dot", and
any run of digits and separators. Each candidate is described by its format and by the words
around it. Gradient-boosted trees learn from a bounded sample of candidates which of them the
patterns confirm, without seeing the marks the patterns test for, and so recognise data that
lacks just those marks. The threshold is set for a wanted precision on all candidates that the
trees have not learnt from.

Every text is scanned once; only its spans travel on. All of it runs in Spark's own operators.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.decontaminate import once
from grist.session import materialize
from grist.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_CANDIDATES = 50_000
CONTEXT = 24
# A run of digits or name characters is tried from its start only, or from where the match
# before it ended: starting later in the run never finds anything else. Repeated groups are
# possessive, as the regex engine would go one call deeper with each repetition otherwise.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_EMAIL = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\s?(?:@|\(at\)|\[at\]|\sat\s)\s?[a-z0-9-]++"
    r"(?:\s?(?:\.|\(dot\)|\[dot\]|\sdot\s)\s?[a-z0-9-]++)++"
)
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20()./_-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
# Words before a number or address that announce personal data.
CUES = r"(?i)\b(?:mail|e-mail|contact|tel|phone|call|fax|mobile|card|visa|account|ip|host|address)\b"
FEATURES = ("kind", "n_digits", "n_signs", "n_groups", "longest_group", "length", "cue", "letters_before", "letters_after", "line_start", "distinct_digits")


def _found(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in characters, end exclusive: what lies between
    the matches gives their places."""

    def placed(parts: Column) -> Column:
        gaps, values = parts.gaps, parts["values"]
        start = F.aggregate(
            F.arrays_zip(F.transform(F.slice(gaps, 1, F.size(values)), F.length).alias("gap"), F.transform(values, F.length).alias("size")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda a, p: F.struct((a["at"] + p["gap"] + p["size"]).alias("at"), F.concat(a["starts"], F.array(a["at"] + p["gap"])).alias("starts")),
            lambda a: a["starts"],
        )
        return F.zip_with(start, values, lambda s, v: F.struct(s.alias("start"), (s + F.length(v)).alias("end"), v.alias("value")))

    matched = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return F.when(F.rlike(text, F.lit(pattern)), once(matched, placed)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the number passes the Luhn check."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(F.filter(values, lambda v: v.isNotNull()), doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.concat(F.lit("0"), F.right(p, F.lit(3))).cast("int") <= 255))
    size = F.length(_digits(value))
    if kind == "card":
        return size.between(16, 19) & luhn(_digits(value))
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column) -> Column:
    """The exact patterns' spans as (kind, start, end), by kind and start. Kind counts from 0 in
    the order of ``KINDS``."""
    parts = []
    for i, kind in enumerate(KINDS):
        kept = F.filter(_found(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        spans = F.transform(kept, lambda s: F.struct(F.lit(i).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        sign = {"email": "@", "phone": "+"}.get(kind)
        parts.append(F.when(F.contains(text, F.lit(sign)), spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>")) if sign else spans)
    return F.concat(*parts)


def candidates(text: Column) -> Column:
    """The generators' spans with their features. The kind follows from the format: an address,
    four groups between dots, 16 digits and more, or fewer."""

    def described(s: Column, mail: bool) -> Column:
        value, start, end = s["value"], s["start"], s["end"]
        before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
        after = F.substring(text, end + 1, F.lit(CONTEXT))
        n = F.length(_digits(value))
        groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
        dotted = F.rlike(value, F.lit(r"^[0-9]+(\.[0-9]+){3}$"))
        kind = F.lit(0) if mail else F.when(dotted, 1).when(n >= 16, 2).otherwise(3)
        return F.struct(
            start.alias("start"), end.alias("end"), kind.alias("kind"), n.alias("n_digits"),
            F.length(F.regexp_replace(value, r"[0-9A-Za-z+@]", "")).alias("n_signs"), F.size(groups).alias("n_groups"),
            F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).alias("longest_group"), F.length(value).alias("length"),
            F.rlike(before, F.lit(CUES)).cast("int").alias("cue"), F.length(F.regexp_replace(before, r"\P{L}", "")).alias("letters_before"),
            F.length(F.regexp_replace(after, r"\P{L}", "")).alias("letters_after"),
            ((start == 0) | before.endswith("\n")).cast("int").alias("line_start"),
            F.size(F.array_distinct(F.split(_digits(value), ""))).alias("distinct_digits"),
        )

    mail = F.when(
        F.rlike(text, F.lit(r"(?i)@|[(\[\s]at[)\]\s]")), F.transform(_found(text, LOOSE_EMAIL), lambda s: described(s, True))
    )
    number = F.transform(_found(text, LOOSE_NUMBER), lambda s: described(s, False))
    return F.concat(F.coalesce(mail, F.slice(number, 1, 0)), number)


def find_personal_data(
    docs: DataFrame, precision: float = 0.95, sample_candidates: int = SAMPLE_CANDIDATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns ``id_col``, ``base`` (the patterns' spans) and ``added`` (further spans, which
    overlap neither those nor each other), each an array of (kind, start, end).

    The trees learn from at most ``sample_candidates`` candidates, the same for the same table;
    if those are all of one sort, nothing is added. Null texts count as empty. Ids must be
    unique, rows with a null id are left out; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = materialize(
        docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), pattern_spans(text).alias("base"), candidates(text).alias("found")), "spans"
    )
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    rows = spans.select("id", "base", F.explode("found").alias("c")).select("id", "c.*", F.exists("base", lambda b: overlap(b, F.col("c"))).cast("int").alias("label"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.na.fill(0, list(FEATURES)))
    rows = rows.withColumn("order", F.xxhash64("id", "start", "kind"))
    sample = materialize(rows.select("features", "label", "order").orderBy("order").limit(sample_candidates), "sample")
    held = F.pmod("order", F.lit(4)) == 0
    kinds = {(r[0], r[1]) for r in sample.select("label", held).distinct().collect()}
    result = spans.select("id", "base")
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if len(kinds) < 4:
        return result.select(F.col("id").alias(id_col), "base", nothing.alias("added"))
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=1).fit(sample.where(~held))
    chance = vector_to_array("probability")[1]
    unseen = rows.where(held | (F.col("order") > sample.agg(F.max("order")).first()[0]))
    cut = _threshold(trees.transform(unseen.select("features", "label")).select(F.round(chance, 2).alias("p"), "label"), precision)
    chosen = trees.transform(rows.where("label = 0")).withColumn("p", chance).where(F.col("p") >= cut)
    added = chosen.groupBy("id").agg(F.collect_list(F.struct("p", "kind", "start", "end")).alias("all"))
    better = lambda a, b: (a["p"] > b["p"]) | ((a["p"] == b["p"]) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["kind"] < b["kind"]))))
    best = F.filter("all", lambda a: ~F.exists("all", lambda b: overlap(a, b) & better(b, a)))
    added = added.select("id", F.array_sort(F.transform(best, lambda a: F.struct(a["kind"].alias("kind"), a["start"].alias("start"), a["end"].alias("end")))).alias("added"))
    return result.join(added, "id", "left").select(F.col("id").alias(id_col), "base", F.coalesce("added", nothing).alias("added"))


def _threshold(scored: DataFrame, precision: float) -> float:
    """The lowest of a hundred cuts from which on the wanted share of candidates is right; above
    1, so that nothing passes, if there is none."""
    bins = sorted(((r["p"], r["n"], r["good"]) for r in scored.groupBy("p").agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect()), reverse=True)
    cut, n, good = 1.1, 0, 0
    for p, more, right in bins:
        n, good = n + more, good + right
        if good < precision * n:
            break
        cut = p
    return cut


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how many spans the exact patterns find by kind, a digest
    of those, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_added"),
    )
