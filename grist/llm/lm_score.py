"""Probability of documents under a byte model that predicts by partial matching.

Training counts every sequence of up to ``order`` + 1 bytes in the corpus. In a context seen
before, a known next byte gets its share of the counts; otherwise the model escapes to the
context one byte shorter, with a probability estimated from how many different bytes followed,
and bytes the longer context would have predicted are excluded there. No sequence is left out
of the model for being rare.

A byte's probability depends on the sequence that ends in it alone, so it is computed once for
each sequence the documents hold. That is done in groups that share the last bytes of their
context, so that each needs only its own part of the model and the counts of short sequences,
of which there are few in any corpus.

Beside it stands a plain word model with add-one smoothing. Sequences and words that make up at
least one part in ``MODEL_SHARE`` of all are few enough to send to every task, however large the
corpus; the other, rare ones are joined with the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.tokens import _LOWER, Texts, mix, text_slices, words
from grist.session import materialize
from grist.sources.tables import read_table

MODEL_SHARE = 1 << 21
MAX_ORDER = 6
SHORT = 3  # bytes of the sequences that every group knows
GROUP_SEQUENCES = 1 << 18
START, END = 0xFE, 0xFF  # bytes that no UTF-8 text holds
WORD, UNLEARNT = 0, -1  # kinds of count rows; learnt byte sequences have their length as kind
_U = np.uint64


def byte_sequences(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each lower-cased text and its end mark: the byte with the ``order``
    bytes before it, as one number (the byte itself lowest), and the row bounds."""
    sizes = np.diff(texts.offsets)
    bounds = texts.offsets + np.arange(len(texts.offsets))
    padded = np.full(bounds[-1] + order * len(sizes), START, np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    padded[np.arange(len(texts.data)) + row * (order + 1) + order] = _LOWER[texts.data]
    padded[bounds[1:] - 1 + order * np.arange(1, len(sizes) + 1)] = END
    code = np.zeros(len(padded), _U)
    for back in range(order + 1):
        code[back:] |= padded[: len(padded) - back].astype(_U) << _U(8 * back)
    real = np.arange(bounds[-1]) + order * np.repeat(np.arange(1, len(sizes) + 1), sizes + 1)
    return code[real], bounds


class Lookup:
    """Values by 64-bit code, for whole arrays of codes at once."""

    def __init__(self, codes: np.ndarray, *values: np.ndarray):
        self.bits = max(4, int(len(codes)).bit_length() + 1)
        spread = self._slot(codes)
        order = np.argsort(spread, kind="stable")
        self.codes = np.append(codes[order], _U(0))
        self.values = [np.append(v[order], v.dtype.type(0)) for v in values]
        self.start = np.searchsorted(spread[order], np.arange((1 << self.bits) + 1)).astype(np.int32)

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes ^ (codes >> _U(29))) * _U(0x9E3779B97F4A7C15) >> _U(64 - self.bits)).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Positions in ``values``, -1 where a code is absent."""
        slot = self._slot(codes)
        at, end = self.start[slot], self.start[slot + 1]
        out = np.where((at < end) & (self.codes[at] == codes), at, -1)
        left = np.flatnonzero((out < 0) & (at + 1 < end))
        while len(left):
            at[left] += 1
            hit = self.codes[at[left]] == codes[left]
            out[left[hit]] = at[left[hit]]
            left = left[~hit]
            left = left[at[left] + 1 < end[left]]
        return out


class ByteModel:
    """``tables[k]`` has the log10 probability of a byte after k bytes, ``escapes[k]`` what
    leaving such a context for the shorter one adds. Counts of shorter sequences are sums over
    the longest; those that ``shorter`` has are taken from there."""

    def __init__(self, longest: np.ndarray, counts: np.ndarray, order: int, shorter: ByteModel | None = None):
        self.tables: list[Lookup] = [*shorter.tables] if shorter else []
        self.escapes: list[Lookup] = [*shorter.escapes] if shorter else []
        for length in range(len(self.tables) + 1, order + 2):
            codes, n = _merged([longest & _mask(length)], [counts])
            n = n.astype(float)
            context = codes >> _U(8)
            first = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(codes) else np.zeros(0, np.int64)
            kinds = np.diff(np.append(first, len(codes)))
            total = np.add.reduceat(n, first) if len(first) else np.zeros(0)
            lower = 10 ** self.log10(codes & _mask(length - 1), length - 2)
            excluded = np.add.reduceat(lower, first) if len(first) else np.zeros(0)
            share = np.repeat(total + kinds, kinds)
            self.tables.append(Lookup(codes, np.log10(n / share).astype(np.float32)))
            rest = np.log10(kinds / (total + kinds)) - np.log10(np.maximum(1 - excluded, 1e-9))
            self.escapes.append(Lookup(context[first], rest.astype(np.float32)))

    def log10(self, codes: np.ndarray, order: int | None = None) -> np.ndarray:
        """log10 probability of each code's lowest byte after the ``order`` bytes above it."""
        order = len(self.tables) - 1 if order is None else order
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        for k in range(order, -1, -1):
            code = codes[left] & _mask(k + 1)
            at = self.tables[k].find(code)
            found = at >= 0
            out[left[found]] += self.tables[k].values[0][at[found]]
            left, code = left[~found], code[~found]
            if not len(left):
                return out
            at = self.escapes[k].find(code >> _U(8))
            known = at >= 0
            out[left[known]] += self.escapes[k].values[0][at[known]]
        out[left] -= np.log10(256)
        return out


def _mask(length: int) -> np.uint64:
    return _U((1 << 8 * length) - 1)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    code, count = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(code)
    code, count = code[order], count[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)
    return code[first], np.add.reduceat(count, first) if len(first) else count


def corpus_counts(docs: DataFrame, order: int, text_col: str, in_training: Column | None = None) -> DataFrame:
    """Rows (kind, code, n): occurrences of each word and of each byte sequence of length
    ``order`` + 1 in training documents (by default all), and of each such sequence in others.
    Tasks add up what they have read before anything is shuffled."""

    def run(batches):
        held = {WORD: ([], []), order + 1: ([], []), UNLEARNT: ([], [])}

        def add(kind, codes):
            codes = np.sort(codes)
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
            held[kind][0].append(codes[first])
            held[kind][1].append(np.diff(np.append(first, len(codes))))
            if len(held[kind][0]) >= 16:
                code, count = _merged(*held[kind])
                if len(code) > 1 << 21:
                    yield from rows(kind, code, count)
                    held[kind] = ([], [])
                else:
                    held[kind] = ([code], [count])

        def rows(kind, code, count):
            for i in range(0, len(code), 1 << 18):
                part = code[i : i + (1 << 18)].view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(count[i : i + (1 << 18)])], ["kind", "code", "n"])

        for batch in batches:
            learnt = batch.column(1)
            for texts in text_slices(batch.column(0).filter(learnt)):
                yield from add(WORD, words(texts).code)
                yield from add(order + 1, byte_sequences(texts, order)[0])
            for texts in text_slices(batch.column(0).filter(pc.invert(learnt))):
                yield from add(UNLEARNT, byte_sequences(texts, order)[0])
        for kind, (codes, counts) in held.items():
            if codes:
                yield from rows(kind, *_merged(codes, counts))

    learnt = F.lit(True) if in_training is None else F.coalesce(in_training, F.lit(False))
    return docs.select(text_col, learnt.alias("learnt")).mapInArrow(run, "kind int, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


def train_byte_model(counts: DataFrame, order: int) -> ByteModel:
    """The model of ``corpus_counts`` with contexts of up to ``order`` bytes, held in memory."""
    code = F.col("code").bitwiseAND(int(_mask(order + 1)))
    table = counts.where(F.col("kind") > WORD).groupBy(code.alias("code")).agg(F.sum("n").alias("n")).toArrow()
    return ByteModel(table.column("code").to_numpy().view(_U), table.column("n").to_numpy(), order)


def sequence_scores(counts: DataFrame, order: int) -> DataFrame:
    """Each byte sequence of ``corpus_counts``, learnt or not, with its occurrences ``n`` and
    the log10 probability ``score`` of its last byte after the others."""
    sequences = counts.where(F.col("kind") != WORD)
    short = counts.sparkSession.sparkContext.broadcast(train_byte_model(counts, min(order, SHORT - 1)))

    def run(table: pa.Table) -> pa.Table:
        kind, code, n = (table.column(c).to_numpy() for c in ("kind", "code", "n"))
        code, learnt = code.view(_U), kind != UNLEARNT
        model = ByteModel(code[learnt], n[learnt], order, short.value)
        code, n = _merged([code], [n])
        return pa.table({"code": code.view(np.int64), "n": n, "score": model.log10(code)})

    context = F.shiftright("code", 8).bitwiseAND(int(_mask(SHORT)))
    group = F.pmod(F.xxhash64(context), F.lit(sequences.count() // GROUP_SEQUENCES + 1))
    return sequences.groupBy(group.alias("group")).applyInArrow(run, "code long, n long, score double")


def score_documents(
    docs: DataFrame, in_training: Column, order: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores every document by models of those where ``in_training`` holds.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (of them seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under the word model) and
    ``score`` (log10 probability of the text and its end under the byte model). A-Z count as
    a-z. Null texts count as empty. Without training documents every byte is equally likely.
    Rows with a null id are left out; ids must be unique. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull())
    order = min(order, MAX_ORDER)
    counts = materialize(corpus_counts(docs, order, text_col, in_training), "counts")
    sequences = materialize(sequence_scores(counts, order), "sequences")
    vocabulary = counts.where(F.col("kind") == WORD)
    ends = docs.where(in_training).count()
    distinct, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    positions = sequences.agg(F.sum("n")).first()[0] or 0
    common, often = F.col("n") * MODEL_SHARE >= positions, F.col("n") * MODEL_SHARE >= total

    def lookup(table: DataFrame) -> Lookup:
        found = table.toArrow()
        return Lookup(found.column("code").to_numpy().view(_U), found.column("value").to_numpy())

    of_word = F.log10(F.col("n") + 1).alias("value")
    shared = spark.sparkContext.broadcast(
        (lookup(sequences.where(common).select("code", F.col("score").alias("value"))), lookup(vocabulary.where(often).select("code", of_word)))
    )
    rare = sequences.where(~common).select(F.lit(order + 1).alias("kind"), "code", F.col("score").alias("value")).union(
        vocabulary.where(~often).select("kind", "code", of_word)
    )
    of_end = float(np.log10(ends + 1))

    def run(batches) -> Iterator[pa.RecordBatch]:
        known_sequences, known_words = shared.value
        kinds = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64())])

        def rows(own, kind, code, sums=None):
            held = pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(sums, kinds)], fields=list(kinds)) if sums else pa.nulls(len(own), kinds)
            return pa.record_batch([pa.array(own), pa.array(np.full(len(own), kind, np.int32)), pa.array(code.view(np.int64)), held], ["id", "kind", "code", "sums"])

        def settled(table, code, row, sizes):
            """Sums and numbers of the values found per row, and which codes have none."""
            at = table.find(code)
            hit = at >= 0
            return np.bincount(row[hit], table.values[0][at[hit]], sizes), np.bincount(row[hit], minlength=sizes), ~hit

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1), 1 << 20):
                sizes = len(texts.offsets) - 1
                own = ids[texts.first_row : texts.first_row + sizes]
                codes, bounds = byte_sequences(texts, order)
                place = np.repeat(np.arange(sizes), np.diff(bounds))
                score, _, left = settled(known_sequences, codes, place, sizes)
                yield rows(own[place[left]], order + 1, codes[left])
                found = words(texts)
                row = np.repeat(np.arange(sizes), np.diff(found.rows))
                logs, known, left = settled(known_words, found.code, row, sizes)
                yield rows(own[row[left]], WORD, found.code[left])
                yield rows(own, UNLEARNT, mix(own.astype(_U)), [np.diff(found.rows) + 1, known + (ends > 0), logs + of_end, score])

    sums = "struct<n_tokens: long, n_known: long, logs: double, score: double>"
    rows = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, f"id long, kind int, code long, sums {sums}")
    word = F.col("kind") == WORD
    added = lambda of: F.coalesce(F.sum(F.when(of, F.col("value"))), F.lit(0.0))
    return (
        rows.join(rare, ["kind", "code"], "left")
        .groupBy("id")
        .agg(
            F.sum("sums.n_tokens").alias("n_tokens"),
            (F.sum("sums.n_known") + F.count_if(word & F.col("value").isNotNull())).alias("n_known"),
            (F.sum("sums.logs") + added(word)).alias("logs"),
            (F.sum("sums.score") + added(~word)).alias("score"),
        )
        .select(
            F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
            (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score",
        )
    )


def held_out(id_col: str = "doc_id") -> Column:
    """True for the seventh of the documents that the models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 7 == 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learnt from six sevenths of them."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
