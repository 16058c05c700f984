"""Pack tokenised documents into fixed-length training sequences by vector best-fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths, which attention over each document alone takes). Pieces are placed in falling
order; among the sequences where a piece fits every capacity, either the one whose weighted
residual is smallest afterwards is taken (``rule="norm"``) or the one whose residual points
most in the piece's direction (``rule="dot"``).

Tokenising runs where the texts are read. Only one narrow row per piece is shuffled, and each
task packs its share in blocks, so the work is linear and memory is bounded. A block leaves
about one unfilled sequence, whatever the size of the data.
"""

from __future__ import annotations

import json
import os
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.sources.tables import read_table

BLOCK_PIECES = 4096
# The split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(path: str):
    """An encoder (text -> ids) of a byte-level BPE vocabulary stored as tokenizer JSON.

    Ids of such a vocabulary are its merge ranks, so the faster rank-based encoder gives the
    same ids as the file's own tokenizer. Special tokens that stand in a text get their own ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of_char = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))
    }
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(of_char[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return partial(encoding.encode, allowed_special="all")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces of at most ``max_tokens``.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit ids). Only documents longer than
    ``max_tokens`` are cut; their first piece may be shorter. A null text counts as empty and
    gives the end id alone. ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches):
        encode = byte_bpe(tokenizer_path)
        for batch in batches:
            out = [[], [], [], [], []]
            size = 0
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % max_tokens or max_tokens
                for piece, end in enumerate(range(first, len(ids) + 1, max_tokens)):
                    start = max(end - max_tokens, 0)
                    part = ids[start:end]
                    for column, value in zip(out, (key.as_py(), piece, start, len(part), part.tobytes())):
                        column.append(value)
                    size += len(part)
                if size > 1 << 20:
                    yield _pieces(out)
                    out, size = [[], [], [], [], []], 0
            yield _pieces(out)

    def _pieces(columns):
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds)], ["id", "piece", "start", "length", "ids"])

    return (
        docs.select(F.col(id_col).cast("long"), text_col)
        .mapInArrow(run, "id long, piece int, start long, length long, ids binary")
        .withColumnRenamed("id", id_col)
    )


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each piece, from 0. ``capacity`` and ``weights`` are for tokens, documents
    and attention cost. A piece that exceeds a capacity alone gets a bin of its own."""
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / capacity[:, None]
    least = need.min(axis=1, initial=np.inf) - 1e-12
    bins = np.empty(len(lengths), np.int64)
    room, name = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)
    open_, made = 0, 0
    for n, i in enumerate(np.argsort(-lengths, kind="stable")):
        if n % 256 == 0:  # bins too full for the smallest piece need no more looks
            keep = np.flatnonzero((room[:, :open_] >= least[:, None]).all(axis=0))
            room[:, : len(keep)], name[: len(keep)] = room[:, keep], name[keep]
            open_ = len(keep)
        size = need[:, i]
        fits = room[0, :open_] >= size[0] - 1e-12
        fits &= room[1, :open_] >= size[1] - 1e-12
        fits &= room[2, :open_] >= size[2] - 1e-12
        fits = np.flatnonzero(fits)
        if len(fits):
            left = room[:, fits] - size[:, None]
            score = weights @ left**2 if rule == "norm" else -(weights * size) @ room[:, fits]
            k = np.argmin(score)
            room[:, fits[k]] = left[:, k]
            bins[i] = name[fits[k]]
        else:
            room[:, open_], name[open_] = 1 - size, made
            bins[i] = made
            open_, made = open_ + 1, made + 1
    return bins


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, max_documents: int = 2048, max_attention: int = 2048 * 2048,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm", id_col: str = "doc_id",
) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence without gaps.

    ``pieces`` needs ``id_col``, ``piece`` and ``length``; every other column is carried
    along. Each length must be from 1 to ``max_tokens``. Repeated rows are packed like others.
    Sequence ids are unique, but not consecutive. Columns named like the results are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    capacity, weight = np.array([max_tokens, max_documents, max_attention], float), np.array(weights)

    def run(frames):
        base, held, count = TaskContext.get().partitionId() << 33, [], 0

        def packed():
            nonlocal base, held, count
            block = pd.concat(held, ignore_index=True)
            length = block["length"].to_numpy()
            full = length >= max_tokens
            bins = np.empty(len(block), np.int64)
            bins[~full] = best_fit(length[~full], capacity, weight, rule)
            opened = bins[~full].max(initial=-1) + 1
            bins[full] = opened + np.arange(full.sum())
            block["sequence_id"] = base + bins
            block = block.sort_values("sequence_id", kind="stable")
            block["offset"] = block.groupby("sequence_id")["length"].cumsum() - block["length"]
            base, held, count = base + int(opened + full.sum()), [], 0
            return block

        for frame in frames:
            held.append(frame)
            count += len(frame)
            if count >= BLOCK_PIECES:
                yield packed()
        if count:
            yield packed()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # In a fixed order, a task that runs again after a loss packs its share as before.
    dealt = pieces.repartition(F.xxhash64(id_col, "piece")).sortWithinPartitions(id_col, "piece")
    return dealt.mapInPandas(run, f"{fields}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
