"""Exact Jaccard links between documents, and the groups they form.

Two documents link when the Jaccard similarity of their sets of word shingles reaches
``percent`` / 100. All links are found, without comparing all pairs:

1. Sizes are cut into bands. The difference of two linked sets is bounded by their sizes, so
   a set is dealt by hash into a few more parts than that bound, and linked sets agree on
   several whole parts: tiles are keyed by band, part number and the part's content.
2. Inside a tile every document is first paired with the tile's smallest id only. Bitmap
   signatures, wider for larger sets, bound each pair's overlap from above; pairs that pass are
   intersected exactly as arrays. Most groups of copies become connected here, at a cost linear in them.
3. Only tiles that still hold documents of different groups are compared in full, by the
   signatures, with equal sets as one. Pairs that pass in several tiles are checked as before.

The result is one row per document; the links themselves are never listed within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.graph import components
from grist.llm.tokens import distinct_in_rows, mix, shingles, text_slices, words
from grist.session import discard, materialize
from grist.sources.tables import read_table

SIGNATURE_BITS = 1024
BLOCK_ROWS = 50_000  # larger tiles are compared block by block, by several tasks
SHARED_TILES, SHARED_SHARE = 3, 32  # linked sets share so many tiles, and one per so many differences
NEED_BITS = 14  # the low bits of a tile's key: how many tiles linked documents share at least
_U = np.uint64


def largest_difference(total: np.ndarray, percent: int) -> np.ndarray:
    """Most elements in which two linked sets whose sizes sum to ``total`` can differ."""
    return total * (100 - percent) // (100 + percent)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper size bounds of the bands. Sets that must be equal to link form the first one."""
    first = 1
    while largest_difference(np.int64(2 * (first + 1)), percent) == 0:
        first += 1
    bounds = [first]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] * 3 // 2, bounds[-1] + 1))
    return np.array(bounds, np.int64)


def parts_of_band(smallest: int, difference: int) -> tuple[int, int]:
    """Into how many parts the sets of a band are dealt, and how many filled parts linked ones share.

    Empty parts say nothing about a set, so all sets would meet there. Hence there are enough parts
    for even the ``smallest`` sets to fill those that may differ and those to be shared, except by a
    rare chance (four standard deviations).
    """
    if not difference:
        return 1, 3
    need = min(SHARED_TILES + difference // SHARED_SHARE, max(1, (smallest - difference) // 2))
    parts = difference + need
    while parts < 64 * smallest:
        empty = np.exp(-smallest / parts)
        spread = np.sqrt(parts * max(empty - (1 + smallest / parts) * empty**2, 0.0))
        if parts * (1 - empty) - 4 * spread >= difference + need:
            break
        parts += 1 + parts // 32
    return parts, need


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for texts in text_slices(column):
        found = words(texts)
        values, rows = shingles(found.code, found.rows, size)
        yield texts.first_row, *distinct_in_rows(values, rows)


def signatures(values: np.ndarray, rows: np.ndarray, widths: np.ndarray) -> pa.Array:
    """Bitmaps of the sets' hashes, each as wide as asked (powers of two, in bits)."""
    ends = np.cumsum(widths)
    start, width = (np.repeat(x, np.diff(rows)) for x in (ends - widths, widths))
    bits = np.zeros(ends[-1] if len(ends) else 0, bool)
    bits[start + ((values >> _U(32)).astype(np.int64) & (width - 1))] = True
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(widths), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(bits))])


def wide_bits(sizes: np.ndarray) -> np.ndarray:
    """Signature widths that leave at least half of the bits unset, however large the set."""
    return np.maximum(SIGNATURE_BITS, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two signatures differ, the wider one folded to the width of the other."""
    a, b = sorted((np.frombuffer(a, _U), np.frombuffer(b, _U)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_or.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def shingle_sets(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``n_shingles``, ``code`` (the same for equal sets), ``signature`` (1024 bits
    set by the shingles' hashes) and ``wide`` (the same with more bits, for sets that would fill
    those; else null)."""

    def run(batches):
        for batch in batches:
            for first, values, rows in _sets(batch.column(1), size):
                sizes = np.diff(rows)
                widths = wide_bits(sizes)
                narrow = pa.array(widths == SIGNATURE_BITS)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        pa.array(sizes),
                        pa.array(np.diff(np.append(_U(0), np.cumsum(mix(values), dtype=_U))[rows]).view(np.int64)),
                        signatures(values, rows, np.full(len(sizes), SIGNATURE_BITS)),
                        pc.if_else(narrow, pa.scalar(None, pa.binary()), signatures(values, rows, widths)),
                    ],
                    ["id", "n_shingles", "code", "signature", "wide"],
                )

    schema = "id long, n_shingles long, code long, signature binary, wide binary"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def part_keys(values: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Tile keys of the sets, as (row, key): linked sets share at least one key.

    A set belongs to the band of its size, and also to all later ones in which a larger partner
    may lie. Linked sets differ in so few elements that several filled parts agree
    (:func:`parts_of_band`). Only a set that fills too few parts for this makes tiles of its empty
    parts, too. How many keys linked sets share in any case is part of the key; it grows with their
    size, which tells large sets apart that have some passages in common. Sets that link only if equal
    emit three keys of the whole set.
    """
    sizes = np.diff(rows)
    bands = size_bands(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(bands, sizes)
    smallest = -(-percent * (np.append(0, bands[:-1]) + 1) // 100)
    dealt = np.array([parts_of_band(int(n), int(d)) for n, d in zip(smallest, largest_difference(2 * bands, percent))])
    found = []
    for step in range(len(bands)):
        band = own + step
        fits = sizes > 0
        if step:
            fits &= sizes * 100 >= percent * (bands[np.minimum(band, len(bands)) - 1] + 1)
        used = np.flatnonzero(fits)
        if not len(used):
            break
        difference = largest_difference(2 * bands[band[used]], percent)
        parts, need = dealt[band[used]].T
        first = np.concatenate([[0], np.cumsum(parts)])
        element = np.repeat(rows[used], sizes[used]) + _within(sizes[used])
        value = values[element]
        owner = np.repeat(np.arange(len(used)), sizes[used])
        part = first[owner] + ((value >> _U(20)) % parts[owner].astype(_U)).astype(np.int64)
        code = mix(value + _U(0x5851F42D4C957F2D))
        low = np.bincount(part, (code & _U(0xFFFFFFFF)).astype(float), first[-1]).astype(np.int64).astype(_U)
        high = np.bincount(part, (code >> _U(32)).astype(float), first[-1]).astype(np.int64).astype(_U)
        filled = np.bincount(part, minlength=first[-1]) > 0
        owner = np.repeat(np.arange(len(used)), parts)
        full = np.bincount(owner[filled], minlength=len(used))
        emit = filled | (full < difference + need)[owner]
        tile = (band[used][owner].astype(_U) << _U(32)) + _within(parts).astype(_U)
        key = mix(mix(low + _U(1)) + mix(high) * _U(3) + mix(tile) * _U(5))
        low_bits = _U((1 << NEED_BITS) - 1)
        with_need = lambda key, owner: (key & ~low_bits) | np.minimum(need[owner].astype(_U), low_bits)
        found.append((used[owner[emit]], with_need(key[emit], owner[emit])))
        whole = np.flatnonzero(parts[owner] == 1)
        found += [(used[owner[whole]], with_need(mix(key[whole] + _U(n)), owner[whole])) for n in (1, 2)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _tiles(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (key, id, least) of all tiles with at least two documents; least is the tile's
    smallest id."""

    def keys(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, values, rows in _sets(batch.column(1), size):
                row, key = part_keys(values, rows, percent)
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(ids[first + row])], ["key", "id"])

    def shared(batches):
        """The rows come sorted by key and id; a tile may reach over any number of batches."""
        held, least, open_ = None, None, False
        for batch in batches:
            key, ids = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(key):
                continue
            if held is not None:
                key, ids = np.concatenate([[held[0]], key]), np.concatenate([[held[1]], ids])
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            begin = np.flatnonzero(new)
            smallest = np.repeat(ids[begin], np.diff([*begin, len(key)]))
            if open_:
                smallest[: begin[1] if len(begin) > 1 else len(key)] = least
            keep = ~new
            keep[:-1] |= ~new[1:]
            keep[0] |= open_
            held, least, open_ = (key[-1], ids[-1]), smallest[-1], bool(not new[-1] or (len(key) == 1 and open_))
            keep[-1] = False
            yield pa.record_batch([pa.array(x[keep]) for x in (key, ids, smallest)], ["key", "id", "least"])
        if open_:
            yield pa.record_batch([pa.array([x]) for x in (held[0], held[1], least)], ["key", "id", "least"])

    rows = docs.select(F.col(id_col).cast("long"), text_col).where(F.col(text_col).isNotNull())
    return (
        rows.mapInArrow(keys, "key long, id long")
        .repartition("key").sortWithinPartitions("key", "id")
        .mapInArrow(shared, "key long, id long, least long")
    )


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Those of the pairs (a, b) that link, stored: equal sets at once, others by bit counts first
    and then by exact intersection."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("code").alias(f"c_{x}"), F.coalesce("wide", "signature").alias(f"s_{x}"))

    def bounded(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            apart = np.array([differing_bits(a.as_py(), b.as_py()) for a, b in zip(batch.column("s_a"), batch.column("s_b"))])
            yield batch.select(["a", "b", "same"]).filter(pa.array(apart <= largest_difference(total, percent)))

    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    compared = pairs.join(side("a"), "a").join(side("b"), "b").where(alike).withColumn("same", F.expr("n_a = n_b AND c_a = c_b"))
    passed = materialize(compared.mapInArrow(bounded, "a long, b long, same boolean"), "pairs")
    likely = passed.where("NOT same").select("a", "b")
    needed = materialize(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "needed")

    def arrays(batches):
        for batch in batches:
            for first, values, rows in _sets(batch.column(1), size):
                held = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(first, len(rows) - 1), held], ["id", "elements"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col).join(needed, "id")
    held = materialize(texts.mapInArrow(arrays, "id long, elements array<long>"), "elements")

    # The sets stay in Spark's rows here: batches of two long texts' sets each would not fit.
    same = F.size(F.array_intersect("e_a", "e_b"))
    linked = 100 * same >= percent * (F.size("e_a") + F.size("e_b") - same)
    links = (
        likely.join(held.select(F.col("id").alias("a"), F.col("elements").alias("e_a")), "a")
        .join(held.select(F.col("id").alias("b"), F.col("elements").alias("e_b")), "b")
        .where(linked).select("a", "b")
    )
    links = materialize(links.union(passed.where("same").select("a", "b")), "links")
    discard(passed, needed, held)
    return links


def _whole_tiles(batches) -> Iterator[list[np.ndarray]]:
    """The sorted rows in chunks that end where a tile ends. The tile's key and blocks become one
    number; equal sets of a tile become one row; the others' columns follow."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in ("key", "i", "j", "n_shingles", "code", "block", "id", "root")]
        columns.append(np.frombuffer(b"".join(batch.column("signature").to_pylist()), _U).reshape(batch.num_rows, SIGNATURE_BITS // 64))
        held = columns if held is None else [np.concatenate(c) for c in zip(held, columns)]
        ends = np.flatnonzero(np.any([c[1:] != c[:-1] for c in held[:3]], axis=0)) + 1
        if len(ends):
            yield _tile_rows([c[: ends[-1]] for c in held])
            held = [c[ends[-1] :] for c in held]
    if held is not None:
        yield _tile_rows(held)


def _tile_rows(columns: list[np.ndarray]) -> list[np.ndarray]:
    tile = np.append(0, np.cumsum(np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)))
    other = np.append(True, (tile[1:] != tile[:-1]) | np.any([c[1:] != c[:-1] for c in columns[3:5]], axis=0))
    return [c[other] for c in (tile, _need(columns[0]), columns[1] == columns[2], columns[3], *columns[5:])]


def _across(tiles: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents from different groups that are likely to link, stored."""
    members = tiles.select("key", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = (
        members.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("n"))
        .where("x <> y").select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    members = members.join(mixed, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "root")
        .join(sets.drop("wide"), "id")
    )

    def compare(batches):
        for tile, need, within, n, block, ids, root, bits in _whole_tiles(batches):
            # Every row meets the row 1, 2, ... places further on in its tile, all at once. Rows
            # are in order of size: once a partner is too large, all later ones are.
            last = np.searchsorted(tile, tile, "right")
            row, step = np.arange(len(tile)), 1
            while len(row := row[(row + step < last[row])]):
                row = row[n[row + step] * percent <= n[row] * 100]
                other = row + step
                new = (root[row] != root[other]) & (within[row] | (block[row] != block[other]))
                x, y = row[new], other[new]
                near = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1) <= largest_difference(n[x] + n[y], percent)
                least, x, y = need[x[near]], ids[x[near]], ids[y[near]]
                if len(x):
                    yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(least)], ["a", "b", "need"])
                step += 1

    dealt = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "n_shingles", "code", "id")
    return materialize(_often(dealt.mapInArrow(compare, "a long, b long, need long")), "rest")


def _need(key):
    """How many tiles linked documents share at least, from the key of one of them."""
    return key & ((1 << NEED_BITS) - 1)


def _often(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that share enough tiles; each tile gives a row with its ``need``."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("need").alias("need")).where("n >= need").select("a", "b")


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's set size and group: columns ``id_col``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and empty texts have no shingles and link with nothing; a text with fewer words than
    a shingle counts as one. Rows with a null id are left out; ids must be unique. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    sets = materialize(shingle_sets(docs, shingle_words, id_col, text_col), "sets")
    tiles = materialize(_tiles(docs, shingle_words, percent, id_col, text_col), "tiles")
    verify = lambda pairs: _linked(pairs, docs, sets, shingle_words, percent, id_col, text_col)
    need = F.col("key").bitwiseAND((1 << NEED_BITS) - 1)
    links = verify(_often(tiles.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b"), need.alias("need"))))
    roots = materialize(components(links), "roots")
    rest = _across(tiles, sets, roots, percent)
    discard(tiles)
    if not rest.isEmpty() and not (more := verify(rest)).isEmpty():
        roots = components(links.union(more))
    return sets.join(roots, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)
