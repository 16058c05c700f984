"""Url rules, archives and packing. All urls, pages and texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from grist.llm import packing, url_rules, warc
from grist.session import scratch_path

RULES = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/", "block"), ("com", "/de/", "block"), (None, "/", "block")]


def test_longest_rule_wins_over_subdomains(spark):
    urls = ["http://A.org/x/1", "http://a.org/x/y2?q", "https://c.b.a.org/x/y#z", "http://a.org", "x://xa.org/x", "ftp://w.com/de/1", "http://com/de", "no url", "", None, "http://a.org/x/1"]
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for ranges in (1, 7):
        got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(table, rules, ranges=ranges).collect()}
        assert got == {
            0: ("a.org/x", "block"), 1: ("a.org/x/y", "allow"), 2: ("a.org/x/y", "allow"), 3: (None, "allow"), 4: ("org/", "allow"),
            5: ("com/de/", "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: ("a.org/x", "block"),
        }
    assert url_rules.judge_urls(table.limit(0), rules).count() == 0
    assert url_rules.judge_urls(table, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_archive_round_trip_with_revisits_and_pushed_filters(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/\r\nx", None), (4, "http://d/", ""), (5, "http://e/", "long " * 200_000)]
    path = scratch_path(spark, "warc-test")
    warc.write_warc(warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    found = {r["record_id"]: r for r in warc.read_warc(spark, path, verify=True).collect()}
    assert len(found) == 5
    for i, _, html in pages:
        row, body = found[f"<urn:page:{i}>"], (html or "").encode()
        first = {2: 1, 4: 3}.get(i)
        assert row["payload_bytes"] == len(body) and row["payload_digest"] == warc.digest(body)
        assert (row["record_type"], row["refers_to"]) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert row["payload"] == (None if first else body)
    kept = warc.read_warc(spark, path, ["record_id", "record_type"]).where(F.col("record_type") == "revisit")
    assert {r["record_id"] for r in kept.collect()} == {"<urn:page:2>", "<urn:page:4>"}
    reader = warc.WarcReader({"path": path}, kept.schema)
    from pyspark.sql.datasource import EqualTo, IsNotNull

    assert len(list(reader.pushFilters([EqualTo(("record_type",), "revisit"), IsNotNull(("record_type",))]))) == 1
    assert sum(len(list(reader.read(p))) for p in reader.partitions()) == 2


def test_plain_archives_are_read_too(spark):
    rows = [{"record_type": "response", "record_id": f"<urn:{i}>", "payload": b"x" * i} for i in (0, 5, 70_000)]
    path = scratch_path(spark, "plain")
    os.makedirs(path.removeprefix("file://"))
    with open(f"{path.removeprefix('file://')}/a.warc", "wb") as f:
        f.write(b"".join(map(warc.render, rows)))
    assert sorted(len(r["payload"]) for r in warc.read_warc(spark, path).collect()) == [0, 5, 70_000]


@pytest.mark.parametrize("rule, weights", [("norm", (1, 0, 0)), ("dot", (1, 0.2, 0.2))])
def test_bins_respect_every_capacity(rule, weights):
    lengths = np.random.default_rng(3).integers(1, 100, 600)
    capacity = np.array([100.0, 4, 6000])
    bins = packing.best_fit(lengths, capacity, np.array(weights, float), rule)
    for b in set(bins):
        inside = lengths[bins == b]
        assert len(inside) == 1 or (inside.sum() <= 100 and len(inside) <= 4 and (inside**2).sum() <= 6000)
    free = packing.best_fit(lengths, np.array([100.0, 1e9, 1e9]), np.array(weights, float), rule)
    assert free.max() + 1 <= 1.03 * np.ceil(lengths.sum() / 100) + 1


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    texts = ["", None, "  a  b\n\n c\t x", "<|endoftext|> it's \U0001f600 1234 ñé", "many words " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_pieces(packing.token_pieces(docs, path, max_tokens=64), max_tokens=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 0]
        total = sum(p[2] for p in pieces)
        assert [p[2] for p in pieces] == [total % 64 or 64, *[64] * ((total - 1) // 64)]
        assert [p[1] for p in pieces] == [sum(p[2] for p in pieces[:k]) for k in range(len(pieces))]
    for s in {r["sequence_id"] for r in rows}:
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == s)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))] and sum(n for _, n in inside) <= 64
