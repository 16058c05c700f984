"""Small relational helpers and file helpers."""

import os

from pyspark.sql import functions as F

from grist.operators import relational
from grist.sources import files, sinks


def test_argmax_prefers_smallest_value_on_ties(spark):
    df = spark.createDataFrame([(1, "b", 3), (1, "a", 3), (1, "c", 1), (2, "z", 0)], "g int, v string, s long")
    got = sorted(tuple(r) for r in relational.argmax_per_group(df, ["g"], "v", "s").collect())
    assert got == [(1, "a", 3), (2, "z", 0)]


def test_untyped_csv_and_single_file(spark, scratch):
    src = os.path.join(scratch, "b.csv")
    with open(src, "w") as fh:
        fh.write('101, Interlake, blue\n102,"a ""b""",\n')
    df = files.read_csv_untyped(spark, src)
    assert df.columns == ["_c0", "_c1", "_c2"]
    assert sorted(tuple(r) for r in df.collect()) == [("101", " Interlake", " blue"), ("102", 'a "b"', None)]
    out = os.path.join(scratch, "one")
    sinks.write_single_file(spark.range(100).repartition(7), out, ["id"])
    parts = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(parts) == 1
    assert [r["id"] for r in spark.read.parquet(out).collect()] == list(range(100))


def test_single_files_are_sorted_in_ranges(spark, scratch):
    # Far more rows than a range takes, a third of them with the same key.
    df = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 500 ELSE (id * 7919) % 1000 END AS key", "id", "id % 2 AS half").repartition(5)
    out = {half: os.path.join(scratch, f"half {half}") for half in (0, 1, 2)}
    sinks.write_in_order(df, ["half", "key"], {path: F.col("half") == half for half, path in out.items()}, ["half"], rows_per_run=100)
    for half, path in out.items():
        assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
        rows = spark.read.parquet(path).collect()
        assert [r["key"] for r in rows] == sorted(r["key"] for r in rows)
        assert sorted(r["id"] for r in rows) == [i for i in range(3000) if i % 2 == half]
