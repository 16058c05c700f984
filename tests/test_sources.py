"""Readers, writers and layouts: round trips, file placement and plan checks."""

import json
import os

from pyspark.sql import functions as F

from grist.plans import layouts, scans
from grist.sources import files, sinks
from tests.conftest import data_dir

PEOPLE = layouts.PEOPLE_SCHEMA


def _people(spark):
    return spark.read.schema(PEOPLE).parquet(os.path.join(data_dir("odd"), "people.parquet"))


def _files_per_key(df, keys):
    return (
        df.withColumn("_file", F.col("_metadata.file_path"))
        .groupBy(*keys).agg(F.count_distinct("_file").alias("n")).where("n > 1").count()
    )


def test_clustered_layout_keeps_each_zipcode_in_one_file(spark, scratch):
    people = _people(spark)
    sinks.write_clustered(people, scratch, ["zipcode"])
    back = spark.read.schema(PEOPLE).parquet(scratch)
    assert back.exceptAll(people).count() == 0 and people.exceptAll(back).count() == 0
    assert _files_per_key(back, ["zipcode"]) == 0


def test_filtered_clustered_layout(spark, scratch):
    people = _people(spark)
    sinks.write_filtered_clustered(people, scratch, F.col("rewards") == F.lit(False), ["last_name", "first_name"])
    back = spark.read.schema(PEOPLE).parquet(scratch)
    assert back.exceptAll(people.where("rewards = false")).count() == 0
    assert back.count() == people.where("rewards = false").count()
    assert _files_per_key(back, ["last_name", "first_name"]) == 0


def test_partitioned_layout_round_trips_names_and_prunes(spark, scratch):
    people = _people(spark).unionByName(
        spark.createDataFrame([("Brian ", "T", 1, 1.0, 1, 1, False, True), ("007", "U", 1, 1.0, 1, 1, False, True),
                               (None, "V", 1, 1.0, 1, 1, False, True)], PEOPLE)
    )
    sinks.write_partitioned(people, scratch, "first_name", files=6)
    back = spark.read.schema(PEOPLE).parquet(scratch).select(*people.columns)
    assert dict(back.dtypes)["first_name"] == "string"
    assert back.exceptAll(people).count() == 0 and people.exceptAll(back).count() == 0
    brian = back.where(F.col("first_name") == "Brian")
    spread = back.groupBy("first_name").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert spread.where("n > 1").count() >= 1  # the most common name spans several files
    read = [r[0] for r in brian.select(F.col("_metadata.file_path")).distinct().collect()]
    assert read and all("first_name=Brian/" in f for f in read)
    plan = brian._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(first_name" in plan and "(first_name" in plan and "= Brian)" in plan


def test_sorted_layout_has_disjoint_sorted_files(spark, scratch):
    people = spark.read.schema(PEOPLE).parquet(os.path.join(data_dir("sf0.01"), "people.parquet"))
    sinks.write_sorted(people, scratch, ["last_name", "first_name"], files=4)
    ranges = []
    for f in sorted(os.listdir(scratch)):
        if not f.endswith(".parquet"):
            continue
        rows = [(r["last_name"], r["first_name"] or "") for r in spark.read.parquet(os.path.join(scratch, f)).collect()]
        keys = [(a is not None, a or "", b) for a, b in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) >= 2
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_csv_to_parquet_with_quotes_and_nulls(spark, scratch):
    # made-up customer rows for the test
    src = os.path.join(scratch, "people.csv")
    with open(src, "w") as fh:
        fh.write("first_name,last_name,age,income,zipcode,orders,loyalty,rewards\n")
        fh.write('"Ann, Jr",O\'Neil,30,1.5,10001,3,true,false\n')
        fh.write('"Say ""hi""", Lee ,,,,,,\n')
    back = layouts.csv_to_parquet(spark, src, os.path.join(scratch, "out"), PEOPLE)
    rows = sorted((tuple(r) for r in back.collect()), key=str)
    assert ("Ann, Jr", "O'Neil", 30, 1.5, 10001, 3, True, False) in rows
    assert ('Say "hi"', " Lee ", None, None, None, None, None, None) in rows


def test_inferred_csv_types(spark, scratch):
    src = os.path.join(scratch, "ratings.csv")
    with open(src, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,10,4.0,964982703\n2,11,,964982224\n")
    back = layouts.csv_to_parquet(spark, src, os.path.join(scratch, "out"))
    assert back.dtypes == [("userId", "int"), ("movieId", "int"), ("rating", "double"), ("timestamp", "int")]
    assert sorted(tuple(r) for r in back.collect()) == [(1, 10, 4.0, 964982703), (2, 11, None, 964982224)]


def test_csv_lines_in_a_column(spark):
    lines = spark.createDataFrame([('u1,01-01-2014,"tea, green"\r',), ('u2,02-01-2014,"say ""x"" "',), ("u3,03-01-2014,milk ",)], "value string")
    got = [tuple(r) for r in files.parse_csv_lines(lines, "value", "a string, b string, c string").collect()]
    assert got == [("u1", "01-01-2014", "tea, green"), ("u2", "02-01-2014", 'say "x" '), ("u3", "03-01-2014", "milk ")]


def test_text_glob_reads_matching_files_only(spark, scratch):
    for name, body in [("book_1.txt", "a\n\n  b\t\n"), ("book_2.txt", "c\n"), ("notes.md", "skip\n")]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(body)
    got = sorted(tuple(r) for r in scans.books_from_text(spark, scratch, "book_*.txt").collect())
    assert got == [("book_1.txt", ""), ("book_1.txt", "  b\t"), ("book_1.txt", "a"), ("book_2.txt", "c")]


def test_boats_keep_leading_spaces(spark, scratch):
    src = os.path.join(scratch, "boats.txt")
    with open(src, "w") as fh:
        fh.write("101, Interlake, blue\n102, Clipper,  red\n103, Marine, \n")
    got = sorted(tuple(r) for r in scans.boats_from_csv(spark, src).collect())
    assert got == [(101, " Interlake", " blue"), (102, " Clipper", "  red"), (103, " Marine", " ")]


def test_json_lines_infer_and_register_a_view(spark, scratch):
    # made-up sailors for the test
    src = os.path.join(scratch, "sailors.json")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write('{"sid": 22, "sname": "Dústin", "rating": 7, "age": 45.0}\n{"sid": 29, "sname": "Brutus", "age": 33.0}\n')
    df = scans.sailors_from_json(spark, src, "sailors_view_test")
    assert dict(df.dtypes) == {"age": "double", "rating": "bigint", "sid": "bigint", "sname": "string"}
    assert sorted(tuple(r) for r in spark.sql("SELECT sid, sname, rating FROM sailors_view_test").collect()) == [
        (22, "Dústin", 7), (29, "Brutus", None)]


def test_key_value_lines_are_json(spark, scratch):
    df = spark.createDataFrame([("a/b", "x\"y", 3, 1999)], "k string, o string, n long, y int")
    out = os.path.join(scratch, "kv")
    sinks.write_key_value_lines(df, out, sinks.json_value(F.col("k")), sinks.json_array(F.col("o"), F.col("n")))
    lines = [l for f in os.listdir(out) if f.startswith("part-") for l in open(os.path.join(out, f)).read().splitlines()]
    key, value = lines[0].split("\t")
    assert json.loads(key) == "a/b" and json.loads(value) == ['x"y', 3]
    row = df.select(sinks.json_array(F.col("y"), F.col("k")).alias("j")).first()
    assert json.loads(row["j"]) == [1999, "a/b"]


def test_parquet_scan_pushes_filters_and_prunes_columns(spark):
    people = spark.read.schema(PEOPLE).parquet(os.path.join(data_dir("sf0.01"), "people.parquet"))
    from grist.operators import reports

    plan = reports.non_loyal_by_first_name(people)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(first_name,Brian)" in plan and "PushedFilters: [IsNotNull(first_name), IsNotNull(loyalty)" in plan
    assert "ReadSchema: struct<first_name:string,last_name:string,zipcode:int,loyalty:boolean>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
