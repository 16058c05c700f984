"""Stored tables for repeated use: artists in buckets, duration summaries, people for lookups."""

import bisect
import os
from collections import defaultdict

import pytest

from grist.operators import music
from grist.operators.profiles import column_profiles
from grist.plans import layouts
from grist.plans import music as music_jobs
from grist.sources import sinks
from grist.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_artist_profiles_match_sql_and_shuffle_nothing(spark, folder):
    got = music_jobs.artist_profiles(spark, data_dir(folder))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = duck(data_dir(folder)).execute(music_jobs.ARTIST_PROFILES_SQL).fetchall()
    assert_same_rows([(*r[:4], "|".join(r.terms)) for r in got.collect()], [(*r[:4], "|".join(r[4])) for r in expected])


def check_quantiles(rows, tracks, terms):
    durations = defaultdict(list)
    by_artist = defaultdict(list)
    for artist, term in terms:
        by_artist[artist].append(term)
    for artist, duration in tracks:
        for term in by_artist[artist] if duration is not None else ():
            durations[term].append(duration)
    assert {r.term: r.n for r in rows} == {t: len(v) for t, v in durations.items()}
    for row in rows:
        values = sorted(durations[row.term])
        assert row.p25 <= row.p50 <= row.p75 <= row.p95
        for name, q in music.QUANTILES.items():
            first, last = bisect.bisect_left(values, row[name]) + 1, bisect.bisect_right(values, row[name])
            assert first <= last  # it occurs
            slack = 0.01 * len(values) + 1
            assert first - slack <= q * len(values) <= last + slack


def test_quantiles_after_several_loads(spark):
    tracks = spark.read.parquet(os.path.join(data_dir("sf0.1"), "tracks.parquet"))
    terms = spark.read.parquet(os.path.join(data_dir("sf0.1"), "artist_terms.parquet"))
    loads = [tracks.where("year = 0"), tracks.where("year > 2000"), tracks.where("year between 1 and 2000")]
    rows = music_jobs.term_duration_quantiles(spark, loads, terms).collect()
    check_quantiles(rows, tracks.select("artist_id", "duration").collect(), terms.select("artist_id", "term").collect())


def test_one_summary_per_term_and_year(spark, scratch):
    terms = spark.createDataFrame([("a", "pop"), ("a", "pop"), ("b", "rock")], "artist_id string, term string")
    schema = "artist_id string, year int, duration float"
    first = music_jobs.add_durations(spark.createDataFrame([("a", 0, 1.0), ("a", 0, None), ("b", 1999, None)], schema), terms, f"{scratch}/1")
    second = music_jobs.add_durations(spark.createDataFrame([("a", 0, 3.0), ("a", 2000, 2.0)], schema), terms, f"{scratch}/2", first)
    stored = spark.read.parquet(second)
    assert sorted((r.term, r.year, r.n) for r in stored.collect()) == [("pop", 0, 4), ("pop", 2000, 2)]
    assert [tuple(r) for r in music.duration_quantiles(stored).collect()] == [("pop", 6, 1.0, 2.0, 3.0, 3.0)]


def row_groups(spark, path):
    """Per row group: a function that tells whether it may hold a value of a column."""
    jvm = spark._jvm
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for name in sorted(f for f in os.listdir(path) if f.endswith(".parquet")):
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"), hadoop)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        for block in reader.getFooter().getBlocks():
            columns = {c.getPath().toDotString(): c for c in block.getColumns()}
            limits = {}
            for column in ("zipcode", "last_name", "first_name"):
                s = columns[column].getStatistics()
                if s.hasNonNullValue():
                    low, high = s.genericGetMin(), s.genericGetMax()
                    limits[column] = (low, high) if column == "zipcode" else (low.toStringUsingUTF8(), high.toStringUsingUTF8())
            yield limits, reader.readBloomFilter(columns["first_name"])


def test_lookups_skip_most_row_groups(spark, scratch):
    people = spark.read.schema(SCHEMAS["people"]).parquet(os.path.join(data_dir("sf0.1"), "people.parquet"))
    path = f"{scratch}/people"
    sinks.write_lookup_blocks(people, path, "zipcode", "last_name", "first_name")
    stored = spark.read.parquet(path)
    assert stored.exceptAll(people).isEmpty() and people.exceptAll(stored).isEmpty()

    groups = list(row_groups(spark, path))
    assert len(groups) >= 16

    def read(column, value):
        return sum(column in limits and limits[column][0] <= value <= limits[column][1] for limits, _ in groups) / len(groups)

    for column in ("zipcode", "last_name"):
        values = [r[0] for r in people.select(column).distinct().dropna().collect()]
        assert sum(read(column, v) for v in values) / len(values) <= 0.5
    binary = spark._jvm.org.apache.parquet.io.api.Binary
    names = [r[0] for r in people.select("first_name").distinct().dropna().limit(10).collect()]
    assert all(any(b.findHash(b.hash(binary.fromString(n))) for _, b in groups) for n in names)
    unknown = [f"{n}q{i}" for i in range(3) for n in names]
    hits = sum(b.findHash(b.hash(binary.fromString(n))) for n in unknown for _, b in groups)
    assert hits <= 0.05 * len(unknown) * len(groups)


def test_lookup_layout_of_odd_and_empty_tables(spark, scratch):
    people = spark.read.schema(SCHEMAS["people"]).parquet(os.path.join(data_dir("odd"), "people.parquet"))
    got = layouts.people_layout_for_lookups(spark, data_dir("odd"))
    assert got.exceptAll(people).isEmpty() and people.exceptAll(got).isEmpty()
    sinks.write_lookup_blocks(people.limit(0), f"{scratch}/none", "zipcode", "last_name", "first_name")
    assert spark.read.schema(SCHEMAS["people"]).parquet(f"{scratch}/none").isEmpty()


def test_column_types_depend_on_every_field(spark):
    big = str(2**63)
    rows = [("1", "+1", "1e5", "1", None, " 1", "1\n"), ("-2", big, ".5", "x", "", "2", "2"), ("1", "", "3.", "2", None, "3", "3")]
    got = column_profiles(spark.createDataFrame(rows, "a string, b string, `c.d` string, e string, f string, g string, h string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 3, 0, 2, "bigint"), (2, 2, 1, 2, "double"), (3, 3, 0, 3, "double"), (4, 3, 0, 3, "string"),
        (5, 0, 3, 0, "string"), (6, 3, 0, 3, "string"), (7, 3, 0, 3, "string"),
    ]
