"""Jobs that read raw files from paths and write their results."""

import json
import os

from grist.operators import climate
from grist.plans import climate as climate_jobs
from grist.plans import recommend, similarity
from grist.plans import text as text_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _lines(out):
    return [l for f in sorted(os.listdir(out)) if f.startswith("part-") for l in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]


def test_word_count_of_files_writes_json_lines(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("The cat, the \"dog\".\n\n“Quote” é\n")
    with open(os.path.join(src, "skip.log"), "w") as fh:
        fh.write("ignored words\n")
    out = os.path.join(scratch, "out")
    text_jobs.word_count_of_files(spark, src, "*.txt", out)
    got = dict((json.loads(k), int(v)) for k, v in (l.split("\t") for l in _lines(out)))
    assert got == {"the": 2, "cat": 1, "dog": 1, "“quote”": 1, "é": 1}


def test_titles_lines(spark, scratch):
    counts = spark.createDataFrame([(1999, "Western", 3)], "year int, genre string, n long")
    out = os.path.join(scratch, "titles")
    text_jobs.write_titles_by_year_genre(counts, out)
    key, value = _lines(out)[0].split("\t")
    assert json.loads(key) == [1999, "Western"] and value == "3"


def test_station_files_job_equals_table_job(spark, scratch):
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "climate_lines.parquet"))
    folder = os.path.join(scratch, "stations")
    os.makedirs(folder)
    by_file = {}
    for r in table.collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(l + "\n" for l in lines))
    with open(os.path.join(folder, "README.txt"), "w") as fh:
        fh.write("not a station file\n")
    out = os.path.join(scratch, "ranges")
    got = climate_jobs.max_temperature_range_of_files(spark, folder, out, "*.dly")
    expected = climate.max_temperature_range(climate.daily_temperature_range(climate.valid_observations(climate.daily_records(table))))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_similar_pairs_written_to_parquet(spark, scratch):
    ratings_path = os.path.join(data_dir("sf0.1"), "ratings.parquet")
    out = os.path.join(scratch, "pairs")
    got = similarity.top_similar_pairs_to(spark, ratings_path, out)
    assert got.columns == ["a", "b", "overlap", "jaccard"]
    rows = got.collect()
    assert rows and all(r["a"] < r["b"] for r in rows)
    assert [r["jaccard"] for r in rows] == sorted((r["jaccard"] for r in rows), reverse=True)
