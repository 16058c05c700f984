"""The command-line runner."""

import os

from grist.__main__ import main
from tests.conftest import data_dir


def test_runner_writes_a_job_result(spark, scratch):
    out = os.path.join(scratch, "counts")
    main(["reports.reservation_counts", data_dir("sf0.001"), out])
    df = spark.read.parquet(out)
    assert df.columns == ["sid", "n"] and df.count() > 0


def test_runner_prints_rows(spark, capsys):
    main(["reports.ratings_global_counts", data_dir("sf0.001"), "--show", "1"])
    assert "n_rows" in capsys.readouterr().out
