"""Warm spells and similar movies against their SQL statements and small made-up cases."""

import datetime

import pytest

from grist.operators.climate import warm_spells
from grist.operators.similar_items import similar_items
from grist.plans import climate, recommend
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(climate.warm_spells, climate.WARM_SPELLS_SQL), (recommend.similar_movies, recommend.SIMILAR_MOVIES_SQL)])
def test_job_matches_sql(spark, folder, job, sql):
    cur = duck(data_dir(folder)).execute(sql)
    expected = cur.fetchall()
    got = job(spark, data_dir(folder))
    assert got.columns == [c[0] for c in cur.description]
    assert expected or folder == "odd"
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def observations(spark, temperatures):
    rows = [("S", d.year, d.month, d.day, "TMAX", t) for d, t in temperatures.items()]
    rows += [("S", 2001, 2, 30, "TMAX", 999), ("S", 2001, 1, 5, "TMIN", 999)]
    return spark.createDataFrame(rows + rows, "station_id string, year int, month int, day int, element string, value int")


def test_spells_cross_months_and_end_at_gaps(spark):
    start = datetime.date(2001, 1, 1)
    days = {start + datetime.timedelta(i): 100 for i in range(59)}
    warm = [datetime.date(2001, 1, 30), datetime.date(2001, 1, 31), datetime.date(2001, 2, 1)]
    days.update({d: 200 + i for i, d in enumerate(warm)})
    assert [tuple(r) for r in warm_spells(observations(spark, days)).collect()] == [("S", warm[0], 3, 202)]
    del days[warm[1]]
    assert warm_spells(observations(spark, days)).collect() == []


def test_threshold_is_exact_where_the_share_is_whole(spark):
    """Of 30 maxima, 27 don't exceed the threshold, so exactly the top three are warm."""
    days = {datetime.date(2001, 4, d): d for d in range(1, 31)}
    assert [tuple(r) for r in warm_spells(observations(spark, days)).collect()] == [("S", datetime.date(2001, 4, 28), 3, 30)]


def test_movies_need_enough_common_users(spark):
    rows = [(u, m, r) for u in range(10) for m, r in ((1, 5.0), (2, 4.0), (3, 1.0))] + [(u, 4, 5.0) for u in range(9)]
    got = similar_items(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double"))
    assert {(r.movie_id, r["rank"], r.other, r.n_users) for r in got.collect()} == {(1, 1, 2, 10), (2, 1, 1, 10)}
