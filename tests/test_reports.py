"""Relational reports on small hand-made tables."""

from grist.operators import reports, relational

PEOPLE = ("first_name string, last_name string, age int, income float, zipcode int, orders int, "
          "loyalty boolean, rewards boolean")


def test_big_spenders_merge_namesakes_and_drop_null_cards(spark):
    # made-up customer rows for the test
    people = spark.createDataFrame(
        [
            ("Ann", "Lee", 30, 1.0, 1, 60, False, False),
            ("Ann", "Lee", 40, 1.0, 2, 60, True, False),
            ("Bo", "Kim", 30, 1.0, 1, 100, False, False),
            ("Cy", "Ng", 30, 1.0, 1, 500, False, None),
            ("Di", "Ox", 30, 1.0, 1, 500, False, True),
            ("Ed", "Py", 30, 1.0, 1, 99, False, False),
            (None, "Py", 30, 1.0, 1, 150, False, False),
        ],
        PEOPLE,
    )
    got = sorted(tuple(r) for r in reports.big_spenders(people, 100).collect())
    assert got == [("Kim", "Bo", 100), ("Lee", "Ann", 120), ("Py", None, 150)]
    rows = sorted(tuple(r) for r in reports.big_spenders(people, 100, keys=None).collect())
    assert rows == [("Kim", "Bo", 100), ("Py", None, 150)]


def test_orders_by_zipcode_counts_non_null_orders(spark):
    people = spark.createDataFrame(
        [("A", "B", 1, 1.0, None, 5, True, True), ("A", "B", 1, 1.0, None, None, True, True),
         ("A", "C", 1, 1.0, 7, None, True, True)],
        PEOPLE,
    )
    got = sorted((tuple(r) for r in reports.orders_by_zipcode(people).collect()), key=str)
    assert got == sorted([(None, 5, 1), (7, None, 0)], key=str)


def test_non_loyal_exact_first_name(spark):
    people = spark.createDataFrame(
        [("Brian", "X", 1, 1.0, 1, 1, False, True), ("Brian", "X", 2, 2.0, 1, 3, False, False),
         ("brian", "Y", 1, 1.0, 1, 1, False, True), ("Brian ", "Z", 1, 1.0, 1, 1, False, True),
         ("Brian", "W", 1, 1.0, None, 1, None, True), ("Brian", "V", 1, 1.0, None, 1, False, True)],
        PEOPLE,
    )
    got = sorted((tuple(r) for r in reports.non_loyal_by_first_name(people).collect()), key=str)
    assert got == sorted([("X", "Brian", 1), ("V", "Brian", None)], key=str)


def test_first_people_orders_by_code_point_with_nulls_first(spark):
    people = spark.createDataFrame(
        [("b", "a", 1, 1.0, 1, 1, True, True), ("A", "a", 1, 1.0, 1, 1, True, True),
         ("z", "B", 1, 1.0, 1, 1, True, True), (None, "a", 1, 1.0, 1, 1, True, True),
         ("q", "é", 1, 1.0, 1, 1, True, True)],
        PEOPLE,
    )
    got = [(r["last_name"], r["first_name"]) for r in reports.first_people_by_name(people, 4).collect()]
    assert got == [("B", "z"), ("a", None), ("a", "A"), ("a", "b")]


def test_sailors_sql_and_dataframe_forms_agree(spark):
    # made-up sailors for the test
    sailors = spark.createDataFrame(
        [(1, "Ann", 5, 40.0), (2, "Bo", 6, 40.5), (3, " Cy", None, None), (4, "Di", 1, 63.5)],
        "sid long, sname string, rating long, age double",
    )
    a = sorted(tuple(r) for r in reports.sailors_over_age(sailors, 40).collect())
    b = sorted(tuple(r) for r in reports.sailors_over_age_sql(spark, sailors, 40).collect())
    assert a == b == [(2, "Bo", 40.5), (4, "Di", 63.5)]


def test_distinct_boats_ignore_unknown_boats_and_sailors(spark):
    sailors = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "sid long, sname string")
    boats = spark.createDataFrame([(101, "b1", "red"), (102, "b2", None)], "bid int, bname string, color string")
    reserves = spark.createDataFrame(
        [(1, 101, "2024-1-1"), (1, 101, "2024-1-2"), (1, 102, "2024-1-3"), (1, 999, "2024-1-4"),
         (3, 101, "2024-1-5"), (2, 999, "2024-1-6")],
        "sid long, bid int, date string",
    )
    got = sorted(tuple(r) for r in reports.distinct_boats_per_sailor(sailors, reserves, boats).collect())
    assert got == [(1, "Ann", 2)]
    counts = sorted(tuple(r) for r in reports.reservation_counts(reserves, 101).collect())
    assert counts == [(1, 2), (2, 1)]


def test_term_stats_and_popularity(spark):
    tracks = spark.createDataFrame(
        [("t1", 1990, 100.0, "a1"), ("t2", 0, 300.0, "a1"), ("t3", 2000, None, "a2"), ("t4", 2010, 50.0, "a3")],
        "track_id string, year int, duration float, artist_id string",
    )
    terms = spark.createDataFrame(
        [("a1", "rock"), ("a1", "rock"), ("a2", "rock"), ("a3", "jazz"), ("a4", "pop")],
        "artist_id string, term string",
    )
    stats = {r["term"]: tuple(r)[1:] for r in reports.term_track_stats(tracks, terms).collect()}
    assert stats["rock"] == (1990, 300.0, 2, 200.0)
    assert stats["jazz"] == (2010, 50.0, 1, 50.0)
    assert "pop" not in stats
    top = [tuple(r) for r in reports.term_popularity(tracks, terms, 10, False).collect()]
    assert top == [("rock", 3), ("jazz", 1)]
    bottom = [tuple(r) for r in reports.term_popularity(tracks, terms, 1, True).collect()]
    assert bottom == [("jazz", 1)]


def test_global_counts(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (2, 11)], "user_id long, movie_id long")
    assert tuple(relational.global_counts(df, ["user_id", "movie_id"]).first()) == (3, 2, 2)


def test_first_people_names_match_sql_on_real_tables(spark):
    import os

    from grist.plans import reports as jobs
    from tests.conftest import data_dir, duck

    for folder in ("odd", "sf0.01"):
        path = data_dir(folder)
        rows = jobs.first_people_by_name(spark, path).collect()
        expected = duck(path).execute(
            "SELECT last_name, first_name FROM people ORDER BY last_name NULLS FIRST, first_name NULLS FIRST LIMIT 5"
        ).fetchall()
        assert sorted(((r["last_name"], r["first_name"]) for r in rows), key=str) == sorted(expected, key=str)
        people = spark.read.parquet(os.path.join(path, "people.parquet"))
        got = spark.createDataFrame(rows, people.schema)
        assert got.exceptAll(people).count() == 0
