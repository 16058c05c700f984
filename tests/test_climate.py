"""Fixed-width climate lines: parsing, validity and temperature ranges."""

from datetime import date

import pytest

from grist.operators import climate
from grist.plans.climate import load_checked_lines


def slot(value, mflag=" ", qflag=" ", sflag=" "):
    return f"{value:>5}{mflag}{qflag}{sflag}"


def line(station, year, month, element, values):
    """A monthly line with the given day slots; missing days are -9999."""
    slots = [slot(*v) if isinstance(v, tuple) else slot(v) for v in values]
    slots += [slot(-9999)] * (31 - len(slots))
    return f"{station:<11}{year:04d}{month:02d}{element}" + "".join(slots)


def test_records_pad_short_lines_and_keep_flags(spark):
    full = line("ST1", 2020, 2, "TMAX", [289, (289, " ", " ", " "), (283, " ", "X", " ")])
    short = full.rstrip()
    lines = spark.createDataFrame([("f1", short), ("f1", ""), ("f1", "    ")], "file_name string, line string")
    rows = climate.daily_records(lines).orderBy("day").collect()
    assert len(rows) == 31
    assert [r["value"] for r in rows[:3]] == [289, 289, 283]
    assert rows[2]["quality"] == "X" and rows[2]["source"] == " "
    assert rows[30]["value"] == -9999 and rows[30]["quality"] == " " and rows[30]["source"] == " "
    assert rows[0]["station_id"] == "ST1        " and rows[0]["year"] == 2020 and rows[0]["month"] == 2


def test_bad_numbers_become_null(spark):
    bad = "ST2        2020XXTMAX" + "  1x3   " + slot(-9999) * 30
    rows = climate.daily_records(spark.createDataFrame([("f", bad)], "file_name string, line string")).collect()
    assert rows[0]["month"] is None and rows[0]["value"] is None


def test_ranges_edge_cases(spark):
    # made-up station lines for the test
    tmax = line("ST3", 2021, 2, "TMAX", [100, 50, 10, (200, " ", "I", " "), 30] + [0] * 24 + [77])
    tmin = line("ST3", 2021, 2, "TMIN", [-20, 90, -9999, 0, 5] + [0] * 24 + [11])
    # the same station continues in another file, and a repeated line
    tmax_b = line("ST3", 2021, 3, "TMAX", [40])
    tmin_b = line("ST3", 2021, 3, "TMIN", [-40])
    lines = spark.createDataFrame(
        [("a.dly", tmax), ("a.dly", tmin), ("b.dly", tmax_b), ("b.dly", tmin_b), ("b.dly", tmin_b)],
        "file_name string, line string",
    )
    obs = climate.valid_observations(climate.daily_records(lines))
    daily = {(r["station_id"].strip(), r["date"]): r["t_range"] for r in climate.daily_temperature_range(obs).collect()}
    assert daily[("ST3", date(2021, 2, 1))] == 120
    assert daily[("ST3", date(2021, 2, 2))] == -40
    assert ("ST3", date(2021, 2, 3)) not in daily  # TMIN missing
    assert ("ST3", date(2021, 2, 4)) not in daily  # TMAX failed its quality check
    assert daily[("ST3", date(2021, 3, 1))] == 80
    assert all(d.month != 2 or d.day <= 28 for (_, d) in daily)  # 30 February is dropped
    best = climate.max_temperature_range(climate.daily_temperature_range(obs)).collect()
    assert [(r["station_id"].strip(), r["t_range"]) for r in best] == [("ST3", 120)]


def test_bad_lines_are_counted_and_set_aside(spark, tmp_path):
    """The bad lines are made up for the test."""
    good = line("ST1", 2020, 2, "TMAX", [289, -5])
    bad = [good.replace("  289", "ABCDE"), good.replace("2020", "20x0"), good.replace("   -5", "     "), "ST1"]
    rows = [("f1", good), ("f1", good[:26]), ("f1", ""), ("f1", "   "), ("f2", good)] + [("f2", x) for x in bad]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    records, aside = str(tmp_path / "records"), str(tmp_path / "aside")
    with pytest.raises(ValueError, match="bad line in f2"):
        load_checked_lines(lines, records, aside, strict=True)
    assert not list(tmp_path.iterdir())
    counts = load_checked_lines(lines, records, aside)
    assert sorted(map(tuple, counts.collect())) == [("f1", 4, 2, 2, 0), ("f2", 5, 1, 0, 4)]
    assert sorted(map(tuple, spark.read.parquet(aside).collect())) == sorted(("f2", x) for x in bad)
    assert spark.read.parquet(records).count() == 3 * 31
