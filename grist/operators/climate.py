"""Daily weather records in fixed-width monthly lines, and temperature ranges.

A line holds one (station, year, month, element) and 31 day slots. By 1-based position:
station id 1-11, year 12-15, month 16-17, element 18-21, then for day d an 8-character
slot starting at 22 + 8(d-1): a right-aligned 5-character value (tenths of a degree or of
a millimetre, -9999 = missing) and single-character measurement, quality and source flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LINE_WIDTH = 269
DAYS_PER_LINE = 31
MISSING = -9999
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")


def _int_field(text: Column) -> Column:
    """An int from a fixed-width field, surrounding blanks ignored; NULL if not an integer."""
    return F.trim(text).try_cast("int")


def _cut(padded: Column, start: Column | int, length: int) -> Column:
    return F.substring(padded, start if isinstance(start, Column) else F.lit(start), F.lit(length))


def daily_records(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per (station, year, month, element, day slot) of every non-blank line.

    Short lines are padded with blanks to the full width, so a last slot without flags
    reads as blank flags and a quality flag followed by a blank source is kept. Days the
    month lacks still get a row (they hold -9999). Numbers that do not parse become NULL.
    The per-line fields are computed before the explode, so a filter on them (such as the
    element) runs before the 31-fold expansion.
    """
    padded = F.rpad(F.col(line_col), LINE_WIDTH, " ")
    per_line = lines.where(F.trim(F.col(line_col)) != "").select(
        *keep,
        _cut(padded, 1, 11).alias("station_id"),
        _int_field(_cut(padded, 12, 4)).alias("year"),
        _int_field(_cut(padded, 16, 2)).alias("month"),
        _cut(padded, 18, 4).alias("element"),
        padded.alias("_padded"),
    )
    day = F.col("day")
    start = F.lit(22) + (day - 1) * 8
    return per_line.select(
        *keep, "station_id", "year", "month", "element", "_padded",
        F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_LINE))).alias("day"),
    ).select(
        *keep, "station_id", "year", "month", "element", "day",
        _int_field(_cut(F.col("_padded"), start, 5)).alias("value"),
        _cut(F.col("_padded"), start + 5, 1).alias("measurement"),
        _cut(F.col("_padded"), start + 6, 1).alias("quality"),
        _cut(F.col("_padded"), start + 7, 1).alias("source"),
    )


def valid_observations(records: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Usable observations: the wanted elements, a value that is present and not the
    missing sentinel, and a blank quality flag. Measurement and source flags are ignored."""
    return records.where(
        F.col("element").isin(list(elements))
        & F.col("value").isNotNull()
        & (F.col("value") != F.lit(MISSING))
        & (F.col("quality") == F.lit(" "))
    )


def daily_extremes(observations: DataFrame, keys: Sequence[str] = ("station_id", "year", "month", "day")) -> DataFrame:
    """Highest TMAX and lowest TMIN per station-day, in one conditional aggregation."""
    return observations.groupBy(*keys).agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of (year, month, day), or NULL when no such day exists (30 February,
    month 13, ...). Checked arithmetically against the month's last day, so it never
    raises and costs no string formatting or parsing."""
    first = F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(day.between(F.lit(1), F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def ranges_from_extremes(extremes: DataFrame) -> DataFrame:
    """t_range = tmax - tmin for days with both; the date is built afterwards and days
    that do not exist in the calendar (such as 30 February) are dropped without error."""
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    return (
        extremes.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
        .select("station_id", date.alias("date"), (F.col("tmax") - F.col("tmin")).alias("t_range"))
        .where(F.col("date").isNotNull())
    )


def daily_temperature_range(observations: DataFrame) -> DataFrame:
    """Per station and day, highest valid TMAX minus lowest valid TMIN (tenths of a degree).

    Grouping is global over (station, year, month, day), so a station split over several
    files, or a repeated line, forms one group. A negative range is kept.
    """
    return ranges_from_extremes(daily_extremes(observations))


def max_temperature_range(daily_ranges: DataFrame) -> DataFrame:
    """Each station's largest daily range."""
    return daily_ranges.groupBy("station_id").agg(F.max("t_range").alias("t_range"))


def warm_spells(observations: DataFrame, share: float = 0.9, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates that are warm for station and season.

    A date is warm if the station's highest TMAX of that date is above the smallest of its
    daily maxima in the same calendar month, over all years, that at least ``share`` of them
    don't exceed. A date without a valid maximum ends a run; the end of a month doesn't.
    Returns (station_id, start_date, n_days, peak).

    The daily maxima are spread by station once, which serves both windows; a station has at
    most one row per date.
    """
    maxima = daily_extremes(observations.where(F.col("element") == "TMAX"))
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    daily = maxima.select("station_id", "month", date.alias("date"), "tmax").where(F.col("date").isNotNull())
    threshold = F.expr(f"percentile_disc({share}D) WITHIN GROUP (ORDER BY tmax)").over(Window.partitionBy("station_id", "month"))
    warm = (
        daily.repartition("station_id").withColumn("_threshold", threshold)
        .where(F.col("tmax") > F.col("_threshold"))
    )
    # Dates of one run lie as many days after its start as they have places in the order.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    return (
        warm.withColumn("_run", F.date_sub("date", place))
        .groupBy("station_id", "_run")
        .agg(F.min("date").alias("start_date"), F.count("*").cast("int").alias("n_days"), F.max("tmax").alias("peak"))
        .where(F.col("n_days") >= min_days)
        .drop("_run")
    )


def line_state(line_col: str = "line") -> Column:
    """'good', 'blank' or 'bad' for a station line; NULL for a NULL line.

    A line is bad if its year, its month or the value of a day slot that starts within the
    line (trailing blanks removed) is not an integer. An empty field is not one.
    """
    line = F.rtrim(F.col(line_col))
    is_int = lambda field: field.rlike(r"\A *[+-]?[0-9]+ *\z")
    starts = F.array(*[F.lit(22 + 8 * day) for day in range(DAYS_PER_LINE)])
    days = F.forall(starts, lambda start: (start > F.length(line)) | is_int(_cut(line, start, 5)))
    good = is_int(_cut(line, 12, 4)) & is_int(_cut(line, 16, 2)) & days
    return F.when(line == "", "blank").when(good, "good").when(~good, "bad")


def count_line_states(lines: DataFrame, line_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """Per file, the number of its lines and how many of them are good, blank and bad."""
    state = F.col("_state")
    return lines.select(file_col, line_state(line_col).alias("_state")).groupBy(file_col).agg(
        F.count("*").alias("n_lines"), *[F.count_if(state == x).alias(f"n_{x}") for x in ("good", "blank", "bad")]
    )
