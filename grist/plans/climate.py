"""Climate jobs: parse fixed-width station lines and find the largest daily temperature ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grist.operators import climate
from grist.sources.files import read_text_glob
from grist.sources.sinks import write_parquet
from grist.sources.tables import read_table


def daily_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per station, month, element and day slot of the station lines."""
    return climate.daily_records(read_table(spark, data_dir, "climate_lines"))


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable daily TMAX and TMIN observations."""
    return climate.valid_observations(daily_records_scan(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, highest valid TMAX minus lowest valid TMIN."""
    return climate.daily_temperature_range(valid_observations(spark, data_dir))


def max_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's largest daily temperature range."""
    return climate.max_temperature_range(daily_temperature_range(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's runs of at least three days that are unusually warm for the season."""
    return climate.warm_spells(valid_observations(spark, data_dir))


def station_lines(spark: SparkSession, folder: str, pattern: str = "*.dly") -> DataFrame:
    """(file_name, line) for every line of the station files in ``folder`` matching ``pattern``."""
    return read_text_glob(spark, folder, pattern).withColumnRenamed("value", "line")


def max_temperature_range_of_files(spark: SparkSession, folder: str, out_path: str, pattern: str = "*.dly") -> DataFrame:
    """Read all station files matching ``pattern``, write each station's largest daily
    range as a Parquet dataset at ``out_path`` and return the written result."""
    lines = station_lines(spark, folder, pattern)
    ranges = climate.max_temperature_range(
        climate.daily_temperature_range(climate.valid_observations(climate.daily_records(lines)))
    )
    write_parquet(ranges, out_path)
    return spark.read.parquet(out_path)


def load_checked_lines(lines: DataFrame, records_path: str, quarantine_path: str, strict: bool = False) -> DataFrame:
    """Load the good lines of station files as typed daily rows at ``records_path``, set bad
    lines aside with their file name at ``quarantine_path``, and return the counts per file.

    ``strict`` raises ValueError on a bad line instead, before anything is written.
    """
    state = climate.line_state()
    bad = lines.where(state == "bad").select("file_name", "line")
    if strict and (first := bad.first()):
        raise ValueError(f"bad line in {first.file_name}: {first.line!r}")
    write_parquet(bad, quarantine_path)
    write_parquet(climate.daily_records(lines.where(state == "good"), keep=["file_name"]), records_path)
    return climate.count_line_states(lines)


DAILY_RECORDS_SCAN_SQL = """
WITH l AS (
  SELECT rpad(line, 269, ' ') AS p FROM climate_lines WHERE trim(line, ' ') <> ''
)
SELECT substring(p, 1, 11) AS station_id,
       TRY_CAST(trim(substring(p, 12, 4)) AS INTEGER) AS year,
       TRY_CAST(trim(substring(p, 16, 2)) AS INTEGER) AS month,
       substring(p, 18, 4) AS element,
       CAST(d AS INTEGER) AS day,
       TRY_CAST(trim(substring(p, 22 + 8 * (d - 1), 5)) AS INTEGER) AS value,
       substring(p, 27 + 8 * (d - 1), 1) AS measurement,
       substring(p, 28 + 8 * (d - 1), 1) AS quality,
       substring(p, 29 + 8 * (d - 1), 1) AS source
FROM l, range(1, 32) AS t(d)
"""

VALID_OBSERVATIONS_SQL = f"""
SELECT * FROM ({DAILY_RECORDS_SCAN_SQL}) r
WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND value <> -9999 AND quality = ' '
"""

DAILY_TEMPERATURE_RANGE_SQL = f"""
WITH g AS (
  SELECT station_id, year, month, day,
         max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
         min(CASE WHEN element = 'TMIN' THEN value END) AS tmin
  FROM ({VALID_OBSERVATIONS_SQL}) v
  GROUP BY station_id, year, month, day
)
SELECT station_id, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
       CAST(tmax - tmin AS INTEGER) AS t_range
FROM g
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
  AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
"""

MAX_TEMPERATURE_RANGE_SQL = f"""
SELECT station_id, max(t_range) AS t_range FROM ({DAILY_TEMPERATURE_RANGE_SQL}) d GROUP BY station_id
"""

WARM_SPELLS_SQL = f"""
WITH g AS (
  SELECT station_id, month, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, max(value) AS tmax
  FROM ({VALID_OBSERVATIONS_SQL}) v WHERE element = 'TMAX' GROUP BY ALL
), d AS (
  SELECT *, count(*) OVER (PARTITION BY station_id, month ORDER BY tmax) AS below,
         count(*) OVER (PARTITION BY station_id, month) AS n
  FROM g WHERE date IS NOT NULL
), t AS (
  SELECT station_id, month, min(tmax) AS threshold FROM d WHERE 10 * below >= 9 * n GROUP BY station_id, month
), w AS (
  SELECT station_id, date, tmax,
         date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run
  FROM d JOIN t USING (station_id, month) WHERE tmax > threshold
)
SELECT station_id, min(date) AS start_date, CAST(count(*) AS INTEGER) AS n_days, max(tmax) AS peak
FROM w GROUP BY station_id, run HAVING count(*) >= 3
"""
