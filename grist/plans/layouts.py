"""Storage layouts of the people table, and conversions from CSV to Parquet.

Each layout job writes a dataset and returns the rows read back from it, so the result
shows what a later query over that dataset sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import reports
from grist.session import scratch_path
from grist.sources import sinks
from grist.sources.files import read_csv_inferred, read_csv_typed, read_parquet
from grist.sources.tables import SCHEMAS, read_table

PEOPLE_SCHEMA = SCHEMAS["people"]
PEOPLE_COLUMNS = ["first_name", "last_name", "age", "income", "zipcode", "orders", "loyalty", "rewards"]


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """Convert CSV at ``src`` to Parquet at ``dst`` (replacing earlier output) and return the
    Parquet rows. With a ``schema`` the CSV is read with it; without, types are inferred."""
    df = read_csv_typed(spark, src, schema, header=header) if schema else read_csv_inferred(spark, src)
    sinks.write_parquet(df, dst)
    return spark.read.parquet(dst)


def people_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """People from CSV with a header, read with the declared schema (no inference pass)."""
    return read_csv_typed(spark, path, PEOPLE_SCHEMA, header=True)


def people_clustered_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rewritten so that each zipcode's rows share one file."""
    out = scratch_path(spark, "people-by-zipcode")
    sinks.write_clustered(read_table(spark, data_dir, "people"), out, ["zipcode"])
    return read_parquet(spark, out, PEOPLE_SCHEMA)


def people_filtered_for_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the people rows the big-spender query needs (no rewards card), clustered by name."""
    out = scratch_path(spark, "people-spenders")
    sinks.write_filtered_clustered(
        read_table(spark, data_dir, "people"), out, F.col("rewards") == F.lit(False), ["last_name", "first_name"]
    )
    return read_parquet(spark, out, PEOPLE_SCHEMA)


def people_partitioned_by_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """People written with one directory per first name; the name is read back from the
    directory as a string (the declared schema stops partition type inference)."""
    out = scratch_path(spark, "people-by-first-name")
    sinks.write_partitioned(read_table(spark, data_dir, "people"), out, "first_name")
    return read_parquet(spark, out, PEOPLE_SCHEMA).select(*PEOPLE_COLUMNS)


def people_sorted_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """People written range-partitioned and sorted by (last_name, first_name)."""
    out = scratch_path(spark, "people-sorted")
    sinks.write_sorted(read_table(spark, data_dir, "people"), out, ["last_name", "first_name"])
    return read_parquet(spark, out, PEOPLE_SCHEMA)


def people_layout_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """People stored once for three lookups: by zipcode, by last name, and by a first name that
    may not occur. Each reads only a small part of the row groups."""
    out = scratch_path(spark, "people-lookups")
    sinks.write_lookup_blocks(read_table(spark, data_dir, "people"), out, "zipcode", "last_name", "first_name")
    return read_parquet(spark, out, PEOPLE_SCHEMA)


def orders_by_zipcode_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders per zipcode, computed from the layout clustered by zipcode: each task
    finds whole zipcodes in its files, so the partial aggregation already yields finals."""
    return reports.orders_by_zipcode(people_clustered_by_zipcode(spark, data_dir))


def big_spenders_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big-spender names computed from the copy that holds only rows without a rewards card."""
    return reports.big_spenders(people_filtered_for_spenders(spark, data_dir), 100)


def non_loyal_by_first_name_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """People named Brian outside the loyalty programme, from the layout partitioned by first
    name: the name filter becomes a partition filter and only that directory is listed and read."""
    return reports.non_loyal_by_first_name(people_partitioned_by_first_name(spark, data_dir), "Brian")
