"""File readers: CSV, JSON lines, Parquet, plain text, and CSV lines held in a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options matching Python's csv module: a doubled quote inside a quoted field is a quote.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def read_csv_typed(spark: SparkSession, path: str, schema: str, header: bool = False, **options) -> DataFrame:
    """Read CSV with a declared schema. Fields are not trimmed."""
    opts = {**CSV_QUOTING, "header": str(header).lower(), **options}
    return spark.read.options(**opts).schema(schema).csv(path)


def read_csv_untyped(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read headerless CSV as strings named ``_c0``, ``_c1``, ..."""
    return spark.read.options(**CSV_QUOTING, **options).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV with a header and infer column types (costs one extra pass over the data)."""
    return spark.read.options(**CSV_QUOTING, header="true", inferSchema="true", **options).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON lines; the schema is inferred unless given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_text_glob(spark: SparkSession, folder: str, pattern: str, file_name_col: str = "file_name") -> DataFrame:
    """Every line of all files in ``folder`` whose names match ``pattern``, with the file name.

    Spark packs many small files into one split, so no manual batching of files is needed.
    """
    return (
        spark.read.option("pathGlobFilter", pattern)
        .text(folder)
        .select(F.col("_metadata.file_name").alias(file_name_col), F.col("value"))
    )


def parse_csv_lines(df: DataFrame, line_col: str, schema: str, keep: list[str] | None = None) -> DataFrame:
    """Split a column of CSV text lines into typed fields, honouring double quotes.

    A trailing carriage return (CR LF line ends) is removed first; fields are not trimmed.
    """
    line: Column = F.regexp_replace(F.col(line_col), "\r$", "")
    parsed = F.from_csv(line, schema, CSV_QUOTING).alias("_fields")
    return df.select(*(keep or []), parsed).select(*(keep or []), "_fields.*")
