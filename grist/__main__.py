"""Run one job from the command line and write its result as Parquet.

    python -m grist reports.orders_by_zipcode /data/tables /out/orders_by_zipcode
    python -m grist baskets.top_cooccurring_item /data/tables --show 10

The job is named ``<module>.<function>`` inside ``grist.plans`` and takes (spark,
data_dir). Without an output path the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="grist", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in grist.plans, e.g. reports.orders_by_zipcode")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet (replaced if present)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs (off by default)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"grist.plans.{module_name}"), function_name)
    builder = SparkSession.builder.appName(f"grist {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
