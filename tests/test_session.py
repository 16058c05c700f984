"""Scratch locations and written intermediate tables."""

from pyspark.sql import functions as F

from grist.session import checkpoint_root, dealt, discard, materialize, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k", "CAST(NULL AS STRING) AS s")
    back = materialize(df, "test-table")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert "Scan parquet" in back._jdf.queryExecution().executedPlan().toString()


def test_discard_deletes_only_what_materialize_wrote(spark, scratch):
    import os

    own, other = materialize(spark.range(3), "gone"), os.path.join(scratch, "kept")
    spark.range(3).write.parquet(other)
    path = own.inputFiles()[0].removeprefix("file://")
    discard(own, own, spark.read.parquet(other))
    assert not os.path.exists(os.path.dirname(path)) and os.path.exists(other)


def test_tasks_get_a_bounded_number_of_rows_however_small_these_are(spark):
    rows = dealt(spark.range(40_000), "id", 40_000, 5_000).groupBy("id").count()
    sizes = [r["count"] for r in rows.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 6_000
    assert dealt(spark.range(0), "id", 0).count() == 0
