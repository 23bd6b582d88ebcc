"""Versioned tables: readers follow the newest committed version; unchanged inputs publish nothing."""

import os
import tempfile

from cartwheel import jobs
from cartwheel.sinks import StepTable, current_version, publish_version, table_root
from pyspark.sql import functions as F


def test_publish_version_skips_unchanged_inputs(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/t"
    # Made-up rows.
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    first = publish_version(df, root, F.lit("inputs-1"))
    path1 = current_version(spark, root)[0]
    again = publish_version(df.withColumn("v", F.lit("x")), root, F.lit("inputs-1"))
    assert current_version(spark, root)[0] == path1
    assert sorted(again.collect()) == sorted(first.collect())
    publish_version(df.where("id = 1"), root, F.lit("inputs-2"))
    path2, digest = current_version(spark, root)
    assert path2 != path1 and digest == "inputs-2"
    assert spark.read.parquet(path2).count() == 1


def test_order_upsert_rerun_is_a_no_op(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = jobs.order_upsert(spark, base)
    version = current_version(spark, table_root(spark, "orders_merged"))
    second = jobs.order_upsert(spark, base)
    assert current_version(spark, table_root(spark, "orders_merged")) == version
    assert first.count() == second.count()


def test_input_files_digest(spark, data_root):
    from cartwheel.sinks import input_files_digest

    a = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_docs.parquet"))
    b = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_docs.parquet"))
    assert input_files_digest(a) == input_files_digest(a.select("OrderID"))
    assert input_files_digest(a) != input_files_digest(b)
    assert input_files_digest(spark.createDataFrame([(1,)], "x int")) is None


def test_steps_replace_each_other(spark):
    steps = StepTable(spark, "counting")
    state = steps.write(spark.range(3).toDF("n"))
    for _ in range(3):
        state = steps.write(state.selectExpr("n + 1 AS n"))
    assert sorted(r.n for r in state.collect()) == [3, 4, 5]
    folder = os.path.dirname(state.inputFiles()[0].removeprefix("file://"))
    assert os.listdir(os.path.dirname(folder)) == ["3"]
