"""Tables stored between the steps of a job."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from tillflow.llm.storage import stored


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = _shuffle_files(spark), spark.conf.get(setting)
    counts = spark.range(10_000).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts)
    until = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)  # Spark removes them in the background
    assert not left
    assert sorted(table.collect()) == sorted(counts.collect())
    assert spark.conf.get(setting) == was


def test_python_functions_get_few_megabytes_at_a_time(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    was = spark.conf.get(setting)
    texts = spark.range(0, 4000, 1, 1).select("id", F.repeat(F.lit("word "), 1000).alias("text"))
    table = stored(texts.select("id", batch_bytes("text").alias("bytes")))
    assert table.count() == 4000
    assert table.agg(F.max("bytes")).head()[0] < 5_000_000
    assert spark.conf.get(setting) == was
