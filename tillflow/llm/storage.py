"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# While a table is written: shuffle files go as soon as it is done, and Python functions get few megabytes at a time, as
# the executor and its Python worker each hold several copies of such a batch.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def shared_folder(spark: SparkSession) -> str:
    """A new path under the session's checkpoint folder.

    The folder is the one named by ``spark.checkpoint.dir``.  A local session without one gets a temporary folder; on a
    cluster, where the machines don't share such folders, that is an error."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table and read again.

    Later steps start from the files, so a lost executor does not bring earlier steps back, and Spark knows the
    table's size when it plans joins.  What was shuffled for the table is not needed again, so Spark removes it as soon
    as the table is written."""
    spark = df.sparkSession
    path, before = shared_folder(spark), {key: spark.conf.get(key) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
