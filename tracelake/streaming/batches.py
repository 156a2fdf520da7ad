"""Micro-batch bookkeeping shared by the streaming jobs.

A stream's checkpoint records which input each batch covered; these helpers
keep each batch's result under its batch id, so a batch retried after a
failure recomputes and overwrites the same folder instead of applying twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tracelake.session import local_now, path_exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders under ``root`` whose write completed (``_SUCCESS`` present)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def previous_batch(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest finished batch before ``batch_id`` (None for the first batch)."""
    earlier = [b for b in finished_batches(spark, root) if b < batch_id]
    return earlier[-1] if earlier else None


def stream_path(path: str) -> str:
    """A path a file stream accepts for a table stored as one file or as a folder.

    The last character becomes a one-character class, which makes the path a
    glob matching exactly that name; a file stream treats a plain file path
    as its base folder and fails.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def batch_clock(spark: SparkSession, root: str, batch_id: int) -> dt.datetime:
    """The run time of a batch: taken once, stored beside the batch, reused when it is retried.

    A batch replayed after a failure or a restart therefore stamps the same
    time and recomputes exactly the same rows.
    """
    path = f"{root.rstrip('/')}/clock={batch_id:012d}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).first()[0]
    now = local_now(spark)
    spark.createDataFrame([(now,)], "run_time timestamp_ntz").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]
