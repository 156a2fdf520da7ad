"""Tables stored in ranges of one column, so that rows which belong together lie together.

The first rows written to a table decide its ranges: split points are taken from a sample and kept
beside the table.  A later batch rewrites only the ranges that its rows belong to or whose rows it
replaces.  Rows without a value in the column are spread over parts of their own by a hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tracelake.operators import merge as M
from tracelake.session import delete_own, new_location
from tracelake.sources import sinks
from tracelake.sources.tables import read_path

PART = "part_range"
#: About this many bytes make a range.
RANGE_BYTES = 128 * 1024 * 1024
#: Rows sampled for each split point.
SAMPLED = 100


def split_points(rows: DataFrame, by: str, ranges: int) -> list:
    """Values of ``by`` that cut ``rows`` into about equal ranges, from a bounded sample."""
    values = rows.where(F.col(by).isNotNull()).select(by)
    sample = sorted(r[0] for r in values.orderBy(F.rand(5)).limit(SAMPLED * ranges).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def place_among(value: Column, points: list[Column]) -> Column:
    """How many of the sorted ``points`` are at most ``value``, found by halving."""
    if not points:
        return F.lit(0)
    listed = F.array(*points)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(points).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= value, at + step).otherwise(at))


def range_number(by: str, points: DataFrame, spread: list[str]) -> Column:
    """The number of split points up to the value of ``by``.

    ``points`` is the table of split points.  NULL gets a number below zero by a hash of ``spread``.
    """
    known = [F.lit(r[0]) for r in points.select("point").orderBy("point").collect()]
    other = -1 - F.pmod(F.xxhash64(*spread), F.lit(len(known) + 1))
    return F.when(F.col(by).isNull(), other).otherwise(place_among(F.col(by), known)).cast("int")


def _points_path(path: str) -> str:
    return f"{path.rstrip('/')}_split_points"


def with_ranges(spark: SparkSession, path: str, rows: DataFrame, by: str, spread: list[str], ranges: int | None = None) -> DataFrame:
    """``rows`` with the range of each in the table at ``path``; without a table yet, they decide its ranges."""
    where = _points_path(path)
    if not sinks.exists(spark, f"{where}/_SUCCESS"):
        if ranges is None:
            copy, loc = sinks.staged(spark, rows, "sized")
            ranges = max(1, math.ceil(sinks.folder_bytes(spark, loc) / RANGE_BYTES))
            points = split_points(copy, by, ranges)
            delete_own(spark, loc)
        else:
            points = split_points(rows, by, ranges)
        schema = StructType([StructField("point", rows.schema[by].dataType)])
        sinks.overwrite(spark.createDataFrame([(p,) for p in points], schema).coalesce(1), where)
    return rows.withColumn(PART, range_number(by, spark.read.parquet(where), spread))


def read_ranges(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by this module, with the column that tells each row's range."""
    return read_path(spark, path, StructType([*schema.fields, StructField(PART, IntegerType())]))


def replace_ranges(spark: SparkSession, path: str, rows: DataFrame, touched: list[int]) -> None:
    """Replace the ranges ``touched`` by ``rows``, which must lie in them or in ranges listed there too.

    The rows are stored first, so they may come from the table itself.
    """
    copy, loc = sinks.staged(spark, rows, "ranges")
    copy.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    filled = {r[0] for r in copy.select(PART).distinct().collect()}
    sinks.clear_slices(spark, path, copy.schema, [PART], [{PART: part} for part in touched if part not in filled])
    delete_own(spark, loc)


def upsert_ranges(
    spark: SparkSession, path: str, batch: DataFrame, key: list[str], by: str, ranges: int | None = None
) -> DataFrame:
    """Upsert ``batch``, one row a key, into the table stored at ``path`` in ranges of ``by``; returns the table.

    ``by`` need not be part of ``key``: a stored row whose value of ``by`` changes moves to another range.  It
    is found by its key columns, the only ones read outside the ranges of the batch.
    """
    schema = batch.schema
    staged, loc = sinks.staged(spark, with_ranges(spark, path, batch, by, key, ranges), "batch")
    if not sinks.exists(spark, path):
        sinks.create_like(spark, staged.schema, path, [PART])
    stored = read_ranges(spark, path, schema)
    incoming = staged.select(*(F.col(k).alias(f"new__{k}") for k in key))
    held = stored.select(*key, PART).join(incoming, [F.col(k).eqNullSafe(F.col(f"new__{k}")) for k in key], "left_semi")
    # As many numbers as the table has ranges, at most.
    touched = [r[0] for r in staged.select(PART).union(held.select(PART)).distinct().collect()]
    merged = M.upsert(stored.where(F.col(PART).isin(touched)), staged, key).drop(M.ORIGIN)
    if touched:
        replace_ranges(spark, path, merged, touched)
    delete_own(spark, loc)
    return read_path(spark, path, schema)
