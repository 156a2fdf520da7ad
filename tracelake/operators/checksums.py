"""Comparing two large tables by order-free checksums over ranges of their key.

A first pass sums a hash of every row per leaf: a slice of a key range.  Sums don't depend on row order or
files.  Ranges whose sums agree are equal and are not read again; in the others only the rows
of differing leaves are paired and compared column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from tracelake.operators.reconcile import failing_list, is_text_like, verdict
from tracelake.sources import sinks
from tracelake.sources.ranges import range_number, split_points

#: Key ranges, and leaves in each of them.
RANGES, LEAVES = 256, 1024


def row_hash(columns: list[str], types: dict) -> Column:
    """A hash that two rows share only if no compared column of theirs mismatches."""

    def compared(c: str) -> Column:
        if isinstance(types[c], (TimestampType, TimestampNTZType)):
            return F.date_trunc("second", F.col(c))
        return F.round(F.col(c), 0) if isinstance(types[c], NumericType) and not is_text_like(types[c]) else F.col(c)

    # The hash skips NULL, so it also takes in which columns are NULL.
    return F.xxhash64(*(x for c in columns for x in (compared(c), F.col(c).isNull())))


def _stretches(ranges: list[int], points: list) -> list[tuple]:
    """Bounds (from, to before; None: open) of the key values in these ranges, neighbours joined."""
    ends = [None, *points, None]
    out: list[tuple] = []
    for r in sorted(ranges):
        if out and out[-1][1] is not None and out[-1][1] == ends[r]:
            out[-1] = (out[-1][0], ends[r + 1])
        else:
            out.append((ends[r], ends[r + 1]))
    return out


def diff_tables(expected: DataFrame, actual: DataFrame, key: str, columns: list[str], ranges: int = RANGES, leaves: int = LEAVES) -> DataFrame:
    """``key, status, differing`` for every key that isn't the same in both tables.

    ``status`` is ``only_expected``, ``only_actual`` or ``changed``; ``differing`` lists the mismatching
    ``columns`` in their order.  Both tables hold one row a key.  Rows with a NULL key are left out.
    """
    spark = expected.sparkSession
    types = {f.name: f.dataType for f in expected.schema.fields}
    expected, actual = (t.select(key, *columns).where(F.col(key).isNotNull()) for t in (expected, actual))
    points = split_points(expected, key, ranges)
    stored = spark.createDataFrame([(p,) for p in points], expected.select(F.col(key).alias("point")).schema)
    place = {"_range": range_number(key, stored, [key]), "_leaf": F.pmod(F.xxhash64(key), F.lit(leaves))}

    def sums(table: DataFrame, sign: int) -> DataFrame:
        total = F.sum(F.xxhash64(key, row_hash(columns, types)).cast("decimal(38,0)")) * sign
        return table.withColumns(place).groupBy("_range", "_leaf").agg(total.alias("total"))

    both = sums(expected, 1).unionByName(sums(actual, -1)).groupBy("_range", "_leaf").agg(F.sum("total").alias("total"))
    unequal, _ = sinks.staged(spark, both.where("total != 0").select("_range", "_leaf"), "unequal_leaves")
    # As many numbers as there are ranges, at most.
    stretches = _stretches([r[0] for r in unequal.select("_range").distinct().collect()], points)

    def suspects(table: DataFrame) -> DataFrame:
        # Plain bounds on the key, so that a table stored by key skips files.
        bounds = [(F.lit(True) if a is None else F.col(key) >= a) & (F.lit(True) if b is None else F.col(key) < b) for a, b in stretches]
        inside = reduce(lambda x, y: x | y, bounds, F.lit(False))
        return table.where(inside).withColumns(place).join(unequal, ["_range", "_leaf"], "left_semi")

    t, s = (suspects(table).select(*(F.col(c).alias(f"{side}__{c}") for c in [key, *columns])) for table, side in ((expected, "t"), (actual, "s")))
    paired = t.join(s, F.col(f"t__{key}") == F.col(f"s__{key}"), "full")
    status = F.when(F.col(f"s__{key}").isNull(), "only_expected").when(F.col(f"t__{key}").isNull(), "only_actual").otherwise("changed")
    failing = failing_list({c: verdict(F.col(f"t__{c}"), F.col(f"s__{c}"), types[c]) for c in columns})
    found = paired.select(F.coalesce(f"t__{key}", f"s__{key}").alias(key), status.alias("status"), failing.alias("failing"))
    listed = F.when(F.col("status") == "changed", F.col("failing")).otherwise(F.array().cast("array<string>"))
    return found.select(key, "status", listed.alias("differing")).where("status != 'changed' OR size(differing) > 0")
