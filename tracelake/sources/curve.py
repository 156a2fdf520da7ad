"""Tables laid out along a Hilbert curve, so that a filter on any one of several columns skips files.

Ordering a table by one column and then the next helps filters on the first column alone.  A Hilbert
curve visits all cells of a grid over the columns and always steps to a neighbouring cell, so each
stretch of it covers a short range of every column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.sources import sinks
from tracelake.sources.ranges import place_among
from tracelake.sources.tables import read_path

#: Rows sampled for each of a column's split points.
SAMPLED = 100
#: Cells of the grid for each file, so that a file's end can fall between many places.
CELLS = 16


def _gray(i: int) -> int:
    return i ^ (i >> 1)


def curve_steps(n: int) -> list[int]:
    """For each orientation of the curve in ``n`` dimensions and each half-space cell: its place and the orientation inside.

    Entry ``orientation << n | cell`` holds ``orientation inside << n | place``.  An orientation is the corner
    where the curve enters and the direction in which it leaves (Hamilton, 2006).
    """
    mask = (1 << n) - 1
    left = lambda x, by: ((x << by % n) | (x >> (n - by % n))) & mask
    place_of = {_gray(i): i for i in range(1 << n)}

    def entry(place: int) -> int:
        return _gray((place - 1) // 2 * 2) if place else 0

    def direction(place: int) -> int:
        # The axis along which the curve crosses the cell: that of the step before an even place, after an odd one.
        odd = place if place % 2 else place - 1
        return ((odd + 1 & -(odd + 1)).bit_length() - 1) % n if place else 0

    steps = []
    for orientation in range(n << n):
        corner, axis = divmod(orientation, n)
        for cell in range(1 << n):
            place = place_of[left(cell ^ corner, n - (axis + 1) % n)]
            inside = (corner ^ left(entry(place), axis + 1)) * n + (axis + direction(place) + 1) % n
            steps.append(inside << n | place)
    return steps


def curve_place(coordinates: list[Column], bits: int) -> Column:
    """Place on the curve of a grid cell; coordinates are whole numbers from 0 to ``2 ** bits - 1``."""
    n = len(coordinates)
    steps = F.array(*map(F.lit, curve_steps(n)))
    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("orientation"))

    def further(at: Column, level: Column) -> Column:
        cell = sum((F.getbit(c, level).cast("int") * (1 << i) for i, c in enumerate(coordinates)), F.lit(0))
        step = F.get(steps, at["orientation"] * (1 << n) + cell)
        return F.struct(
            (at["place"] * (1 << n) + step.bitwiseAND((1 << n) - 1)).alias("place"), F.shiftright(step, n).alias("orientation")
        )

    levels = F.array(*map(F.lit, reversed(range(bits))))
    return F.aggregate(levels, start, further, lambda at: at["place"])


def _coordinates(rows: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Each column cut into up to ``2 ** bits`` parts of about equal size by a bounded sample; NULL lies in the first."""
    texts = [F.col(c).cast("string").alias(f"text_{i}") for i, c in enumerate(columns)]
    sample = rows.select(*columns, *texts).orderBy(F.rand(5)).limit(SAMPLED << bits).collect()
    found = []
    for i, c in enumerate(columns):
        values = sorted((r[i], r[len(columns) + i]) for r in sample if r[i] is not None)
        points = dict.fromkeys(values[(len(values) * k) >> bits][1] for k in range(1, 1 << bits)) if values else {}
        place = place_among(F.col(c), [F.lit(p).cast(rows.schema[c].dataType) for p in points])
        found.append(F.coalesce(F.when(F.col(c).isNotNull(), place), F.lit(0)))
    return found


def store_along_curve(
    spark: SparkSession, source: str, target: str, schema: StructType, columns: list[str],
    file_bytes: int = 128 * 1024 * 1024, least_files: int = 16,
) -> DataFrame:
    """Write the table at ``source`` to ``target`` along a Hilbert curve over ``columns``; rows stay as they are.

    ``columns`` are two to five columns that filters use.  A value that many rows share fills several files,
    which the other columns then tell apart.
    """
    rows = read_path(spark, source, schema)
    files = max(least_files, math.ceil(sinks.folder_bytes(spark, source) / file_bytes))
    bits = math.ceil(math.log2(files * CELLS) / len(columns))
    place = curve_place(_coordinates(rows, columns, bits), bits)
    order = ["curve_place", *columns, F.xxhash64(*schema.fieldNames())]
    ordered = rows.withColumn("curve_place", place).repartitionByRange(files, *order).sortWithinPartitions(*order)
    sinks.overwrite(ordered.drop("curve_place"), target)
    return read_path(spark, target, schema)


def file_ranges(table: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of each file of a stored table, and the least and greatest value of ``columns`` in it."""
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("greatest", F.max))]
    return table.groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")).agg(F.count("*").alias("n"), *ends)
