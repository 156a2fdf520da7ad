"""Set operations over batches from several sources."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """SQL ``UNION`` by column name: the rows of every frame, each distinct row once."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames).distinct()


def union_widen(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with different columns, padded with NULL; duplicates kept."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact duplicates removed, over all columns or the projection ``cols``."""
    return (df.select(*cols) if cols else df).distinct()
