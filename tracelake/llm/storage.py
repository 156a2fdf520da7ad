"""Intermediate tables in the shared work folder, so a lost executor recomputes only from the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back: its lineage ends there."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
