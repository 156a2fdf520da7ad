"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), unlike ``trim``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trim_stage(df: DataFrame, col: str = "process_stage") -> DataFrame:
    """Trim the spaces that some sites pad the stage name with (case kept)."""
    return df.withColumn(col, F.trim(F.col(col)))


def text_order_desc(columns: list[str]) -> list[Column]:
    """Sort keys that put the row greatest by its columns as text first, NULL lowest."""
    return [F.col(c).cast("string").desc_nulls_last() for c in columns]
