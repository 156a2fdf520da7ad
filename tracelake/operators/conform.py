"""Shaping batches to a table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``: add missing columns as typed NULL, drop extras, fix order.

    Names match case-insensitively.  Numbers are rounded half away from zero to
    the target scale, and a value that does not fit becomes NULL instead of
    failing the job; text that is not a number becomes NULL too.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source_type = df.schema[src].dataType
        if source_type == field.dataType:
            cols.append(F.col(src).alias(field.name))
        elif isinstance(field.dataType, NumericType) or isinstance(source_type, StringType):
            cols.append(F.expr(f"try_cast(`{src}` AS {field.dataType.simpleString()})").alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def project(
    df: DataFrame,
    renames: dict[str, str] | None = None,
    first: list[str] | None = None,
) -> DataFrame:
    """Rename columns and move the given (key) columns to the front."""
    if renames:
        df = df.withColumnsRenamed(renames)
    first = first or []
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)
