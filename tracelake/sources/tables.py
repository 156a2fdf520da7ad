"""Reading the traceability tables.

Tables are Parquet folders or files named ``<table>.parquet`` inside a data
folder.  Reads use the declared schema when one exists, so the type of every
column is fixed whatever the files say, and nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracelake.operators.sets import union_widen
from tracelake.plans import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder; declared tables are read with their schema."""
    reader = spark.read
    if name in schemas.TABLE_COLUMNS:
        reader = reader.schema(schemas.schema(name))
    return reader.parquet(table_path(folder, name))


#: Stands for an empty text in partition folders, where Spark would store it as NULL.
BLANK = "\x1e"


def _texts(df: DataFrame, columns) -> list[str]:
    return [c for c in columns if isinstance(df.schema[c].dataType, StringType)]


def keep_blanks(df: DataFrame, partition_by) -> DataFrame:
    """``df`` as a table partitioned by these columns stores it: empty texts stay apart from NULL."""
    return df.withColumns({c: F.when(F.col(c) == "", BLANK).otherwise(F.col(c)) for c in _texts(df, partition_by)})


def read_path(spark: SparkSession, path: str, schema=None, partition_by=()) -> DataFrame:
    """Read a Parquet table written by a job, with its declared column order and types.

    ``partition_by`` names its partition columns, whose empty texts are restored.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return df.withColumns({c: F.when(F.col(c) == BLANK, "").otherwise(F.col(c)) for c in _texts(df, partition_by)})


def _is_missing_source(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    text = str(err)
    return cond in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND") or "PATH_NOT_FOUND" in text or (
        "TABLE_OR_VIEW_NOT_FOUND" in text
    )


def scan_available(
    spark: SparkSession, folder: str, names: list[str]
) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Union the sources that exist, by column name; report the ones that do not.

    Only a missing table or path counts as unavailable; any other error is
    raised.  Each source is tagged with ``_source`` so callers can count it.
    Returns the union (None if nothing exists) and (source, status) pairs.
    """
    frames: list[DataFrame] = []
    report: list[tuple[str, str]] = []
    for name in names:
        try:
            df = read_table(spark, folder, name)
            df.schema  # resolve the path now, not at the first action
        except AnalysisException as err:
            if not _is_missing_source(err):
                raise
            report.append((name, "missing"))
            continue
        frames.append(df.withColumn("_source", F.lit(name)))
        report.append((name, "read"))
    if not frames:
        return None, report
    return union_widen(frames), report


def scan_sites(
    sources: dict[str, tuple[DataFrame, object]],
    stages: tuple[str, ...],
    start,
    end,
    key: list[str],
    order_col: str = "update_dtm",
    fab_col: str = "fab_code",
    time_col: str = "update_dtm",
) -> DataFrame:
    """Per site keep its own fab code, the stages and ``[start, end)``, then the newest row per key.

    ``sources`` maps a site name to (its rows, its fab code).  Sites hold
    disjoint fab codes, so the union needs no de-duplication; one window over
    the union picks the newest version per key.  Stages are trimmed first, so
    stored padding never hides a row from the stage filter.
    """
    from tracelake.operators.dedup import newest_per_key
    from tracelake.session import ts_lit

    parts = []
    for _, (df, fab) in sources.items():
        rows = df.withColumn("process_stage", F.trim(F.col("process_stage")))
        rows = rows.where(
            (F.col(fab_col) == F.lit(fab))
            & F.col("process_stage").isin(*stages)
            & (F.col(time_col) >= ts_lit(start))
            & (F.col(time_col) < ts_lit(end))
        )
        parts.append(rows)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return newest_per_key(union, key, order_col)
