"""Newest version per key.

Site feeds send several versions of a business key; the newest one by a
version time wins, and a full tiebreak (all columns compared as text in table
order, NULL lowest) makes the pick deterministic, so reruns and retried tasks
choose the same row.  Ranking by version first lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, which keeps only the newest
candidates per key and map task: a key with millions of versions still ships
only a handful of rows, and only those are compared as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.text import text_order_desc


def newest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Exactly one row per key: greatest ``order_col``, then greatest row as text.

    NULL key parts group together.  Rows with a NULL ``order_col`` rank last;
    callers that must drop them filter first.
    """
    # Step one ranks by version only: cheap sort keys, and a partial group limit before the shuffle.
    by_version = Window.partitionBy(*key).orderBy(F.col(order_col).desc_nulls_last())
    newest = df.withColumn("_version_rank", F.rank().over(by_version)).where("_version_rank = 1").drop("_version_rank")
    # Step two breaks the remaining ties by the row as text; it reuses the key partitioning
    # (no second shuffle) and casts only the few surviving rows to text.
    by_text = Window.partitionBy(*key).orderBy(*text_order_desc(df.columns))
    return newest.withColumn("_text_rank", F.row_number().over(by_text)).where("_text_rank = 1").drop("_text_rank")


def latest_batch(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """All distinct rows at each key's newest ``order_col``; NULL times are dropped."""
    live = df.where(F.col(order_col).isNotNull())
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return live.withColumn("_batch_rank", F.rank().over(w)).where("_batch_rank = 1").drop("_batch_rank").distinct()


def newest_stage_rows(df: DataFrame, key: str = "tft_chip_id_rrn", order_col: str = "event_dtm") -> DataFrame:
    """One snapshot row per panel: newest non-NULL event time, ties to the greatest row."""
    return newest_per_key(df.where(F.col(order_col).isNotNull()), [key], order_col)
