"""Running values over long sequences, cut into days so that no task needs a whole sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, keys: list[str], time: str, order: list[Column | str], value: str, out: str, before: bool = False) -> DataFrame:
    """``rows`` with the greatest ``value`` up to each row, within its ``keys``, as column ``out``.

    Rows are taken by the day of ``time``, then by ``order``, which must not leave that day.  With
    ``before`` a row's own value does not count.  NULL keys equal each other, NULL values are skipped.
    Each day is summed up first and carries over what came before it, so a key with very many rows is
    dealt over its days.  ``rows`` is read twice and should be stored or cheap to compute.
    """
    rows = rows.withColumn("_day", F.to_date(time))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.max(value).alias("_top")).withColumn("_carried", F.max("_top").over(earlier))
    days = days.where("_carried IS NOT NULL").select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_day").alias("_of"), "_carried")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_day") == F.col("_of")]
    within = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    found = rows.withColumn(out, F.max(value).over(within)).join(days, same, "left")
    # The values before a row can only have grown since the days before.
    return found.withColumn(out, F.greatest(out, "_carried")).select(*[c for c in rows.columns if c != "_day"], out)
