"""Bounded samples for fitting models: chosen by a hash of the id, so reruns choose the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, id_col: str, strata: Column, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each stratum (few strata; a smaller one is kept whole).

    Nothing is shuffled but the strata's counts: each stratum gets a limit for the hash.
    """
    counts = rows.groupBy(strata.alias("s")).count().collect()
    limits = [x for r in counts for x in (F.lit(r["s"]), F.lit(min(1.0, per_stratum / r["count"])))]
    if not limits:
        return rows
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < F.create_map(*limits)[strata])
