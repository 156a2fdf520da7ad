"""Process-change (PCC) code loading: two cell loaders into one central table.

PCC rows come from the cell sites' FEOL and BEOL loaders; each loader only
keeps its own stage's rows.  Both feed one upsert keyed by fab, stage, chip
key and PCC code, with the newest version per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.jobs.loads import WINDOW_END, WINDOW_START
from tracelake.plans import loads as L
from tracelake.session import local_now, new_location, ts_lit
from tracelake.sources.tables import read_table


def cell_loader(stage: str):
    """A cell loader's transform: its own stage's rows with a PCC code."""

    def step(df: DataFrame) -> DataFrame:
        return df.where((F.col("process_stage") == stage) & F.col("pcc_code").isNotNull())

    return step


def load_pcc_codes(
    spark: SparkSession,
    pcc_rows: DataFrame,
    feol_sites: list | None = None,
    beol_sites: list | None = None,
    start: str | None = None,
    end: str | None = None,
    now: dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load PCC rows through the FEOL and BEOL cell loaders into the central PCC table."""
    run: Column = ts_lit(now or local_now(spark))
    steps = [(feol_sites, cell_loader("FEOL")), (beol_sites, cell_loader("BEOL"))]
    path = target or new_location(spark, "central_pcccode")
    return L.load_routed(spark, pcc_rows, path, L.SUBJECTS["pcccode"], steps, start, end, run)


def load_pcc_code_central(spark: SparkSession, folder: str) -> DataFrame:
    """The season's PCC rows through the two cell loaders into the central table."""
    return load_pcc_codes(spark, read_table(spark, folder, "pcc_code_feed"), start=WINDOW_START, end=WINDOW_END)
