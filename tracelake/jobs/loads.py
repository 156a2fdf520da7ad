"""Subject load jobs: site feeds into central fact tables.

Each job loads one subject's window from the feed table of a data folder
into a fresh central table under the work root, by upsert, and returns the
central table read back.  ``load_central`` loads every row with a version time unless
it is given a window; the named jobs load the season from February to April 2026.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.plans import loads as L
from tracelake.session import local_now, new_location, ts_lit
from tracelake.sources.ranges import upsert_ranges
from tracelake.sources.tables import read_table

# The season that the named jobs load.
WINDOW_START = "2026-02-01 00:00:00"
WINDOW_END = "2026-05-01 00:00:00"


def _run_time(spark: SparkSession, now: dt.datetime | None):
    return ts_lit(now or local_now(spark))


def load_central(
    spark: SparkSession,
    folder: str,
    subject: str,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    now: dt.datetime | None = None,
    target: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Load one subject's window into its central table (new unless ``target`` is given).

    ``only`` limits the load to part of the table.  It may use columns of the business key
    alone, so that every version of a key is in or out.
    """
    spec = L.SUBJECTS[subject]
    feed = read_table(spark, folder, spec.feed)
    if only is not None:
        feed = feed.where(only)
    path = target or new_location(spark, f"central_{subject}")
    return L.load_subject(spark, feed, path, spec, start, end, _run_time(spark, now))


def load_defect_central(spark: SparkSession, folder: str) -> DataFrame:
    """All sites' defect rows: newest version per business key, upserted, partitioned by stage and fab."""
    return load_central(spark, folder, "defect", WINDOW_START, WINDOW_END)


def load_qa_central(spark: SparkSession, folder: str) -> DataFrame:
    """All sites' QA results, newest version per business key (sheet rows group on the NULL key)."""
    return load_central(spark, folder, "qa", WINDOW_START, WINDOW_END)


def load_qa_defect_central(spark: SparkSession, folder: str) -> DataFrame:
    """The QA defect table from QA site rows: newest version per QA key and defect code."""
    return load_central(spark, folder, "qadefect", WINDOW_START, WINDOW_END)


def load_fma_central(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-analysis rows: dedup per source key, then newest row per central key, upserted."""
    return load_central(spark, folder, "fma", WINDOW_START, WINDOW_END)


def load_material_central(spark: SparkSession, folder: str) -> DataFrame:
    """Material assembly rows with derived chip key and unified ID, newest version per key."""
    return load_central(spark, folder, "material", WINDOW_START, WINDOW_END)


def load_scrap_central(spark: SparkSession, folder: str) -> DataFrame:
    """Scrap and unscrap events: newest version per fab, stage and chip key."""
    return load_central(spark, folder, "scrap", WINDOW_START, WINDOW_END)


def load_test_central(
    spark: SparkSession,
    folder: str,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Test results through staging: slices replace staging slices, then one upsert to central."""
    spec = L.SUBJECTS["test"]
    feed = read_table(spark, folder, spec.feed)
    staging = new_location(spark, "staging_test")
    target = new_location(spark, "central_test")
    return L.load_staged(spark, feed, staging, target, spec, start, end, _run_time(spark, now))


def load_defect_incremental(
    spark: SparkSession,
    folder: str,
    first_end: str = "2026-03-15 00:00:00",
    now: dt.datetime = dt.datetime(2026, 5, 1, 0, 30),
    delay: dt.timedelta = dt.timedelta(minutes=30),
) -> DataFrame:
    """Two recurring defect loads: a backfill up to ``first_end``, then a derived window.

    The second run starts at the newest update time already loaded and ends at
    ``now - delay``; the result equals a full load of the same history.
    """
    spec = L.SUBJECTS["defect"]
    feed = read_table(spark, folder, spec.feed)
    target = new_location(spark, "central_defect_incremental")
    run = _run_time(spark, None)
    L.load_subject(spark, feed, target, spec, WINDOW_START, first_end, run)
    return L.load_incremental(spark, feed, target, spec, now, delay, run)


#: Subjects stored by lot, and what tells the records of one panel apart in each.
LOT_SUBJECTS = {"material": "material_type", "scrap": None, "pcccode": "pcc_code"}


def load_by_lot(
    spark: SparkSession, folder: str, subject: str, path: str, start: str, end: str, ranges: int | None = None
) -> DataFrame:
    """Load one subject's window into the table at ``path``, in which the panels of a lot lie together."""
    spec = L.SUBJECTS[subject]
    batch = L.prepare(read_table(spark, folder, spec.feed), spec, start, end, _run_time(spark, None))
    return upsert_ranges(spark, path, batch, list(spec.key), "array_lot_id", ranges)


def store_facts_by_lot(spark: SparkSession, folder: str, cut: str = "2026-03-20 00:00:00") -> DataFrame:
    """Material, scrap and change-code records stored by lot, in two loads before and after ``cut``."""
    tables = []
    for subject, item in LOT_SUBJECTS.items():
        path = new_location(spark, f"{subject}_by_lot")
        load_by_lot(spark, folder, subject, path, WINDOW_START, cut)
        table = load_by_lot(spark, folder, subject, path, cut, WINDOW_END)
        tables.append(table.select(
            F.lit(subject).alias("table_name"), F.col("fab_code").try_cast("decimal(6,0)").alias("fab_code"), "process_stage",
            "tft_chip_id_rrn", "tft_chip_id", (F.col(item) if item else F.lit(None).cast("string")).alias("item"), "array_lot_id", "update_dtm",
        ))
    return reduce(DataFrame.unionByName, tables)
