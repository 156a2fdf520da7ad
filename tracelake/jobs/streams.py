"""Streaming jobs over a data folder: the defect and material loads and the master merge as streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.jobs.loads import WINDOW_END, WINDOW_START
from tracelake.jobs.master import UPDATED, _origin
from tracelake.operators.merge import ORIGIN
from tracelake.plans import schemas
from tracelake.plans.loads import SUBJECTS
from tracelake.session import new_location
from tracelake.sources.tables import table_path
from tracelake.streaming.master_stream import stream_master_merge
from tracelake.streaming.subject_stream import stream_subject_load
from tracelake.streaming.watch import overdue_rows, watched_bursts


def _stream_load(spark: SparkSession, folder: str, subject: str, now: dt.datetime | None) -> DataFrame:
    """Stream the season's rows of one feed into a fresh central table."""
    root = new_location(spark, f"{subject}_stream")
    return stream_subject_load(
        spark,
        subject,
        table_path(folder, SUBJECTS[subject].feed),
        f"{root}/table",
        f"{root}/batches",
        f"{root}/checkpoint",
        now,
        start=WINDOW_START,
        end=WINDOW_END,
    )


def stream_load_defect(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Stream the defect feed into a fresh central table until no input remains."""
    return _stream_load(spark, folder, "defect", now)


def stream_load_material(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Stream the material feed into a fresh central table, deriving chip key and unified ID in each batch."""
    return _stream_load(spark, folder, "material", now)


def stream_merge_master(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Merge the three stage tables into the stored master as a stream, one merge per trigger."""
    root = new_location(spark, "master_stream")
    paths = {stage: table_path(folder, name) for stage, name in schemas.STAGE_TABLES.items()}
    merged = stream_master_merge(
        spark, paths, table_path(folder, "panel_master"), f"{root}/batches", f"{root}/checkpoint", now
    )
    return merged.select(
        "tft_chip_id_rrn",
        _origin(UPDATED).alias("origin"),
        F.trim("current_stage").alias("current_stage"),
        "event_dtm",
        "array_lot_id",
        "tft_glass_id",
        "tft_sub_sheet_id",
        "cell_final_grade",
        "grade_change_flag",
    ).drop(ORIGIN)


def overdue_defect_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Site rows that did not reach the central defect table within an hour, both read as streams."""
    return overdue_rows(spark, table_path(folder, "defect_feed"), table_path(folder, "defect_legacy"), new_location(spark, "overdue"))


def defect_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of time in which a site of a fab found defects on one panel after another, from the feed as a stream."""
    return watched_bursts(spark, table_path(folder, "defect_feed"), new_location(spark, "bursts"))
