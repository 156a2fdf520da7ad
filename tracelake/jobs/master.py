"""Master jobs: build, merge and inspect the one-row-per-panel master.

Every job takes the session and the folder holding the tables, reads the
stage snapshots and the stored master from it, writes its own tables under the
shared work root and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators.merge import ORIGIN
from tracelake.plans import master as P
from tracelake.plans import schemas
from tracelake.session import local_now, new_location, ts_lit
from tracelake.sources import sinks
from tracelake.sources.tables import read_path, read_table, table_path

KEY = P.KEY


def stage_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {stage: read_table(spark, folder, name) for stage, name in schemas.STAGE_TABLES.items()}


def master_buckets(spark: SparkSession, folder: str, *names: str) -> int:
    """Buckets for a master as large as the named tables together (a power of two, at least 64).

    The chip key hashes into them, so the next merge joins without shuffling the stored side.
    """
    return sinks.bucket_count(spark, *(table_path(folder, name) for name in names or ("panel_master",)))


def _write_master(spark: SparkSession, merged: DataFrame, name: str, buckets: int) -> DataFrame:
    """Write the merged master once, bucketed by chip key, each row with its origin in this merge."""
    return sinks.save_bucketed(spark, merged, new_location(spark, name), KEY, buckets)


def _origin(names: dict[str, str]):
    col = F.col(ORIGIN)
    expr = None
    for k, v in names.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr.otherwise(col)


UPDATED = {"matched": "updated", "inserted": "inserted", "kept": "kept"}


def panel_stage_after_two_loads(spark: SparkSession, folder: str, split: str = "2026-03-15 00:00:00") -> DataFrame:
    """Replay the stage rows as two loads split at ``split``: build, then merge.

    Load one (events before the split) builds the master; load two (from the
    split on) is merged with the basic plan.  Returns each panel's stage,
    event time, lot and glass, and whether load two matched, inserted or left
    it untouched.  The master is written after each load.
    """
    cut = ts_lit(split)
    stages = stage_tables(spark, folder)
    first = {s: df.where(F.col("event_dtm") < cut) for s, df in stages.items()}
    second = {s: df.where(F.col("event_dtm") >= cut) for s, df in stages.items()}
    buckets = master_buckets(spark, folder, *schemas.STAGE_TABLES.values())
    stored = _write_master(spark, P.incoming(first), "panel_master_load1", buckets)
    merged = P.M.upsert(stored, P.incoming(second), [KEY], P.BASIC_PLAN, null_safe=False, default_update="target")
    result = _write_master(spark, merged, "panel_master_load2", buckets)
    return result.select(
        KEY,
        F.trim("current_stage").alias("current_stage"),
        "event_dtm",
        "array_lot_id",
        "tft_glass_id",
        _origin({"matched": "matched", "inserted": "inserted", "kept": "untouched"}).alias("origin"),
    )


def consolidate_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row per panel of each stage, full-joined, each column picked by stage order."""
    frames = {s: P.newest_rows(df) for s, df in stage_tables(spark, folder).items()}
    cols = [
        "current_stage",
        "event_dtm",
        "tft_sub_sheet_id",
        "tft_glass_id",
        "array_lot_id",
        "create_dtm",
        "array_final_grade",
    ]
    out = P.consolidate(frames, cols)
    return out.select(KEY, F.trim("current_stage").alias("current_stage"), *cols[1:], "stages")


def merge_master_all_stages(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """The main master job: all three stages merged in one upsert with the full column plan."""
    run = ts_lit(now or local_now(spark))
    stored = read_table(spark, folder, "panel_master")
    stages = stage_tables(spark, folder)
    merged = P.merge_all(stored, stages, run)
    result = _write_master(spark, merged, "panel_master", master_buckets(spark, folder))
    return result.select(
        KEY,
        _origin(UPDATED).alias("origin"),
        F.trim("current_stage").alias("current_stage"),
        "event_dtm",
        "array_lot_id",
        "tft_glass_id",
        "tft_sub_sheet_id",
        "cell_final_grade",
        "grade_change_flag",
        "update_dtm",
    )


def _merge_one(spark: SparkSession, folder: str, stage: str, now: dt.datetime | None) -> DataFrame:
    run = ts_lit(now or local_now(spark))
    stored = read_table(spark, folder, "panel_master")
    rows = read_table(spark, folder, schemas.STAGE_TABLES[stage])
    merged = P.merge_stage(stored, rows, stage, run)
    result = _write_master(spark, merged, f"panel_master_{stage.lower()}", master_buckets(spark, folder))
    return result.withColumn("origin", _origin(UPDATED)).withColumn("current_stage", F.trim("current_stage"))


def merge_master_array(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Merge the ARRAY stage's newest rows into the master with the ARRAY plan."""
    out = _merge_one(spark, folder, "ARRAY", now)
    return out.select(
        KEY,
        "origin",
        "tft_chip_id",
        "create_dtm",
        "current_stage",
        "event_dtm",
        "array_lot_id",
        "tft_glass_id",
        "tft_sub_sheet_id",
        "array_final_grade",
        "array_update_dtm",
    )


def merge_master_feol(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Merge the FEOL stage with its plan: null-guarded FEOL/CF columns, scrap flag on its own clock."""
    out = _merge_one(spark, folder, "FEOL", now)
    return out.select(
        KEY,
        "origin",
        "current_stage",
        "event_dtm",
        "array_lot_id",
        "tft_glass_id",
        "feol_site_id",
        "feol_wo_id",
        "cf_lot_id",
        "cell_scrap_flag",
        "cell_scrap_flag_dtm",
        "feol_start_date",
    )


def merge_master_beol(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Merge the BEOL stage with its plan: strict newest, carried previous values, grade change."""
    out = _merge_one(spark, folder, "BEOL", now)
    return out.select(
        KEY,
        "origin",
        "current_stage",
        "event_dtm",
        "array_lot_id",
        "tft_glass_id",
        "cell_final_grade",
        "grade_change_flag",
        "beol_fab_code",
        "cell_source_fab_code",
        "cell_input_part_no",
    )


def merge_stage_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which stages the batch touched per panel and upsert the flags into the master."""
    stored = read_table(spark, folder, "panel_master")
    stages = stage_tables(spark, folder)
    merged = P.merge_presence(stored, stages)
    result = _write_master(spark, merged, "panel_master_flags", master_buckets(spark, folder))
    return result.select(KEY, "array_update_flag", "feol_update_flag", "beol_update_flag")


ROUTE_SCHEMA = schemas.schema_of(schemas.ROUTE_COLUMNS)


def merge_route_fact(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Build the route fact (fab per stage per panel) by upsert into a new, empty route table."""
    run = ts_lit(now or local_now(spark))
    loc = new_location(spark, "route_fact")
    route = sinks.create_like(spark, ROUTE_SCHEMA, loc)
    merged = P.merge_route(route, stage_tables(spark, folder), run)
    sinks.rewrite(spark, merged.drop(ORIGIN), loc)
    return read_path(spark, loc, ROUTE_SCHEMA)


def build_creation_index(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Backfill the master's creation date and replace the key -> creation time index."""
    run = ts_lit(now or local_now(spark))
    stored = read_table(spark, folder, "panel_master")
    filled, index = P.creation_index(stored, run)
    sinks.overwrite(filled, new_location(spark, "panel_master_created"))
    loc = new_location(spark, "creation_index")
    sinks.overwrite(index, loc)
    return spark.read.parquet(loc)


def build_stage_lineage(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Trace each routed panel through the stage snapshots (later stages by mapping key)."""
    route = merge_route_fact(spark, folder, now)
    snaps = {s: P.newest_rows(df) for s, df in stage_tables(spark, folder).items()}
    return P.lineage(route, snaps)


def refresh_stage_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the three snapshot tables from their declared schemas and fill them.

    ``current_stage`` is trimmed and exact repeated rows are kept once.
    Returns the snapshots read back, counted per (stage, key, event time, stage name).
    """
    out = None
    for stage, name in schemas.STAGE_TABLES.items():
        sch = schemas.schema(name)
        loc = new_location(spark, f"{stage.lower()}_snapshot")
        sinks.create_like(spark, sch, loc)
        rows = read_table(spark, folder, name).withColumn("current_stage", F.trim("current_stage")).distinct()
        sinks.overwrite(rows, loc)
        back = read_path(spark, loc, sch).withColumn("stage", F.lit(stage))
        counted = back.groupBy("stage", KEY, "event_dtm", "current_stage").agg(F.count(F.lit(1)).alias("n"))
        out = counted if out is None else out.unionByName(counted)
    return out


def restamp_remapped_chips(spark: SparkSession, folder: str) -> DataFrame:
    """Later-stage rows whose mapping key differs from their own key (earlier stages get restamped)."""
    out = None
    for stage in ("FEOL", "BEOL"):
        rows = P.newest_rows(read_table(spark, folder, schemas.STAGE_TABLES[stage]))
        listed = rows.select(
            F.lit(stage).alias("stage"), KEY, "mapping_tft_chip_id_rrn", P.remapped(rows).alias("restamped")
        )
        out = listed if out is None else out.unionByName(listed)
    return out


def grade_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored panel's cell-to-module grade move: UP, DOWN, NONE or NULL."""
    m = read_table(spark, folder, "panel_master")
    return m.select(
        KEY,
        "cell_final_grade",
        "module_final_grade",
        P.M.grade_move(F.col("cell_final_grade"), F.col("module_final_grade")).alias("flag"),
    )


def audit_slice_master(
    spark: SparkSession, folder: str, now: dt.datetime = dt.datetime(2026, 2, 25, 10, 7, 30)
) -> DataFrame:
    """Master rows of the default audit slice: fifteen minutes, one day before ``now``."""
    start, end = P.audit_period(now, dt.timedelta(days=1), 15)
    m = read_table(spark, folder, "panel_master")
    return m.where((F.col("update_dtm") >= ts_lit(start)) & (F.col("update_dtm") < ts_lit(end))).select(
        KEY, "current_stage", "update_dtm"
    )
