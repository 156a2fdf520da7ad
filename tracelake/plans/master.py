"""The panel master: one row per chip key, merged from the ARRAY, FEOL and BEOL stages.

Each stage snapshot is reduced to its newest row per chip, stamped with the
run time, conformed to the master schema, consolidated across stages (the
first non-NULL value in stage order) and merged into the stored master with a
per-column plan.  Plans are data: a dict from master column to policy.

Partitioning: every step keys on ``tft_chip_id_rrn``.  The stage dedups are
windows partitioned by the key, the consolidation left-joins those onto the
key set (left joins keep the key partitioning, so the wide joined rows are
never shuffled again) and the merge is one more join on the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.text import text_order_desc
from tracelake.operators import merge as M
from tracelake.operators.conform import conform
from tracelake.operators.dedup import newest_stage_rows
from tracelake.plans import schemas

KEY = "tft_chip_id_rrn"
STAGES = ("ARRAY", "FEOL", "BEOL")

# Columns picked from the latest stage first; every other column takes the earliest stage.
LATEST_STAGE_FIRST = ("current_stage", "event_dtm", "tft_sub_sheet_id")

# Column groups of the merge plans.
ARRAY_TEST_COLUMNS = (
    "array_1st_grade",
    "array_1st_test_time",
    "array_final_test_time",
    "array_wh_shipping_dtm",
    "array_input_part_no",
)
FEOL_OWN_COLUMNS = (
    "feol_fab_code",
    "feol_site_id",
    "feol_chip_type",
    "feol_wo_id",
    "feol_batch_id",
    "feol_product_code",
    "feol_abbr_no",
    "feol_model_no",
    "feol_part_no",
    "feol_shipping_flag",
)
UPDATE_TIMES = ("array_update_dtm", "feol_update_dtm", "beol_update_dtm", "update_dtm")

MASTER_SCHEMA = schemas.schema_of(schemas.MASTER_COLUMNS)
MASTER_NAMES = [c for c, _ in schemas.MASTER_COLUMNS]


def _now(value: Column) -> M.Policy:
    return lambda S, T: value


def _group(col: str) -> str:
    """Which row of the plan matrix a master column falls in (first match wins)."""
    if col in (KEY, "tft_chip_id", "create_dtm"):
        return "insert_only"
    if col in UPDATE_TIMES:
        return "update_time"
    if col in ("update_date", "mapping_tft_chip_id_rrn"):
        return "update_date"
    if col in ("array_lot_id", "tft_glass_id", "tft_sub_sheet_id", "current_stage", "event_dtm"):
        return col
    if col in ("array_recycle_flag_dtm", "array_input_cancel_flag_dtm"):
        return col
    if col in ARRAY_TEST_COLUMNS:
        return "array_test"
    if col.startswith("array_"):
        return "array_other"
    if col in ("feol_start_date", "feol_receive_dtm"):
        return "feol_start"
    if col == "feol_input_part_no" or col.startswith("feol_wh_"):
        return "feol_wh"
    if col in ("feol_shipping_flag_dtm", "cell_production_area") or col.startswith("prt_"):
        return "feol_ship"
    if col in FEOL_OWN_COLUMNS:
        return "feol_other"
    if col.startswith("cf_"):
        return "cf"
    if col in ("cell_process_type", "cell_final_grade", "grade_change_flag"):
        return col
    if col in ("cell_scrap_flag", "cell_scrap_flag_dtm"):
        return "cell_scrap"
    if col in ("cell_source_fab_code", "cell_input_part_no"):
        return "carried"
    if col.startswith("beol_"):
        return "beol"
    return "untouched"


# Carried columns store the previous value of another column.
CARRIED_FROM = {"cell_source_fab_code": "beol_fab_code", "cell_input_part_no": "beol_part_no"}


def stage_plan(stage: str, now: Column) -> tuple[dict[str, M.Policy], dict[str, M.Policy]]:
    """Update and insert policies of one stage's merge ('ARRAY', 'FEOL', 'BEOL' or 'ALL').

    Columns a plan does not list keep the stored value on update.  Inserted
    rows take the incoming value except where the insert plan says otherwise.
    """
    update: dict[str, M.Policy] = {}
    insert: dict[str, M.Policy] = {}
    stamped = {
        "ARRAY": ("array_update_dtm",),
        "FEOL": ("array_update_dtm", "feol_update_dtm", "update_dtm"),
        "BEOL": UPDATE_TIMES,
        "ALL": (),
    }[stage]
    for col in MASTER_NAMES:
        g = _group(col)
        p: M.Policy | None = None
        if g == "insert_only":
            p = M.keep_target(col)
        elif g == "update_time":
            if col in stamped:
                p = _now(now)
                insert[col] = _now(now)
            elif stage == "ALL":
                p = M.take_source(col)
        elif g == "update_date":
            p = M.take_source(col) if stage == "ALL" else None
        elif g in ("current_stage", "event_dtm"):
            p = M.newest(col, strict=(stage == "BEOL"))
        elif g == "array_lot_id":
            p = M.fill_placeholder(col) if stage == "FEOL" else M.fill_once(col)
        elif g == "tft_glass_id":
            p = {"ARRAY": M.take_source, "FEOL": M.fill_placeholder, "BEOL": M.fill_once, "ALL": M.fill_placeholder}[
                stage
            ](col)
        elif g == "tft_sub_sheet_id":
            p = M.fill_placeholder(col)
        elif g == "array_recycle_flag_dtm":
            p = M.take_source(col) if stage == "ARRAY" else None
        elif g == "array_input_cancel_flag_dtm":
            p = M.take_source(col) if stage in ("ARRAY", "ALL") else None
        elif g == "array_test":
            p = M.take_source(col) if stage != "ARRAY" else None
        elif g == "array_other":
            p = M.take_source(col)
        elif g == "feol_start":
            p = M.keep_target(col) if stage == "FEOL" else (M.take_source(col) if stage != "ARRAY" else None)
        elif g == "feol_wh":
            p = M.take_source(col) if stage in ("BEOL", "ALL") else None
        elif g == "feol_ship":
            p = M.take_source(col) if stage != "ARRAY" else None
        elif g == "feol_other":
            p = {"FEOL": M.guard_null, "BEOL": M.take_source, "ALL": M.guard_null}.get(stage, lambda c: None)(col)
        elif g in ("cf", "cell_process_type"):
            p = M.guard_null(col) if stage in ("FEOL", "ALL") else None
        elif g == "cell_scrap":
            if stage == "FEOL":
                update.update(M.own_clock("cell_scrap_flag", "cell_scrap_flag_dtm"))
                continue
            p = M.take_source(col) if stage in ("BEOL", "ALL") else None
        elif g == "cell_final_grade":
            p = M.fill_once(col) if stage in ("BEOL", "ALL") else None
        elif g == "grade_change_flag":
            if stage in ("BEOL", "ALL"):
                p = M.grade_change()
                insert[col] = lambda S, T: F.lit(None).cast("string")
        elif g == "carried":
            p = M.carry_previous(col, CARRIED_FROM[col]) if stage in ("BEOL", "ALL") else None
        elif g == "beol":
            p = M.take_source(col) if stage in ("BEOL", "ALL") else None
        if p is not None:
            update[col] = p
    return update, insert


def newest_rows(df: DataFrame) -> DataFrame:
    """Each chip's snapshot row at its newest non-NULL event time, ties broken by the row as text."""
    return newest_stage_rows(df, KEY, "event_dtm")


def stamp(df: DataFrame, stage: str, now: Column) -> DataFrame:
    """The run time (local wall clock) as update time and date, and the stage's own update time."""
    own = f"{stage.lower()}_update_dtm"
    return df.withColumns({"update_dtm": now, "update_date": F.to_date(now), own: now})


def restamp_remapped(df: DataFrame, stage: str, now: Column) -> DataFrame:
    """Where the mapping key differs from the own key, restamp earlier stages' update times.

    A NULL mapping key changes nothing.
    """
    earlier = {"FEOL": ["array_update_dtm"], "BEOL": ["array_update_dtm", "feol_update_dtm"]}.get(stage, [])
    if not earlier:
        return df
    moved = remapped(df)
    return df.withColumns({c: F.when(moved, now).otherwise(F.col(c)) for c in earlier})


def remapped(df: DataFrame) -> Column:
    m = F.col("mapping_tft_chip_id_rrn")
    return F.coalesce(m.isNotNull() & (m != F.col(KEY)), F.lit(False))


def consolidate(stage_frames: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """One row per key found in any stage; each column's first non-NULL value by stage order.

    Earliest stage wins, except ``current_stage``, ``event_dtm`` and
    ``tft_sub_sheet_id``, where the latest stage wins.  Order is by stage,
    never by time.  Also returns ``stages``, the stages that hold the key.
    Each frame must hold one row per key.
    """
    present = [s for s in STAGES if s in stage_frames]
    keys = None
    for s in present:
        k = stage_frames[s].select(KEY)
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    joined = keys
    for s in present:
        f = stage_frames[s]
        joined = joined.join(
            f.select(*[F.col(c).alias(f"{s}__{c}") for c in f.columns], F.lit(s).alias(f"{s}__present")),
            F.col(KEY) == F.col(f"{s}__{KEY}"),
            "left",
        )
    if columns is None:
        columns = []
        for s in present:
            columns += [c for c in stage_frames[s].columns if c not in columns]
    out = [F.col(KEY)]
    for c in columns:
        if c == KEY:
            continue
        order = list(reversed(present)) if c in LATEST_STAGE_FIRST else present
        have = [f"{s}__{c}" for s in order if c in stage_frames[s].columns]
        out.append(F.coalesce(*[F.col(h) for h in have]).alias(c) if len(have) > 1 else F.col(have[0]).alias(c))
    out.append(F.array_compact(F.array(*[F.col(f"{s}__present") for s in present])).alias("stages"))
    return joined.select(*out)


def incoming(
    stage_tables: dict[str, DataFrame], now: Column | None = None, stamp_times: bool = False
) -> DataFrame:
    """The newest row per chip of every given stage, conformed to the master and consolidated."""
    frames = {}
    for stage, df in stage_tables.items():
        rows = newest_rows(df)
        if stamp_times:
            rows = restamp_remapped(stamp(rows, stage, now), stage, now)
        frames[stage] = rows
    # Each stage brings only its own columns; the master's other columns are added once, at the end.
    names = [c for c in MASTER_NAMES if any(c in f.columns for f in frames.values())]
    return conform(consolidate(frames, names).drop("stages"), MASTER_SCHEMA)


def merge_all(master: DataFrame, stage_tables: dict[str, DataFrame], now: Column) -> DataFrame:
    """Merge all stages' newest rows into the master with a single upsert."""
    src = incoming(stage_tables, now, stamp_times=True)
    update, insert = stage_plan("ALL", now)
    return M.upsert(conform(master, MASTER_SCHEMA), src, [KEY], update, insert, null_safe=False, default_update="target")


def merge_stage(master: DataFrame, stage_rows: DataFrame, stage: str, now: Column) -> DataFrame:
    """Merge one stage's newest rows into the master with that stage's plan."""
    src = conform(newest_rows(stage_rows), MASTER_SCHEMA)
    update, insert = stage_plan(stage, now)
    return M.upsert(conform(master, MASTER_SCHEMA), src, [KEY], update, insert, null_safe=False, default_update="target")


# The smallest useful plan: stage and event time by newest event, lot filled once, glass from the source.
BASIC_PLAN: dict[str, M.Policy] = {
    "current_stage": M.newest("current_stage"),
    "event_dtm": M.newest("event_dtm"),
    "array_lot_id": M.fill_once("array_lot_id"),
    "tft_glass_id": M.take_source("tft_glass_id"),
}


def stage_presence(stage_tables: dict[str, DataFrame]) -> DataFrame:
    """Per key of the batch, 'Y' or 'N' for each stage that has a row for it."""
    tagged = None
    for stage, df in stage_tables.items():
        k = df.select(KEY).where(F.col(KEY).isNotNull()).withColumn("_stage", F.lit(stage))
        tagged = k if tagged is None else tagged.unionByName(k)
    aggs = [
        F.max(F.when(F.col("_stage") == s, F.lit("Y")).otherwise(F.lit("N"))).alias(f"{s.lower()}_update_flag")
        for s in STAGES
    ]
    return tagged.groupBy(KEY).agg(*aggs)


def merge_presence(master: DataFrame, stage_tables: dict[str, DataFrame]) -> DataFrame:
    """Upsert the batch's stage flags; keys outside the batch keep their stored flags."""
    flags = stage_presence(stage_tables)
    names = list(flags.columns[1:])
    update = {c: M.take_source(c) for c in names}
    return M.upsert(conform(master, MASTER_SCHEMA), flags, [KEY], update, null_safe=False, default_update="target")


def route_rows(stage_tables: dict[str, DataFrame]) -> DataFrame:
    """Each stage's fab per chip at its newest event (ties to the greatest fab code), one row per key.

    ``create_dtm`` comes from the earliest stage that has the key.
    """
    frames = {}
    for stage, df in stage_tables.items():
        fab = f"{stage.lower()}_fab_code"
        live = df.where(F.col("event_dtm").isNotNull())
        # Newest event first, then the greatest fab code; remaining ties go to the greatest row as text.
        w = Window.partitionBy(KEY).orderBy(
            F.col("event_dtm").desc(), F.col(fab).desc_nulls_last(), *text_order_desc(df.columns)
        )
        frames[stage] = (
            live.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(KEY, fab, "create_dtm")
        )
    cols = ["array_fab_code", "feol_fab_code", "beol_fab_code", "create_dtm"]
    # Fab codes come from their own stage only; create_dtm from the earliest stage present.
    folded = consolidate(frames, cols)
    return folded.select(KEY, "array_fab_code", "feol_fab_code", "beol_fab_code", "create_dtm")


def merge_route(route: DataFrame, stage_tables: dict[str, DataFrame], now: Column) -> DataFrame:
    """Upsert each stage's latest fab per key; creation time is set on insert only."""
    src = route_rows(stage_tables).withColumn("lm_time", now)
    update = {c: (lambda c: lambda S, T: F.coalesce(S(c), T(c)))(c) for c in ("array_fab_code", "feol_fab_code", "beol_fab_code")}
    update["create_dtm"] = M.keep_target("create_dtm")
    update["lm_time"] = M.take_source("lm_time")
    return M.upsert(route, src, [KEY], update, null_safe=False)


def lineage(route: DataFrame, snapshots: dict[str, DataFrame]) -> DataFrame:
    """Left-join the route to each stage snapshot on (key, that stage's fab).

    FEOL and BEOL rows join on their mapping key, the key the route knows.
    NULL never matches; one output row per combination of matches.
    """
    a = snapshots["ARRAY"].select(
        F.col(KEY).alias("a_key"), F.col("array_fab_code").alias("a_fab"), F.col("array_lot_id").alias("a_lot")
    )
    f = snapshots["FEOL"].select(
        F.col("mapping_tft_chip_id_rrn").alias("f_map"),
        F.col("feol_fab_code").alias("f_fab"),
        F.col(KEY).alias("feol_chip_id_rrn"),
        F.col("feol_site_id").alias("feol_site_id"),
    )
    b = snapshots["BEOL"].select(
        F.col("mapping_tft_chip_id_rrn").alias("b_map"),
        F.col("beol_fab_code").alias("b_fab"),
        F.col(KEY).alias("beol_chip_id_rrn"),
        F.col("beol_site_id").alias("beol_site_id"),
    )
    r = route.select(KEY, "array_fab_code", "feol_fab_code", "beol_fab_code")
    out = (
        r.join(a, (F.col(KEY) == F.col("a_key")) & (F.col("array_fab_code") == F.col("a_fab")), "left")
        .join(f, (F.col(KEY) == F.col("f_map")) & (F.col("feol_fab_code") == F.col("f_fab")), "left")
        .join(b, (F.col(KEY) == F.col("b_map")) & (F.col("beol_fab_code") == F.col("b_fab")), "left")
    )
    return out.select(
        KEY,
        "array_fab_code",
        "feol_fab_code",
        "beol_fab_code",
        F.col("a_lot").alias("array_lot_id"),
        "feol_chip_id_rrn",
        "feol_site_id",
        "beol_chip_id_rrn",
        "beol_site_id",
    )


def creation_index(master: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """Backfill ``create_date`` from ``create_dtm`` and extract key -> creation time.

    Returns (master with create_date backfilled, index).
    """
    filled = master.withColumn("create_date", F.to_date(F.col("create_dtm")))
    index = filled.select(KEY, "create_dtm", "create_date", now.alias("lm_time"))
    return filled, index


def round_time(t: dt.datetime, minutes: int) -> dt.datetime:
    """Nearest multiple of ``minutes`` within t's hour, halves rounding up (may give the next hour)."""
    base = t.replace(minute=0, second=0, microsecond=0)
    step = dt.timedelta(minutes=minutes)
    offset = t - base
    k = int((offset + step / 2) // step)
    return base + k * step


def audit_period(now: dt.datetime, lag: dt.timedelta, span_minutes: int) -> tuple[dt.datetime, dt.datetime]:
    """The default audit slice ``[round(now - lag - span), round(now - lag))``."""
    end = round_time(now - lag, span_minutes)
    start = round_time(now - lag - dt.timedelta(minutes=span_minutes), span_minutes)
    return start, end


def audit_day(now: dt.datetime, days_back: int) -> tuple[dt.datetime, dt.datetime]:
    """The default whole-day audit period: the calendar day of ``now - days_back`` rounded to the hour."""
    t = round_time(now - dt.timedelta(days=days_back), 60)
    start = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return start, start + dt.timedelta(days=1)
