"""Panel histories: what happened to each panel, where it stood, and what it shares with others.

Each view is a function over central tables, and a job that loads these tables from a
folder first.  A panel with a huge history, such as a calibration panel, is counted
by partial aggregation or numbered day by day, so no task needs all its records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.jobs import loads, pcc
from tracelake.operators.components import connected_components
from tracelake.plans import schemas
from tracelake.sources import sinks
from tracelake.sources.tables import read_table

KEY = "tft_chip_id_rrn"
MAPPED_KEY = "mapping_tft_chip_id_rrn"
FAB = "decimal(6,0)"


def newest_conflicts(moves: DataFrame) -> DataFrame:
    """Panels with several different rows at their newest event, and the columns that differ.

    Rows without an event time are ignored, and exact repeated rows count once.
    """
    rows = moves.where(F.col("event_dtm").isNotNull()).distinct()
    others = [c for c in moves.columns if c not in (KEY, "event_dtm")]
    differs = lambda c: (F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1)
    names = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in others)))
    events = rows.groupBy(KEY, "event_dtm").agg(F.count(F.lit(1)).alias("n_rows"), names.alias("differing"))
    newest = events.groupBy(KEY).agg(F.max(F.struct("event_dtm", "n_rows", "differing")).alias("newest"))
    return newest.select(KEY, "newest.*").where("n_rows >= 2")


def conflicting_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panels whose newest event holds different rows in a stage table, and where these rows disagree."""
    found = (
        newest_conflicts(read_table(spark, folder, table)).select(F.lit(stage).alias("stage"), "*")
        for stage, table in schemas.STAGE_TABLES.items()
    )
    return reduce(DataFrame.unionByName, found)


def effective(scraps: DataFrame) -> DataFrame:
    """Scraps that were not taken back."""
    return scraps.where(~F.col("unscrap_flag").eqNullSafe("Y"))


def recalled_lots(uses: DataFrame, scraps: DataFrame, master: DataFrame) -> DataFrame:
    """Every panel with a material lot that is also in a panel scrapped after the lot went in."""
    last = effective(scraps).groupBy(KEY).agg(F.max("event_dtm").alias("scrapped_at"))
    used = uses.where(F.col(KEY).isNotNull() & F.col("material_lot_id").isNotNull()).join(last, KEY, "left")
    bad = F.coalesce(F.col("scrapped_at") >= F.col("assembly_time"), F.lit(False))
    panels, _ = sinks.staged(uses.sparkSession, used.groupBy("material_lot_id", KEY).agg(F.max(bad).alias("scrapped")), "lot_panels")
    suspect = panels.where("scrapped").groupBy("material_lot_id").agg(F.count(F.lit(1)).alias("n_scrapped"))
    stages = master.select(KEY, F.trim("current_stage").alias("current_stage"))
    found = panels.join(suspect, "material_lot_id").join(stages, KEY, "left")
    return found.select("material_lot_id", KEY, "scrapped", "n_scrapped", "current_stage")


def material_lot_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall list: panels that share a material lot with a panel scrapped later, and where they are now."""
    return recalled_lots(
        loads.load_material_central(spark, folder),
        loads.load_scrap_central(spark, folder),
        read_table(spark, folder, "panel_master"),
    )


#: Time, code and grade column of each subject's records.
RECORD_COLUMNS = {
    "defect": ("test_time", "defect_code", "grade"),
    "test": ("test_time", "defect_code", "grade"),
    "qa": ("test_time", "defect_code", "grade"),
    "fma": ("fma_time", "fma_defect_code", "fma_grade"),
    "material": ("assembly_time", "material_type", None),
    "scrap": ("event_dtm", "scrap_code", None),
    "pcc": ("test_time", "pcc_code", None),
}


#: What makes up one record of a panel's history.
RECORD = [KEY, "event_time", "subject", "fab_code", "process_stage", "code", "grade"]


def records_of(tables: dict[str, DataFrame], *more: str) -> DataFrame:
    """The records of all subjects in one shape, with the columns ``more`` of their tables.

    ``tables`` maps subjects of RECORD_COLUMNS to their central tables.
    """
    parts = []
    for subject, table in tables.items():
        time, code, grade = RECORD_COLUMNS[subject]
        parts.append(table.where(F.col(KEY).isNotNull()).select(
            KEY, F.col(time).alias("event_time"), F.lit(subject).alias("subject"),
            F.col("fab_code").try_cast(FAB).alias("fab_code"), "process_stage",
            F.col(code).cast("string").alias("code"), (F.col(grade) if grade else F.lit(None)).cast("string").alias("grade"), *more,
        ))
    return reduce(DataFrame.unionByName, parts)


def numbered(records: DataFrame) -> DataFrame:
    """Records in one numbered sequence per panel, with the seconds since the one before.

    Records without a time come last.  Each panel is numbered within a day, then shifted by its earlier days.
    """
    # A day beyond all others stands for a missing time, so it can be joined on.
    day = F.coalesce(F.datediff(F.to_date("event_time"), F.lit("1970-01-01").cast("date")), F.lit(2**31 - 1))
    records, _ = sinks.staged(records.sparkSession, records.withColumn("day", day), "records")
    days = records.groupBy(KEY, "day").agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last_time"))
    earlier = Window.partitionBy(KEY).orderBy("day")
    days = days.select(
        KEY, "day",
        F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shift"),
        F.lag("last_time").over(earlier).alias("time_before"),
    )
    within = Window.partitionBy(KEY, "day").orderBy("event_time", "subject", "fab_code", "process_stage", "code", "grade")
    placed = records.withColumns({"place": F.row_number().over(within), "previous": F.lag("event_time").over(within)})
    gap = F.timestamp_diff("SECOND", F.coalesce("previous", "time_before"), F.col("event_time"))
    return placed.join(days, [KEY, "day"]).select(
        KEY, (F.col("shift") + F.col("place")).alias("seq"), "event_time", "subject", "fab_code", "process_stage", "code", "grade",
        gap.alias("gap_s"),
    )


def history_of(tables: dict[str, DataFrame]) -> DataFrame:
    """The history of every panel, from the central tables of RECORD_COLUMNS' subjects."""
    return numbered(records_of(tables))


def panel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every inspection, test, assembly, change-code and scrap record of every panel, in time order."""
    return history_of({
        "defect": loads.load_defect_central(spark, folder),
        "test": loads.load_test_central(spark, folder),
        "qa": loads.load_qa_central(spark, folder),
        "fma": loads.load_fma_central(spark, folder),
        "material": loads.load_material_central(spark, folder),
        "scrap": loads.load_scrap_central(spark, folder),
        "pcc": pcc.load_pcc_code_central(spark, folder),
    })


def repeating_lines(defects: DataFrame) -> DataFrame:
    """Signal and gate lines with defects on two or more panels of one fab and stage."""
    lines = F.array(*(
        F.struct(F.lit(line).alias("line"), F.col(c).cast("double").alias("line_no"))
        for line, c in (("signal", "test_signal_no"), ("gate", "test_gate_no"))
    ))
    place = ["fab_code", "process_stage", "line", "line_no"]
    hits = defects.where(F.col(KEY).isNotNull()).select(
        KEY, F.col("fab_code").try_cast(FAB).alias("fab_code"), "process_stage", "test_time", F.inline(lines)
    ).where(F.col("line_no").isNotNull() & ~F.isnan("line_no"))
    # Counted per panel first, so many tests of one panel shrink before the shuffle.
    panels = hits.groupBy(*place, KEY).agg(F.count(F.lit(1)).alias("n"), F.min("test_time").alias("a"), F.max("test_time").alias("b"))
    found = panels.groupBy(*place).agg(
        F.count(F.lit(1)).alias("n_panels"), F.sum("n").alias("n_defects"), F.min("a").alias("first_time"), F.max("b").alias("last_time")
    )
    return found.where("n_panels >= 2")


def repeating_line_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail on several panels at one fab and stage: a mask or tool fault, not a panel fault."""
    return repeating_lines(loads.load_defect_central(spark, folder))


def panel_groups(rows: DataFrame) -> DataFrame:
    """The group of every chip key in ``rows``, which link a key to the one it is mapped to."""
    links, _ = sinks.staged(rows.sparkSession, rows.select(KEY, MAPPED_KEY).distinct(), "mappings")
    keys = links.select(F.explode(F.array(KEY, MAPPED_KEY)).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    groups = connected_components(links, KEY, MAPPED_KEY).withColumnRenamed("id", KEY)
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_keys"))
    known = groups.join(sizes, "component_id")
    return keys.join(known, KEY, "left").select(
        KEY, F.coalesce("component_id", KEY).alias("panel_id"), F.coalesce("n_keys", F.lit(1)).cast("long").alias("n_keys")
    )


def resolve_panel_identities(spark: SparkSession, folder: str) -> DataFrame:
    """All keys that a panel has had, tied together by mapping keys, under the smallest of them."""
    tables = (read_table(spark, folder, t).select(KEY, MAPPED_KEY) for t in ("feol_moves", "beol_moves", "panel_master"))
    return panel_groups(reduce(DataFrame.unionByName, tables))


STAGES = ("ARRAY", "FEOL", "BEOL", "MODULE")


def _events(rows: DataFrame) -> DataFrame:
    """Where each event puts its panel; ``place`` orders events, the later and further one last."""
    stage = F.trim("current_stage")

    def by_stage(value: dict[str, Column], default: Column) -> Column:
        return reduce(lambda otherwise, s: F.when(stage == s, value[s]).otherwise(otherwise), STAGES, default)

    missing = F.lit(None).cast(FAB)
    fabs = {s: F.col(c).cast(FAB) if (c := f"{s.lower()}_fab_code") in rows.columns else missing for s in STAGES}
    rank = by_stage({s: F.lit(i) for i, s in enumerate(STAGES, 1)}, F.lit(0))
    place = F.struct("event_dtm", rank.alias("rank"), stage.alias("stage"), by_stage(fabs, missing).alias("fab_code"))
    return rows.where(F.col("event_dtm").isNotNull() & F.col(KEY).isNotNull()).select(KEY, place.alias("place"))


def stays(moves: list[DataFrame], first: str, last: str) -> DataFrame:
    """Where each panel stood (``place``) from ``day`` until before the day ``next`` (NULL: still there)."""
    day = F.greatest(F.to_date("place.event_dtm"), F.lit(first).cast("date"))
    found = reduce(DataFrame.unionByName, map(_events, moves)).withColumn("day", day).where(F.col("day") <= F.lit(last).cast("date"))
    found = found.groupBy(KEY, "day").agg(F.max("place").alias("place"))
    return found.withColumn("next", F.lead("day").over(Window.partitionBy(KEY).orderBy("day")))


def daily_positions(moves: list[DataFrame], scraps: DataFrame, first: str, last: str) -> DataFrame:
    """Panels at each stage and fab at the end of each day from ``first`` to ``last``.

    A panel counts from the day that an event puts it somewhere to the day of its next event
    or scrap.  Only these arrivals and departures are summed, never a row per panel and day.
    """
    end = F.lit(last).cast("date")
    gone = effective(scraps).groupBy(KEY).agg(F.to_date(F.min("event_dtm")).alias("gone"))
    held = stays(moves, first, last).join(gone, KEY, "left").withColumn("until", F.least("next", "gone")).where("until IS NULL OR day < until")
    steps = F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))
    changes = held.select("place.stage", "place.fab_code", F.inline(steps)).where(F.col("day") <= end)
    changes = changes.groupBy("stage", "fab_code", "day").agg(F.sum("n").alias("n"))
    days = changes.select("stage", "fab_code", "n", F.explode(F.sequence("day", end)).alias("day"))
    return days.groupBy("day", "stage", "fab_code").agg(F.sum("n").alias("n_panels")).where("n_panels > 0")


def stage_moves(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Every table with events that put a panel at a stage and fab."""
    return [read_table(spark, folder, t) for t in ("panel_master", *schemas.STAGE_TABLES.values())]


def wip_by_day(spark: SparkSession, folder: str, first: str = "2026-03-01", last: str = "2026-03-31") -> DataFrame:
    """Work in progress: unscrapped panels at each stage and fab at the end of each day."""
    return daily_positions(stage_moves(spark, folder), loads.load_scrap_central(spark, folder), first, last)
