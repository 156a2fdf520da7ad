"""Defects seen with other facts: the state of their panel, process changes, repairs and scrap.

Each view is a function over central tables, and a job that loads these tables from a folder first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.text import trim_stage
from tracelake.jobs import loads
from tracelake.jobs.history import FAB, KEY, STAGES, effective, stage_moves
from tracelake.operators.carry import running_max
from tracelake.plans import schemas
from tracelake.plans.loads import SUBJECTS
from tracelake.session import new_location
from tracelake.sources import sinks
from tracelake.sources.curve import file_ranges, store_along_curve
from tracelake.sources.tables import read_table, table_path

GRADES = ("module_final_grade", "cell_final_grade", "array_final_grade")


def _states(moves: DataFrame) -> DataFrame:
    """The stage and grade that each event gives its panel; ``state`` orders events, the later one last."""
    stage = F.trim("current_stage")
    rank = reduce(lambda other, i: F.when(stage == STAGES[i], i + 1).otherwise(other), range(len(STAGES)), F.lit(0))
    grade = F.coalesce(*(F.col(c) for c in GRADES if c in moves.columns))
    state = F.struct(F.col("event_dtm").alias("since"), rank.alias("rank"), stage.alias("stage"), grade.alias("grade"))
    return moves.where(F.col("event_dtm").isNotNull() & F.col(KEY).isNotNull()).select(KEY, state.alias("state"))


def with_panel_state(defects: DataFrame, moves: list[DataFrame]) -> DataFrame:
    """Each defect with the latest state that its panel had at its test time, however long ago that began.

    Later states never count.  A defect without a chip key, a test time or an earlier state gets NULL.
    """
    columns = defects.columns
    states = reduce(DataFrame.unionByName, map(_states, moves)).groupBy(KEY, "state.since").agg(F.max("state").alias("state"))
    known = F.col(KEY).isNotNull() & F.col("test_time").isNotNull()
    found = defects.where(known).select(KEY, F.col("test_time").alias("at"), F.struct(*columns).alias("defect"))
    both = found.unionByName(states.withColumnRenamed("since", "at"), allowMissingColumns=True)
    both, _ = sinks.staged(defects.sparkSession, both, "defects_and_states")
    # States of the same moment come before defects.
    traced = running_max(both, [KEY], "at", ["at", F.col("defect").isNotNull()], "state", "last").where("defect IS NOT NULL")
    traced = traced.select("defect.*", F.col("last.stage").alias("panel_stage"), F.col("last.grade").alias("panel_grade"), "last.since")
    return traced.unionByName(defects.where(~known), allowMissingColumns=True)


def defects_with_panel_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each defect with the stage and grade that its panel had when the defect was found."""
    defects = loads.load_defect_central(spark, folder).select(*SUBJECTS["defect"].key)
    return with_panel_state(defects, stage_moves(spark, folder))


def defects_during(changes: DataFrame, defects: DataFrame) -> DataFrame:
    """Defects and panels at the fab and stage of each process change while it was in force.

    ``changes`` holds ``fab_code, process_stage, pcc_code, first_time, last_time``.  A panel counts with the
    defect whose predecessor at that fab and stage came before the change, so panels are summed like defects.
    Days that a change covers whole are matched on counts, only its first and last day on single defects.
    """
    place, change = ["fab_code", "process_stage"], ["fab_code", "process_stage", "pcc_code"]
    rows = defects.select(F.col("fab_code").cast(FAB).alias("fab_code"), "process_stage", KEY, "test_time").where("test_time IS NOT NULL")
    rows = running_max(rows, [*place, KEY], "test_time", ["test_time"], "test_time", "previous", before=True)
    rows = rows.select(
        *place, "test_time", "previous", F.to_date("test_time").alias("day"), F.to_date("previous").alias("previous_day"), F.col(KEY).isNotNull().alias("panel")
    )
    rows, _ = sinks.staged(defects.sparkSession, rows, "defects_in_order")
    first, last = F.to_date("first_time"), F.to_date("last_time")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    is_new = F.col("panel") & (F.col("previous").isNull() | (F.col("previous") < F.col("first_time")))
    edges = changes.select("*", F.explode(F.array_distinct(F.array(first, last))).alias("day"))
    at_edges = edges.join(rows, [*place, "day"]).where(F.col("test_time").between(F.col("first_time"), F.col("last_time")))
    at_edges = at_edges.select(*change, one.alias("n"), F.when(is_new, one).otherwise(none).alias("panels"))

    longer = changes.where(F.datediff(last, first) > 1)
    inner = longer.select(*change, first.alias("first_day"), F.explode(F.sequence(F.date_add(first, 1), F.date_sub(last, 1))).alias("day"))
    per_day = rows.groupBy(*place, "day", "previous_day", "panel").agg(F.count(F.lit(1)).alias("n"))
    came_before = F.col("panel") & (F.col("previous_day").isNull() | (F.col("previous_day") < F.col("first_day")))
    within = inner.join(per_day, [*place, "day"]).select(*change, "n", F.when(came_before, F.col("n")).otherwise(none).alias("panels"))
    # Panels seen last on the first day, but before the change began.
    returned = longer.withColumn("previous_day", first).join(rows.where("panel AND previous_day < day"), [*place, "previous_day"])
    returned = returned.where((F.col("previous") < F.col("first_time")) & (F.col("day") < last)).select(*change, none.alias("n"), one.alias("panels"))

    hits = at_edges.unionByName(within).unionByName(returned)
    found = hits.groupBy(*change).agg(F.sum("n").alias("n_defects"), F.sum("panels").alias("n_panels"))
    counts = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_defects", "n_panels"))
    return changes.join(found, change, "left").select(*change, "first_time", "last_time", *counts)


def process_change_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Defects found at each fab and stage while each process change was in force there."""
    rows = trim_stage(read_table(spark, folder, "pcc_code_feed")).where("pcc_code != '-'")
    changes = rows.groupBy("fab_code", "process_stage", "pcc_code").agg(F.min("test_time").alias("first_time"), F.max("test_time").alias("last_time"))
    return defects_during(changes, loads.load_defect_central(spark, folder))


#: Size parameter of the quantile sketches: ranks are off by about 0.3 %.
SKETCH_SIZE = 1000
QUANTILES = {"median_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def repair_time_summaries(defects: DataFrame) -> DataFrame:
    """A quantile sketch of the seconds from test to repair per fab and day; sketches of any days can be merged."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("test_time"), F.col("repair_time")) / 1e6
    rows = defects.where("repair_time IS NOT NULL").select("fab_code", F.to_date("test_time").alias("day"), seconds.alias("s"))
    return rows.groupBy("fab_code", "day").agg(F.count("s").alias("n_repairs"), F.kll_sketch_agg_double("s", SKETCH_SIZE).alias("sketch"))


def quantiles_of(summaries: DataFrame, *group: str) -> DataFrame:
    """Number of repairs and quantiles of their times, over all summaries of each group."""
    merged = summaries.groupBy(*group).agg(F.sum("n_repairs").alias("n_repairs"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*group, "n_repairs", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def repair_time_quantiles(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Time from test to repair by fab and day, and for each fab over all days (``day`` NULL).

    The daily summaries are kept at ``stored``, by default a new place in the work folder.
    """
    path = stored or new_location(spark, "repair_times")
    sinks.overwrite(repair_time_summaries(loads.load_defect_central(spark, folder)), path)
    summaries = spark.read.parquet(path)
    whole = quantiles_of(summaries, "fab_code").withColumn("day", F.lit(None).cast("date"))
    return quantiles_of(summaries.where("day IS NOT NULL"), "fab_code", "day").unionByName(whole)


def scrap_shares(passed: DataFrame, scraps: DataFrame) -> DataFrame:
    """How often panels that passed each factor's value were scrapped, against all panels of that factor.

    ``passed`` holds ``factor, value`` and the chip key.  NULL, empty and '-' values are none.
    """
    passed = passed.where(F.col(KEY).isNotNull() & ~F.col("value").isin("", "-")).distinct()
    lost = effective(scraps).where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("lost", F.lit(1))
    marked, _ = sinks.staged(scraps.sparkSession, passed.join(lost, KEY, "left"), "factors")
    panels = marked.groupBy("factor", KEY).agg(F.max("lost").alias("lost"))
    overall = panels.groupBy("factor").agg((F.count("lost") / F.count(F.lit(1))).alias("overall"))
    found = marked.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("n_panels"), F.count("lost").alias("n_scrapped"))
    share = F.col("n_scrapped") / F.col("n_panels")
    lift = F.when(F.col("overall") > 0, share / F.col("overall"))
    return found.join(F.broadcast(overall), "factor").select("factor", "value", "n_panels", "n_scrapped", share.alias("scrap_share"), lift.alias("lift"))


def scrap_commonality(spark: SparkSession, folder: str) -> DataFrame:
    """Root causes of scrap: each tool, material, change code, lot and fab, with the share of its panels that were scrapped."""
    material = loads.load_material_central(spark, folder)
    master = read_table(spark, folder, "panel_master")
    sources = [
        (loads.load_test_central(spark, folder), {"tool": "tool_id"}),
        (material, {"material_lot": "material_lot_id", "vendor": "material_vendor"}),
        (read_table(spark, folder, "pcc_code_feed"), {"change_code": "pcc_code"}),
        (master, {"array_lot": "array_lot_id", "array_fab": "array_fab_code", "feol_fab": "feol_fab_code", "beol_fab": "beol_fab_code"}),
    ]
    parts = []
    for table, factors in sources:
        values = (F.col(c).cast(FAB) if c.endswith("fab_code") else F.col(c) for c in factors.values())
        pairs = F.array(*(F.struct(F.lit(f).alias("factor"), v.cast("string").alias("value")) for f, v in zip(factors, values)))
        parts.append(table.select(KEY, F.inline(pairs)))
    return scrap_shares(reduce(DataFrame.unionByName, parts), loads.load_scrap_central(spark, folder))


#: Columns that reports on defects filter by.
FILTERED = ["test_time", "fab_code", "defect_code", KEY]


def recluster_defects_by_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Store the defect rows so that a filter on time, fab, code or panel skips files; returns what each file covers."""
    table = store_along_curve(
        spark, table_path(folder, "defect_feed"), new_location(spark, "defects_by_curve"), schemas.schema("defect_feed"), FILTERED
    )
    return file_ranges(table, FILTERED)
