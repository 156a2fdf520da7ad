"""Stored results kept up to date from changed rows alone: panel histories and work in progress.

A load tells which central rows it took out and which it put in.  These signed changes are summed
into what is stored, so late and corrected records cost no rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.functions.text import trim_stage
from tracelake.jobs.history import KEY, RECORD, daily_positions, effective, numbered, records_of, stage_moves, stays
from tracelake.jobs.loads import WINDOW_END, WINDOW_START
from tracelake.operators.dedup import newest_per_key
from tracelake.plans import loads as L
from tracelake.session import local_now, new_location, ts_lit
from tracelake.sources import sinks
from tracelake.sources.ranges import PART, read_ranges, replace_ranges, with_ranges
from tracelake.sources.tables import read_table

#: Subject of the loads for each subject of the histories.
HISTORY_SUBJECTS = {"defect": "defect", "test": "test", "qa": "qa", "fma": "fma", "material": "material", "scrap": "scrap", "pcc": "pcccode"}


def changed_records(spark: SparkSession, folder: str, central: str, start: str, end: str) -> DataFrame:
    """Load a window of every subject into the tables under ``central``; return the changes as history records."""
    run = ts_lit(local_now(spark))
    changed = {
        subject: L.load_changes(spark, read_table(spark, folder, spec.feed), f"{central}/{subject}", spec, start, end, run)
        for subject, spec in ((s, L.SUBJECTS[name]) for s, name in HISTORY_SUBJECTS.items())
    }
    # Most replaced rows look the same in the history, and cancel out.
    net = records_of(changed, "change").groupBy(*RECORD).agg(F.sum("change").alias("change"))
    return sinks.staged(spark, net.where("change != 0"), "changed_records")[0]


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Sum changed records into the panel histories stored at ``path`` and return all histories.

    Only ranges of panels with changes are rewritten, and in them only these panels are numbered anew.
    """
    panels = with_ranges(spark, path, changes.select(KEY).distinct(), KEY, [KEY])
    panels, _ = sinks.staged(spark, panels, "changed_panels")
    touched = [r[0] for r in panels.select(PART).distinct().collect()]
    records = changes
    if sinks.exists(spark, path):
        stored = read_ranges(spark, path, numbered(changes.limit(0)).schema).where(F.col(PART).isin(touched))
        records = changes.unionByName(stored.join(panels, KEY, "left_semi").select(*RECORD, F.lit(1).cast("long").alias("change")))
    left = records.groupBy(*RECORD).agg(F.sum("change").alias("n")).where("n > 0")
    renewed = numbered(left.select(*RECORD, F.explode(F.sequence(F.lit(1), "n")).alias("copy")).drop("copy")).join(panels, KEY)
    if sinks.exists(spark, path):
        renewed = renewed.unionByName(stored.join(panels, KEY, "left_anti"))
    if touched:
        replace_ranges(spark, path, renewed, touched)
    return read_ranges(spark, path, renewed.drop(PART).schema).drop(PART)


def panel_history_changes(spark: SparkSession, folder: str, cut: str = "2026-03-20 00:00:00", stored: str | None = None) -> DataFrame:
    """Bring the panel histories as of ``cut`` up to date; every history record that this adds or removes.

    The histories are stored at ``stored``, by default a new place in the work folder.
    """
    central, history = new_location(spark, "central"), stored or new_location(spark, "panel_histories")
    apply_changes(spark, history, changed_records(spark, folder, central, WINDOW_START, cut))
    changes = changed_records(spark, folder, central, cut, WINDOW_END)
    apply_changes(spark, history, changes)
    return changes


def _days_away(spans: DataFrame, first: str, last: str) -> DataFrame:
    """Each day of the period on which a panel is scrapped, from its spans ``since`` to before ``until`` (NULL: open)."""
    since = F.greatest("since", F.lit(first).cast("date"))
    until = F.least(F.date_sub("until", 1), F.lit(last).cast("date"))
    return spans.where(since <= until).select(KEY, F.explode(F.sequence(since, until)).alias("day")).distinct()


def known_scraps(versions: DataFrame, key: list[str]) -> DataFrame:
    """When each panel counted as scrapped, by the versions that had come in by the end of each day."""
    rows = versions.withColumn("known", F.to_date("update_dtm"))
    rows = newest_per_key(rows, [*key, "known"], "update_dtm")
    rows = rows.withColumn("until", F.lead("known").over(Window.partitionBy(*key).orderBy("known")))
    return effective(rows).where(F.col("event_dtm").isNotNull()).select(KEY, F.greatest("known", F.to_date("event_dtm")).alias("since"), "until")


def correct_daily_positions(
    moves: list[DataFrame], scrap_versions: DataFrame, first: str, last: str
) -> tuple[DataFrame, DataFrame]:
    """Published panels by day, stage and fab, and what late scraps and unscraps change in them.

    Published counts know the scrap versions that had come in by the end of their day.  The second table
    holds ``change`` for groups in which it is not 0; added to the first, it gives the final counts.
    """
    spark = scrap_versions.sparkSession
    key = list(L.SUBJECTS["scrap"].key)
    versions = scrap_versions.where(F.col(KEY).isNotNull() & F.col("update_dtm").isNotNull())
    final = effective(newest_per_key(versions, key, "update_dtm")).where(F.col("event_dtm").isNotNull())
    final = final.select(KEY, F.to_date("event_dtm").alias("since"), F.lit(None).cast("date").alias("until"))
    known = _days_away(known_scraps(versions, key), first, last).withColumns({"known": F.lit(1), "final": F.lit(0)})
    away = known.unionByName(_days_away(final, first, last).withColumns({"known": F.lit(0), "final": F.lit(1)}))
    away = away.groupBy(KEY, "day").agg(F.max("known").alias("known"), F.max("final").alias("final"))
    # Only panels that were ever scrapped are looked at day by day.
    at = stays(moves, first, last).select(KEY, "place.stage", "place.fab_code", F.col("day").alias("came"), "next")
    placed = away.join(at, KEY).where("day >= came AND (next IS NULL OR day < next)")
    group = ["day", "stage", "fab_code"]
    late = placed.groupBy(*group).agg(F.sum("known").alias("known"), F.sum(F.col("known") - F.col("final")).alias("change"))
    late, _ = sinks.staged(spark, late, "late_scraps")
    present = daily_positions(moves, scrap_versions.limit(0), first, last)
    published = present.unionByName(late.select(*group, (-F.col("known")).alias("n_panels"))).groupBy(*group).agg(F.sum("n_panels").alias("n_panels"))
    return published.where("n_panels > 0"), late.where("change != 0").select(*group, "change")


def wip_corrections(
    spark: SparkSession, folder: str, first: str = "2026-03-01", last: str = "2026-03-31", corrected: str | None = None
) -> DataFrame:
    """How far each day's published work in progress was off, once late scraps and unscraps were counted.

    The corrected counts are written to ``corrected``, by default a new place in the work folder.
    """
    feed = trim_stage(L.in_window(read_table(spark, folder, "scrap_feed"), "update_dtm", ts_lit(WINDOW_START), ts_lit(WINDOW_END)))
    published, changes = correct_daily_positions(stage_moves(spark, folder), feed, first, last)
    group = ["day", "stage", "fab_code"]
    both = published.withColumn("change", F.lit(0)).unionByName(changes.withColumn("n_panels", F.lit(0)))
    counts = both.groupBy(*group).agg(F.sum("n_panels").alias("n_published"), F.sum("change").alias("change"))
    counts, _ = sinks.staged(spark, counts.withColumn("n_final", F.col("n_published") + F.col("change")), "wip_counts")
    sinks.overwrite(counts.where("n_final > 0").select(*group, F.col("n_final").alias("n_panels")), corrected or new_location(spark, "wip_by_day"))
    return counts.where("change != 0").select(*group, "n_published", "n_final")
