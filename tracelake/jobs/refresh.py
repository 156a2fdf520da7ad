"""The recurring run: all central tables and the master brought up to date in one go."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.jobs.loads import WINDOW_END, WINDOW_START
from tracelake.jobs.master import stage_tables
from tracelake.operators.merge import ORIGIN
from tracelake.plans import loads as L
from tracelake.plans import master as P
from tracelake.session import local_now, new_location, ts_lit
from tracelake.sources import sinks
from tracelake.sources.tables import read_path, read_table


def refresh_subject(spark: SparkSession, feed: DataFrame, path: str, spec: L.SubjectSpec, start: str, end: str, run: dt.datetime) -> DataFrame:
    """Load a window into the table at ``path``; one row that tells what it gained.

    Incoming rows are told by the run time that they carry, so ``run`` must differ from earlier ones.
    """
    schema = L.central_schema(spec, feed.schema)
    before = read_path(spark, path, schema).count() if sinks.exists(spark, path) else 0
    table = L.load_subject(spark, feed, path, spec, start, end, ts_lit(run))
    incoming = F.count_if(F.col("loaded_at") == ts_lit(run))
    return table.agg(F.count(F.lit(1)).alias("n_after"), incoming.alias("incoming")).select(
        F.lit(spec.name).alias("table_name"), F.lit(before).cast("long").alias("n_before"), (F.col("n_after") - before).alias("n_inserted"),
        (F.col("incoming") - F.col("n_after") + before).alias("n_updated"), "n_after",
    )


def refresh_tables(spark: SparkSession, folder: str, root: str, start: str, end: str, now: dt.datetime | None = None) -> DataFrame:
    """Load a window of every subject into the tables under ``root`` and merge the stages into the master there.

    Returns one row a table.  Repeating the run inserts nothing.
    """
    run = now or local_now(spark)
    gains = [
        refresh_subject(spark, read_table(spark, folder, spec.feed), f"{root}/{subject}", spec, start, end, run)
        for subject, spec in L.SUBJECTS.items()
    ]
    path = f"{root}/master"
    stored = read_path(spark, path, P.MASTER_SCHEMA) if sinks.exists(spark, path) else read_table(spark, folder, "panel_master")
    merged, _ = sinks.staged(spark, P.merge_all(stored, stage_tables(spark, folder), ts_lit(run)), "merged_master")
    sinks.overwrite(merged.drop(ORIGIN), path)
    is_from = lambda origin: F.count_if(F.col(ORIGIN) == origin)
    gains.append(merged.agg(is_from("inserted").alias("new"), is_from("matched").alias("n_updated"), F.count(F.lit(1)).alias("n_after")).select(
        F.lit("master").alias("table_name"), (F.col("n_after") - F.col("new")).alias("n_before"), F.col("new").alias("n_inserted"), "n_updated", "n_after",
    ))
    return reduce(DataFrame.unionByName, gains)


def refresh_all_tables(spark: SparkSession, folder: str, cut: str = "2026-03-20 00:00:00", root: str | None = None) -> DataFrame:
    """Bring central tables loaded up to ``cut``, and the stored master, up to date; what each table gained."""
    root = root or new_location(spark, "refreshed")
    now = local_now(spark)
    for subject, spec in L.SUBJECTS.items():
        L.load_subject(spark, read_table(spark, folder, spec.feed), f"{root}/{subject}", spec, WINDOW_START, cut, ts_lit(now - dt.timedelta(hours=1)))
    return refresh_tables(spark, folder, root, cut, WINDOW_END, now)
