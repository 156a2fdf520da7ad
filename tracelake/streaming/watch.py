"""Reports over feeds that are watched as streams: overdue rows and bursts of defects.

Each micro-batch is reduced to the rows that a report needs and stored under its batch id, so a batch that
is retried replaces itself.  The report reads what has come in so far.  No watermark drops
late rows: order of arrival, batches and restarts don't change a report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.functions.text import trim_stage
from tracelake.operators.carry import running_max
from tracelake.plans import schemas
from tracelake.sources import sinks
from tracelake.streaming.batches import batch_path, stream_path


def arrived(
    spark: SparkSession, path: str, schema: StructType, reduce_rows: Callable[[DataFrame], DataFrame], root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table at ``path`` as a stream until no input remains; its reduced rows of all batches so far.

    ``root`` keeps the batches and the checkpoint: a later call with it only reads new files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    store = lambda batch, batch_id: reduce_rows(batch).write.mode("overwrite").parquet(batch_path(f"{root}/rows", batch_id))
    query = reader.parquet(stream_path(path)).writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    shape = reduce_rows(spark.createDataFrame([], schema)).schema
    if not sinks.exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], shape)
    return spark.read.schema(shape).parquet(f"{root}/rows/batch=*")


#: What a site row and a central row of the same defect have in common.
SAME_DEFECT = ["process_stage", "fab_code", "tft_chip_id", "array_lot_id", "test_time", "defect_code", "test_signal_no", "test_gate_no"]


def overdue_rows(spark: SparkSession, site_path: str, central_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Site rows of the defect feed that no central row matched within an hour of their update time."""
    sent = lambda rows: trim_stage(rows).where("update_dtm IS NOT NULL").select(*SAME_DEFECT, "update_dtm")
    loaded = lambda rows: trim_stage(rows).dropna(subset=SAME_DEFECT).select(*SAME_DEFECT, "legacy_loaded_at").distinct()
    sites = arrived(spark, site_path, schemas.schema("defect_feed"), sent, f"{root}/sites", files_per_batch)
    central = arrived(spark, central_path, schemas.schema("defect_legacy"), loaded, f"{root}/central", files_per_batch)
    in_time = F.col("c.legacy_loaded_at").between(F.col("s.update_dtm"), F.col("s.update_dtm") + F.expr("INTERVAL 1 HOUR"))
    same = [F.col(f"s.{c}") == F.col(f"c.{c}") for c in SAME_DEFECT]
    return sites.alias("s").join(central.alias("c"), [*same, in_time], "left_anti")


def bursts_of(defects: DataFrame, minutes: int = 10, panels: int = 3) -> DataFrame:
    """Runs of defects at one fab and site in which no pause is longer than ``minutes``, on at least so many panels.

    Repeated rows count once, and a NULL fab is a group of its own.
    """
    site = ["fab_code", "site_id"]
    defects, _ = sinks.staged(defects.sparkSession, defects.distinct(), "watched_defects")
    times = running_max(defects.select(*site, "test_time").distinct(), site, "test_time", ["test_time"], "test_time", "previous", before=True)
    begins = F.col("previous").isNull() | (F.col("test_time") > F.col("previous") + F.make_dt_interval(mins=F.lit(minutes)))
    times, _ = sinks.staged(defects.sparkSession, times.select(*site, "test_time", F.when(begins, F.col("test_time")).alias("begin")), "burst_begins")
    times = running_max(times, site, "test_time", ["test_time"], "begin", "start_time")
    times = times.select(*(F.col(c).alias(f"at_{c}") for c in (*site, "test_time")), "start_time")
    placed = defects.join(times, [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in (*site, "test_time")])
    # Counted per panel first: one panel may have very many defects.
    per_panel = placed.groupBy(*site, "start_time", "tft_chip_id_rrn").agg(F.max("test_time").alias("end_time"), F.count(F.lit(1)).alias("n"))
    found = per_panel.groupBy(*site, "start_time").agg(F.max("end_time").alias("end_time"), F.count("tft_chip_id_rrn").alias("n_panels"), F.sum("n").alias("n_defects"))
    return found.where(F.col("n_panels") >= panels)


def watched_bursts(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Bursts in the defect feed, as far as it has arrived."""
    told_apart = ["fab_code", "site_id", "process_stage", "tft_chip_id_rrn", "test_type", "test_time", "defect_code", "test_signal_no", "test_gate_no"]
    shorter = lambda rows: trim_stage(rows).select(*told_apart).distinct()
    return bursts_of(arrived(spark, feed_path, schemas.schema("defect_feed"), shorter, root, files_per_batch))
