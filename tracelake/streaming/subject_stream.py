"""A subject's recurring load as a restartable Structured Streaming job.

The feed folder is read as a file stream with the declared schema (nothing is
inferred).  Each micro-batch drops rows without a version time, trims the
stage, derives the subject's identifiers, keeps the newest version per business key and upserts into the
central table, replacing a stored row only when the incoming version is not
older; so batches may arrive in any order and a replayed batch changes
nothing.  The merged partitions of each batch are written under its batch id
and then swapped into the central table.  The stream's checkpoint replaces the
job-control tables: a restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tracelake.plans import loads as L
from tracelake.plans import schemas
from tracelake.session import delete_own, ts_lit
from tracelake.sources.tables import read_path
from tracelake.streaming.batches import batch_clock, batch_path, stream_path


def batch_step(
    spark: SparkSession,
    spec: L.SubjectSpec,
    table: str,
    batches: str,
    now: dt.datetime | None,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
):
    """The foreachBatch function: dedup one micro-batch and upsert it into ``table``."""
    schema = L.central_schema(spec, schemas.schema(spec.feed))
    partition_by = list(spec.partition_by)
    swapped: list[str] = []

    def step(batch: DataFrame, batch_id: int) -> None:
        # A batch that follows another is never retried together with it, so the older copy can go.
        while swapped:
            delete_own(spark, swapped.pop())
        run = ts_lit(now or batch_clock(spark, batches, batch_id))
        rows = L.prepare(batch, spec, start, end, run)
        policy = L.not_older(spec.version_col, schema.fieldNames())
        L.upsert_table(
            spark, table, schema, rows, list(spec.key), partition_by, policy, batch_path(batches, batch_id), spec.day_of
        )
        swapped.append(batch_path(batches, batch_id))

    return step


def stream_subject_load(
    spark: SparkSession,
    subject: str,
    feed_path: str,
    table: str,
    batches: str,
    checkpoint: str,
    now: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """Run a subject's stream until no input remains, then return its central table.

    Rows outside ``[start, end)`` by version time are left out.  Without ``now`` each batch stamps its own run time, stored with the batch.
    """
    spec = L.SUBJECTS[subject]
    reader = spark.readStream.schema(schemas.schema(spec.feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(feed_path))
    query = (
        stream.writeStream.foreachBatch(batch_step(spark, spec, table, batches, now, start, end))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_path(spark, table, L.central_schema(spec, schemas.schema(spec.feed)), spec.partition_by)
