"""The all-stage master merge as a restartable stream, one merge per trigger.

The three stage folders are read as file streams with their declared
schemas, conformed to the master schema, tagged with their stage and unioned
into one stream.  Each micro-batch splits the stages again and merges them
into the previous batch's master (the stored master for the first batch);
the result is written under the batch id, so a retried batch recomputes the
same output from the same predecessor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators.conform import conform
from tracelake.operators.merge import ORIGIN
from tracelake.plans import master as P
from tracelake.plans import schemas
from tracelake.session import delete_own, ts_lit
from tracelake.sources import sinks
from tracelake.sources.tables import read_path
from tracelake.streaming.batches import batch_clock, batch_path, finished_batches, previous_batch, stream_path

MERGED_SCHEMA = schemas.schema_of(schemas.MASTER_COLUMNS + [(ORIGIN, "string")])


def master_batch_step(
    spark: SparkSession, initial_master: str, root: str, now: dt.datetime | None
):
    def step(batch: DataFrame, batch_id: int) -> None:
        run = ts_lit(now or batch_clock(spark, root, batch_id))
        prev = previous_batch(spark, root, batch_id)
        if prev is None:
            stored = read_path(spark, initial_master, P.MASTER_SCHEMA)
        else:
            stored = sinks.read_bucketed(spark, batch_path(root, prev), MERGED_SCHEMA).drop(ORIGIN)
        # Stored once, in a folder per stage: the merge reads each stage several times.
        moves, moves_path = sinks.staged(spark, batch, "moves", ["_stage"])
        stages = {}
        for stage, cols in schemas.STAGE_COLUMNS.items():
            rows = moves.where(F.col("_stage") == stage).select(*[c for c, _ in cols])
            stages[stage] = rows
        merged = P.merge_all(stored, stages, run)
        # Bucketed by chip key, so the next batch merges without shuffling this master.
        buckets = sinks.bucket_count(spark, initial_master if prev is None else batch_path(root, prev), moves_path)
        sinks.save_bucketed(spark, merged, batch_path(root, batch_id), P.KEY, buckets)
        delete_own(spark, moves_path)

    return step


def stream_master_merge(
    spark: SparkSession,
    stage_paths: dict[str, str],
    initial_master: str,
    root: str,
    checkpoint: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Run the master stream until no input remains; return the last batch's merge result.

    Without ``now`` each batch stamps its own run time, stored with the batch.
    """
    union = None
    for stage, path in stage_paths.items():
        cols = schemas.STAGE_COLUMNS[stage]
        s = spark.readStream.schema(schemas.schema_of(cols)).parquet(stream_path(path))
        s = conform(s, P.MASTER_SCHEMA).withColumn("_stage", F.lit(stage))
        union = s if union is None else union.unionByName(s)
    query = (
        union.writeStream.foreachBatch(master_batch_step(spark, initial_master, root, now))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = finished_batches(spark, root)[-1]
    return sinks.read_bucketed(spark, batch_path(root, last), MERGED_SCHEMA)
