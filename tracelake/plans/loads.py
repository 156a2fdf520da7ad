"""Loading site feeds into the central fact tables.

A load takes the feed rows of a window (by version time ``update_dtm``),
trims the stage names, keeps the newest version per business key and upserts
the result into a central table partitioned by (process_stage, fab_code) and,
where the business key holds a time and the table is large enough, by the day or month of that time.

Scale: the dedup is one window partitioned by the business key (with a
partial ``WindowGroupLimit`` before the shuffle).  The upsert reads only the
target partitions the batch touches: the batch's distinct (stage, fab, period)
triples are bounded by sites and periods, so the Spark driver lists them and
turns them into a partition filter that prunes the scan.  The merged partitions
are staged under the work root and swapped in with a dynamic partition
overwrite; partitions the batch does not touch are never read or written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from tracelake.functions import ids
from tracelake.functions.text import trim_stage
from tracelake.operators import merge as M
from tracelake.operators.dedup import newest_per_key
from tracelake.plans import schemas
from tracelake.session import delete_own, new_location, ts_lit
from tracelake.sources import sinks
from tracelake.sources.tables import keep_blanks, read_path

PARTITION_BY = ["process_stage", "fab_code"]

# Partition column below stage and fab for each period of the time in the business key.
PERIODS = {"day": "part_day", "month": "part_month"}
# Partitions are as short as still gives them about this many bytes.
PARTITION_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class SubjectSpec:
    """How one subject loads: its feed, business keys and extra derivations."""

    name: str
    feed: str
    key: tuple[str, ...]
    # Keys of earlier dedup steps, applied in order before the business key.
    pre_keys: tuple[tuple[str, ...], ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    version_col: str = "update_dtm"
    partition_by: tuple[str, ...] = tuple(PARTITION_BY)
    extra_columns: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    # Time column of the business key whose day or month may partition the central table.
    day_of: str | None = None


def derive_material_ids(df: DataFrame) -> DataFrame:
    """Material rows carry no chip key: derive it and the unified ID from lot and chip."""
    keyed = ids.add_chip_key(df, "array_lot_id", "tft_chip_id", "tft_chip_id_rrn")
    return ids.add_unified_id(keyed, "array_lot_id", "tft_chip_id", "unified_chip_id")


_BASE = ("fab_code", "process_stage", "tft_chip_id_rrn")

SUBJECTS: dict[str, SubjectSpec] = {
    "defect": SubjectSpec(
        "defect",
        "defect_feed",
        _BASE + ("test_type", "test_time", "defect_code", "test_signal_no", "test_gate_no"),
        day_of="test_time",
    ),
    "test": SubjectSpec("test", "test_feed", _BASE + ("test_type", "test_time"), day_of="test_time"),
    "qa": SubjectSpec("qa", "qa_feed", _BASE + ("test_time",), day_of="test_time"),
    "qadefect": SubjectSpec("qadefect", "qa_feed", _BASE + ("test_time", "defect_code"), day_of="test_time"),
    "fma": SubjectSpec(
        "fma",
        "fma_feed",
        _BASE + ("judge_cnt", "fma_time"),
        pre_keys=(_BASE + ("test_type", "test_time"),),
        day_of="fma_time",
    ),
    "material": SubjectSpec(
        "material",
        "material_feed",
        _BASE + ("tft_chip_id", "material_type"),
        derive=derive_material_ids,
        extra_columns=(("tft_chip_id_rrn", "decimal(30,0)"), ("unified_chip_id", "string")),
    ),
    "scrap": SubjectSpec("scrap", "scrap_feed", _BASE),
    "pcccode": SubjectSpec("pcccode", "pcc_code_feed", _BASE + ("pcc_code",)),
}


def central_schema(spec: SubjectSpec, feed_schema: StructType) -> StructType:
    """The central table's schema: the feed's columns, any derived ones, then ``loaded_at``."""
    fields = list(feed_schema.fields)
    names = {f.name for f in fields}
    for name, dtype in spec.extra_columns:
        if name not in names:
            fields.append(StructField(name, schemas.data_type(dtype), True))
    fields.append(StructField("loaded_at", TimestampNTZType(), True))
    return StructType(fields)


def stored_period(spark: SparkSession, path: str, partition_by: list[str]) -> str | None:
    """The period that the table at ``path`` is partitioned by: day, month, none or NULL without rows."""
    folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/*=*" * len(partition_by) + "/*")
    found = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders)
    if not found:
        return None
    column = found[0].getPath().getName().split("=")[0]
    return next((period for period, name in PERIODS.items() if name == column), "none")


def fitting_period(rows: DataFrame, n_bytes: int, partition_by: list[str], time_col: str) -> str:
    """The shortest period that cuts ``rows`` of ``n_bytes`` into partitions of a sensible size."""
    if n_bytes >= PARTITION_BYTES:
        for period in PERIODS:
            if rows.select(*partition_by, F.date_trunc(period, time_col)).distinct().count() * PARTITION_BYTES <= n_bytes:
                return period
    return "none"


def first_period(feed: DataFrame, spec: SubjectSpec, start: Column | None = None, end: Column | None = None) -> str | None:
    """The period for a first load of a window, by the size of the files that ``feed`` reads; NULL if it reads none."""
    files = feed.inputFiles()
    if not spec.day_of or not files:
        return None if spec.day_of else "none"
    n_bytes = sum(sinks.folder_bytes(feed.sparkSession, f) for f in files)
    if n_bytes < PARTITION_BYTES:
        return "none"
    rows = in_window(feed, spec.version_col, start, end)
    share = rows.count() / max(1, feed.count())
    return fitting_period(trim_stage(rows), int(n_bytes * share), list(spec.partition_by), spec.day_of)


def in_window(df: DataFrame, col: str, start: Column | None, end: Column | None) -> DataFrame:
    """Rows with ``col`` in ``[start, end)``; NULL never qualifies."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= start)
    if end is not None:
        cond = cond & (F.col(col) < end)
    return df.where(cond)


def prepare(
    feed: DataFrame,
    spec: SubjectSpec,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    loaded_at: Column,
) -> DataFrame:
    """The batch a load writes: windowed, stage-trimmed, newest version per business key."""
    rows = in_window(
        feed, spec.version_col, ts_lit(start) if start is not None else None, ts_lit(end) if end is not None else None
    )
    rows = trim_stage(rows)
    if spec.derive is not None:
        rows = spec.derive(rows)
    for key in spec.pre_keys + (spec.key,):
        rows = newest_per_key(rows, list(key), spec.version_col)
    return rows.withColumn("loaded_at", loaded_at)


def _swap_in(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of ``path`` that stored ``rows`` hold; may be repeated."""
    # Rebalanced, each partition gets few files however many tasks merged it.
    rows = keep_blanks(rows, partition_by).hint("rebalance", *partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def upsert_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch: DataFrame,
    key: list[str],
    partition_by: list[str],
    update: dict[str, M.Policy] | None = None,
    merged_path: str | None = None,
    day_of: str | None = None,
    period: str | None = None,
    stored_at: str | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the partitioned table at ``path`` and return the table read back.

    A matched key takes every column from the incoming row (unless ``update``
    says otherwise); stored rows of untouched keys and partitions stay.  With
    ``day_of``, a time column of the key, a large table is also partitioned by its
    day or month, so a batch rewrites only the periods that it holds rows of.  The first
    batch's size decides, unless ``period`` says day, month or none; later batches follow the table.

    The batch is computed once: it is staged, unless ``stored_at`` tells where it is already, and
    both the list of its partitions and the merge read the staged copy.  A new table with a known
    layout is written at once.  The
    merged rows are written to ``merged_path`` (a fresh folder when not
    given) and swapped into the target with a dynamic partition overwrite.  If
    ``merged_path`` is complete already, an earlier attempt was interrupted
    while swapping; its merged partitions are swapped in again, because the
    target may lack rows by then.
    """

    def layout(period: str | None) -> tuple[StructType, list[str]]:
        if period not in PERIODS:
            return schema, partition_by
        return StructType([*schema.fields, StructField(PERIODS[period], DateType())]), [*partition_by, PERIODS[period]]

    if merged_path and sinks.exists(spark, f"{merged_path}/_SUCCESS"):
        columns = spark.read.parquet(merged_path).columns
        stored, parts = layout(next((p for p, name in PERIODS.items() if name in columns), None))
        _swap_in(read_path(spark, merged_path, stored), path, parts)
        return read_path(spark, path, schema, partition_by)
    batch, batch_loc, is_new = batch.select(*schema.fieldNames()), stored_at, not sinks.exists(spark, path)
    if stored_at or (is_new and not merged_path and (period or not day_of)):
        staged_batch = batch
    else:
        staged_batch, batch_loc = sinks.staged(spark, batch, "batch")
    if day_of:
        period = stored_period(spark, path, partition_by) or period
        period = period or fitting_period(staged_batch, sinks.folder_bytes(spark, batch_loc), partition_by, day_of)
    stored, parts = layout(period)
    if period in PERIODS:
        staged_batch = staged_batch.withColumn(PERIODS[period], F.trunc(F.to_date(day_of), period) if period != "day" else F.to_date(day_of))
    merged = staged_batch
    if not is_new:
        old = sinks.touched(read_path(spark, path, stored, parts), staged_batch, parts)
        merged = M.upsert(old, staged_batch, key, update=update, null_safe=True).drop(M.ORIGIN)
    if merged is not staged_batch or merged_path:
        out = merged_path or new_location(spark, "merged")
        sinks.overwrite(merged, out)
        merged = read_path(spark, out, stored)
    _swap_in(merged, path, parts)
    if batch_loc and not stored_at:
        delete_own(spark, batch_loc)
    if merged_path is None and merged is not staged_batch:
        delete_own(spark, out)
    return read_path(spark, path, schema, partition_by)


def not_older(version_col: str, columns: list[str]) -> dict[str, M.Policy]:
    """Update plan that replaces a stored row only by a newer version, whatever order they arrive in.

    Of equal versions the row that is greater as text stays, as within one batch; the run
    time ``loaded_at`` is no part of that comparison.
    """
    compared = [c for c in columns if c != "loaded_at"]

    def wins(S: M.Accessor, T: M.Accessor) -> Column:
        texts = (F.struct(*(side(c).cast("string").alias(c) for c in compared)) for side in (S, T))
        tied = (S(version_col) == T(version_col)) & (next(texts) >= next(texts))
        return T(version_col).isNull() | (S(version_col) > T(version_col)) | tied

    def pick(c: str) -> M.Policy:
        return lambda S, T: F.when(wins(S, T), S(c)).otherwise(T(c))

    return {c: pick(c) for c in columns}


def _with_keys_of(rows: DataFrame, other: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows whose key is in ``other``; NULL key parts equal each other."""
    wanted = other.select(*(F.col(k).alias(f"other__{k}") for k in key))
    return rows.join(wanted, [F.col(k).eqNullSafe(F.col(f"other__{k}")) for k in key], "left_semi")


def load_changes(
    spark: SparkSession,
    feed: DataFrame,
    path: str,
    spec: SubjectSpec,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    loaded_at: Column,
) -> DataFrame:
    """Load one subject's window and return what this changed in its central rows.

    ``change`` is -1 for a central row as it was and 1 for one as it is now; a replaced row gives
    both.  Summed over loads, the changes give the central table.  The table at ``path`` holds the
    newest version per source key.  Where a source key is not the business key, a new version may
    also take a central row away or bring an older one back, so these rows are chosen anew.
    """
    source_key = spec.pre_keys[0] if spec.pre_keys else spec.key
    batch = prepare(feed, replace(spec, key=source_key, pre_keys=()), start, end, loaded_at)
    batch, batch_loc = sinks.staged(spark, batch, "batch")
    parts = list(spec.partition_by)

    def central(rows: DataFrame, affected: DataFrame) -> DataFrame:
        found = _with_keys_of(rows, affected, spec.key).drop("loaded_at")
        return newest_per_key(found, list(spec.key), spec.version_col) if spec.pre_keys else found

    affected, before = batch, None
    if sinks.exists(spark, path):
        stored = read_path(spark, path, batch.schema, parts)
        if spec.pre_keys:
            affected = _with_keys_of(stored, batch, source_key).unionByName(batch).select(*spec.key).distinct()
            affected, _ = sinks.staged(spark, affected, "affected")
        else:
            stored = sinks.touched(stored, batch, parts)
        before, _ = sinks.staged(spark, central(stored, affected), "before")
    table = upsert_table(spark, path, batch.schema, batch, list(source_key), parts, day_of=spec.day_of, stored_at=batch_loc)
    after = central(table, affected) if spec.pre_keys else batch.drop("loaded_at")
    changes = after.withColumn("change", F.lit(1))
    if before is not None:
        changes = changes.unionByName(before.withColumn("change", F.lit(-1)))
    if spec.pre_keys:
        # The table will change; otherwise the stored batch and the rows that it replaced are read.
        changes, _ = sinks.staged(spark, changes, "changes")
        delete_own(spark, batch_loc)
    return changes


def load_subject(
    spark: SparkSession,
    feed: DataFrame,
    target_path: str,
    spec: SubjectSpec,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    loaded_at: Column,
) -> DataFrame:
    """Load one subject's window for all sites by upsert; returns the central table."""
    batch = prepare(feed, spec, start, end, loaded_at)
    schema = central_schema(spec, feed.schema)
    period = None
    if not sinks.exists(spark, target_path):
        period = first_period(feed, spec, ts_lit(start) if start is not None else None, ts_lit(end) if end is not None else None)
    return upsert_table(
        spark, target_path, schema, batch, list(spec.key), list(spec.partition_by), day_of=spec.day_of, period=period
    )


def load_staged(
    spark: SparkSession,
    feed: DataFrame,
    staging_path: str,
    target_path: str,
    spec: SubjectSpec,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    loaded_at: Column,
    empty_slices: list[dict[str, object]] | tuple = (),
) -> DataFrame:
    """Staged load: each (fab, stage) slice of the window replaces its staging slice, then one upsert.

    The staging table is partitioned by fab and stage; the central table
    receives the newest version per business key of everything in staging.
    """
    rows = trim_stage(
        in_window(feed, spec.version_col, ts_lit(start) if start else None, ts_lit(end) if end else None)
    )
    staging_parts = ["fab_code", "process_stage"]
    sinks.replace_slices(spark, rows, staging_path, staging_parts, empty_slices)
    staged = read_path(spark, staging_path, feed.schema, staging_parts)
    batch = prepare(staged, spec, None, None, loaded_at)
    schema = central_schema(spec, feed.schema)
    period = None if sinks.exists(spark, target_path) else first_period(staged, spec)
    return upsert_table(
        spark, target_path, schema, batch, list(spec.key), list(spec.partition_by), day_of=spec.day_of, period=period
    )


def newest_loaded(spark: SparkSession, path: str, schema: StructType, version_col: str = "update_dtm"):
    """The newest version time already in the target (NULL when the target is empty)."""
    if not sinks.exists(spark, path):
        return None
    return read_path(spark, path, schema).agg(F.max(version_col)).first()[0]


def load_incremental(
    spark: SparkSession,
    feed: DataFrame,
    target_path: str,
    spec: SubjectSpec,
    now: dt.datetime,
    delay: dt.timedelta,
    loaded_at: Column,
    start: dt.datetime | None = None,
) -> DataFrame:
    """Incremental load of ``[newest update time in the target, now - delay)``; a rerun changes nothing.

    An empty target loads everything before ``now - delay`` unless ``start``
    gives a backfill start.
    """
    schema = central_schema(spec, feed.schema)
    newest = newest_loaded(spark, target_path, schema, spec.version_col)
    begin = newest if newest is not None else start
    return load_subject(spark, feed, target_path, spec, begin, now - delay, loaded_at)


def route(df: DataFrame, steps: list[tuple[list | None, Callable[[DataFrame], DataFrame]]], col: str = "site_id") -> DataFrame:
    """Bind transforms to site lists and union the results by name.

    ``None`` as a site list means every site.  A site may be in several lists
    and then goes through each of their transforms.
    """
    out = None
    for sites, step in steps:
        part = df if sites is None else df.where(F.col(col).isin(*sites))
        part = step(part)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def load_routed(
    spark: SparkSession,
    feed: DataFrame,
    target_path: str,
    spec: SubjectSpec,
    steps: list[tuple[list | None, Callable[[DataFrame], DataFrame]]],
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    loaded_at: Column,
) -> DataFrame:
    """A subject load with several loaders: each loader's transform runs on its sites, then one upsert."""
    rows = in_window(
        feed, spec.version_col, ts_lit(start) if start is not None else None, ts_lit(end) if end is not None else None
    )
    routed = route(trim_stage(rows), steps)
    batch = prepare(routed, spec, None, None, loaded_at)
    schema = central_schema(spec, feed.schema)
    return upsert_table(spark, target_path, schema, batch, list(spec.key), list(spec.partition_by), day_of=spec.day_of)
