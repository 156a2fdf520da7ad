"""Writing tables: overwrite, append, slice replacement, deletes and rewrites.

Plain Parquet has no row-level writes, so every change that reads the table it
replaces is staged first: the new rows are written to a fresh folder under the
shared work root (which also cuts the lineage, so a lost executor only
recomputes from the staged copy), then moved over the target with Spark's own
overwrite.  Partitioned tables rewrite only the partitions they touch.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.session import delete_own, new_location, path_exists
from tracelake.sources.tables import BLANK, keep_blanks, read_path


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema."""
    writer = keep_blanks(df, partition_by or ()).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table without touching the rows already there."""
    writer = keep_blanks(df, partition_by or ()).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_like(
    spark: SparkSession, schema: StructType, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Drop and recreate an empty table from a declared schema."""
    empty = spark.createDataFrame([], schema)
    overwrite(empty, path, partition_by)
    return read_path(spark, path, schema, partition_by or ())


def staged(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder of this run and read it back (lineage cut)."""
    loc = new_location(spark, f"staging-{name}")
    overwrite(df, loc, partition_by)
    return read_path(spark, loc, df.schema), loc


def rewrite(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Replace ``path`` with ``df`` even when ``df`` reads ``path``.

    The rows are staged under the work root first, then written over the
    target.  With ``dynamic`` only the partitions present in ``df`` are
    replaced; the others stay as they are.
    """
    copy, loc = staged(spark, df, "rewrite", partition_by)
    writer = copy.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    delete_own(spark, loc)


def _partition_dir(values: dict[str, object]) -> str:
    parts = []
    for k, v in values.items():
        text = "__HIVE_DEFAULT_PARTITION__" if v is None else str(v) or BLANK
        parts.append(f"{k}={_escape(text)}")
    return "/".join(parts)


def _escape(text: str) -> str:
    # Same characters Spark escapes in partition folder names.
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(0x20)}
    return "".join(f"%{ord(c):02X}" if c in special else c for c in text)


def _partition_name(partition_by: list[str]) -> Column:
    """The partition values as one text in which NULL differs from every value."""
    return F.concat_ws("\n", *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in partition_by))


def touched(table: DataFrame, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows of ``table`` in partitions that hold any of ``rows``.

    The filter reads partition columns alone, so other partitions are pruned at the scan.
    A NULL partition value is a partition like any other.
    """
    name = _partition_name(partition_by)
    parts = [r[0] for r in rows.select(name).distinct().collect()]
    return table.where(name.isin(parts)) if parts else table.limit(0)


def clear_slices(spark: SparkSession, path: str, schema: StructType, partition_by: list[str], slices) -> None:
    """Replace each named partition by an empty one, which a dynamic overwrite cannot express."""
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name not in partition_by]))
    for values in slices:
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{_partition_dir({k: values[k] for k in partition_by})}")


def replace_slices(
    spark: SparkSession,
    feed: DataFrame,
    path: str,
    partition_by: list[str],
    empty_slices: list[dict[str, object]] | tuple = (),
) -> None:
    """Replace whole (fab, stage) slices of a partitioned table.

    Every slice present in ``feed`` replaces the same slice of the table in one
    job; the other slices stay.  Slices named in ``empty_slices`` are replaced
    by nothing, each by a static overwrite of its own partition folder.
    """
    (
        keep_blanks(feed, partition_by)
        .hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    clear_slices(spark, path, feed.schema, partition_by, empty_slices)


def delete_where(
    spark: SparkSession,
    path: str,
    schema: StructType,
    condition,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Delete the rows where ``condition`` is true; unknown keeps the row.

    Of a partitioned table only the partitions that hold such rows are rewritten.
    """
    table = read_path(spark, path, schema, partition_by or ())
    doomed = F.coalesce(condition, F.lit(False))
    if not partition_by:
        rewrite(spark, table.where(~doomed), path)
        return read_path(spark, path, schema)
    counts = table.groupBy(*partition_by).agg(F.count_if(doomed).alias("n_doomed"), F.count_if(~doomed).alias("n_kept"))
    hit = counts.where("n_doomed > 0").collect()
    if hit:
        affected = spark.createDataFrame(hit, counts.schema)
        rewrite(spark, touched(table, affected, partition_by).where(~doomed), path, partition_by, dynamic=True)
        clear_slices(spark, path, schema, partition_by, [r.asDict() for r in hit if r["n_kept"] == 0])
    return read_path(spark, path, schema, partition_by)


def recluster(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: list[str],
    order_by: list[str],
    target_file_bytes: int = 128 * 1024 * 1024,
    transform=None,
) -> DataFrame:
    """Rewrite a table into fewer, larger files ordered by its filter columns.

    Rows are range-partitioned on (partition columns, order columns), so each
    task writes one file per table partition it covers and the files of one
    partition hold disjoint, sorted ranges.  The number of ranges follows the
    table's size, so large partitions still get several files of bounded size.
    A task sorts the rows of a file at once, so that size also bounds its memory.
    """
    table = read_path(spark, path, schema, partition_by)
    if transform is not None:
        table = transform(table)
    size = folder_bytes(spark, path)
    ranges = max(1, math.ceil(size / target_file_bytes))
    # Sorted on the way into the table, as reading a sorted copy back would mix its files.
    copy, loc = staged(spark, table, "recluster")
    order = [*partition_by, *order_by]
    ordered = keep_blanks(copy, partition_by).repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    delete_own(spark, loc)
    return read_path(spark, path, schema, partition_by)


def folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def bucket_count(spark: SparkSession, *paths: str, minimum: int = 64, bucket_bytes: int = 256 * 1024 * 1024) -> int:
    """Buckets for a table as large as those at ``paths`` together: about ``bucket_bytes`` each, at least ``minimum``.

    Rounded up to a power of two, so the count changes rarely as the table
    grows and consecutive writes usually keep the same bucket layout.
    """
    size = sum(folder_bytes(spark, path) for path in paths if path_exists(spark, path))
    wanted = max(minimum, math.ceil(size / bucket_bytes))
    return 1 << (wanted - 1).bit_length()


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def bucketed_name(path: str) -> str:
    """The catalog name a bucketed table written at ``path`` is registered under."""
    return "tl_" + hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:20]


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by ``save_bucketed``: through the catalog (bucket spec kept) when registered.

    After a restart the catalog may not know the table; the files are then
    read as plain Parquet, which is correct but loses the bucket layout.
    """
    name = bucketed_name(path)
    if spark.catalog.tableExists(name):
        return spark.table(name).select(*schema.fieldNames())
    return read_path(spark, path, schema)


def save_bucketed(
    spark: SparkSession, df: DataFrame, path: str, key: str, buckets: int, name: str | None = None
) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``key`` as an external catalog table at ``path``.

    Joins on ``key`` with a table stored this way need no shuffle of the
    stored side: the other side is hashed into the same buckets.  Returns the
    table as read through the catalog (which carries the bucket spec).
    """
    table = name or bucketed_name(path)
    # One task a bucket writes one file a bucket.
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)
