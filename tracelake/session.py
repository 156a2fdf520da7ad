"""Session helpers: the shared work folder and the run clock.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant location).  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "tracelake") -> SparkSession:
    """A session configured for the jobs: AQE with skew handling and coalescing, UTC clock.

    Shuffle partitions aim at about 256 MB each; adaptive execution merges
    small ones and splits skewed join partitions at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024 * 1024))
        .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and staged rewrites (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="tracelake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one table of this run."""
    return f"{work_root(spark)}/tracelake/{name}-{uuid.uuid4().hex[:12]}"


#: Setting that names the time zone of the plants; run times are stamped in it.
ZONE_SETTING = "spark.tracelake.timeZone"


def local_now(spark: SparkSession, zone: str | None = None) -> dt.datetime:
    """Wall-clock time now, without zone, in ``zone``, else the one that ZONE_SETTING names, else the session's."""
    tz = ZoneInfo(zone or spark.conf.get(ZONE_SETTING, None) or spark.conf.get("spark.sql.session.timeZone"))
    return dt.datetime.now(tz).replace(tzinfo=None, microsecond=0)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal; one value shared by every row and every retry."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run created itself (staging copies only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
