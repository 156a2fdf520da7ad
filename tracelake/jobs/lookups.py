"""Lookups, shaping and traceability views over the feeds and the master.

Lookups are semi joins (rows never multiply) and the views aggregate per chip
key with partial aggregation before any shuffle, so a panel with a huge
history (such as a calibration panel re-tested at every site) only adds
per-task partial counts to the shuffle, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.functions.text import trim_stage
from tracelake.operators import filters as FL
from tracelake.operators.conform import conform, project
from tracelake.operators.joins import reached, settings_for, with_site_settings
from tracelake.plans import schemas
from tracelake.plans.loads import SUBJECTS
from tracelake.session import new_location
from tracelake.sources import sinks
from tracelake.sources.tables import read_path, read_table, scan_available

KEY = "tft_chip_id_rrn"


def attach_site_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Each test row with its site's settings (fab id, operation, test operations); unknown sites get NULL."""
    # The output's op_id is the site setting, not the operator the row carries.
    tests = trim_stage(read_table(spark, folder, "test_feed")).drop("op_id")
    settings = settings_for(read_table(spark, folder, "site_settings"), "test", ["site_id", "process_stage"])
    joined = with_site_settings(tests, settings, ["site_id", "process_stage"], ["fab_id", "op_id", "test_ops"])
    return joined.select("site_id", "process_stage", "tft_chip_id", "test_time", "fab_id", "op_id", "test_ops")


# The central failure-analysis schema: decimal fab code and counter, unified ID added.
FMA_CENTRAL = schemas.schema_of(
    [
        ("fab_code", "decimal(6,0)"),
        ("process_stage", "string"),
        ("tft_chip_id_rrn", "decimal(30,0)"),
        ("tft_chip_id", "string"),
        ("test_time", "timestamp_ntz"),
        ("fma_time", "timestamp_ntz"),
        ("judge_cnt", "decimal(3,0)"),
        ("fma_grade", "string"),
        ("unified_chip_id", "string"),
        ("update_dtm", "timestamp_ntz"),
    ]
)


def conform_fma_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-analysis rows cast to the decimal central schema: missing columns NULL, extras dropped."""
    return conform(read_table(spark, folder, "fma_feed"), FMA_CENTRAL)


def filter_fma_sites(
    spark: SparkSession,
    folder: str,
    include: tuple = (730100, 730360, 730500, 730560, 730600, 750900),
    exclude: tuple = (730560,),
) -> DataFrame:
    """Failure-analysis rows of allowed, not denied fabs, with chip key and FMA time present."""
    df = FL.in_sites(
        read_table(spark, folder, "fma_feed"),
        include=[float(x) for x in include],
        exclude=[float(x) for x in exclude],
        not_null=[KEY, "fma_time"],
    )
    return df.select("fab_code", "site_id", KEY, "fma_time", "fma_grade")


def fill_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Material key parts with NULL replaced by the '-' sentinel before comparison."""
    cols = ["tft_chip_id", "material_type", "material_lot_id"]
    return FL.fill_keys(read_table(spark, folder, "material_feed"), cols).select("site_id", *cols)


def defects_reaching_cell(spark: SparkSession, folder: str) -> DataFrame:
    """ARRAY defect rows of panels that the master shows at a cell (FEOL) fab already."""
    defects = FL.in_stages(read_table(spark, folder, "defect_feed"), "ARRAY")
    kept = reached(defects, read_table(spark, folder, "panel_master"), "feol_fab_code")
    return kept.select("fab_code", "site_id", KEY, "test_type", "test_time", "defect_code", "grade", "update_dtm")


def reached_stage_defects_beol(spark: SparkSession, folder: str) -> DataFrame:
    """Defect rows from before BEOL of panels that the master shows at a BEOL fab already."""
    defects = trim_stage(read_table(spark, folder, "defect_feed")).where(F.col("process_stage").isin("ARRAY", "FEOL"))
    kept = reached(defects, read_table(spark, folder, "panel_master"), "beol_fab_code")
    return kept.select(
        "fab_code", "process_stage", "site_id", KEY, "test_type", "test_time", "defect_code", "grade", "update_dtm"
    )


def fma_cohort_history(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-10 00:00:00",
    end: str = "2026-03-11 00:00:00",
) -> DataFrame:
    """Full failure-analysis history of panels tested at FEOL in a window that reached a BEOL fab."""
    fma = read_table(spark, folder, "fma_feed")
    tested = FL.in_window(FL.in_stages(fma, "FEOL"), "test_time", start, end).select(KEY)
    cohort = reached(tested.where(F.col(KEY).isNotNull()), read_table(spark, folder, "panel_master"), "beol_fab_code")
    history = FL.lookup(fma, cohort.distinct(), [KEY])
    return trim_stage(history).select(
        "fab_code", "process_stage", KEY, "test_time", "fma_time", "fma_grade", "fma_defect_code", "update_dtm"
    )


def scrapped_chip_defect_history(spark: SparkSession, folder: str) -> DataFrame:
    """Defect history of every panel scrapped at module stage."""
    scrapped = FL.in_stages(read_table(spark, folder, "scrap_feed"), "MODULE").select(KEY).distinct()
    history = FL.lookup(read_table(spark, folder, "defect_feed"), scrapped, [KEY])
    return trim_stage(history).select(
        KEY, "fab_code", "process_stage", "test_type", "test_time", "defect_code", "grade", "update_dtm"
    )


# Business keys per subject for the traceability view (without the chip key).
TRACE_KEYS = {
    "defect": ["fab_code", "process_stage", "test_type", "test_time", "defect_code", "test_signal_no", "test_gate_no"],
    "test": ["fab_code", "process_stage", "test_type", "test_time"],
    "qa": ["fab_code", "process_stage", "test_time"],
    "fma": ["fab_code", "process_stage", "judge_cnt", "fma_time"],
    "scrap": ["fab_code", "process_stage"],
}


def panel_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per master panel: its stage and how many distinct records each feed holds for it.

    Each feed is reduced to distinct (chip, business key) and counted per chip
    with partial aggregation; the five counts are left-joined to the master on
    the chip key, and left joins keep the key partitioning, so the master is
    shuffled once.
    """
    master = read_table(spark, folder, "panel_master").select(KEY, "current_stage")
    out = master
    for subject, key in TRACE_KEYS.items():
        feed = trim_stage(read_table(spark, folder, SUBJECTS[subject].feed))
        counts = (
            feed.where(F.col(KEY).isNotNull())
            .select(KEY, *key)
            .distinct()
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias(f"n_{subject}"))
        )
        out = out.join(counts, KEY, "left")
    return out.select(
        KEY, "current_stage", *[F.coalesce(F.col(f"n_{s}"), F.lit(0)).alias(f"n_{s}") for s in TRACE_KEYS]
    )


EVENT_TIME = {"defect": "test_time", "test": "test_time", "qa": "test_time", "fma": "fma_time", "scrap": "event_dtm"}


def late_rows_by_site(spark: SparkSession, folder: str, late_after_hours: int = 24) -> DataFrame:
    """Per subject and site: rows, rows loaded over a day after their event, and the largest delay."""
    parts = []
    for subject, ev in EVENT_TIME.items():
        feed = read_table(spark, folder, SUBJECTS[subject].feed)
        delay = F.timestamp_diff("MICROSECOND", F.col(ev), F.col("create_dtm"))
        parts.append(feed.select(F.lit(subject).alias("subject"), "site_id", delay.alias("delay_us")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    limit = late_after_hours * 3600 * 1_000_000
    return rows.groupBy("subject", "site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay_us") > limit).alias("n_late"),
        (F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_s"),
    )


def chip_sketches(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of chip keys per site and day.

    DataSketches HLL keeps small groups in list/set mode (practically exact)
    and large groups near 0.8% relative error at lg_k 14.  Sketches merge with
    ``hll_union_agg``, so a dashboard can store them per day and roll up.
    """
    live = df.where(F.col(KEY).isNotNull() & F.col("test_time").isNotNull())
    return live.groupBy("site_id", F.to_date("test_time").alias("day")).agg(
        F.hll_sketch_agg(F.col(KEY).cast("string"), lg_k).alias("chip_sketch")
    )


def approx_chips_per_site_day(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct panels per site and day, from mergeable sketches built map-side."""
    sketches = chip_sketches(read_table(spark, folder, "defect_feed"), lg_k)
    return sketches.select("site_id", "day", F.hll_sketch_estimate("chip_sketch").cast("double").alias("approx_chips"))


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: fact rows whose chip key is NULL or unknown to the master and every stage table."""
    known = read_table(spark, folder, "panel_master").select(KEY)
    for name in schemas.STAGE_TABLES.values():
        known = known.unionByName(read_table(spark, folder, name).select(KEY))
    known = known.where(F.col(KEY).isNotNull()).distinct()
    out = None
    for subject in ("defect", "test", "qa", "fma", "scrap"):
        feed = read_table(spark, folder, SUBJECTS[subject].feed).select(KEY)
        # NULL keys are orphans by definition; counting them apart keeps them out of the
        # anti join, where they would all hash into one shuffle partition.
        nulls = feed.where(F.col(KEY).isNull())
        unknown = feed.where(F.col(KEY).isNotNull()).join(known, KEY, "left_anti")
        row = nulls.unionByName(unknown).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(KEY).isNull()).alias("n_null"),
            F.count_distinct(KEY).alias("n_keys"),
        ).select(F.lit(subject).alias("subject"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def scan_available_sources(
    spark: SparkSession, folder: str, names: tuple = ("defect_feed", "qa_feed", "pcc_feed")
) -> DataFrame:
    """Union the site sources that exist by column name; report missing ones instead of failing."""
    union, report = scan_available(spark, folder, list(names))
    status = spark.createDataFrame(report, "source string, status string")
    if union is None:
        return status.withColumn("n", F.lit(0).cast("bigint"))
    counts = union.groupBy(F.col("_source").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return status.join(counts, "source", "left").select(
        "source", "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


DEFECT_KEY = list(SUBJECTS["defect"].key)


def central_defect_schema() -> StructType:
    cols = dict(schemas.DEFECT_FEED_COLUMNS)
    order = DEFECT_KEY + [c for c, _ in schemas.DEFECT_FEED_COLUMNS if c not in DEFECT_KEY]
    return schemas.schema_of([(c, cols[c]) for c in order] + [("loaded_at", "timestamp_ntz")])


def migrate_legacy_defect(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the new central defect table from the legacy copy, schema included, and read it back."""
    legacy = read_table(spark, folder, "defect_legacy")
    shaped = project(legacy, renames={"legacy_loaded_at": "loaded_at"}, first=DEFECT_KEY)
    target = central_defect_schema()
    loc = new_location(spark, "central_defect_migrated")
    sinks.overwrite(conform(shaped, target), loc)
    return read_path(spark, loc, target)
