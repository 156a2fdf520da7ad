"""Reconciliation jobs: the central tables against their sources and the legacy copies.

Every audit is one plan: scan and window both sides, normalise, pair with one
join, flag each column and summarise.  Reports are returned as tables; any
row of a failure report means the audit failed.

An audit takes the central table as ``central``.  Without one it loads what it
compares from the feeds of the folder first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.text import trim_stage
from tracelake.jobs.loads import WINDOW_END, WINDOW_START, load_central
from tracelake.jobs.pcc import load_pcc_codes
from tracelake.jobs.master import stage_tables
from tracelake.operators import filters as FL
from tracelake.operators import reconcile as R
from tracelake.operators.checksums import diff_tables
from tracelake.operators.dedup import newest_per_key
from tracelake.plans import master as P
from tracelake.plans import schemas
from tracelake.plans.loads import SUBJECTS
from tracelake.session import local_now, ts_lit
from tracelake.sources.tables import read_table

DEFECT_PAIR_KEY = [
    "fab_code",
    "process_stage",
    "tft_chip_id_rrn",
    "test_type",
    "test_time",
    "defect_code",
    "test_signal_no",
    "test_gate_no",
    "defect_value",
    "test_position",
]
DEFECT_COMPARED = ["site_id", "tft_chip_id", "grade", "repair_flag", "repair_time", "test_pox_x", "test_pox_y"]
DEFECT_KEY_OUT = ["fab_code", "process_stage", "tft_chip_id_rrn", "test_type", "test_time", "defect_code"]

AUDIT_DAY = ("2026-03-14 00:00:00", "2026-03-15 00:00:00")
LEGACY_CUTOFF = "2026-03-16 00:00:00"


def _defect_sides(
    spark: SparkSession, folder: str, central: DataFrame | None, day=AUDIT_DAY, cutoff=LEGACY_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """T: the legacy copy loaded by the cutoff; S: the central defect table. Both windowed and normalised."""
    legacy = FL.loaded_by(read_table(spark, folder, "defect_legacy"), "legacy_loaded_at", cutoff).drop(
        "legacy_loaded_at"
    )
    if central is None:
        # The test time is part of the business key: the day's rows alone give the day's central rows.
        on_day = (F.col("test_time") >= ts_lit(day[0])) & (F.col("test_time") < ts_lit(day[1]))
        central = load_central(spark, folder, "defect", WINDOW_START, WINDOW_END, only=on_day)
    sides = []
    for df in (legacy, central.drop("loaded_at")):
        df = trim_stage(FL.in_window(df, "test_time", day[0], day[1]))
        sides.append(R.normalize(df, as_text=["fab_code", "tft_chip_id_rrn"]))
    return sides[0], sides[1]


def defect_pairs(
    spark: SparkSession, folder: str, central: DataFrame | None = None
) -> tuple[DataFrame, dict[str, Column], dict]:
    t, s = _defect_sides(spark, folder, central)
    paired = R.pair(t, s, DEFECT_PAIR_KEY, null_safe=True)
    types = {f.name: f.dataType for f in t.schema.fields}
    return paired, R.flag_columns(paired, DEFECT_COMPARED, types), types


def flag_defect_columns(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Both values and a verdict for grade, repair time and x position of every legacy/central pair."""
    paired, verdicts, _ = defect_pairs(spark, folder, central)
    keys = [F.col(f"t__{c}").alias(c) for c in DEFECT_KEY_OUT + ["test_signal_no", "test_gate_no"]]
    shown = []
    for c in ("grade", "repair_time", "test_pox_x"):
        shown += [F.col(f"t__{c}").alias(f"t_{c}"), F.col(f"s__{c}").alias(f"s_{c}"), verdicts[c].alias(f"{c}_verdict")]
    return paired.select(*keys, *shown)


def _failing_pairs(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    paired, verdicts, _ = defect_pairs(spark, folder, central)
    out = paired.select(
        *[F.col(f"t__{c}").alias(c) for c in DEFECT_KEY_OUT],
        F.col("t__site_id").alias("site_id"),
        R.failing_list(verdicts).alias("failing"),
    )
    return out.where(F.size("failing") > 0)


def diff_defect_rows(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Legacy/central defect pairs failing on at least one compared column, with the failing list."""
    return _failing_pairs(spark, folder, central).select(*DEFECT_KEY_OUT, "failing")


def audit_defect_vs_legacy(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Daily defect audit: failing-column signatures per fab and stage; any row is a failure."""
    return _failing_pairs(spark, folder, central).groupBy("fab_code", "process_stage", "failing").agg(
        F.count(F.lit(1)).alias("n")
    )


def mismatch_counts_defect(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Failing legacy/central defect pairs per fab, site and stage."""
    return R.mismatch_counts(_failing_pairs(spark, folder, central), ["fab_code", "site_id", "process_stage"])


def drill_down_mismatches(spark: SparkSession, folder: str, n: int = 5, central: DataFrame | None = None) -> DataFrame:
    """Failing pairs of the first ``n`` (fab, site) pairs with mismatches, in sorted order.

    The chosen pairs are at most ``n`` rows, so they are broadcast to the semi join.
    """
    failing = _failing_pairs(spark, folder, central)
    first = failing.select("fab_code", "site_id").distinct().orderBy("fab_code", "site_id").limit(n)
    chosen = failing.join(F.broadcast(first), ["fab_code", "site_id"], "left_semi")
    return chosen.select("fab_code", "site_id", "process_stage", *DEFECT_KEY_OUT[2:], "failing")


def completeness_defect(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-07 16:00:00",
    end: str = "2026-03-07 19:00:00",
    group: str = "CELL",
) -> DataFrame:
    """Newest site defect rows of a period (stage group) that never reached the central copy."""
    key = list(SUBJECTS["defect"].key)
    source = trim_stage(FL.in_stages(FL.in_window(read_table(spark, folder, "defect_feed"), "update_dtm", start, end), group))
    newest = newest_per_key(source, key, "update_dtm")
    central = trim_stage(FL.in_stages(read_table(spark, folder, "defect_legacy"), group))
    match = ["process_stage", "fab_code", "tft_chip_id", "array_lot_id", "test_time", "defect_code", "test_signal_no", "test_gate_no"]
    return R.missing_rows(newest, central, match).select(*match, "create_dtm", "update_dtm")


def count_parity_defect(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Total rows of the legacy defect copy against the new central defect table."""
    central = central or load_central(spark, folder, "defect", WINDOW_START, WINDOW_END)
    return R.count_parity(read_table(spark, folder, "defect_legacy"), central)


def _central_on_days_of(spark: SparkSession, folder: str, subject: str, end: str, source: DataFrame) -> DataFrame:
    """The central table loaded up to ``end``, limited to the days that the keys of ``source`` name.

    A subject whose source key isn't its business key, or whose key holds no time, is loaded whole.
    """
    spec = SUBJECTS[subject]
    only = None
    if spec.day_of and not spec.pre_keys:
        first, last = source.agg(F.min(spec.day_of), F.max(spec.day_of)).first()
        only = F.col(spec.day_of).between(F.lit(first), F.lit(last))
    return load_central(spark, folder, subject, WINDOW_START, end, only=only)


def completeness_qa(
    spark: SparkSession,
    folder: str,
    central_end: str = "2026-03-12 00:00:00",
    start: str = "2026-03-11 00:00:00",
    end: str = "2026-03-13 00:00:00",
    central: DataFrame | None = None,
) -> DataFrame:
    """Newest QA site rows of a period that an earlier central QA load does not hold."""
    key = ["fab_code", "process_stage", "tft_chip_id_rrn", "test_time"]
    source = trim_stage(FL.in_window(read_table(spark, folder, "qa_feed"), "update_dtm", start, end))
    central = central or _central_on_days_of(spark, folder, "qa", central_end, source)
    newest = newest_per_key(source, key, "update_dtm")
    return R.missing_rows(newest, central, key).select(*key, "update_dtm")


def completeness_material(
    spark: SparkSession,
    folder: str,
    central_end: str = "2026-03-12 00:00:00",
    start: str = "2026-03-11 00:00:00",
    end: str = "2026-03-13 00:00:00",
    central: DataFrame | None = None,
) -> DataFrame:
    """Newest material site rows of a period that an earlier central material load does not hold."""
    central = central or load_central(spark, folder, "material", WINDOW_START, central_end)
    key = ["fab_code", "process_stage", "tft_chip_id", "material_type"]
    source = trim_stage(FL.in_window(read_table(spark, folder, "material_feed"), "update_dtm", start, end))
    newest = newest_per_key(source, key, "update_dtm")
    match = key + ["material_lot_id"]
    return R.missing_rows(newest, central, match).select(*match, "update_dtm")


def completeness_subject(
    spark: SparkSession,
    folder: str,
    subject: str,
    central_end: str,
    start: str,
    end: str,
    central: DataFrame | None = None,
) -> DataFrame:
    """Newest site rows of a period (per business key) that an earlier central load does not hold.

    The central table is the subject's load with its window ending at
    ``central_end``; a source row is missing when no central row equals it on
    the business key, and a NULL key part never matches.
    """
    spec = SUBJECTS[subject]
    key = list(spec.key)
    source = trim_stage(FL.in_window(read_table(spark, folder, spec.feed), "update_dtm", start, end))
    central = central or _central_on_days_of(spark, folder, subject, central_end, source)
    newest = newest_per_key(source, key, "update_dtm")
    return R.missing_rows(newest, central, key).select(*key, "update_dtm")


def completeness_test(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Newest test site rows of two days that the central test load up to the first day's end lacks."""
    return completeness_subject(
        spark, folder, "test", "2026-03-12 00:00:00", "2026-03-11 00:00:00", "2026-03-13 00:00:00", central
    )


def completeness_fma(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Newest failure-analysis site rows of two days that an earlier central FMA load lacks."""
    return completeness_subject(
        spark, folder, "fma", "2026-03-12 00:00:00", "2026-03-11 00:00:00", "2026-03-13 00:00:00", central
    )


def completeness_scrap(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """Newest scrap site rows of two days that an earlier central scrap load lacks."""
    return completeness_subject(
        spark, folder, "scrap", "2026-03-12 00:00:00", "2026-03-11 00:00:00", "2026-03-13 00:00:00", central
    )


def multiplicity_qa(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """QA keys (with judge criterion) whose row counts differ between site rows and the central table."""
    key = ["fab_code", "process_stage", "tft_chip_id_rrn", "test_time", "judge_crit"]
    feed = read_table(spark, folder, "qa_feed")
    expected = trim_stage(FL.in_window(feed, "update_dtm", WINDOW_START, "2026-05-01 00:00:00")).distinct()
    central = central or load_central(spark, folder, "qa", WINDOW_START, WINDOW_END)
    return R.multiplicity_diff(expected, central, key)


def pair_legacy_sentinel(spark: SparkSession, folder: str, central: DataFrame | None = None) -> DataFrame:
    """New central defect rows paired with legacy rows; a legacy '-' also matches a new NULL.

    Driven by the new side; the sentinel match is one-directional.  The seven
    plain key parts stay equi-join keys and the sentinel parts are a residual
    condition, so the join remains a hash join.
    """
    new = central or load_central(spark, folder, "defect", WINDOW_START, WINDOW_END)
    legacy = trim_stage(read_table(spark, folder, "defect_legacy"))
    plain = ["fab_code", "process_stage", "tft_chip_id_rrn", "test_type", "test_time", "test_signal_no", "test_gate_no"]
    paired = R.pair_with_sentinel(new, legacy, plain, ["defect_code", "test_position"], {"grade": "legacy_grade"})
    return paired.select(
        *plain[:5],
        "defect_code",
        *plain[5:],
        "test_position",
        F.col("grade").alias("new_grade"),
        "legacy_grade",
        "matched",
    )


def defect_segments(stage: Column, fab: Column) -> list[tuple[str, Column]]:
    """Named, overlapping stage-and-fab segments of the defect audit; OTHER is its own predicate."""
    known = ("ARRAY", "FEOL", "BEOL", "CELL", "MODULE")
    return [
        ("ARRAY", stage == "ARRAY"),
        ("CELL", stage.isin("FEOL", "BEOL", "CELL")),
        ("BEOL_K", (stage == "BEOL") & fab.isin(730100, 730360)),
        ("MODULE", stage == "MODULE"),
        ("OTHER", fab.isNull() | ~stage.isin(*known)),
    ]


def tag_defect_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per named defect segment (a row counts once in every segment it satisfies)."""
    df = read_table(spark, folder, "defect_feed")
    segs = defect_segments(F.trim(F.col("process_stage")), F.col("fab_code"))
    return R.tag_segments(df, segs).groupBy("segment").agg(F.count(F.lit(1)).alias("n"))


def audit_slice_defect_day(
    spark: SparkSession, folder: str, now: dt.datetime = dt.datetime(2026, 3, 16, 8, 40)
) -> DataFrame:
    """Defect rows of the default daily audit period: the whole day two days before ``now``."""
    start, end = P.audit_day(now, 2)
    df = FL.in_window(read_table(spark, folder, "defect_feed"), "test_time", start, end)
    return trim_stage(df).select(
        "fab_code", "process_stage", "site_id", "tft_chip_id_rrn", "test_type", "test_time", "defect_code", "update_dtm"
    )


SCRAP_PROFILES = {
    "strict": [
        "event_dtm",
        "scrap_code",
        "scrap_desc",
        "wo_id",
        "part_no",
        "cell_grade",
        "module_final_grade",
        "unscrap_flag",
        "unscrap_flag_dtm",
    ],
    "relaxed": ["scrap_code", "cell_grade", "unscrap_flag"],
}


def audit_scrap_profiles(
    spark: SparkSession,
    folder: str,
    earlier_end: str = "2026-03-20 00:00:00",
    start: str = "2026-03-10 07:00:00",
    end: str = "2026-03-17 07:00:00",
    earlier: DataFrame | None = None,
    central: DataFrame | None = None,
) -> DataFrame:
    """An earlier scrap load against the current one under strict and relaxed profiles, one pass."""
    earlier = earlier or load_central(spark, folder, "scrap", WINDOW_START, earlier_end)
    central = central or load_central(spark, folder, "scrap", WINDOW_START, WINDOW_END)
    expected, actual = (FL.in_window(df, "scrap_mfg_day", start, end, closed=True) for df in (earlier, central))
    paired = R.pair(expected, actual, ["fab_code", "process_stage", "tft_chip_id_rrn"], null_safe=False)
    times = {"event_dtm", "unscrap_flag_dtm"}
    flagged = R.profile_mismatches(paired, SCRAP_PROFILES, times)
    return flagged.groupBy(
        "profile",
        F.col("t__fab_code").alias("fab_code"),
        F.col("t__site_id").alias("site_id"),
        F.col("t__process_stage").alias("process_stage"),
    ).agg(F.count(F.lit(1)).alias("n"))


MASTER_PROFILE_TIMES = {
    "ARRAY": "array_update_dtm",
    "FEOL": "feol_update_dtm",
    "BEOL": "beol_update_dtm",
    "ALL": "update_dtm",
}


def master_profiles() -> dict[str, list[str]]:
    """Compared columns per stage profile: each stage's snapshot columns; ALL compares every column."""
    skip = {"tft_chip_id_rrn", "update_dtm", "update_date", "array_update_dtm", "feol_update_dtm", "beol_update_dtm"}
    return {
        "ARRAY": [c for c, _ in schemas.ARRAY_COLUMNS if c not in skip],
        "FEOL": [c for c, _ in schemas.FEOL_COLUMNS if c not in skip],
        "BEOL": [c for c, _ in schemas.BEOL_COLUMNS if c not in skip],
        "ALL": [c for c, _ in schemas.MASTER_COLUMNS if c not in skip],
    }


def master_profile_audit(
    expected: DataFrame,
    actual: DataFrame,
    start: str = WINDOW_START,
    end: str = "2026-05-01 00:00:00",
    profiles: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Compare two masters under per-stage column profiles in one pass.

    Only the expected side is windowed, by each profile's own update time.
    One join on the chip key, one projection of per-column mismatch flags and
    one global aggregation count the mismatches of every (profile, column).
    """
    profiles = profiles or master_profiles()
    types = {f.name: f.dataType for f in expected.schema.fields}
    paired = R.pair(expected, actual, ["tft_chip_id_rrn"], null_safe=False)
    compared = sorted({c for cols in profiles.values() for c in cols})
    # One projection computes each column's mismatch flag and each profile's window flag once.
    flags = paired.select(
        *[
            ((F.col(f"t__{t}") >= ts_lit(start)) & (F.col(f"t__{t}") < ts_lit(end))).alias(f"in__{p}")
            for p, t in MASTER_PROFILE_TIMES.items()
            if p in profiles
        ],
        *[(R.verdict(F.col(f"t__{c}"), F.col(f"s__{c}"), types[c]) == R.NG).alias(f"ng__{c}") for c in compared],
    )
    aggs = []
    labels = []
    for profile, cols in profiles.items():
        inside = F.col(f"in__{profile}")
        aggs.append(F.count_if(inside).alias(f"{profile}__pairs"))
        for c in cols:
            aggs.append(F.count_if(inside & F.col(f"ng__{c}")).alias(f"{profile}__{c}"))
            labels.append((profile, c))
    totals = flags.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p).alias("profile"),
            F.lit(c).alias("column"),
            F.col(f"`{p}__pairs`").alias("n_pairs"),
            F.col(f"`{p}__{c}`").alias("n_mismatched"),
        )
        for p, c in labels
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def audit_master_profiles(
    spark: SparkSession,
    folder: str,
    start: str = WINDOW_START,
    end: str = "2026-05-01 00:00:00",
    new_master: DataFrame | None = None,
) -> DataFrame:
    """The stored master against a new one (by default a fresh all-stage merge), per stage profile and column."""
    expected = read_table(spark, folder, "panel_master")
    if new_master is None:
        new_master = P.merge_all(expected, stage_tables(spark, folder), ts_lit(local_now(spark))).drop("_origin")
    return master_profile_audit(expected, new_master, start, end)


def diff_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel on which the new and the legacy master disagree or that only one of them has, and in which columns."""
    legacy, new = (read_table(spark, folder, t) for t in ("panel_master_legacy", "panel_master"))
    found = diff_tables(legacy, new, "tft_chip_id_rrn", master_profiles()["ALL"])
    names = {"only_expected": "only_legacy", "only_actual": "only_new"}
    return found.replace(names, subset="status")


def scan_site_sources(
    spark: SparkSession,
    folder: str,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    central_end: str = "2026-03-20 00:00:00",
) -> DataFrame:
    """Each site's newest PCC rows under its own fab codes, and whether an earlier central load holds them.

    Rows that a site sent under another site's fab code are left out.
    """
    key = ["fab_code", "process_stage", "tft_chip_id_rrn", "pcc_code"]
    own = read_table(spark, folder, "site_settings").select("site_id", "fab_code").distinct()
    feed = read_table(spark, folder, "pcc_code_feed")
    rows = trim_stage(FL.in_window(feed, "update_dtm", start, end)).join(own, ["site_id", "fab_code"], "left_semi")
    newest = newest_per_key(rows.select(*feed.columns), ["site_id", *key], "update_dtm")
    listed = newest.select(
        *key, "chip_id", "array_lot_id", "pcc_reason_code", "sheet_id", "x_axis", "y_axis", "def_desc", "op_id",
        "create_dtm", "update_dtm",
    ).distinct()
    central = load_pcc_codes(spark, feed, end=central_end, start=start)
    held = central.select(*key).dropna().distinct().withColumn("in_central", F.lit(True))
    return listed.join(held, key, "left").select(*listed.columns, F.coalesce("in_central", F.lit(False)).alias("in_central"))
