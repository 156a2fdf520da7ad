"""Views over defects, repairs and scrap against plain Python or DuckDB."""

import datetime as dt
from collections import defaultdict
from importlib import resources

from pyspark.sql import functions as F

from tracelake.jobs import defects, loads
from tracelake.operators.carry import running_max

from .oracle_compare import compare


def test_running_values_cross_days(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [("a", day, 5), ("a", day + dt.timedelta(hours=1), 3), ("a", day + dt.timedelta(days=2), None), ("a", day + dt.timedelta(days=2, hours=1), 9),
            ("a", day + dt.timedelta(days=5), 1), (None, day + dt.timedelta(days=1), 2), (None, day + dt.timedelta(days=3), 1), ("b", day, None)]
    table = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    up_to = {(r.k, r.t): r.top for r in running_max(table, ["k"], "t", ["t"], "v", "top").collect()}
    before = {(r.k, r.t): r.top for r in running_max(table, ["k"], "t", ["t"], "v", "top", before=True).collect()}
    assert [up_to[r[:2]] for r in rows] == [5, 5, 5, 9, 9, 2, 2, None]
    assert [before[r[:2]] for r in rows] == [None, 5, 5, 5, 9, None, 2, None]


def test_quantiles_of_merged_days_stay_within_the_error(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    found = defects.repair_time_quantiles(spark, folder, str(tmp_path / "repairs")).collect()
    times = defaultdict(list)
    for r in loads.load_central(spark, folder, "defect", loads.WINDOW_START, loads.WINDOW_END).where("repair_time IS NOT NULL").collect():
        for day in (r.test_time.date(), None):
            times[r.fab_code, day].append((r.repair_time - r.test_time).total_seconds())
    assert {(r.fab_code, r.day): r.n_repairs for r in found} == {k: len(v) for k, v in times.items()}
    for r in found:
        group = times[r.fab_code, r.day]
        for p, value in ((0.5, r.median_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert sum(t < value for t in group) <= (p + 0.01) * len(group)
            assert sum(t <= value for t in group) >= (p - 0.01) * len(group)


def test_scrap_shares_match_duckdb(spark, data_root):
    folder = f"{data_root}/odd"
    sql = (resources.files("tracelake.jobs") / "sql_partial/scrap_commonality_without_material.sql").read_text()
    found = defects.scrap_commonality(spark, folder).where("factor NOT IN ('material_lot', 'vendor')")
    ok, message = compare(found, folder, sql)
    assert ok, message


def test_scrap_shares_of_few_panels(spark):
    passed = [("lot", "x", 1), ("lot", "x", 1), ("lot", "x", 2), ("lot", "y", 3), ("lot", "-", 4), ("lot", None, 5), ("lot", "z", None), ("tool", "t", 3)]
    passed = spark.createDataFrame(passed, "factor string, value string, tft_chip_id_rrn int")
    scraps = spark.createDataFrame([(1, None), (2, "Y"), (9, "N")], "tft_chip_id_rrn int, unscrap_flag string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in defects.scrap_shares(passed, scraps).collect()}
    assert found == {("lot", "x"): (2, 1, 0.5, 1.5), ("lot", "y"): (1, 0, 0.0, 0.0), ("tool", "t"): (1, 0, 0.0, None)}


def test_states_at_the_same_moment_and_missing_values(spark):
    t = dt.datetime(2026, 3, 5)
    hour = dt.timedelta(hours=1)
    moves = spark.createDataFrame(
        [(1, t, "ARRAY ", "A"), (1, t, "FEOL", None), (1, t, "FEOL", "B"), (1, t + hour, "BEOL", "C"), (2, None, "FEOL", "A")],
        "tft_chip_id_rrn int, event_dtm timestamp_ntz, current_stage string, array_final_grade string",
    )
    found = spark.createDataFrame(
        [(1, t - hour), (1, t), (1, t + 40 * 24 * hour), (2, t), (None, t), (1, None)], "tft_chip_id_rrn int, test_time timestamp_ntz"
    )
    rows = {(r.tft_chip_id_rrn, r.test_time): tuple(r)[2:] for r in defects.with_panel_state(found, [moves]).collect()}
    nothing = (None, None, None)
    assert rows == {
        (1, t - hour): nothing, (1, t): ("FEOL", "B", t), (1, t + 40 * 24 * hour): ("BEOL", "C", t + hour),
        (2, t): nothing, (None, t): nothing, (1, None): nothing,
    }
    assert defects.with_panel_state(found.where(F.lit(False)), [moves]).count() == 0
