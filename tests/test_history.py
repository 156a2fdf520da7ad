"""Panel histories against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tracelake.jobs import history, loads, pcc
from tracelake.plans import schemas
from tracelake.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_conflicts_are_the_columns_in_which_newest_rows_differ(spark, data_root, folder):
    want = {}
    for stage, table in schemas.STAGE_TABLES.items():
        newest = defaultdict(set)
        rows = pq.read_table(f"{data_root}/{folder}/{table}.parquet")
        names = rows.column_names
        for r in rows.to_pylist():
            if r["event_dtm"] is not None:
                newest[r["tft_chip_id_rrn"], r["event_dtm"]].add(tuple(r.values()))
        last = {}
        for key, time in newest:
            last[key] = max(time, last.get(key, time))
        for key, time in last.items():
            if len(found := newest[key, time]) > 1:
                want[stage, key] = (time, len(found), [n for n, values in zip(names, zip(*found)) if len(set(values)) > 1])
    got = history.conflicting_stage_rows(spark, f"{data_root}/{folder}").collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in got} == want
    assert len(got) == len(want)


def test_history_numbers_every_record_in_order(spark, data_root):
    folder = f"{data_root}/odd"
    tables = {s: getattr(loads, f"load_{s}_central")(spark, folder) for s in ("defect", "test", "qa", "fma", "material", "scrap")}
    tables["pcc"] = pcc.load_pcc_code_central(spark, folder)
    panels = defaultdict(list)
    for subject, table in tables.items():
        time, code, grade = history.RECORD_COLUMNS[subject]
        for r in table.where("tft_chip_id_rrn IS NOT NULL").collect():
            fab = None if r["fab_code"] is None else int(r["fab_code"])
            panels[r["tft_chip_id_rrn"]].append((r[time], subject, fab, r["process_stage"], r[code], r[grade] if grade else None))
    want = []
    for key, records in panels.items():
        records.sort(key=lambda r: (r[0] is None, r[0] or dt.datetime.min, *((v is not None, v if v is not None else 0) for v in r[1:])))
        for i, r in enumerate(records):
            gap = None if i == 0 or r[0] is None else int((r[0] - records[i - 1][0]).total_seconds())
            want.append((key, i + 1, *r, gap))
    got = [tuple(int(v) if n == "fab_code" and v is not None else v for n, v in r.asDict().items()) for r in history.history_of(tables).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_recall_covers_panels_that_share_a_lot_with_a_later_scrap(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    uses = spark.createDataFrame(
        [("L1", 1, day(1)), ("L1", 1, day(9)), ("L1", 2, day(1)), ("L2", 1, day(9)), ("L3", 3, day(1)), (None, 1, day(1)), ("L1", None, day(1)), ("L4", 4, None)],
        "material_lot_id string, tft_chip_id_rrn long, assembly_time timestamp_ntz",
    )
    scraps = spark.createDataFrame(
        [(1, day(5), None), (3, day(5), "Y"), (4, day(5), "N"), (2, None, None)],
        "tft_chip_id_rrn long, event_dtm timestamp_ntz, unscrap_flag string",
    )
    master = spark.createDataFrame([(1, " BEOL ")], "tft_chip_id_rrn long, current_stage string")
    got = sorted(tuple(r) for r in history.recalled_lots(uses, scraps, master).collect())
    assert got == [("L1", 1, True, 1, "BEOL"), ("L1", 2, False, 1, None)]


def test_groups_follow_chains_of_any_length(spark):
    rows = [(n, n + 1) for n in range(10, 40)] + [(50, None), (None, 51), (52, 52), (9, 40), (9, 40)]
    found = history.panel_groups(spark.createDataFrame(rows, "tft_chip_id_rrn long, mapping_tft_chip_id_rrn long"))
    want = {n: (9, 32) for n in range(9, 41)} | {n: (n, 1) for n in (50, 51, 52)}
    assert {int(r[0]): (int(r[1]), r[2]) for r in found.collect()} == want


def test_recall_job_reads_the_central_loads(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = history.material_lot_recall(spark, folder)
    assert found.count() == found.select("material_lot_id", "tft_chip_id_rrn").distinct().count()
    assert found.groupBy("material_lot_id").agg({"n_scrapped": "min"}).where("`min(n_scrapped)` < 1").count() == 0
    assert found.join(read_table(spark, folder, "panel_master"), "tft_chip_id_rrn", "left_anti").where("current_stage IS NOT NULL").count() == 0
