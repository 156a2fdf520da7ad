"""The creation index and the material completeness report against plain Python over the same rows."""

import datetime as dt

import pyarrow.parquet as pq

from tracelake.jobs.audits import completeness_material
from tracelake.jobs.master import build_creation_index


def test_creation_index_dates_every_panel(spark, data_root):
    folder, now = f"{data_root}/odd", dt.datetime(2026, 5, 2, 8)
    got = {int(r[0]): tuple(r)[1:] for r in build_creation_index(spark, folder, now).collect()}
    master = pq.read_table(f"{folder}/panel_master.parquet", columns=["tft_chip_id_rrn", "create_dtm"]).to_pylist()
    assert got == {int(r["tft_chip_id_rrn"]): (r["create_dtm"], r["create_dtm"].date(), now) for r in master}


def test_material_rows_missing_from_an_earlier_load(spark, data_root):
    folder = f"{data_root}/odd"
    key = ("fab_code", "process_stage", "tft_chip_id", "material_type")
    rows = pq.read_table(f"{folder}/material_feed.parquet").to_pylist()
    for r in rows:
        r["process_stage"] = r["process_stage"].strip(" ")

    def newest(start, end):
        """Newest version time per key, with the lots of the rows that hold it."""
        best = {}
        for r in rows:
            if r["update_dtm"] and start <= r["update_dtm"] < end:
                k = tuple(r[c] for c in key)
                time, lots = best.get(k, (dt.datetime.min, set()))
                if r["update_dtm"] >= time:
                    best[k] = (r["update_dtm"], (lots if r["update_dtm"] == time else set()) | {r["material_lot_id"]})
        return best

    day = dt.datetime(2026, 3, 11)
    central = newest(dt.datetime(2026, 2, 1), day + dt.timedelta(1))
    wanted = newest(day, day + dt.timedelta(2))
    got = {tuple(r[c] for c in key): r for r in completeness_material(spark, folder).collect()}
    for k, (time, lots) in wanted.items():
        held = k in central and None not in k and None not in lots and lots == central[k][1]
        if k in got:
            assert got[k].update_dtm == time and got[k].material_lot_id in lots
        if len(lots) == 1 and (k not in central or len(central[k][1]) == 1):
            assert (k in got) == (not held), k
    assert got.keys() <= wanted.keys() and got
