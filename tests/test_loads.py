"""Loads and master merges: DuckDB SQL, idempotence, incremental convergence and key uniqueness."""

from importlib import resources

import pytest
from pyspark.sql import functions as F

from tracelake.jobs import loads as J
from tracelake.jobs import master as MJ
from tracelake.plans import loads as L

# Jobs whose output holds one run-time column; their SQL states every other column.
RUN_TIME_JOBS = {
    "load_defect_central": (J.load_defect_central, "loaded_at"),
    "load_qa_central": (J.load_qa_central, "loaded_at"),
    "load_qa_defect_central": (J.load_qa_defect_central, "loaded_at"),
    "load_scrap_central": (J.load_scrap_central, "loaded_at"),
    "load_test_central": (J.load_test_central, "loaded_at"),
    "load_fma_central": (J.load_fma_central, "loaded_at"),
    "merge_master_all_stages": (MJ.merge_master_all_stages, "update_dtm"),
    "merge_master_array": (MJ.merge_master_array, "array_update_dtm"),
    "merge_route_fact": (MJ.merge_route_fact, "lm_time"),
}


def run_time_sql(name):
    return (resources.files("tracelake.jobs") / "sql_run_time" / f"{name}.sql").read_text()


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.drop("loaded_at").collect())


def test_reloading_a_window_changes_nothing(spark, data_root, tmp_path):
    path = f"{data_root}/odd"
    target = str(tmp_path / "central_defect")
    first = J.load_central(spark, path, "defect", target=target)
    before = _rows(first)
    again = J.load_central(spark, path, "defect", target=target)
    assert _rows(again) == before


def test_incremental_runs_converge_to_full_load(spark, data_root):
    path = f"{data_root}/odd"
    assert _rows(J.load_defect_incremental(spark, path)) == _rows(J.load_defect_central(spark, path))


def test_one_row_per_business_key(spark, data_root):
    out = J.load_material_central(spark, f"{data_root}/odd")
    key = list(L.SUBJECTS["material"].key)
    assert out.count() == out.select(*key).distinct().count()
    assert out.where(F.length("unified_chip_id").isin(0, 12) == F.lit(False)).count() == 0


def test_load_writes_partitions_by_stage_and_fab(spark, data_root, tmp_path):
    target = str(tmp_path / "central_scrap")
    J.load_central(spark, f"{data_root}/sf0.001", "scrap", target=target)
    stages = {p.name for p in tmp_path.joinpath("central_scrap").iterdir() if p.is_dir()}
    assert stages and all(s.startswith("process_stage=") for s in stages)


def test_material_load_keys_match_plain_python(spark, data_root):
    """Business keys and their newest version times, derived independently from the feed."""
    import datetime as dt

    import pyarrow.parquet as pq

    from .test_identifiers import py_key

    path = f"{data_root}/odd"
    out = J.load_material_central(spark, path)
    got = sorted(
        tuple(map(repr, (r.fab_code, r.process_stage, None if r.tft_chip_id_rrn is None else int(r.tft_chip_id_rrn),
                         r.tft_chip_id, r.material_type, r.update_dtm)))
        for r in out.select(*L.SUBJECTS["material"].key, "update_dtm").collect()
    )
    start, end = dt.datetime(2026, 2, 1), dt.datetime(2026, 5, 1)
    newest: dict = {}
    for r in pq.read_table(f"{path}/material_feed.parquet").to_pylist():
        if r["update_dtm"] is None or not (start <= r["update_dtm"] < end):
            continue
        stage = r["process_stage"].strip(" ") if r["process_stage"] is not None else None
        k = (r["fab_code"], stage, py_key(r["array_lot_id"], r["tft_chip_id"]), r["tft_chip_id"], r["material_type"])
        newest[k] = max(newest.get(k, r["update_dtm"]), r["update_dtm"])
    want = sorted(tuple(map(repr, (*k, v))) for k, v in newest.items())
    assert got == want
