"""Site sources keep a site's own fabs, and lookups of panels that went on, against plain Python."""

import pyarrow.parquet as pq

from tracelake.functions import ids
from tracelake.jobs import audits, lookups


def test_only_own_fabs_are_collected(spark, data_root):
    folder = f"{data_root}/odd"
    settings = pq.read_table(f"{folder}/site_settings.parquet").to_pylist()
    own = {(r["site_id"], r["fab_code"]) for r in settings}
    feed = pq.read_table(f"{folder}/pcc_code_feed.parquet").to_pylist()
    key = lambda r: (r["fab_code"], r["process_stage"].strip(" "), r["tft_chip_id_rrn"], r["pcc_code"])
    expected = {key(r) for r in feed if (r["site_id"], r["fab_code"]) in own}
    foreign = {key(r) for r in feed} - expected
    found = audits.scan_site_sources(spark, folder).collect()
    assert foreign and {tuple(r)[:4] for r in found} == expected
    assert any(r.in_central for r in found) and not all(r.in_central for r in found)
    assert not any(r.in_central for r in found if None in tuple(r)[:4])


def test_defects_before_beol_of_panels_that_went_on(spark, data_root):
    folder = f"{data_root}/odd"
    master = pq.read_table(f"{folder}/panel_master.parquet", columns=["tft_chip_id_rrn", "beol_fab_code"]).to_pylist()
    there = {r["tft_chip_id_rrn"] for r in master if r["beol_fab_code"] is not None} - {None}
    feed = pq.read_table(f"{folder}/defect_feed.parquet", columns=["process_stage", "tft_chip_id_rrn"]).to_pylist()
    expected = sum(r["process_stage"].strip(" ") in ("ARRAY", "FEOL") and r["tft_chip_id_rrn"] in there for r in feed)
    assert lookups.reached_stage_defects_beol(spark, folder).count() == expected > 0


def test_a_bar_in_an_id_gives_no_key(spark):
    rows = [("ABCDEF", "ABCDEF|HIJKL"), ("ABCDEF", "ABCDEF*HIJKL"), ("A|CDEF", "ABCDEFG"), ("ABCDEF", "ABCDEFGHIJ|LMNO"), ("ABCDEF", "ABCDEFGHIJKL")]
    df = ids.add_chip_key(spark.createDataFrame(rows, "lot string, chip string"), "lot", "chip")
    out = df.select("tft_chip_id_rrn", ids.key_reason(df.lot, df.chip).alias("reason")).collect()
    assert [r[0] is None for r in out] == [True, True, True, True, False]
    assert {r.reason for r in out[:4]} == {"bad character"}
