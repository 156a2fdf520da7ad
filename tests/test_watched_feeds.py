"""Watched feeds give the same report however their rows arrive, and after a restart."""

import datetime as dt

from pyspark.sql import functions as F

from tracelake.streaming.watch import bursts_of, overdue_rows, watched_bursts


def _dealt(spark, data_root, name, path, parts):
    """The first ``parts`` of three parts of a table, as files of one folder."""
    table = spark.read.parquet(f"{data_root}/odd/{name}.parquet").withColumn("part", F.pmod(F.xxhash64("create_dtm", "tft_chip_id"), F.lit(3)))
    for i in parts:
        table.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_bursts_after_a_restart_and_in_any_order(spark, data_root, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "root")
    whole = _rows(watched_bursts(spark, f"{data_root}/odd/defect_feed.parquet", str(tmp_path / "whole")))
    _dealt(spark, data_root, "defect_feed", feed, [2])
    assert _rows(watched_bursts(spark, feed, root, 1)) != whole
    _dealt(spark, data_root, "defect_feed", feed, [0, 1])
    assert _rows(watched_bursts(spark, feed, root, 1)) == whole and whole


def test_overdue_rows_after_a_restart(spark, data_root, tmp_path):
    sites, central, root = (str(tmp_path / n) for n in ("sites", "central", "root"))
    whole = _rows(overdue_rows(spark, *(f"{data_root}/odd/{t}.parquet" for t in ("defect_feed", "defect_legacy")), str(tmp_path / "whole")))
    for parts in ([1], [0, 2]):
        _dealt(spark, data_root, "defect_feed", sites, parts)
        _dealt(spark, data_root, "defect_legacy", central, parts[::-1])
        found = _rows(overdue_rows(spark, sites, central, root, 1))
    assert found == whole and whole


def test_edges_of_a_burst(spark):
    start = dt.datetime(2026, 3, 1, 23, 55)
    minutes = [0, 10, 20, 31, 41, 41]
    # Ten minutes are still one burst, eleven are not; midnight ends none.
    rows = [(None, "s", "A", panel, "t", start + dt.timedelta(minutes=m), "d", 1.0, None) for panel, m in zip([1, 2, 3, 4, 5, None], minutes)]
    schema = "fab_code int, site_id string, process_stage string, tft_chip_id_rrn int, test_type string, test_time timestamp_ntz, defect_code string, test_signal_no double, test_gate_no double"
    found = bursts_of(spark.createDataFrame(rows + rows, schema)).collect()
    assert [tuple(r) for r in found] == [(None, "s", start, start + dt.timedelta(minutes=20), 3, 3)]
    assert [r.n_defects for r in bursts_of(spark.createDataFrame(rows, schema), panels=2).orderBy("start_time").collect()] == [3, 3]
