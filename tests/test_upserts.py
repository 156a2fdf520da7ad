"""Upserts lose nothing: NULL partitions, interrupted swaps, order of arrival, rows of any year."""

import datetime as dt

from pyspark.sql import functions as F

from tracelake.jobs.loads import load_central
from tracelake.plans import loads as L
from tracelake.sources import sinks
from tracelake.sources.tables import read_path

SCHEMA = "fab int, stage string, id int, value string, update_dtm timestamp_ntz"
OLD, NEW = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def _upsert(spark, path, rows, update=None, merged=None):
    batch = spark.createDataFrame(rows, SCHEMA)
    return L.upsert_table(spark, path, batch.schema, batch, ["fab", "stage", "id"], ["stage", "fab"], update, merged)


def _rows(df):
    return sorted((tuple(r)[:4] for r in df.select("fab", "stage", "id", "value").collect()), key=str)


def test_null_partitions_keep_their_stored_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    stored = [(fab, "A", 1, "old", OLD) for fab in [None, *range(40)]]
    _upsert(spark, path, stored)
    out = _upsert(spark, path, [(fab, "A", 2, "new", NEW) for fab in [None, *range(40)]])
    assert _rows(out) == sorted([r[:4] for r in stored] + [(f, "A", 2, "new") for f in [None, *range(40)]], key=str)


def test_a_blank_stage_is_not_a_missing_one(spark, tmp_path):
    path = str(tmp_path / "t")
    _upsert(spark, path, [(1, None, 1, "missing", OLD)])
    for _ in range(2):
        out = _upsert(spark, path, [(1, "", 1, "blank", OLD)])
    assert _rows(out) == [(1, "", 1, "blank"), (1, None, 1, "missing")]
    slices = str(tmp_path / "slices")
    feed = spark.createDataFrame([(1, None, 1, "missing", OLD), (1, "", 1, "old", OLD)], SCHEMA)
    sinks.overwrite(feed, slices, ["stage", "fab"])
    sinks.replace_slices(spark, spark.createDataFrame([(1, "", 1, "blank", NEW)], SCHEMA), slices, ["stage", "fab"])
    assert _rows(read_path(spark, slices, feed.schema, ["stage"])) == [(1, "", 1, "blank"), (1, None, 1, "missing")]
    sinks.replace_slices(spark, feed.limit(0), slices, ["stage", "fab"], [{"fab": 1, "stage": ""}])
    assert _rows(read_path(spark, slices, feed.schema, ["stage"])) == [(1, None, 1, "missing")]


def test_partitions_are_as_short_as_their_size_allows(spark):
    days = spark.range(60).select(F.lit(1).alias("fab"), F.expr("timestamp_ntz'2026-03-01' + make_dt_interval(int(id))").alias("t"))
    size = L.PARTITION_BYTES
    found = [L.fitting_period(days, n * size, ["fab"], "t") for n in (0.5, 1, 2, 59, 60)]
    assert found == ["none", "none", "month", "month", "day"]


def test_retry_finishes_an_interrupted_swap(spark, tmp_path):
    path, merged = str(tmp_path / "t"), str(tmp_path / "batch=1")
    _upsert(spark, path, [(1, "A", 1, "old", OLD), (2, "A", 1, "old", OLD)])
    batch = [(1, "A", 2, "new", NEW)]
    done = _rows(_upsert(spark, path, batch, merged=merged))
    # As after a crash between removing the old partition and moving in the new one.
    table = read_path(spark, path, spark.createDataFrame([], SCHEMA).schema)
    sinks.rewrite(spark, table.where("fab = 2"), path, ["stage", "fab"])
    assert _rows(_upsert(spark, path, batch, merged=merged)) == done


def test_equal_versions_give_one_answer_in_any_order(spark, tmp_path):
    policy = L.not_older("update_dtm", ["fab", "stage", "id", "value", "update_dtm"])
    results = []
    for n, order in enumerate((["a", "b", None], [None, "b", "a"], ["b", None, "a"])):
        for value in order:
            out = _upsert(spark, str(tmp_path / str(n)), [(1, "A", 1, value, OLD)], policy)
        results.append(_rows(out))
    assert results == [[(1, "A", 1, "b")]] * 3


def test_load_without_dates_takes_rows_of_any_year(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/odd/scrap_feed.parquet").where(F.col("update_dtm").isNotNull())
    key = ["fab_code", "process_stage", "tft_chip_id_rrn"]
    moved = feed.limit(5).withColumn("update_dtm", F.expr("update_dtm + INTERVAL 3 YEARS"))
    feed.unionByName(moved).write.parquet(str(tmp_path / "scrap_feed.parquet"))
    out = load_central(spark, str(tmp_path), "scrap")
    assert out.count() == feed.withColumn("process_stage", F.trim("process_stage")).select(*key).distinct().count()
    assert out.where("year(update_dtm) = 2029").count() == moved.withColumn("process_stage", F.trim("process_stage")).select(*key).distinct().count()


def _files(path):
    return {p.relative_to(path): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_a_day_s_batch_leaves_the_files_of_other_days(spark, tmp_path):
    def load(rows):
        batch = spark.createDataFrame(rows, SCHEMA)
        key = ["fab", "stage", "id", "update_dtm"]
        return L.upsert_table(spark, str(tmp_path / "t"), batch.schema, batch, key, ["stage", "fab"], day_of="update_dtm", period="day")

    load([(1, "A", 1, "a", OLD), (1, "A", 1, "b", NEW), (1, "A", 2, "c", None)])
    before = _files(tmp_path / "t")
    out = load([(1, "A", 3, "d", NEW)])
    after = _files(tmp_path / "t")
    assert _rows(out) == [(1, "A", 1, "a"), (1, "A", 1, "b"), (1, "A", 2, "c"), (1, "A", 3, "d")]
    changed = {str(p.parent) for p in before.keys() ^ after.keys()}
    assert changed == {"stage=A/fab=1/part_day=2026-03-02"}


def test_delete_rewrites_only_partitions_with_such_rows(spark, tmp_path):
    path = tmp_path / "t"
    rows = [(1, "A", 1, "x", OLD), (1, "A", 2, None, OLD), (2, "A", 1, "x", OLD), (3, "A", 1, "y", OLD), (None, "A", 1, "x", OLD)]
    table = spark.createDataFrame(rows, SCHEMA)
    sinks.overwrite(table, str(path), ["stage", "fab"])
    before = _files(path)
    out = sinks.delete_where(spark, str(path), table.schema, F.col("value") == "x", ["stage", "fab"])
    assert _rows(out) == [(1, "A", 2, None), (3, "A", 1, "y")]
    kept = {str(p.parent) for p in before.keys() & _files(path).keys()}
    assert kept == {"stage=A/fab=3"}
