"""Tables stored in ranges of a column keep every row and rewrite only what a batch touches."""

import random

from pyspark.sql import functions as F

from tracelake.jobs import loads
from tracelake.sources.ranges import PART, read_ranges, upsert_ranges

SCHEMA = "fab int, id int, lot string, value int"


def _files(path):
    return {p.relative_to(path): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_upserts_into_ranges_equal_a_dictionary(spark, tmp_path):
    draw = random.Random(3)
    path, expected = str(tmp_path / "t"), {}
    for n in range(4):
        # Lots change between loads, so rows move; some lots, fabs and ids are NULL.
        batch = {(draw.choice([1, 2, None]), draw.choice([None, *range(60)])): (draw.choice([None, "", *"abcdefgh"]), n) for _ in range(50)}
        rows = spark.createDataFrame([(*k, *v) for k, v in batch.items()], SCHEMA)
        out = upsert_ranges(spark, path, rows, ["fab", "id"], "lot", ranges=4)
        expected |= batch
        assert sorted(map(str, (tuple(r) for r in out.collect()))) == sorted(str((*k, *v)) for k, v in expected.items())
    parts = read_ranges(spark, path, out.schema)
    assert parts.where("lot IS NOT NULL").select(PART).distinct().count() == 4
    assert parts.where("lot IS NOT NULL").groupBy("lot").agg(F.countDistinct(PART).alias("n")).where("n > 1").isEmpty()


def test_a_lot_s_batch_leaves_the_files_of_other_ranges(spark, tmp_path):
    path = tmp_path / "t"
    rows = [(1, i, "abcdefgh"[i % 8], 0) for i in range(80)]
    table = upsert_ranges(spark, str(path), spark.createDataFrame(rows, SCHEMA), ["fab", "id"], "lot", ranges=8)
    before = _files(path)
    upsert_ranges(spark, str(path), spark.createDataFrame([(1, 3, "d", 5), (1, 99, "d", 5)], SCHEMA), ["fab", "id"], "lot")
    home = read_ranges(spark, str(path), table.schema).where("lot = 'd'").select(PART).distinct().collect()
    changed = {str(p.parent) for p in before.keys() ^ _files(path).keys()}
    assert changed == {f"{PART}={home[0][0]}"} and len({p.parent for p in before}) == 8
    # A row that leaves its range empties neither the table nor the other ranges.
    moved = upsert_ranges(spark, str(path), spark.createDataFrame([(1, 3, "a", 6)], SCHEMA), ["fab", "id"], "lot")
    assert moved.where("id = 3").collect()[0].lot == "a" and moved.count() == 81


def test_an_empty_first_batch(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert upsert_ranges(spark, str(tmp_path / "t"), empty, ["fab", "id"], "lot").count() == 0
    assert upsert_ranges(spark, str(tmp_path / "t"), spark.createDataFrame([(1, 1, "a", 1)], SCHEMA), ["fab", "id"], "lot").count() == 1


def test_two_loads_by_lot_equal_one(spark, data_root):
    folder = f"{data_root}/odd"
    found = loads.store_facts_by_lot(spark, folder)
    whole = [
        loads.load_central(spark, folder, s, loads.WINDOW_START, loads.WINDOW_END).select(
            F.lit(s), F.col("fab_code").try_cast("decimal(6,0)"), "process_stage", "tft_chip_id_rrn", "tft_chip_id",
            F.col(item) if item else F.lit(None), "array_lot_id", "update_dtm",
        )
        for s, item in loads.LOT_SUBJECTS.items()
    ]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(tuple(r)) for table in whole for r in table.collect())
