"""Per-site scans and set operations."""

import datetime as dt

from tracelake.operators.sets import distinct_rows, union_distinct, union_widen
from tracelake.sources.tables import scan_sites

T = dt.datetime(2026, 3, 1)


def test_scan_sites_keeps_own_fab_stage_window_and_newest(spark):
    schema = "fab_code int, process_stage string, k int, v string, update_dtm timestamp_ntz"
    a = spark.createDataFrame(
        [
            (1, "ARRAY", 1, "old", T),
            (1, " ARRAY", 1, "new", T + dt.timedelta(hours=1)),
            (2, "ARRAY", 2, "foreign fab", T),
            (1, "MODULE", 3, "other stage", T),
            (1, "ARRAY", 4, "late", T + dt.timedelta(days=9)),
        ],
        schema,
    )
    b = spark.createDataFrame([(2, "FEOL", 5, "b", T)], schema)
    out = scan_sites({"A": (a, 1), "B": (b, 2)}, ("ARRAY", "FEOL"), T, T + dt.timedelta(days=1), ["fab_code", "k"])
    assert sorted((r.k, r.v, r.process_stage) for r in out.collect()) == [(1, "new", "ARRAY"), (5, "b", "FEOL")]


def test_set_operations(spark):
    x = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    y = spark.createDataFrame([(1, "a", True)], "k int, v string, extra boolean")
    assert union_distinct([x, x]).count() == 1
    widened = union_widen([x, y])
    assert widened.count() == 3 and widened.where("extra IS NULL").count() == 2
    assert distinct_rows(x, ["k"]).count() == 1
