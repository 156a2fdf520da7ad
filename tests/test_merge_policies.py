"""Truth tables of the merge policies (stored t, incoming s, event times)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelake.operators import merge as M

OLD, MID, NEW = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)

# (stored, incoming, event relation) -> expected per policy, in the order
# take_source, fill_once, fill_placeholder, guard_null, newest, newest strict.
CASES = [
    ("a", "b", "newer", ["b", "a", "a", "b", "b", "b"]),
    ("a", "b", "equal", ["b", "a", "a", "b", "b", "a"]),
    ("a", "b", "older", ["b", "a", "a", "b", "a", "a"]),
    ("a", None, "newer", [None, "a", "a", "a", None, None]),
    ("a", None, "older", [None, "a", "a", None, "a", "a"]),
    ("a", None, "unknown", [None, "a", "a", None, "a", "a"]),
    (None, "b", "older", ["b", "b", "b", "b", "b", "b"]),
    ("-", "b", "older", ["b", "-", "b", "b", "-", "-"]),
]


def _events(rel):
    return {"newer": (MID, NEW), "equal": (MID, MID), "older": (MID, OLD), "unknown": (MID, None)}[rel]


@pytest.mark.parametrize("stored,incoming,rel,expected", CASES)
def test_policies(spark, stored, incoming, rel, expected):
    t_ev, s_ev = _events(rel)
    target = spark.createDataFrame([(1, stored, t_ev)], "k int, v string, event_dtm timestamp_ntz")
    source = spark.createDataFrame([(1, incoming, s_ev)], "k int, v string, event_dtm timestamp_ntz")
    policies = [
        M.take_source("v"),
        M.fill_once("v"),
        M.fill_placeholder("v"),
        M.guard_null("v"),
        M.newest("v"),
        M.newest("v", strict=True),
    ]
    got = []
    for p in policies:
        row = M.upsert(target, source, ["k"], {"v": p, "event_dtm": M.keep_target("event_dtm")}).collect()[0]
        got.append(row.v)
    assert got == expected


@pytest.mark.parametrize(
    "cell,module,flag",
    [("Z1", "N", "DOWN"), ("V", "P2", "UP"), ("Z", "P", "NONE"), (None, "N", None), ("", "N", "DOWN"), ("V", "", "UP")],
)
def test_grade_move(spark, cell, module, flag):
    df = spark.createDataFrame([(cell, module)], "c string, m string")
    assert df.select(M.grade_move(F.col("c"), F.col("m"))).first()[0] == flag


def test_own_clock_moves_flag_and_time_together(spark):
    t = spark.createDataFrame(
        [(1, "N", OLD), (2, "N", NEW), (3, "N", None)], "k int, flag string, dtm timestamp_ntz"
    )
    s = spark.createDataFrame([(1, "Y", NEW), (2, "Y", OLD), (3, "Y", MID)], "k int, flag string, dtm timestamp_ntz")
    rows = {r.k: (r.flag, r.dtm) for r in M.upsert(t, s, ["k"], M.own_clock("flag", "dtm")).collect()}
    assert rows == {1: ("Y", NEW), 2: ("N", NEW), 3: ("Y", MID)}


def test_upsert_origins_and_unique_keys(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    s = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    rows = sorted((r.k or 0, r.v, r._origin) for r in M.upsert(t, s, ["k"]).collect())
    assert rows == [(0, "N", "matched"), (1, "a", "kept"), (2, "B", "matched"), (3, "C", "inserted")]


def test_carry_previous(spark):
    t = spark.createDataFrame([(1, "P1", "P0", MID), (2, None, "P0", MID), (3, "P1", "P0", MID)],
                              "k int, part string, carried string, event_dtm timestamp_ntz")
    s = spark.createDataFrame([(1, "P2", None, NEW), (2, "P2", None, NEW), (3, "P2", None, OLD)],
                              "k int, part string, carried string, event_dtm timestamp_ntz")
    plan = {"carried": M.carry_previous("carried", "part")}
    rows = {r.k: r.carried for r in M.upsert(t, s, ["k"], plan).collect()}
    assert rows == {1: "P1", 2: "P0", 3: "P0"}
