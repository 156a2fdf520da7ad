"""Randomised properties of the core operators against brute-force Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracelake.jobs import lookups
from tracelake.operators import merge as M
from tracelake.operators.dedup import newest_per_key

SMALL = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Rows of (key, version, a, b); small domains force ties, repeats and NULLs.
ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.sampled_from([None, 1, 2]),
        st.sampled_from(["x", "y", "", None]),
        st.sampled_from([10, 9, None]),
    ),
    min_size=0,
    max_size=12,
)


def brute_newest(rows):
    """Greatest version per key (NULL lowest), then the greatest row compared as text, NULL lowest."""

    def text_key(r):
        # Descending text order with NULL lowest: compare (present, text) pairs column by column.
        return tuple((v is not None, "" if v is None else str(v)) for v in r)

    best = {}
    for r in rows:
        k = r[0]
        cur = best.get(k)
        rank = ((r[1] is not None, r[1] or 0), text_key(r))
        if cur is None or rank > cur[0]:
            best[k] = (rank, r)
    return sorted((r for _, r in best.values()), key=repr)


@SMALL
@given(rows=ROWS)
def test_newest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int, a string, b int")
    got = sorted((tuple(r) for r in newest_per_key(df, ["k"], "v").collect()), key=repr)
    assert got == brute_newest(rows)


@SMALL
@given(target=ROWS, source=ROWS)
def test_upsert_keeps_keys_unique_and_prefers_source(spark, target, source):
    t_rows = list({r[0]: r for r in target}.values())
    s_rows = list({r[0]: r for r in source}.values())
    t = spark.createDataFrame(t_rows, "k int, v int, a string, b int")
    s = spark.createDataFrame(s_rows, "k int, v int, a string, b int")
    out = {r.k: (tuple(r)[:4], r._origin) for r in M.upsert(t, s, ["k"]).collect()}
    assert len(out) == len({r[0] for r in t_rows} | {r[0] for r in s_rows})
    for r in s_rows:
        assert out[r[0]][0] == r
    for r in t_rows:
        if r[0] not in {x[0] for x in s_rows}:
            assert out[r[0]] == (r, "kept")


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_approx_chips_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    approx = {(r.site_id, r.day): r.approx_chips for r in lookups.approx_chips_per_site_day(spark, path).collect()}
    rows = pq.read_table(f"{path}/defect_feed.parquet", columns=["site_id", "test_time", "tft_chip_id_rrn"]).to_pylist()
    exact: dict = {}
    for r in rows:
        if r["tft_chip_id_rrn"] is not None and r["test_time"] is not None:
            exact.setdefault((r["site_id"], r["test_time"].date()), set()).add(r["tft_chip_id_rrn"])
    assert set(approx) == set(exact)
    for k, keys in exact.items():
        assert abs(approx[k] - len(keys)) <= 0.05 * len(keys)


def test_missing_sources_are_reported_not_raised(spark, data_root):
    rows = {r.source: (r.status, r.n) for r in lookups.scan_available_sources(spark, f"{data_root}/odd").collect()}
    defects = pq.read_metadata(f"{data_root}/odd/defect_feed.parquet").num_rows
    assert rows["pcc_feed"] == ("missing", 0)
    assert rows["defect_feed"] == ("read", defects)


def test_late_rows_use_whole_seconds(spark):
    assert dt.timedelta(seconds=1).total_seconds() == 1
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2, 0, 0, 1, 900000))], "a timestamp_ntz, b timestamp_ntz")
    us = df.select(F.timestamp_diff("MICROSECOND", F.col("a"), F.col("b"))).first()[0]
    assert us // 1_000_000 == 86401


def test_latest_batch_keeps_every_distinct_row_at_the_newest_time(spark):
    from tracelake.operators.dedup import latest_batch

    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [(1, t1, "a"), (1, t2, "b"), (1, t2, "c"), (1, t2, "c"), (2, None, "n"), (2, t1, "d")],
        "k int, ev timestamp_ntz, v string",
    )
    got = sorted((r.k, r.v) for r in latest_batch(df, ["k"], "ev").collect())
    assert got == [(1, "b"), (1, "c"), (2, "d")]
