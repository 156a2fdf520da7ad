"""Column verdicts, diffs and key differences."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, TimestampNTZType

from tracelake.operators import reconcile as R

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
D = decimal.Decimal

VERDICTS = [
    ("string", None, None, "NULL"),
    ("string", "", None, "NG"),
    ("timestamp_ntz", T0.replace(microsecond=100000), T0.replace(microsecond=900000), "OK"),
    ("timestamp_ntz", T0.replace(microsecond=900000), T0.replace(second=1), "NG"),
    ("double", None, None, "OK"),
    ("double", 0.0, None, "NULL"),
    ("double", None, 0.0, "NG"),
    ("double", 0.5, 1.49, "OK"),
    ("double", 1.49, 1.51, "NG"),
    ("decimal(10,0)", D(0), None, "NG"),
    ("decimal(6,0)", D(0), None, "NULL"),
]


@pytest.mark.parametrize("dtype,t,s,expected", VERDICTS)
def test_verdicts(spark, dtype, t, s, expected):
    df = spark.createDataFrame([(t, s)], f"t {dtype}, s {dtype}")
    v = R.verdict(F.col("t"), F.col("s"), df.schema["t"].dataType)
    assert df.select(v).first()[0] == expected


def test_diff_of_table_with_itself_is_empty(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0, T0), (2, None, None, None), (3, "c", 2.5, T0)], "k int, s string, x double, t timestamp_ntz"
    )
    assert R.diff(df, df, ["k"], ["s", "x", "t"]).count() == 0


def test_diff_lists_failing_columns_in_order(spark):
    t = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], "k int, s string, x double")
    s = spark.createDataFrame([(1, "a", 1.0), (2, "B", 5.0)], "k int, s string, x double")
    rows = {r.k: r.failing for r in R.diff(t, s, ["k"], ["s", "x"]).collect()}
    assert rows == {2: ["s", "x"], 3: ["s", "x"]}


def test_missing_rows_null_key_never_matches(spark):
    src = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    tgt = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.v for r in R.missing_rows(src, tgt, ["k"]).collect()) == ["b", "c"]


def test_multiplicity_diff_counts_absent_side_as_zero(spark):
    e = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    a = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    rows = sorted(((r.k or 0), r.expected_rows, r.actual_rows) for r in R.multiplicity_diff(e, a, ["k"]).collect())
    assert rows == [(1, 2, 1), (2, 1, 0), (3, 0, 1)]


def test_normalize(spark):
    df = spark.createDataFrame(
        [("a-b", None, 2.5, -2.5, T0.replace(microsecond=700000), D(730100))],
        "s string, n string, x double, y double, t timestamp_ntz, f decimal(6,0)",
    )
    r = R.normalize(df, as_text=["f"]).first()
    assert (r.s, r.n, r.x, r.y, r.t, r.f) == ("ab", "", D(3), D(-3), T0, "730100")
    assert isinstance(R.normalize(df).schema["x"].dataType, DecimalType)


def test_types_branch():
    assert R.is_text_like(StringType()) and R.is_text_like(TimestampNTZType())
    assert R.is_text_like(DecimalType(10, 0)) and not R.is_text_like(DecimalType(6, 0))
    assert not R.is_text_like(DoubleType())


def test_master_profile_audit(spark, data_root):
    from tracelake.jobs.audits import master_profile_audit

    master = spark.read.parquet(f"{data_root}/odd/panel_master.parquet")
    same = master_profile_audit(master, master).where("n_mismatched > 0").count()
    assert same == 0
    # Change one FEOL column of every row: only profiles comparing it report mismatches.
    changed = master.withColumn("feol_site_id", F.concat(F.coalesce("feol_site_id", F.lit("")), F.lit("x")))
    rows = master_profile_audit(master, changed).where("n_mismatched > 0").collect()
    assert {(r.profile, r.column) for r in rows} == {("FEOL", "feol_site_id"), ("BEOL", "feol_site_id"), ("ALL", "feol_site_id")}
    assert all(r.n_mismatched == r.n_pairs for r in rows)
