"""Checksums find exactly the rows that a full comparison finds, and read only ranges that differ."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelake.jobs import audits
from tracelake.operators import checksums
from tracelake.operators.reconcile import failing_list, flag_columns, pair
from tracelake.sources.tables import read_table


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_master_diff_equals_a_full_comparison(spark, data_root, name):
    folder, key = f"{data_root}/{name}", "tft_chip_id_rrn"
    legacy, new = (read_table(spark, folder, t) for t in ("panel_master_legacy", "panel_master"))
    columns = audits.master_profiles()["ALL"]
    types = {f.name: f.dataType for f in legacy.schema.fields}
    both = pair(legacy, new, [key], null_safe=False).where("s__present")
    changed = both.select(f"t__{key}", failing_list(flag_columns(both, columns, types)).alias("f")).where("size(f) > 0")
    expected = {(r[0], "changed", tuple(r.f)) for r in changed.collect()}
    expected |= {(r[0], "only_legacy", ()) for r in legacy.join(new, key, "left_anti").select(key).collect()}
    expected |= {(r[0], "only_new", ()) for r in new.join(legacy, key, "left_anti").select(key).collect()}
    found = [(r[0], r.status, tuple(r.differing)) for r in audits.diff_master_rows(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_rules_for_single_values(spark):
    t = dt.datetime(2026, 3, 1)
    schema = "id int, at timestamp_ntz, n double, text string"
    left = [(1, t, 1.4, None), (2, t, 0.0, "a"), (3, None, 1.0, "a"), (4, t, 2.0, ""), (None, t, 1.0, "a")]
    right = [(1, t.replace(microsecond=5), 1.2, None), (2, t, None, "a"), (3, t, 1.0, "a"), (4, t, 2.0, None), (5, t, 1.0, "a")]
    found = checksums.diff_tables(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "id", ["at", "n", "text"])
    assert sorted((r.id, r.status, r.differing) for r in found.collect()) == [(3, "changed", ["at"]), (4, "changed", ["text"]), (5, "only_actual", [])]


def test_only_differing_ranges_are_paired(spark, monkeypatch):
    table = spark.range(2000).select(F.col("id").cast("int").alias("id"), F.lit("x").alias("text")).repartition(5)
    changed = table.withColumn("text", F.when(F.col("id") == 700, "y").otherwise(F.col("text")))
    read = []
    stretches = checksums._stretches
    monkeypatch.setattr(checksums, "_stretches", lambda ranges, points: read.append(ranges) or stretches(ranges, points))
    found = checksums.diff_tables(table, changed, "id", ["text"], ranges=20)
    assert [tuple(r) for r in found.collect()] == [(700, "changed", ["text"])]
    assert checksums.diff_tables(table, table.orderBy("id"), "id", ["text"], ranges=20).count() == 0
    assert [len(r) for r in read] == [1, 0]
    assert stretches([0, 1, 3], [10, 20, 30]) == [(None, 20), (30, None)]
