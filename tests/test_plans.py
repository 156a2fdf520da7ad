"""Plan checks: no Python in the data path, no Cartesian products, filters reach the scan."""

import pytest

from tracelake.jobs import audits, master


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_window_is_pushed_to_the_scan(spark, data_root):
    text = plan_text(audits.audit_slice_defect_day(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(test_time), GreaterThanOrEqual(test_time" in text


def test_dedup_keeps_a_partial_group_limit(spark, data_root):
    text = plan_text(master.consolidate_stages(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_bucketed_master_is_not_shuffled_by_a_merge(spark, data_root, tmp_path):
    from tracelake.jobs.master import stage_tables
    from tracelake.plans import master as P
    from tracelake.session import ts_lit
    from tracelake.sources import sinks

    folder = f"{data_root}/sf0.001"
    stored = sinks.save_bucketed(
        spark, spark.read.parquet(f"{folder}/panel_master.parquet"), str(tmp_path / "m"), P.KEY, 8, name="tl_plan_check"
    )
    merged = P.merge_all(stored, stage_tables(spark, folder), ts_lit("2026-05-01 00:00:00"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan_text(merged).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin [t__" in line)
    # The stored side is the join's first child: from the join down to the bucketed scan
    # there is a sort and a projection, but no exchange.
    scan = next(i for i in range(join, len(lines)) if "tl_plan_check" in lines[i])
    assert "Sort [t__" in lines[join + 1]
    assert not any("Exchange" in line for line in lines[join:scan])
